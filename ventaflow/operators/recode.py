"""Agent recode chains: one-hop problems and full resolution.

A recode maps a retired code to its replacement, and a replacement may
itself be retired. Every code keeps the path it has found so far, and each
round appends the path found from that path's end. Paths double in length, so
the rounds grow with the logarithm of the longest chain. The state is written
to the shared folder after each round, so lineage stays short and a lost
executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventaflow.operators.lookup import sized_broadcast
from ventaflow.session import materialize

SRC, DST = "actual_codigo_ac", "cod_ac_reemplazar"


def chain_issues(recodes: DataFrame) -> DataFrame:
    """Recodes a one-hop lookup resolves wrongly: no target ('sin destino'),
    target 0 ('cero'), or a target that is itself recoded ('cadena', with
    that target's own replacement as ``next_code``)."""
    nxt = recodes.select(F.col(SRC).alias("__n_src"), F.col(DST).alias("next_code"))
    j = recodes.join(
        sized_broadcast(nxt), (F.col(DST) == F.col("__n_src")) & (F.col("__n_src") != F.col(SRC)), "left"
    )
    issue = (
        F.when(F.col(DST).isNull(), F.lit("sin destino"))
        .when(F.col(DST) == 0, F.lit("cero"))
        .when(F.col("__n_src").isNotNull(), F.lit("cadena"))
    )
    return j.select(
        SRC, DST, issue.alias("issue"), F.when(issue == "cadena", F.col("next_code")).alias("next_code")
    ).where(F.col("issue").isNotNull())


def resolve_chains(recodes: DataFrame) -> DataFrame:
    """Follow every recode to its final code.

    Output per retired code: ``final_code`` (where replacing stops: the code
    has no recode row or a null target), ``hops`` (replacements made) and
    ``cycle`` (a code came back; then ``final_code`` is null and ``hops``
    counts the replacements before the repeat).
    """
    none = F.array().cast("array<bigint>")
    # All codes differ until the first repeat, and none is new after it.
    seen = F.size(F.array_distinct(F.concat(F.array("code"), "path")))
    cycle = seen <= F.size("path")

    state = recodes.select(
        F.col(SRC).alias("code"),
        F.when(F.col(DST).isNull(), none).otherwise(F.array(DST)).alias("path"),
        F.lit(True).alias("moving"),
    )
    state = materialize(state, "recode-chains")
    while not state.where("moving").isEmpty():
        onward = state.select(F.col("code").alias("start"), F.col("path").alias("onward"))
        moving = state.where("moving").withColumn("end", F.try_element_at("path", F.lit(-1)))
        moved = moving.join(sized_broadcast(onward), F.col("end") == F.col("start"), "left").select(
            "code",
            F.concat("path", F.coalesce("onward", none)).alias("path"),
            F.coalesce(F.size("onward") > 0, F.lit(False)).alias("moving"),
        )
        moved = moved.withColumn("moving", F.col("moving") & ~cycle)
        state = materialize(state.where("not moving").unionByName(moved), "recode-chains")
    return state.select(
        F.col("code").alias(SRC),
        F.when(~cycle, F.coalesce(F.try_element_at("path", F.lit(-1)), "code")).alias("final_code"),
        (seen - 1).cast("int").alias("hops"),
        cycle.alias("cycle"),
    )
