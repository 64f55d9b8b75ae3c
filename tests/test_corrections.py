"""Queries that explain wrong totals, against plain Python over the small tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ventaflow.functions.cleaning import intended_amount, repaired_text
from ventaflow.operators.similar_keys import LONG, nearest_keys
from ventaflow.plans import common, corrections
from ventaflow.spec import ACTUAL, FEEDS, MEASURES, PRODUCT


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def squeezed(text: str) -> str:
    return re.sub(r"\s", "", text).lower()


def plain_nearest(asked, known):
    """``known`` are (key, order); every pair is compared."""
    out = {}
    for key in asked:
        distance, _, found = min((edits(squeezed(key), squeezed(k)), order, k) for k, order in known)
        out[key] = (found, distance) if distance <= 2 else (None, None)
    return out


def test_nearest_keys_equal_a_full_comparison(spark):
    draw = random.Random(4)
    known = ["".join(draw.choices("abAB é", k=draw.randrange(9))) for _ in range(60)]
    known += ["".join(draw.choices("abc", k=n)) for n in (LONG - 3, LONG - 1, LONG, LONG + 1, LONG + 3, 400)]
    asked = ["", "zzzzz", "ab ab ab ab ab"]
    for key in known:  # up to three edits away, so some have no suggestion
        letters = list(key)
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(letters) + 1)
            letters[at : at + draw.randrange(2)] = draw.choices("abx", k=draw.randrange(2))
        asked.append("".join(letters))
    known_rows, asked = [(k, i) for i, k in enumerate(dict.fromkeys(known))], sorted(set(asked))
    found = nearest_keys(
        spark.createDataFrame([(k,) for k in asked], "clave string"), spark.createDataFrame(known_rows, "clave string, fila long"), "clave", "fila"
    )
    assert {r.clave: (r.suggestion, r.distance) for r in found.collect()} == plain_nearest(asked, known_rows)


def test_product_suggestions(spark, folder):
    known = [(r.clave, r.fila) for r in common.lookup_products(spark, folder).collect()]
    lines, amounts = Counter(), Counter()
    for load in (common.load_purchases, common.load_direct_sales, common.load_street_sales):
        for row in load(spark, folder).select(*PRODUCT, ACTUAL).collect():
            if None not in row[:5]:
                lines["".join(row[:5])] += 1
                amounts["".join(row[:5])] += row[5] or 0
    asked = set(lines) - {k for k, _ in known}
    want = {(k, *near, lines[k], amounts[k]) for k, near in plain_nearest(asked, known).items()}
    suggested = corrections.suggest_product_mappings(spark, folder)
    assert set(map(tuple, suggested.collect())) == want
    assert suggested.count() == len(want) > 0
    assert "CartesianProduct" not in suggested._jdf.queryExecution().toString()


def plain_repair(text: str) -> str:
    try:
        text = text.encode("latin-1").decode("utf-8")
    except UnicodeError:
        pass
    return text.strip()


def test_repair_of_wrongly_decoded_text(spark):
    texts = ["MontaÃ±a", "Montaña", " MontaÃ±a ", "Ã", "Ã±ñ", "日本", "plain", "", "Â\xa0x", "cafÃ© €", "\t a\n", "Bogotá", "ï¿½"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", repaired_text("t").alias("r")).collect()
    assert {r.t: r.r for r in got} == {t: plain_repair(t) for t in texts}


def test_office_crosswalk(spark, folder):
    rows = Counter()
    for df in (common.load_purchases(spark, folder), common.load_direct_sales(spark, folder)):
        rows.update(r[0] for r in df.select("oficina_venta").collect())
    rows.update(r[0] for r in common.lookup_customers(spark, folder).select("oficina_ventas_ecom").collect())
    rows.pop(None, None)
    forms = defaultdict(Counter)
    for text, n in rows.items():
        forms[plain_repair(text).lower()][plain_repair(text)] += n
    names = {k: min(c, key=lambda f: (-c[f], f)) for k, c in forms.items()}
    want = {(t, names[plain_repair(t).lower()], n) for t, n in rows.items()}
    got = corrections.office_crosswalk(spark, folder).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert len({r.office for r in got}) < len(got)


def plain_amount(raw: str | None) -> Decimal | None:
    """What an amount's text means, read letter by letter; None if it isn't a number."""
    text = "".join(c for c in raw or "" if c != "$" and not c.isspace())
    signs = [text.startswith("-"), text.endswith("-"), text.startswith("(") and text.endswith(")")]
    if sum(signs) > 1 or text.startswith("(") != text.endswith(")"):
        return None
    body = text[1:-1] if signs[2] else text[1:] if signs[0] else text[:-1] if signs[1] else text
    whole, comma, decimals = body.partition(",")
    groups = whole.split(".")
    if comma and not (decimals.isascii() and decimals.isdigit()) or not all(g.isascii() and g.isdigit() for g in groups):
        return None
    if len(groups) > 1 and (len(groups[0]) > 3 or any(len(g) != 3 for g in groups[1:])):
        return None
    value = Decimal("".join(groups) + "." + (decimals or "0"))
    return -value if any(signs) else value


def test_number_grammar(spark):
    texts = [
        "1.234,56", "(1.200)", "1.200-", "-1.200", "$ -1.200", "1.20", "12.345.678", "1234.567", "1234,5", ",5", "5,", "1,2,3", "--5", "-5-", "(5",
        "5)", "(-5)", "()", "-", "", None, "N/A", "1 200", "0", "-0", "1.2345", ".123", "123.", "1..234", "٣", "9.223.372.036.854.775.807", "(1,5-)",
    ]
    draw = random.Random(1)
    texts += sorted({"".join(draw.choices("12.,-()$ ", [5, 5, 3, 2, 1, 1, 1, 1, 1], k=draw.randrange(1, 9))) for _ in range(3000)})
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", intended_amount(F.col("t")).alias("v")).collect()
    assert {r.t: r.v for r in rows} == {t: plain_amount(t) for t in texts}


def test_misread_amounts(spark, folder):
    want = defaultdict(lambda: [0, 0, 0, Decimal(0)])
    for spec, load in zip(FEEDS.values(), (common.load_purchases, common.load_direct_sales, common.load_street_sales), strict=True):
        raw = {(r["src_file"], r["src_line"]): r for r in pq.read_table(os.path.join(folder, f"{spec.table}.parquet")).to_pylist()}
        for row in load(spark, folder).collect():
            for measure in MEASURES:
                if (loaded := row[measure]) is not None:
                    meant = plain_amount(raw[row.src_file, row.src_line][measure])
                    meant = loaded if meant is None else meant
                    total = want[spec.feed, row.src_file, measure]
                    total[:] = total[0] + 1, total[1] + (meant != loaded), total[2] + loaded, total[3] + meant
    got = {tuple(r[:3]): r[3:] for r in corrections.misread_amounts(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, (cells, misread, loaded, meant) in want.items():
        assert got[key][:3] == (cells, misread, loaded)
        assert got[key][3] == pytest.approx(float(meant), rel=1e-9, abs=1e-6)


PATH = "entrada/2026-01/extracto_directa_1.csv"


def upload(day: int, *amounts_by_name: tuple[str, str], path: str = PATH) -> list[tuple]:
    """The lines of a made-up direct sales file: a header, then a line per name and amount."""
    lines = ["titulo"] + [";".join(["1", name, *[""] * 14, amount]) for name, amount in amounts_by_name]
    return [(path, f"2026-01-{day:02} 00:00:00", i, line) for i, line in enumerate(lines, 1)]


def landed(spark, rows):
    df = spark.createDataFrame(rows, "file_path string, received_at string, line_no long, line string")
    return df.withColumn("received_at", F.to_timestamp("received_at"))


def test_changes_between_three_uploads_with_repeated_lines(spark):
    a, b, c = ("a", "1.000"), ("b", "20"), ("c", "--5")
    rows = upload(1, a, a, a, b) + upload(5, b, a, c, c) + upload(9) + upload(3, a, path="entrada/x_calle.csv") + upload(2, a, path="notes.csv")
    got = corrections.changes_between_uploads(landed(spark, rows + rows[2:4])).orderBy("received_at").collect()
    assert [(r.feed, r.received_at.day, r.previous_received_at.day, *r[4:]) for r in got] == [
        ("directa", 5, 1, 2, 2, 3020, 1020),
        ("directa", 9, 5, 0, 4, 1020, 0),
    ]
    empty = corrections.changes_between_uploads(landed(spark, upload(1) + upload(2)))
    assert [tuple(r[4:]) for r in empty.collect()] == [(0, 0, 0, 0)]


def test_upload_corrections_equal_counts_per_upload(spark, folder):
    from ventaflow.sources.uploads import feed_table

    lines = spark.read.parquet(os.path.join(folder, "upload_lines.parquet"))
    text = {(r.file_path, r.received_at, r.line_no): r.line for r in lines.collect()}
    times = defaultdict(set)
    for path, at, _ in text:
        times[path].add(at)
    want = set()
    for path, ats in times.items():
        for feed, spec in FEEDS.items():
            if feed not in path or not ("csv" in path or "txt" in path):
                continue
            seen = []
            for at in sorted(ats):
                good = feed_table(lines.where((F.col("file_path") == path) & (F.col("received_at") == F.lit(at))), spec)
                amounts = common.load_extract(good, spec).select("src_line", ACTUAL).collect()
                seen.append((at, Counter(text[path, at, r.src_line] for r in amounts), sum(r[1] or 0 for r in amounts)))
            for (before_at, before, before_sum), (at, after, after_sum) in zip(seen, seen[1:]):
                want.add((feed, path, at, before_at, (after - before).total(), (before - after).total(), before_sum, after_sum))
    got = corrections.upload_corrections(spark, folder).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
