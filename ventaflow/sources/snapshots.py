"""Stage snapshots: write each stage's table once, resume from the last
complete one.

Every attempt at a stage writes into its own new folder, and a small marker
dataset is written only after that write has committed. A restarted run
reads the markers, skips the stages that finished, and continues from the
last one. Nothing is ever overwritten or deleted, so an attempt that died
half-way leaves a folder no marker points to, and it is simply ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class StageStore:
    """Snapshots of a named run under ``root`` (a shared folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _markers(self) -> dict[str, str]:
        try:
            rows = self.spark.read.text(f"{self.root}/done/*").collect()
        except AnalysisException:
            return {}
        out = {}
        for r in rows:
            stage, path = r.value.split("\t", 1)
            out[stage] = path
        return out

    def completed(self) -> dict[str, str]:
        """Stage name -> folder of its committed snapshot."""
        return self._markers()

    def read(self, stage: str) -> DataFrame | None:
        path = self._markers().get(stage)
        return self.spark.read.parquet(path) if path else None

    def write(self, stage: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the stage's snapshot and return it read back, so
        later stages start from the snapshot rather than the lineage."""
        attempt = f"{self.root}/{stage}/attempt-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(attempt)
        self._mark(stage, attempt)
        return self.spark.read.parquet(attempt)

    def _mark(self, stage: str, path: str) -> None:
        marker = self.spark.createDataFrame([(f"{stage}\t{path}",)], "value string")
        marker.coalesce(1).write.mode("errorifexists").text(f"{self.root}/done/{stage}-{uuid.uuid4().hex[:8]}")

    def run_output(self, output: str, path: str, write: Callable[[str], None]) -> str:
        """Where an output lies: the folder an earlier run completed, else
        ``path``, into which it is written now."""
        done = self._markers().get(output)
        if done is None:
            write(path)
            self._mark(output, path)
        return done or path

    def run_stage(self, stage: str, build) -> DataFrame:
        """The stage's snapshot if it completed earlier, else ``build()``
        written as a new snapshot."""
        existing = self.read(stage)
        if existing is not None:
            return existing
        return self.write(stage, build())
