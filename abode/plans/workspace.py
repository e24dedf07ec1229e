"""Where jobs write their stage tables and reports.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(or the folder given to ``SparkContext.setCheckpointDir``), in a new run folder
each time, so a run never overwrites or removes another run's output. Written
tables are read back, which cuts the lineage: a lost executor recomputes from
the last written stage, not from the raw extracts.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from abode.functions.local import rows_frame


def shared_root(spark: SparkSession) -> str:
    """The shared folder named in the session's ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs write their tables under that shared folder")
    return root.rstrip("/")


class Workspace:
    """A fresh run folder under the shared root; tables are written once and read back.

    With ``count_rows``, the rows of every table are counted while it is written (``rows``, by table name).
    """

    def __init__(self, spark: SparkSession, root: str | None = None, name: str = "run", count_rows: bool = False):
        self.spark = spark
        self.count_rows = count_rows
        self.rows: dict[str, int] = {}
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        base = (root or shared_root(spark)).rstrip("/")
        self.path = f"{base}/abode/{name}-{stamp}-{uuid.uuid4().hex[:10]}"
        self.written: list[tuple[str, str]] = []

    def location(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as Parquet under the run folder and return the written table."""
        path = self.location(name)
        seen = Observation()
        if self.count_rows:
            df = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.written.append((name, path))
        if self.count_rows:
            self.rows[name] = seen.get["rows"]
        return self.spark.read.parquet(path)

    def manifest(self) -> DataFrame:
        """The tables written so far, with their row counts."""
        rows = [(name, path, self.rows[name] if name in self.rows else self.spark.read.parquet(path).count())
                for name, path in self.written]
        return rows_frame(self.spark, rows, "table string, path string, row_count bigint")
