"""A durable, append-only ledger of committed units of work under a shared folder.

A unit (a landed file, a micro-batch) first writes its data into a fresh folder,
then records one ledger entry naming that folder. Entries are written by Spark's
output committer, so an entry either exists completely or not at all; data
folders without an entry (a run stopped half way) are never read. Rerunning a
unit that already has an entry is skipped, so restarts neither lose nor repeat
work. The ledger holds one small row per unit, so reading it is cheap.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from abode.functions.local import rows_frame

ENTRY_SCHEMA = "seq bigint, unit string, data_path string, payload string"


class Ledger:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def _entries_path(self) -> str:
        return f"{self.path}/_ledger"

    def entries(self) -> list:
        """Committed entries in sequence order (the first committed entry wins for a repeated unit)."""
        try:
            rows = self.spark.read.schema(ENTRY_SCHEMA).parquet(f"{self._entries_path}/*").collect()
        except AnalysisException:
            return []
        seen, out = set(), []
        for r in sorted(rows, key=lambda r: (r.seq, r.unit)):
            if r.unit not in seen:
                seen.add(r.unit)
                out.append(r)
        return out

    def units(self) -> set[str]:
        return {r.unit for r in self.entries()}

    def next_seq(self) -> int:
        entries = self.entries()
        return (max(r.seq for r in entries) + 1) if entries else 0

    def new_data_path(self, label: str) -> str:
        return f"{self.path}/data/{label}-{uuid.uuid4().hex[:12]}"

    def write_data(self, df: DataFrame, label: str) -> str:
        path = self.new_data_path(label)
        df.write.mode("errorifexists").parquet(path)
        return path

    def record(self, unit: str, data_path: str | None, payload: dict | None = None, seq: int | None = None) -> int:
        """Commit one unit; its data must already be written."""
        seq = self.next_seq() if seq is None else seq
        row = [(seq, unit, data_path, json.dumps(payload or {}, sort_keys=True))]
        entry = f"{self._entries_path}/{seq:010d}-{uuid.uuid4().hex[:12]}"
        rows_frame(self.spark, row, ENTRY_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(entry)
        return seq


def payload(entry) -> dict:
    return json.loads(entry.payload or "{}")
