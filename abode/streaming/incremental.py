"""Incremental maintenance of stage tables as monthly files land.

Two tables are kept up to date one landed file at a time, each file committed
atomically through a :class:`Ledger`:

* the combined sold table, stored per month: a month's rows come from its
  normal file, or from its ``_filled`` file until the normal one lands;
* the current state of every listing: later landings replace earlier versions
  of a ListingKey (latest ``landed_at``, then latest ContractStatusChangeDate).
  Each landed file is committed as a small delta, so a landing writes only its
  own rows; every few deltas a compaction folds them into a new base. The
  current table is the base merged with the deltas after it.

A run processes, in landing order, the files that landed since the last
committed file; stopping at any point and running again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abode.config import FIRST_MONTH, LAST_MONTH, LISTINGS, SOLD, DatasetSpec
from abode.operators.combine import is_residential
from abode.sources.landed import candidate_files
from abode.streaming.ledger import Ledger, payload
from abode.functions.local import rows_frame


def landed_in_order(landed_files: DataFrame, spec: DatasetSpec, first_month: str = FIRST_MONTH,
                    last_month: str = LAST_MONTH) -> list:
    """Usable files of the dataset inside the month range, in landing order (ties by name)."""
    return (candidate_files(landed_files)
            .where((F.col("dataset") == spec.name) & F.col("year_month").between(first_month, last_month))
            .orderBy("landed_at", "file_name").collect())


def file_rows(extract: DataFrame, file_name: str, spec: DatasetSpec, keep_landed_at: bool = False) -> DataFrame:
    """Residential rows of one landed file, with the dataset's variant columns dropped."""
    drop = [c for c in spec.combine_drop if not (keep_landed_at and c == "landed_at")]
    return extract.where(F.col("source_file") == file_name).where(is_residential()).drop(*drop)


class MonthlyAppendTable:
    """The combined table of a dataset kept per month, one committed landed file at a time."""

    def __init__(self, spark: SparkSession, path: str, spec: DatasetSpec = SOLD):
        self.spark = spark
        self.spec = spec
        self.ledger = Ledger(spark, path)

    def month_state(self, entries=None) -> dict:
        """month -> (file, variant, data_path) of the rows in place, after every committed entry."""
        state = {}
        for e in entries if entries is not None else self.ledger.entries():
            p = payload(e)
            if p.get("action") in ("add", "replace"):
                state[p["month"]] = (e.unit, p["variant"], e.data_path)
        return state

    def run(self, extract: DataFrame, landed_files: DataFrame, stop_after: int | None = None) -> int:
        """Commit every landed file not yet in the ledger, in landing order; returns files committed.

        ``stop_after`` ends the run after that many commits (an interrupted run).
        """
        entries = self.ledger.entries()
        done = {e.unit for e in entries}
        state = self.month_state(entries)
        seq = (max(e.seq for e in entries) + 1) if entries else 0
        committed = 0
        for f in landed_in_order(landed_files, self.spec):
            if f.file_name in done:
                continue
            if stop_after is not None and committed >= stop_after:
                break
            current = state.get(f.year_month)
            if f.variant == "normal":
                action = "replace" if current is not None else "add"
                if current is not None and current[1] == "normal":
                    action = "ignore"
            else:
                action = "add" if current is None else "ignore"
            path = None
            if action != "ignore":
                path = self.ledger.write_data(file_rows(extract, f.file_name, self.spec), f"month={f.year_month}")
                state[f.year_month] = (f.file_name, f.variant, path)
            self.ledger.record(f.file_name, path, {"month": f.year_month, "variant": f.variant,
                                                   "action": action}, seq=seq)
            done.add(f.file_name)
            seq += 1
            committed += 1
        return committed

    def table(self, schema_like: DataFrame) -> DataFrame:
        """The current combined table (``schema_like`` gives the columns when nothing is committed)."""
        paths = [p for _, _, p in sorted(self.month_state().values(), key=lambda t: t[2])]
        if not paths:
            return rows_frame(self.spark, [], schema_like.schema)
        return self.spark.read.parquet(*paths)


def merge_current_state(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Keep one row per ListingKey: latest landed_at, then latest ContractStatusChangeDate (null oldest).

    Rows tied on both are interchangeable; the one kept is chosen by a hash of its values.

    The merge takes a maximum per key, so merging months in any grouping or
    order, or merging a month twice, gives the same table.
    """
    rows = rows.where(F.col("ListingKey").isNotNull())
    union = rows if current is None else current.unionByName(rows)
    cols = union.columns
    # Rows still tied are interchangeable; a hash of the whole row picks the same
    # one whatever the grouping, so every read of the table gives the same rows.
    order = F.struct(F.col("landed_at"),
                     F.coalesce(F.col("ContractStatusChangeDate"), F.lit("0001-01-01").cast("date")),
                     F.xxhash64(*[F.col(c) for c in cols]))
    return (union.groupBy("ListingKey")
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("r"))
            .select(*[F.col("r")[c].alias(c) for c in cols]))


class CurrentStateTable:
    """One current record per listing, upserted one landed listing file at a time.

    The merge is a maximum per ListingKey, so the base and its deltas can be
    merged in any grouping: a landing writes one delta (its own rows), and after
    ``compact_every`` deltas their merge with the base is written as the new base.
    """

    def __init__(self, spark: SparkSession, path: str, spec: DatasetSpec = LISTINGS, compact_every: int = 8):
        self.spark = spark
        self.spec = spec
        self.compact_every = compact_every
        self.ledger = Ledger(spark, path)

    @staticmethod
    def layout(entries) -> tuple[str | None, list[str]]:
        """(latest base folder, delta folders committed after it) from the ledger entries."""
        base, covered = None, -1
        for e in entries:
            p = payload(e)
            if p.get("kind") == "base":
                base, covered = e.data_path, p["covers"]
        deltas = [e.data_path for e in entries
                  if payload(e).get("kind") == "delta" and e.seq > covered and e.data_path]
        return base, deltas

    def _merged(self, entries) -> DataFrame | None:
        base, deltas = self.layout(entries)
        if base is None and not deltas:
            return None
        current = self.spark.read.parquet(base) if base else None
        if not deltas:
            return current
        return merge_current_state(current, self.spark.read.parquet(*deltas))

    def run(self, extract: DataFrame, landed_files: DataFrame, stop_after: int | None = None) -> int:
        """Commit every landed file not yet in the ledger, in landing order; returns files committed."""
        entries = self.ledger.entries()
        done = {e.unit for e in entries}
        seq = (max(e.seq for e in entries) + 1) if entries else 0
        pending = len(self.layout(entries)[1])
        committed = 0
        for f in landed_in_order(landed_files, self.spec):
            if f.file_name in done:
                continue
            if stop_after is not None and committed >= stop_after:
                break
            rows = file_rows(extract, f.file_name, self.spec, keep_landed_at=True).where(F.col("ListingKey").isNotNull())
            path = self.ledger.write_data(rows, f"delta={seq:06d}")
            self.ledger.record(f.file_name, path, {"month": f.year_month, "kind": "delta"}, seq=seq)
            done.add(f.file_name)
            seq += 1
            committed += 1
            pending += 1
            if pending >= self.compact_every:
                self.compact(seq)
                seq += 1
                pending = 0
        return committed

    def compact(self, seq: int | None = None) -> None:
        """Write the base merged with its deltas as the new base, covering every committed delta."""
        entries = self.ledger.entries()
        seq = self.ledger.next_seq() if seq is None else seq
        merged = self._merged(entries)
        if merged is None:
            return
        covers = max(e.seq for e in entries)
        path = self.ledger.write_data(merged, f"base={seq:06d}")
        self.ledger.record(f"compaction-{seq:06d}", path, {"kind": "base", "covers": covers}, seq=seq)

    def table(self) -> DataFrame | None:
        return self._merged(self.ledger.entries())
