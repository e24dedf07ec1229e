"""Structured Streaming over landed sold files: monthly sales figures and the combined table.

Both streams read landed files as they arrive (oldest first) and commit each
micro-batch through a :class:`Ledger` keyed by batch id, so a restart from the
checkpoint neither loses nor repeats rows. Files of old months may land late:

* the monthly sales stream keeps a per-file, per-close-month aggregate in
  Spark's state store (a few rows per file) and writes its complete snapshot;
  the monthly figures then take, per month, the normal file's numbers, or the
  ``_filled`` file's until the normal one arrives;
* the combined-table stream appends each batch's Residential rows; reading the
  table keeps, per month, only the rows of the file chosen among those arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abode.config import FIRST_MONTH, LAST_MONTH, SOLD, DatasetSpec
from abode.operators.combine import is_residential
from abode.streaming.ledger import Ledger, payload
from abode.functions.local import rows_frame

_SOLD_NAME = r"^MLSSold([0-9]{6})(_filled)?\.csv$"


def _file_month(col: str = "source_file"):
    return F.regexp_extract(F.col(col), _SOLD_NAME, 1)


def _file_rank(col: str = "source_file"):
    return F.when(F.regexp_extract(F.col(col), _SOLD_NAME, 2) == "", 0).otherwise(1)


def _in_range(first_month: str, last_month: str):
    m = _file_month()
    return F.col("source_file").rlike(_SOLD_NAME) & m.between(first_month, last_month)


def choose_arrived_files(files: DataFrame) -> DataFrame:
    """Per file month, the normal file if it arrived, else the _filled one (``files`` has source_file)."""
    return (files.select("source_file").distinct()
            .groupBy(_file_month().alias("file_month"))
            .agg(F.min_by("source_file", _file_rank()).alias("source_file")))


# Monthly sales figures

def monthly_sales_aggregate(stream: DataFrame, first_month: str = FIRST_MONTH,
                            last_month: str = LAST_MONTH) -> DataFrame:
    """Streaming aggregate per landed file and close month (every arrived row counted in ``rows``)."""
    res = is_residential()
    return (stream.where(_in_range(first_month, last_month))
            .groupBy("source_file", F.date_format("CloseDate", "yyyy-MM").alias("year_month"))
            .agg(F.count("*").alias("rows"),
                 F.count_if(res).alias("sales_count"),
                 F.count(F.when(res, F.col("ClosePrice"))).alias("priced_count"),
                 F.sum(F.when(res, F.col("ClosePrice"))).alias("price_sum")))


def start_monthly_sales(stream: DataFrame, ledger_path: str, checkpoint: str, available_now: bool = True):
    """Start the monthly-sales stream; each micro-batch commits the complete per-file snapshot."""
    spark = stream.sparkSession
    ledger = Ledger(spark, ledger_path)

    def commit(batch: DataFrame, batch_id: int) -> None:
        unit = f"batch-{batch_id}"
        if unit in ledger.units():
            return
        path = ledger.write_data(batch.coalesce(1), f"snapshot={batch_id:08d}")
        ledger.record(unit, path, {"batch_id": batch_id}, seq=batch_id)

    writer = (monthly_sales_aggregate(stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(commit))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def monthly_sales(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Monthly figures from the latest committed snapshot, counting only each month's chosen file."""
    entries = Ledger(spark, ledger_path).entries()
    if not entries:
        return rows_frame(spark, [], "year_month string, sales_count bigint, priced_count bigint, "
                                         "average_close_price double")
    snap = spark.read.parquet(max(entries, key=lambda e: e.seq).data_path)
    chosen = choose_arrived_files(snap)
    return (snap.join(chosen.select("source_file"), "source_file", "left_semi")
            .where(F.col("sales_count") > 0)
            .groupBy("year_month")
            .agg(F.sum("sales_count").cast("bigint").alias("sales_count"),
                 F.sum("priced_count").cast("bigint").alias("priced_count"),
                 (F.sum("price_sum") / F.sum("priced_count")).alias("average_close_price")))


# Combined sold table

def start_combine_stream(stream: DataFrame, ledger_path: str, checkpoint: str, spec: DatasetSpec = SOLD,
                         available_now: bool = True):
    """Start the combined-table stream: each batch's Residential in-range rows, with its arrived files."""
    spark = stream.sparkSession
    ledger = Ledger(spark, ledger_path)
    in_range = stream.where(_in_range(FIRST_MONTH, LAST_MONTH))

    def commit(batch: DataFrame, batch_id: int) -> None:
        unit = f"batch-{batch_id}"
        if unit in ledger.units():
            return
        arrived = [r.source_file for r in batch.select("source_file").distinct().collect()]
        rows = batch.where(is_residential()).drop(*spec.combine_drop)
        path = ledger.write_data(rows, f"batch={batch_id:08d}")
        ledger.record(unit, path, {"batch_id": batch_id, "files": sorted(arrived)}, seq=batch_id)

    writer = in_range.writeStream.option("checkpointLocation", checkpoint).foreachBatch(commit)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def combined_table(spark: SparkSession, ledger_path: str, schema_like: DataFrame) -> DataFrame:
    """The current combined table: committed rows of the file chosen per month among arrived files."""
    entries = Ledger(spark, ledger_path).entries()
    if not entries:
        return rows_frame(spark, [], schema_like.schema)
    files = sorted({f for e in entries for f in payload(e).get("files", [])})
    chosen = choose_arrived_files(rows_frame(spark, [(f,) for f in files], "source_file string"))
    rows = spark.read.parquet(*[e.data_path for e in entries])
    return rows.join(F.broadcast(chosen.select("source_file")), "source_file", "left_semi")
