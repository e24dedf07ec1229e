"""Running a Python function over the texts of a table in Arrow batches, and numbering rows at scale."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Texts handed to a function at once; bounds the Python objects that a worker holds.
SLICE = 500


#: What the latest job built in this Python process; workers are reused, so its tasks share it.
_built: dict[str, Callable] = {}


def once(job: str, make: Callable[[], Callable]) -> Callable:
    """What ``make`` returns, built once for ``job`` in this process; what an earlier job built is let go."""
    if job not in _built:
        _built.clear()
        _built[job] = make()
    return _built[job]


def text_of(column: str = "text"):
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def map_texts(df: DataFrame, make: Callable[[], Callable[[list[str]], Iterable[tuple]]], fields: str,
              key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fields`` for every row, computed from its whole text (null: empty).

    ``make`` runs once in each Python worker and returns the function that turns a list of texts into one tuple of
    ``fields`` per text. Other columns of ``df`` are not read. No row is dropped and nothing is shuffled.
    """
    key_type = df.schema[key].dataType
    schema = T.StructType([T.StructField(key, key_type), *T.StructType.fromDDL(fields).fields])
    arrow, job = to_arrow_schema(schema), uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answer = once(job, make)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                rows = list(answer(part.column(1).to_pylist()))
                columns = list(zip(*rows)) if rows else [()] * (len(arrow) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(arrow.field(0).type),
                     *(pa.array(c, f.type) for c, f in zip(columns, list(arrow)[1:]))], schema=arrow)

    return df.select(F.col(key), text_of(text).alias("text")).mapInArrow(run, schema)


def numbered(df: DataFrame, within: str, order: str, name: str, rows: int, block: int = 50_000) -> DataFrame:
    """Number the rows of each ``within`` value from 0 without gaps, in a column ``name``.

    Rows are dealt to blocks by a hash of ``order`` (unique in ``df``), numbered inside the blocks and moved by the
    totals of the blocks before, so that a value that holds most rows is numbered by many tasks. ``rows`` is the row
    count of ``df``; a block gets about ``block`` rows at most.
    """
    df = df.withColumn("_block", F.pmod(F.xxhash64(order), F.lit(rows // block + 1)))
    totals = df.groupBy(within, "_block").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(within).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(within, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(within, "_block").orderBy(order)) - 1
    return (df.withColumn("_place", place).join(starts, [within, "_block"])
            .withColumn(name, F.col("_place") + F.col("_start")).drop("_block", "_place", "_start"))
