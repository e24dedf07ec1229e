"""From raw documents to packed training sequences.

Each stage works on all documents that the stage before kept and returns a table with the columns of ``documents``; the
last returns where every piece of a document stands. Stages are written and read back, so a lost executor repeats no
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abode.llm import exact_copies, packing, personal_data, quality, similar_sets
from abode.llm.queries import table, tokenizer
from abode.plans.workspace import Workspace


def whole_rows(docs: DataFrame) -> DataFrame:
    """The texts beside their whole rows, for operators that return a key."""
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id is not among ``dropped``; rows without an id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the fixed and the learned quality rules; null and empty texts fail."""
    rules = quality.fit_rules(docs, table(spark, data_dir, "labels"))
    return quality.judge(whole_rows(docs), rules, key="row").filter("kept").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of equal texts. Rows that repeat an id and its text are one
    document and stay together."""
    return without(docs, exact_copies.mark_copies(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each component of near copies."""
    return without(docs, similar_sets.similar_documents(docs).filter("doc_id <> component_id"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind; null texts stay null."""
    found = personal_data.find_personal_data(whole_rows(docs), key="row")
    text = F.when(F.col("row.text").isNotNull(), F.col("text"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), keep_ids=False)


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    space = Workspace(spark, name="corpus")
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = space.write(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
