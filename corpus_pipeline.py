"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each group of near copies stays, live-looking secrets are cut
out, sources are mixed to their weights, and the result is packed into token sequences. Every stage
is a function of (spark, docs, tables_dir); its result is written as Parquet and is the next one's
``docs``. All but the last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyport.llm.mixing import mixed
from tallyport.llm.near_dedup import near_duplicates
from tallyport.llm.packing import packed_sequences
from tallyport.llm.row_keys import free_name, with_row_key
from tallyport.llm.scratch import stored
from tallyport.llm.secret_scan import without_live_secrets
from tallyport.llm.toxicity import toxicity_model, without_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier chain, fitted on the labelled ones, does not find toxic."""
    return without_toxic(docs, toxicity_model(spark, docs, tables_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group that shares 80% of its five-word shingles.

    Rows without an id, or with one that several texts share, are documents of their own; rows that
    repeat an id and its text are one.
    """
    key = free_name(docs, "row_key")
    keyed = with_row_key(docs, key)
    kept = near_duplicates(keyed, id_col=key).where("kept").select(key)
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets that only few sources hold replaced by a marker."""
    return without_live_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Whole documents, each none, one or two times, so that sources come near their target words.

    A document of which the mix takes part of a copy gets a whole one with that probability, drawn
    by a hash of its id. A document without words stays once. Documents without an id, or with one
    that several texts share, are drawn by their text as well.
    """
    key, number, copy = [free_name(docs, name) for name in ("row_key", "copies", "copy")]
    keyed = with_row_key(docs, key)
    draw = F.pmod(F.xxhash64(F.lit("copies"), key), F.lit(1 << 20)) / (1 << 20)
    copies = F.when(F.col("size") == 0, 1).otherwise(F.floor(F.col("taken") / F.col("size") + draw)).cast("int")
    chosen = mixed(keyed, id_col=key).select(key, copies.alias(number)).where(F.col(number) > 0).dropDuplicates([key])
    repeated = keyed.join(chosen, key).withColumn(copy, F.explode(F.sequence(F.lit(1), number)))
    return repeated.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents' tokens in sequences of at most 1024."""
    return packed_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
