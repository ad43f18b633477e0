"""Shared operator helpers for identifying documents and joining decisions back to them.

Operators compute decisions on a narrow projection and never carry a table's other columns. Because ``doc_id`` may
be null or duplicated, a row is identified by its id together with a hash of its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import create_scratch_path

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, for tasks that do not need to decode it."""
    return text_or_empty().cast("binary").alias("text")


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 sequences replaced, for tasks that decode it."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def text_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_hash")


def min_by_doc_id(*columns: str) -> Column:
    """Aggregate to ``doc_id`` and ``columns`` of the row with the smallest id. Nulls sort last; ``columns`` break ties."""
    return F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", *columns))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_decisions(
    docs: DataFrame, decisions: DataFrame, struct_name: str, how: str, *extra_keys: str
) -> DataFrame:
    """Join ``decisions`` to ``docs`` as the column ``struct_name``, on ``doc_id``, ``text_hash`` and ``extra_keys``."""
    decision = F.col(struct_name)
    conditions = [decision["text_hash"] == text_hash()]
    conditions += [
        decision[column].eqNullSafe(F.col(column)) for column in ("doc_id", *extra_keys)
    ]
    return docs.join(
        decisions.select(F.struct("*").alias(struct_name)), conditions, how
    )


def replicate_rows(df: DataFrame, times: Column) -> DataFrame:
    """Repeat each row ``times`` times, exploding in two stages so that a large count never builds one huge array."""
    chunk_size = F.lit(4096)
    offset_col = unique_column_name(df, "done")
    chunks = df.filter(times > 0).withColumn(
        offset_col, F.explode(F.sequence(F.lit(0), times - 1, chunk_size))
    )
    return chunks.withColumn(
        offset_col,
        F.explode(F.sequence(F.lit(1), F.least(chunk_size, times - F.col(offset_col)))),
    ).drop(offset_col)


def materialize_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared scratch directory and read it back, freeing its upstream shuffle files."""
    spark = df.sparkSession
    path = f"{create_scratch_path(spark, purpose)}/rows"
    original_cleanup = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, original_cleanup)
    return spark.read.schema(df.schema).parquet(path)
