"""Exact deduplication against a persistent digest index, using only built-in Spark functions.

The index is a Parquet table bucketed and sorted by digest. New documents are aggregated to one row per digest,
repartitioned into the same buckets and anti-joined against the index with a sort-merge join, so the index itself,
which grows with all data ever seen, is never shuffled. The unmatched digests are appended. Texts are read once and
never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.files import Folder
from tidemark.llm.corpus import WHITESPACE_PATTERN, doc_id, min_by_doc_id, text_or_empty
from tidemark.operators.joins import join_aggregated
from tidemark.session import checkpoint

BUCKET_COUNT_FILE = "_buckets"


class DigestIndex:
    """A directory that maps the ``digest`` of every text seen so far to ``keep_id``, the id of the retained document.

    The bucket count is fixed when the index is created and defaults to the session's number of shuffle partitions.
    Concurrent writers are not supported. Inserts are idempotent, so an interrupted one is safe to retry.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        folder = Folder(spark, root)
        if not folder.exists(BUCKET_COUNT_FILE):
            folder.publish_text(
                BUCKET_COUNT_FILE,
                str(buckets or spark.conf.get("spark.sql.shuffle.partitions")),
            )
        self.spark = spark
        self.root = folder.root
        self.buckets = int(folder.read_text(BUCKET_COUNT_FILE))
        if buckets not in (None, self.buckets):
            raise ValueError(f"{self.root} has {self.buckets} buckets, not {buckets}")

    def entries(self) -> DataFrame:
        """Return the current contents of the index."""
        with self._table() as table:
            return self.spark.table(table)

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df``, whose digests must be distinct, to the index with a bucketed sort-merge join."""
        return df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )

    def admit(self, digests: DataFrame) -> None:
        """Insert each ``digest`` that is not yet in the index, along with its smallest ``doc_id``."""
        # Without the checkpoint Spark would join before aggregating, sending all duplicates of a text to one task.
        self._append_unseen(checkpoint(digests.groupBy("digest").agg(F.min("doc_id"))))

    def compacted(self, root: str, buckets: int | None = None) -> DigestIndex:
        """Copy the index to a new directory with one sorted file per bucket, optionally with more ``buckets``.

        Every insert adds a file to each bucket, so a long-lived index needs periodic compaction. The source index
        is not modified, and an interrupted compaction is safe to retry.
        """
        target = DigestIndex(self.spark, root, buckets or self.buckets)
        target._append_unseen(self.entries())
        return target

    def _append_unseen(self, entries: DataFrame) -> None:
        new_entries = self.join(entries, "left_anti")
        with self._table() as table:
            new_entries.write.insertInto(table)

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Temporarily register the directory as an external table, since bucketing metadata requires the catalog."""
        table_name = f"tidemark_digests_{uuid4().hex}"
        location = self.root.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def text_digest() -> Column:
    """Return the SHA-256 of the text after collapsing each run of whitespace to a single space."""
    return F.unhex(
        F.sha2(F.regexp_replace(text_or_empty(), WHITESPACE_PATTERN, " "), 256)
    ).alias("digest")


def deduplicate(docs: DataFrame, index: DigestIndex, instalments: int = 1) -> DataFrame:
    """Add documents to the index and return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per row.

    Among duplicate texts, the document already in the index is retained; otherwise the smallest id is, with nulls
    last. ``group_size`` counts the rows in ``docs`` with the same digest. Null text is treated as empty. Only one of
    several identical rows is marked ``kept``, and it is marked again if the same documents are reprocessed. Other
    columns are ignored, and empty input returns no rows.

    Set ``instalments`` to insert a large backlog in several batches of ascending ids. This makes each shuffle and
    append smaller without changing the result.
    """
    digests = checkpoint(
        docs.select(
            doc_id(), text_digest(), F.monotonically_increasing_id().alias("row")
        )
    )
    for batch in _split_by_id_range(digests, instalments):
        index.admit(batch)

    groups = digests.groupBy("digest").agg(
        F.count("*").alias("group_size"), min_by_doc_id("row")["row"].alias("first_row")
    )
    joined = join_aggregated(digests, index.join(groups, "inner"), "digest", "inner")
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (
        F.col("row") == F.col("first_row")
    )
    return joined.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def _split_by_id_range(digests: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split the rows into roughly equal batches by ascending id range, with null ids in the last batch."""
    upper_bounds = (
        digests.approxQuantile(
            "doc_id", [i / num_batches for i in range(1, num_batches)], 0.01
        )
        if num_batches > 1
        else []
    )
    for upper_bound in upper_bounds:
        in_range = F.coalesce(F.col("doc_id") <= upper_bound, F.lit(False))
        yield digests.filter(in_range)
        digests = digests.filter(~in_range)
    yield digests
