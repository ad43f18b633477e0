"""Broadcast joins based on measured rather than estimated sizes.

Spark cannot estimate the size of a join's result, so it shuffles the largest table before it finds that
the other side was small. Measuring that side first avoids the shuffle and any key skew. A side that is too
large to broadcast falls back to a shuffle join, where adaptive query execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.limits import BROADCAST_BYTES
from tidemark.session import checkpoint

# Size per row and per field in a broadcast hash table, excluding string contents.
ROW_BYTES = 56
FIELD_BYTES = 8

# Keys that differ only in their lowest six bits share one bitmap word.
BITMAP_WORD_SHIFT = 6
KEYS_PER_WORD = 1 << BITMAP_WORD_SHIFT

# Filters a DataFrame based only on the id in the named column.
KeyFilter = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class Lookup:
    """A materialized DataFrame with its row count and the total size of its string values."""

    rows: DataFrame
    count: int
    text_bytes: int = 0

    @property
    def is_small(self) -> bool:
        """Whether the rows fit within the broadcast threshold."""
        size_bytes = (
            self.count * (ROW_BYTES + FIELD_BYTES * len(self.rows.columns))
            + self.text_bytes
        )
        return size_bytes <= BROADCAST_BYTES.value(self.rows.sparkSession)

    def for_join(self, *columns: str) -> DataFrame:
        """Return the rows, optionally projected to ``columns``, with a broadcast hint if they are small enough."""
        df = self.rows.select(*columns) if columns else self.rows
        return F.broadcast(df) if self.is_small else df


@dataclass(frozen=True)
class KeySet(Lookup):
    """A single column of distinct 64-bit keys, with their count and, if known, their minimum and maximum.

    A set too large to broadcast directly is broadcast as an exact bitmap, if that fits. Sequential ids need up to
    64 times fewer rows as bitmap words; sparse ids fall back to a shuffle join.
    """

    bounds: tuple[int, int] | None = None

    @property
    def fits_broadcast(self) -> bool:
        """Whether :meth:`among` and :meth:`without` can filter rows without a shuffle."""
        return self.is_small or self._bitmap is not None

    def named(self, column: str) -> DataFrame:
        """Return the keys renamed to ``column``, with a broadcast hint if they are small enough."""
        return self.for_join().toDF(column)

    def among(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose key is in the set. Known bounds are pushed down to the scan for data skipping."""
        in_range_df = (
            df.filter(F.col(column).between(*self.bounds)) if self.bounds else df
        )
        return self._filter(in_range_df, column, "left_semi")

    def without(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose key is not in the set. Null keys bypass a shuffle join, which they would skew."""
        if self.fits_broadcast:
            return self._filter(df, column, "left_anti")
        unmatched_df = self._filter(
            df.filter(F.col(column).isNotNull()), column, "left_anti"
        )
        return unmatched_df.unionByName(df.filter(F.col(column).isNull()))

    def _filter(self, df: DataFrame, column: str, how: str) -> DataFrame:
        """Semi or anti join ``df`` to the keys. As in any join by name, ``column`` comes first in the result."""
        if self.is_small or self._bitmap is None:
            return df.join(self.named(column), column, how)
        is_bit_set = (_bitmap_word_index(column) == F.col("_word")) & (
            _bitmap_bit_mask(column).bitwiseAND(F.col("_bits")) != 0
        )
        return df.join(self._bitmap.for_join(), is_bit_set, how).select(
            *dict.fromkeys([column, *df.columns])
        )

    @cached_property
    def _bitmap(self) -> Lookup | None:
        """The ``_bits`` of each non-empty ``_word``. Built only if it is estimated to fit in a broadcast."""
        ((column, dtype),) = self.rows.dtypes
        if dtype != "bigint":
            return None
        words_df = self.rows.groupBy(_bitmap_word_index(column).alias("_word")).agg(
            F.bit_or(_bitmap_bit_mask(column)).alias("_bits")
        )
        if not Lookup(words_df, self.count // KEYS_PER_WORD + 1).is_small:
            return None
        (approx_word_count,) = self.rows.agg(
            F.approx_count_distinct(_bitmap_word_index(column))
        ).first()
        if not Lookup(words_df, approx_word_count).is_small:
            return None
        bitmap = materialize_lookup(words_df)
        return bitmap if bitmap.is_small else None


def materialize_lookup(df: DataFrame) -> Lookup:
    """Checkpoint a DataFrame with a flat schema and measure its size in the same pass."""
    text_bytes_sql = " + ".join(
        [
            "0",
            *(
                f"coalesce(sum(octet_length(`{name}`)), 0)"
                for name in _get_string_columns(df)
            ),
        ]
    )
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation,
            F.expr("count(*) AS count"),
            F.expr(f"{text_bytes_sql} AS text_bytes"),
        )
    )
    return Lookup(checkpointed_df, **observation.get)


def materialize_key_set(ids: DataFrame) -> KeySet:
    """Deduplicate and checkpoint a single-column DataFrame, computing its count and bounds in the same pass."""
    (column,), observation = ids.columns, Observation()
    metric_exprs = [
        F.count("*").alias("count"),
        F.min(column).alias("lowest"),
        F.max(column).alias("highest"),
    ]
    checkpointed_df = checkpoint(ids.distinct().observe(observation, *metric_exprs))
    metrics = observation.get
    return KeySet(
        checkpointed_df,
        metrics["count"],
        bounds=(
            None
            if metrics["lowest"] is None
            else (metrics["lowest"], metrics["highest"])
        ),
    )


def build_key_range_filter(keys: DataFrame) -> tuple[int, Column]:
    """Return the row count and a min/max predicate on each id column, for pushdown to a scan or a database."""
    count, *ranges = keys.agg(
        F.count("*"), *(F.array(F.min(name), F.max(name)) for name in keys.columns)
    ).first()
    return count, reduce(
        and_,
        (
            F.col(name).between(*bounds)
            for name, bounds in zip(keys.columns, ranges, strict=True)
        ),
    )


def broadcast_if_small(ids: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to ``ids`` if ``row_count`` rows fit within the broadcast threshold."""
    return Lookup(ids, row_count).for_join()


def _bitmap_word_index(column: str) -> Column:
    return F.shiftright(column, BITMAP_WORD_SHIFT)


def _bitmap_bit_mask(column: str) -> Column:
    return F.expr(f"shiftleft(1L, int(`{column}` & {KEYS_PER_WORD - 1}))")


def _get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]
