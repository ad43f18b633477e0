"""Column expressions for record ids and the comma-separated id lists stored in the audit log."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^ *+([+-]?[0-9]++)(?:\.0*+)? *+\z"


def cast_id_strict(column: str) -> Column:
    """Cast a string or decimal column to a 64-bit id. Invalid values fail the job regardless of ANSI mode."""
    text = F.col(column).cast("string")
    parsed_id = F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("long")
    error_message = F.concat(F.lit(f"{column} is not a 64-bit integer: "), text)
    return F.when(text.isNotNull(), F.coalesce(parsed_id, F.raise_error(error_message)))


def id_in(column: str, ids: Collection[int]) -> Column:
    """Test whether the column is in ``ids``. Uses one SQL expression, as ``isin`` makes a JVM call per value."""
    return (
        F.expr(f"`{column}` IN ({', '.join(str(int(value)) for value in ids)})")
        if ids
        else F.lit(False)
    )


def id_not_in(column: str, excluded_ids: Collection[int]) -> Column:
    """Test whether the column is non-null and not in ``excluded_ids``."""
    return F.col(column).isNotNull() & ~id_in(column, excluded_ids)


def aggregate_id_list(id_column: str, count_column: str) -> Column:
    """Aggregate ids into an ascending list such as ``'3, 7, 7'``, repeating each id ``count_column`` times.

    The list is built in a single task, so the caller must check the group size first.
    """
    repeated_ids_sql = f"flatten(collect_list(array_repeat(`{id_column}`, CAST(`{count_column}` AS INT))))"
    return F.expr(
        f"array_join(CAST(sort_array({repeated_ids_sql}) AS ARRAY<STRING>), ', ')"
    )


def chunk_id_list(ids: Column | str, chunk_size: int) -> Column:
    """Split an id list at commas into chunks of about ``chunk_size`` characters that cover the whole list."""
    chunks = F.regexp_extract_all(ids, F.lit(rf"(?s).{{1,{chunk_size}}}+[^,]*+"), 0)
    return F.when(F.octet_length(ids) > chunk_size, chunks).otherwise(F.array(ids))


def split_id_list(ids: Column | str) -> Column:
    """Split an id list into tokens, so that ``try_cast`` accepts exactly the plain decimal 64-bit integers.

    The cast alone would also accept plus signs, tabs and line breaks, so those are first replaced with ``?``.
    """
    return F.split(F.regexp_replace(ids, "[^0-9, -]", "?"), ",")
