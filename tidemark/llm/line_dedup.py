"""Corpus-wide removal of lines that are exact or near duplicates of an earlier line.

This is an exact set-similarity join. Token frequencies are counted over the whole corpus, and each line is reduced to
a short signature containing its rarest tokens. Exact duplicates collapse to their first occurrence. The remaining
lines are grouped by prefix token and filtered down to a few candidates, and only those texts are fetched and compared.

One earlier match is enough to remove a line, so the first pass tries only two candidates per token, and lines under a
skewed token search only their own stripe (a salt bucket of bounded size). A large cluster of similar lines therefore
never generates all its pairs. Lines that stopped early without a match are retried across all stripes with a higher
candidate limit, until every line is resolved.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tidemark.llm.batches import MB, rebatch_by_text_size, rebatch_by_group
from tidemark.llm.corpus import (
    WORD_PATTERN,
    doc_id,
    min_by_doc_id,
    join_decisions,
    unique_column_name,
    materialize_to_parquet,
    text_hash,
    text_or_empty,
)
from tidemark.llm.set_filters import (
    NUM_CELLS,
    HASH_BITS,
    OFFERS,
    PARTLY,
    SEEKS,
    MAX_SETS_PER_BATCH,
    find_earlier_candidates,
    frequency_class,
    compute_signatures,
    token_hashes,
)
from tidemark.operators.joins import join_null_safe, union_all
from tidemark.operators.lookups import Lookup, materialize_lookup
from tidemark.session import checkpoint

FIRST_TRIES = 2
TRIES_GROWTH = 512

# Set sizes up to this value each get their own bucket. Larger sizes are bucketed on a logarithmic scale.
EXACT_SIZES = 32

LINE_KEY_COLUMNS = ["doc_id", "text_hash", "line_no"]
SIGNATURE_COLUMNS = ["size", "skipped", "prefix", "bitmap"]
LINE_SIGNATURE_SCHEMA = "doc_id long, text_hash long, line_no int, digest binary, size int, skipped int, prefix array<long>, bitmap binary"


def remove_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    removed: str = "removed_lines",
    drop_emptied: bool = False,
    stripe_rows: int = 20_000,
) -> DataFrame:
    """Return ``docs`` with duplicate lines removed from ``text`` and their numbers listed in the ``removed`` column.

    Lines are split on line feeds and numbered from 0. A line's tokens are its distinct words, ASCII-lowercased. A line
    is removed if its Jaccard similarity to any earlier line, kept or not, is at least ``threshold``. Earlier means
    earlier in the same text, or in a document with a smaller ``doc_id``; null ids sort last, and texts that share an
    id are ordered by hash. Lines without words are kept, and null or empty texts are unchanged. A text that loses all
    its words is left blank, or its row is dropped if ``drop_emptied`` is set.

    Rows with the same id and text are treated as one document and get the same result. An existing ``removed`` column
    is overwritten, and empty input returns no rows. ``stripe_rows`` bounds the group size within a task and does not
    affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(doc_id(), text_hash(), text_or_empty())
    lines = _distinct_lines(texts, exact_threshold)
    near_duplicates = materialize_lookup(
        _find_near_duplicate_lines(texts, lines, exact_threshold, stripe_rows)
    )
    kept_lines = lines.join(near_duplicates.for_join(), "line", "left_anti")
    kept_by_doc = kept_lines.groupBy("doc_id", "text_hash").agg(
        F.collect_list("line_no").alias("kept")
    )

    temp_col = unique_column_name(docs.withColumn(removed, F.lit(0)), "lines")
    joined = join_decisions(docs, kept_by_doc, temp_col, "left")
    if drop_emptied:
        joined = joined.filter(
            F.col(temp_col).isNotNull() | ~text_or_empty().rlike(WORD_PATTERN)
        )
    rebuilt = joined.withColumn(
        temp_col, _rebuild_text(F.coalesce(F.col(temp_col)["kept"], F.array()))
    )
    text = F.when(
        F.size(F.col(temp_col)["removed"]) > 0, F.col(temp_col)["text"]
    ).otherwise(F.col("text"))
    return rebuilt.withColumns(
        {"text": text, removed: F.col(temp_col)["removed"]}
    ).drop(temp_col)


def _rebuild_text(kept_line_nos: Column) -> Column:
    """Return a struct of the new ``text`` (kept lines plus lines without words) and the ``removed`` line numbers."""

    def rebuild(lines: Column) -> Column:
        line_nos = F.sequence(F.lit(0), F.size(lines) - 1)
        removed = F.filter(
            F.array_except(line_nos, kept_line_nos),
            lambda i: F.get(lines, i).rlike(WORD_PATTERN),
        )
        remaining_lines = F.transform(
            F.array_except(line_nos, removed), lambda i: F.get(lines, i)
        )
        return F.struct(
            F.array_join(remaining_lines, "\n").alias("text"), removed.alias("removed")
        )

    # Bind the split result to a lambda argument so that the text is split once rather than once per line.
    return F.transform(F.array(F.split(text_or_empty(), "\n")), rebuild)[0]


def _compute_frequency_classes(texts: DataFrame) -> np.ndarray:
    """Return a fixed-size array with the corpus-wide frequency class of each token hash bucket (``cell``)."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_CELLS, np.int64)
        for batch in rebatch_by_text_size(batches, MB // 4):
            _, hashes = token_hashes(
                b" ".join(batch["text"].cast(pa.binary()).to_pylist()).lower()
            )
            np.add.at(counts, hashes & (NUM_CELLS - 1), 1)
        cells = np.flatnonzero(counts)
        yield from pa.table(
            {"cell": cells.astype(np.int32), "count": counts[cells]}
        ).to_batches(1 << 16)

    # Counts are already aggregated per task, so repartition first to skip Spark's map-side partial aggregation.
    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "cell int, count long"
    )
    totals = partial_counts.repartition("cell").groupBy("cell").sum("count").toArrow()
    classes = np.zeros(NUM_CELLS, np.int8)
    classes[totals[0].to_numpy()] = frequency_class(totals[1].to_numpy())
    return classes


def _distinct_lines(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the key and signature of each distinct line's first occurrence, with a ``line`` id in corpus order."""
    classes = _compute_frequency_classes(texts)

    def compute_line_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, MB // 2):
            lines = _iter_non_blank_lines(batch["text"])
            while chunk := list(islice(lines, MAX_SETS_PER_BATCH)):
                row_indices, line_nos, contents = zip(*chunk)
                keys = {
                    name: batch[name].take(pa.array(row_indices))
                    for name in ("doc_id", "text_hash")
                }
                keys["line_no"] = pa.array(line_nos, pa.int32())
                digest = {"digest": pa.array(list(map(xxh3_128_digest, contents)))}
                yield pa.record_batch(
                    keys | digest | compute_signatures(contents, classes, threshold)
                )

    signatures = texts.mapInArrow(compute_line_signatures, LINE_SIGNATURE_SCHEMA)
    deduplicated = signatures.groupBy("digest").agg(
        min_by_doc_id("text_hash", "line_no", *SIGNATURE_COLUMNS).alias("first")
    )
    sorted_lines = deduplicated.select("first.*").orderBy(
        F.asc_nulls_last("doc_id"), "text_hash", "line_no"
    )
    return materialize_to_parquet(
        sorted_lines.select(
            F.monotonically_increasing_id().alias("line"),
            *LINE_KEY_COLUMNS,
            *SIGNATURE_COLUMNS,
        ),
        "lines",
    )


def _iter_non_blank_lines(texts: pa.Array) -> Iterator[tuple[int, int, bytes]]:
    """Yield the row index, line number and lowercased content of each non-blank line."""
    for row_idx, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        for line_no, line in enumerate(text.lower().split(b"\n")):
            if line and not line.isspace():
                yield row_idx, line_no, line


def _find_near_duplicate_lines(
    texts: DataFrame, lines: DataFrame, threshold: Fraction, stripe_rows: int
) -> DataFrame:
    """Return the ``line`` id of each distinct line that is a near duplicate of an earlier one."""
    entries = _assign_stripes(_explode_prefix_tokens(lines), stripe_rows)
    tries = FIRST_TRIES
    matches = []
    while True:
        candidates = materialize_to_parquet(
            _generate_candidate_pairs(entries, threshold, tries), "candidates"
        )
        matches.append(
            _verify_candidate_pairs(
                candidates.filter("partner IS NOT NULL"), texts, lines, threshold
            )
        )
        stopped_early = candidates.filter("partner IS NULL").select("line")
        unresolved = materialize_lookup(
            stopped_early.join(matches[-1], "line", "left_anti")
        )
        if not unresolved.count:
            return union_all(matches)
        entries = _replicate_across_stripes(lines, unresolved, threshold, stripe_rows)
        tries = tries * TRIES_GROWTH


def _explode_prefix_tokens(lines: DataFrame) -> DataFrame:
    """Return one row per line and prefix token."""
    tokens = lines.selectExpr(
        "line", "size", "skipped", "bitmap", "posexplode(prefix) AS (number, token)"
    )
    return tokens.selectExpr(
        "token", "line", "size", "skipped + number AS position", "bitmap"
    )


def _assign_stripes(entries: DataFrame, stripe_rows: int) -> DataFrame:
    """Assign each entry to one ``stripe``: a single stripe per token, or one of several salts for a skewed token."""
    frequent_entries = entries.filter(
        F.col("token") >= int(frequency_class(stripe_rows)) << HASH_BITS
    )
    stripe_counts = frequent_entries.groupBy("token").agg(
        F.ceil(F.count("*") / stripe_rows).alias("stripes")
    )
    skewed_tokens = materialize_lookup(stripe_counts.filter("stripes > 1"))
    role_expr = (
        f"IF(stripes IS NULL, {SEEKS | OFFERS}, {SEEKS | OFFERS | PARTLY}) AS role"
    )
    joined = entries.join(skewed_tokens.for_join(), "token", "left")
    return joined.selectExpr(
        *entries.columns, "pmod(xxhash64(line), stripes) AS stripe", role_expr
    )


def _replicate_across_stripes(
    lines: DataFrame, unresolved: Lookup, threshold: Fraction, stripe_rows: int
) -> DataFrame:
    """Replicate entries into bounded stripes so that each unresolved line shares one with every possible match."""
    probe_side = checkpoint(
        _explode_prefix_tokens(lines.join(unresolved.for_join(), "line", "left_semi"))
    )
    probe_tokens = materialize_lookup(probe_side.select("token").distinct())
    build_side = _explode_prefix_tokens(lines).join(
        probe_tokens.for_join(), "token", "left_semi"
    )
    entries = checkpoint(
        probe_side.withColumn("role", F.lit(SEEKS)).unionByName(
            build_side.withColumn("role", F.lit(OFFERS))
        )
    )
    skewed_tokens = materialize_lookup(
        entries.groupBy("token")
        .count()
        .filter(F.col("count") > stripe_rows)
        .select("token")
    )
    if not skewed_tokens.count:
        return entries.withColumn("stripe", F.lit(0))
    non_skewed, skewed = (
        entries.join(skewed_tokens.for_join(), "token", how)
        for how in ("left_anti", "left_semi")
    )
    return union_all(
        [non_skewed, _partition_into_grids(skewed, threshold, stripe_rows)]
    )


def _partition_into_grids(
    entries: DataFrame, threshold: Fraction, stripe_rows: int
) -> DataFrame:
    """Partition each token's probe and build entries into grids, one per pair of size buckets that both sides allow.

    This applies the length and positional filters before entries are replicated across a grid. Lines generated from
    one template, whose rare words differ too much for them to match, therefore produce no grid at all.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_size = f"(size * {numerator}L + {denominator - 1}) DIV {denominator}"
    max_size = f"(size - position) * {denominator + numerator}L DIV {numerator} - size"
    bucket, min_bucket, max_bucket = (
        f"floor({EXACT_SIZES} * ln({size}))" for size in ("size", min_size, max_size)
    )
    grid_expr = f"xxhash64(token, IF(role = {SEEKS}, array({bucket}, other), array(other, {bucket}))) AS grid"
    grid_entries = entries.selectExpr(
        "*", f"explode(sequence({min_bucket}, {max_bucket})) AS other"
    ).selectExpr(*entries.columns, grid_expr)

    grid_shapes = grid_entries.groupBy("grid").agg(
        F.expr(f"ceil(count_if(role = {SEEKS}) / {stripe_rows}) AS height"),
        F.expr(f"ceil(count_if(role = {OFFERS}) / {stripe_rows}) AS width"),
    )
    joined = grid_entries.join(
        materialize_lookup(grid_shapes.filter("height > 0 AND width > 0")).for_join(),
        "grid",
    )
    row_stripes = "transform(sequence(0L, width - 1), x -> xxhash64(grid, pmod(xxhash64(line), height), x))"
    column_stripes = "transform(sequence(0L, height - 1), y -> xxhash64(grid, y, pmod(xxhash64(line), width)))"
    return joined.selectExpr(
        *entries.columns,
        f"explode(IF(role = {SEEKS}, {row_stripes}, {column_stripes})) AS stripe",
    )


def _generate_candidate_pairs(
    entries: DataFrame, threshold: Fraction, tries: int
) -> DataFrame:
    """Return pairs of a ``line`` and an earlier ``partner``. A null partner means the line may have more candidates."""

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, ["group"]):
            later_idx, earlier_idx, stopped_idx = find_earlier_candidates(
                batch, bounds, threshold, tries
            )
            line = batch["line"].take(np.concatenate([later_idx, stopped_idx]))
            partner = pa.concat_arrays(
                [
                    batch["line"].take(earlier_idx),
                    pa.nulls(len(stopped_idx), pa.int64()),
                ]
            )
            yield pa.record_batch({"line": line, "partner": partner})

    # A single 64-bit key lets Spark use radix sort. Hash collisions between groups only add extra candidates.
    keyed_entries = entries.selectExpr(
        "xxhash64(token, stripe) AS group", "line", "size", "position", "bitmap", "role"
    )
    sorted_entries = keyed_entries.repartition("group").sortWithinPartitions("group")
    return sorted_entries.mapInArrow(probe, "line long, partner long").distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, lines: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the lines in ``pairs`` whose Jaccard similarity to at least one partner reaches ``threshold``."""

    def is_similar(left_text: bytes, right_text: bytes) -> bool:
        left = set(left_text.lower().split())
        right = set(right_text.lower().split())
        overlap = len(left & right)
        return (
            overlap * threshold.denominator
            >= (len(left) + len(right) - overlap) * threshold.numerator
        )

    def filter_similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, 4 * MB):
            text_columns = (
                batch[name].cast(pa.binary()).to_pylist()
                for name in ("text", "partner_text")
            )
            yield batch.select(["line"]).filter(list(map(is_similar, *text_columns)))

    line_ids = materialize_lookup(
        pairs.selectExpr("explode(array(line, partner)) AS line").distinct()
    )
    line_keys = materialize_lookup(
        lines.join(line_ids.for_join(), "line", "left_semi").select(
            "line", *LINE_KEY_COLUMNS
        )
    )
    if line_keys.is_small:
        texts = texts.join(line_keys.for_join("text_hash"), "text_hash", "left_semi")
    all_lines = texts.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("line_no", "text"),
    )
    line_texts = join_null_safe(
        all_lines, line_keys.for_join(), LINE_KEY_COLUMNS
    ).select("line", "text")
    line_texts = materialize_to_parquet(
        line_texts.dropDuplicates(["line"]), "candidate-lines"
    )
    text_pairs = pairs.join(line_texts, "line").join(
        line_texts.toDF("partner", "partner_text"), "partner"
    )
    return materialize_to_parquet(
        text_pairs.mapInArrow(filter_similar, "line long").distinct(), "matches"
    )
