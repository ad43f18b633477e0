"""Mix sources to target weights using balanced sampling.

A source's sampling rate is its target divided by its size. Each document gets the integer part of that rate as copies,
and the fractional part is its probability of one more. Independent draws would miss the target through sampling
variance; the cube method balances the sample so that the source's word and document counts match their expected values.

Each source is partitioned into blocks of bounded size. A block decides nearly all of its documents, the undecided
documents of several blocks are merged into a new block, and the source's final block runs the landing phase. No task
ever holds a large source in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import (
    WORD_PATTERN,
    doc_id,
    join_decisions,
    replicate_rows,
    unique_column_name,
    text_hash,
    text_or_empty,
)
from tidemark.llm.cube import (
    LANDING_UNITS,
    run_ordered_flight_phase,
    run_flight_phase,
    run_landing_phase,
)
from tidemark.llm.scans import prefix_scan
from tidemark.operators.joins import join_null_safe, union_all
from tidemark.operators.lookups import materialize_lookup
from tidemark.session import checkpoint, create_local_df
from tidemark.tables import DOUBLE, TEXT, columns

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightsFn = Callable[[DataFrame], DataFrame]

# Number of blocks merged at each level. Each leaves 1 / FAN_IN of a block undecided, so the block size stays bounded.
FAN_IN = 32

# Once this many documents remain, a block processes them one at a time, largest first. This keeps very large
# documents out of the landing phase.
ORDERED_FLIGHT_UNITS = 256


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightsFn:
    """Assign weights by source name, defaulting to ``others``. The key None matches documents with a null source."""
    if min([others, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_local_df(
            sources.sparkSession, weights.items(), columns(source=TEXT, weight=DOUBLE)
        )
        return join_null_safe(sources, weights_df, ["source"], "left").fillna(
            {"weight": others}
        )

    return add_weights


def cycled_weights(*weights: float) -> WeightsFn:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = prefix_scan(sources, [F.asc_nulls_last("source")], {"rank": F.lit(1)})
        weight = F.get(
            F.array(*map(F.lit, weights)), (F.col("rank") % len(weights)).cast("int")
        )
        return ranked.withColumn("weight", weight).drop("rank")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weights: WeightsFn,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_rows: int = 4096,
) -> DataFrame:
    """Compute the number of ``copies`` of each document for a mix of ``share`` times the total word count.

    Returns ``doc_id``, ``text_hash``, ``source``, ``size`` in words, ``rows``, ``source_size``, the source's
    ``target`` and ``copies``. Each target is capped at ``max_repeats`` times its source's size, and the excess is
    redistributed by weight. The result is deterministic for given rows and seed, regardless of partitioning.

    A null source is treated like any other source, and a null text has no words. Sources without words are not sampled.
    Rows with the same id, text and source are treated as one document: ``rows`` is their count, all of them count
    towards the totals, and each gets the same number of copies. Other columns are ignored, and empty input returns an
    empty plan.
    """
    if block_rows < 2 * FAN_IN:
        raise ValueError(f"a block must hold at least {2 * FAN_IN} rows")
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = docs.select(
        doc_id(), text_hash(), F.col("source").cast("string"), word_count
    )
    units = checkpoint(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.expr("count(*) AS rows"))
    )
    sources = units.groupBy("source").agg(
        F.expr("sum(size * rows) AS source_size"), F.expr("count(*) AS units")
    )
    targets = materialize_lookup(
        _compute_capped_targets(weights(sources), share, max_repeats)
    )

    rate = F.least(
        F.expr("coalesce(try_divide(target, source_size), 0)"), F.lit(max_repeats)
    )
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    num_blocks = F.ceil(F.col("units") / block_rows)
    units_with_probs = join_null_safe(
        units, targets.for_join(), ["source"]
    ).withColumns(
        {
            "copies": F.floor(rate),
            "chance": rate - F.floor(rate),
            "draw": sample_hash,
            "block": F.pmod(sample_hash, num_blocks),
        }
    )
    sampled = _balanced_sample(
        units_with_probs,
        targets.rows.agg(F.max(num_blocks)).first()[0] or 1,
        block_rows // FAN_IN,
    )
    return sampled.selectExpr(
        *units.columns,
        "source_size",
        "target",
        "copies + CAST(chance AS LONG) AS copies",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its number of ``copies`` in ``plan``, preserving all columns."""
    plan_col = unique_column_name(docs, "plan")
    selected = plan.filter("copies > 0").select(
        "doc_id", "text_hash", "source", "copies"
    )
    return replicate_rows(
        join_decisions(docs, selected, plan_col, "inner", "source"),
        F.col(plan_col)["copies"],
    ).drop(plan_col)


def _compute_capped_targets(
    sources: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit of weight until uncapped sources absorb the rest."""
    # Use decimals so that sums do not depend on summation order.
    sources = checkpoint(
        sources.withColumn("weight", F.col("weight").cast("decimal(28, 14)"))
    )
    cap = F.col("source_size") * max_repeats
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > cap
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, cap.cast("double"))
            ).drop("weight")
        words_per_weight = max(
            words_per_weight,
            (share * total_words - capped_words) / float(uncapped_weight),
        )
        prev_num_capped = num_capped


def _balanced_sample(
    units: DataFrame, max_blocks: int, max_undecided: int
) -> DataFrame:
    """Resolve every ``chance`` to 0 or 1. Each block passes at most ``max_undecided`` units to the next level."""
    decided_dfs = []
    while max_blocks > 1:
        sampled = checkpoint(
            _sample_blocks(units, len(decided_dfs), max_undecided, last=False)
        )
        decided_dfs.append(sampled.filter("chance IN (0, 1)"))
        units = sampled.filter("chance NOT IN (0, 1)").withColumn(
            "block", F.expr(f"block DIV {FAN_IN}")
        )
        max_blocks = -(-max_blocks // FAN_IN)
    return union_all(
        [
            *decided_dfs,
            _sample_blocks(units, len(decided_dfs), LANDING_UNITS, last=True),
        ]
    )


def _sample_blocks(
    units: DataFrame, level: int, max_undecided: int, last: bool
) -> DataFrame:
    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("draw")
        rng = np.random.default_rng([level, abs(block["draw"][0].as_py())])
        row_counts = block["rows"].to_numpy().astype(float)
        word_counts = block["size"].to_numpy()
        balancing_vars = np.column_stack([row_counts, row_counts * word_counts])
        probs = run_ordered_flight_phase(
            run_flight_phase(
                block["chance"].to_numpy(), balancing_vars, ORDERED_FLIGHT_UNITS, rng
            ),
            balancing_vars,
            max_undecided,
            rng,
        )
        if last:
            probs = run_landing_phase(probs, balancing_vars)
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(probs)
        )

    return units.groupBy("source", "block").applyInArrow(sample_block, units.schema)
