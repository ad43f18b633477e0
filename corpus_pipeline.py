"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input directory. All stages except the last
preserve the input columns. Handling of null, empty and duplicate values is defined by each stage's underlying
operator. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import unique_column_name, materialize_to_parquet
from tidemark.llm.language import filter_by_language_score, train_language_model
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.mixing import apply_mix, plan_mix
from tidemark.llm.queries import (
    SOURCE_WEIGHTS,
    packed_sequences,
    packing_layout,
    read_documents,
)
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.session import build_session

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language model on the labelled documents and drop documents it cannot classify confidently."""
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update ``n_chars`` for modified documents, and drop those emptied by the removal."""
    removed_col = unique_column_name(docs, "removed")
    deduped_df = remove_repeated_lines(docs, removed=removed_col, drop_emptied=True)
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars",
            F.when(F.size(removed_col) > 0, text_length).otherwise(F.col("n_chars")),
        )
    return deduped_df.drop(removed_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of three-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match source weights that cycle through 5, 2, 1. Upsampled documents keep their id."""
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every piece of every row, including duplicates, to a position in a 2048-token sequence."""
    return packing_layout(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to the shared directory."""
    return _run_stages(STAGES, spark, sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sequences for :func:`run`'s layout, with token ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
    return packed_sequences(_run_stages(STAGES[:-1], spark, sf_dir))


def _run_stages(stages: Sequence[Stage], spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for name, stage in stages:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder for the result")
    parser.add_argument(
        "--layout",
        action="store_true",
        help="write only where each piece goes, without its ids",
    )
    args = parser.parse_args()
    job = run if args.layout else training_sequences
    with build_session() as spark:
        job(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
