"""Queries that run each operator with production settings on a folder containing ``documents`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import replicate_rows
from tidemark.llm.exact_dedup import DigestIndex, deduplicate
from tidemark.llm.language import identify_languages, train_language_model
from tidemark.llm.licenses import COMMON_NOTICES, scan_licenses
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.mixing import cycled_weights, plan_mix
from tidemark.llm.neighbours import VectorIndex
from tidemark.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from tidemark.llm.simhash import near_duplicate_groups
from tidemark.llm.token_files import read_token_files, write_token_files
from tidemark.llm.tokenizing import Tokenizer
from tidemark.session import create_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = cycled_weights(5, 2, 1)
NUM_NEIGHBOURS = 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, with source weights cycling 5, 2, 1."""
    plan_df = plan_mix(read_documents(spark, folder), SOURCE_WEIGHTS)
    rows_df = replicate_rows(plan_df, F.col("rows"))
    return rows_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, excluding the ``held_out`` quarter of them from training."""
    docs = read_documents(spark, folder)
    is_held_out = F.expr("crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 4 = 2")
    predicted_df = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predicted_df.select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 nearest neighbours of each vector whose id is divisible by 20, with the measured recall."""
    embeddings_df = spark.read.parquet(f"{folder}/embeddings.parquet")
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    index = VectorIndex.build(embeddings_df)
    calibration = index.calibrate(queries_df, NUM_NEIGHBOURS)
    neighbours_df = index.search(queries_df, NUM_NEIGHBOURS, calibration.visits)
    return neighbours_df.withColumn("measured_recall", F.lit(calibration.recall))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_documents(spark, folder))
    return groups_df.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Assign each piece of ``docs`` to a position in a 2048-token sequence, replacing its token ids with a checksum."""
    return assign_pieces_to_sequences(_with_checksum(_tokenize_into_pieces(docs)))


def packed_sequences(docs: DataFrame) -> DataFrame:
    """Assemble the sequences described by :func:`packing_layout`, one row per sequence with its token ids."""
    return assemble_sequences(assign_pieces_to_sequences(_tokenize_into_pieces(docs)))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the :func:`packing_layout` of all documents."""
    return packing_layout(read_documents(spark, folder))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files in a scratch folder, then read them back and checksum their token ids."""
    output_path = create_scratch_path(spark, "token-files")
    write_token_files(
        read_documents(spark, folder),
        output_path,
        Tokenizer.from_file(TOKENIZER_FILE, end_id=2),
    )
    return _with_checksum(read_token_files(spark, output_path))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with duplicates of earlier lines removed, along with the removed line numbers."""
    return remove_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the positions of the four common notices, all labels and the restriction ``score`` per document."""

    def format_labels(column_name: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(column_name)), ",")

    scans_df = scan_licenses(read_documents(spark, folder))
    common_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*COMMON_NOTICES)
    )
    return scans_df.withColumn("base", common_findings).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("findings.label").alias("labels"),
        F.col("restriction").alias("score"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate all documents against a new index, older half first, and report which copy of each text is kept."""
    index = DigestIndex(spark, create_scratch_path(spark, "digests"))
    result_df = deduplicate(read_documents(spark, folder), index, instalments=2)
    return result_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def _tokenize_into_pieces(docs: DataFrame) -> DataFrame:
    return split_into_pieces(docs, Tokenizer.from_file(TOKENIZER_FILE, end_id=0))


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
