"""Jobs over the tables of documents and embeddings: ``(spark, tables_dir) -> DataFrame``.

Each applies one operator to its whole table and returns a digest that can be
compared between runs; the operators' modules hold the full results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import load_table
from rollcall.llm import bpe, collocations, language, licenses, lines, merkle, mixing, near_copies, pii, repeats, secret_scan, vectors
from rollcall.llm.batches import in_small_batches
from rollcall.llm.spans import base_spans, count_kind, of_kind, spans_sha256, spans_text

VOCABULARY = "byte_bpe_50k.tiktoken"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_small_batches(load_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in each document: counts by kind, and where it stands."""
    found = documents(spark, tables_dir).select("doc_id", pii.private_spans(F.col("text")).alias("found"))
    spans = F.col("found")
    by_kind = [of_kind(base_spans(spans), kind) for kind in ("email", "ip", "card", "phone")]
    return found.select(
        "doc_id", *(count_kind(spans, kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        spans_sha256(F.concat(*by_kind)).alias("base_sha256"), spans_text(spans).alias("spans"))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in each document: counts by kind, and where they stand."""
    docs = documents(spark, tables_dir)
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text"), secret_scan.fit(docs)).alias("found"))
    spans = F.col("found")
    return found.select(
        "doc_id", *(count_kind(spans, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        spans_sha256(base_spans(spans)).alias("base_sha256"), spans_text(spans).alias("spans"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's token count, with checksums of its ids and of what they decode to.

    The vocabulary file is read from the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = bpe.share_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    coded = bpe.encode_documents(documents(spark, tables_dir).select("doc_id", "text"), ranks)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(bpe.decoded(F.col("token_ids"), ranks), 256).alias("decoded_sha256"))


def fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, with their likeness."""
    return merkle.compare_with_next(documents(spark, tables_dir))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from two thirds of the labelled ones.

    Documents whose id has a CRC-32 that leaves 1 when divided by 3 are held
    out of training, so that accuracy can be measured on them.
    """
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        language.language_of(F.col("text"), model, spelling=False).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, and whether it is the one to keep."""
    classes = near_copies.near_copies(documents(spark, tables_dir))
    return classes.select("doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def vector_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-identical embeddings with equal labels."""
    return vectors.near_copies(load_table(spark, tables_dir, "embeddings"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mixing.copies_in_mix(documents(spark, tables_dir).select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = documents(spark, tables_dir)
    return licenses.find_licenses(docs, licenses.fit(docs))


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words outside passages that occur elsewhere, as counts and a checksum."""
    kept = repeats.remove_repeats(documents(spark, tables_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that ten or more documents share, as counts and a checksum."""
    kept = lines.drop_common_lines(documents(spark, tables_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most cohesive phrases of each language."""
    return collocations.collocations(documents(spark, tables_dir))
