"""Turn a table of documents into token ids for training, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept. ``run`` writes every stage's result to the shared folder, so a
later stage never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import load_table, stored
from rollcall.llm import bpe, language, mixing, near_copies, pii
from rollcall.llm.batches import in_small_batches
from rollcall.llm.jobs import VOCABULARY


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.keep_identified(in_small_batches(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.keep_one_of_each(in_small_batches(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count characters again."""
    return pii.mask_private(in_small_batches(docs)).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of words."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids (little-endian, 32 bits each) of each document, and how many bytes they decode to."""
    ranks = bpe.share_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    # Written first, so that no task runs workers for encoding and for decoding at once.
    coded = stored(bpe.encode_documents(in_small_batches(docs).select("doc_id", "lang", "source", "text"), ranks), "token-ids")
    return coded.withColumns({"n_tokens": (F.octet_length("token_ids") / 4).cast("long"),
                              "n_bytes": F.octet_length(bpe.decoded(F.col("token_ids"), ranks)).cast("long")})


STAGES = [
    ("language identification", identify_language),
    ("near-copy removal", drop_near_copies),
    ("personal data masking", mask_personal_data),
    ("source mixing", mix_sources),
    ("tokenisation", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
