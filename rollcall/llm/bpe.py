"""Byte-level BPE: texts to token ids and back, as the public tokenizer does it.

A long text is cut into overlapping chunks that different tasks encode. Inside
an overlap both neighbours look for the first place where their pre-tokens
must agree: a word character before a space or line end. No pre-token spans
such a place and none depends on what stands before it, so the chunks are
stitched there and the ids equal those of the whole text. A text with an
overlap that has no such place (one endless word) is encoded in one piece.

Token ids are stored as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# How the vocabulary's makers split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK = 65_536
OVERLAP = 1_024
# Word characters (no white space among these ranges), then a space or line end.
BOUNDARY = "[0-9A-Za-z\u00C0-\u167F\u3001-\uD7FF][ \n]"


# White space of the split pattern. It can't match much longer runs than this, so they are coded apart.
SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_SPACE = re.compile(f"(?<!{SPACE}){SPACE}{{100000,}}")


def read_ranks(path: str) -> dict[bytes, int]:
    """A ``.tiktoken`` file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def share_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary for every executor; it has a fixed size of about 50,000 tokens.

    What coding needs is added to the shared dictionary once in each Python worker.
    """
    return spark.sparkContext.broadcast({"ranks": read_ranks(path)})


def _encoder(shared: dict) -> tiktoken.Encoding:
    if "encoder" not in shared:
        shared["encoder"] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=shared["ranks"], special_tokens={})
    return shared["encoder"]


def _tokens(shared: dict) -> list[bytes]:
    """The token of each rank."""
    if "tokens" not in shared:
        table = [b""] * (max(shared["ranks"].values()) + 1)
        for token, rank in shared["ranks"].items():
            table[rank] = token
        shared["tokens"] = table
    return shared["tokens"]


def text_ids(text: str, encoder: tiktoken.Encoding) -> list[int]:
    """Token ids of a text. A run of white space is one pre-token up to its last character,
    which belongs to what follows it."""
    ids, start = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoder.encode_ordinary(text[start:run.start()])
        ids += encoder._encode_single_piece(text[run.start():end])
        start = end
    return ids + encoder.encode_ordinary(text[start:])


def own_part(window: str, first: bool, last: bool, chunk: int = CHUNK, overlap: int = OVERLAP) -> str:
    """What a chunk encodes of its window: from the boundary in the overlap
    with the chunk before it to the one in the overlap with the next."""
    boundary = re.compile(BOUNDARY)
    start = 0 if first else boundary.search(window, 0, overlap).end() - 1
    end = len(window) if last else boundary.search(window, chunk, chunk + overlap).end() - 1
    return window[start:end]


def encoded(window: Column, first: Column, last: Column, ranks: Broadcast,
            chunk: int = CHUNK, overlap: int = OVERLAP) -> Column:
    """Token ids (binary) of each window's own part."""

    @F.arrow_udf("binary")
    def encode(windows: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
        encoder, out = _encoder(ranks.value), []
        for text, is_first, is_last in zip(windows, firsts.to_pylist(), lasts.to_pylist()):
            part = own_part(text.as_py(), is_first, is_last, chunk, overlap)
            out.append(np.array(text_ids(part, encoder), "<u4").tobytes())
        return pa.array(out, pa.binary())

    return encode(window, first, last)


def decoded(token_ids: Column, ranks: Broadcast) -> Column:
    """The bytes that token ids stand for, concatenated."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        tokens = _tokens(ranks.value)
        return pa.array([None if not x.is_valid else
                         b"".join(map(tokens.__getitem__, np.frombuffer(x.as_py(), "<u4").tolist()))
                         for x in ids], pa.binary())

    return decode(token_ids)


def encode_documents(docs: DataFrame, ranks: Broadcast, text: str = "text",
                     chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with ``token_ids`` (binary) in place of the text column.

    Every row gives one row, in any order; a NULL text counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    later = F.sequence(F.lit(1), F.floor((F.length(whole) - 1) / chunk).cast("int"))
    cut = (F.length(whole) > chunk) & F.forall(
        later, lambda i: F.substring(whole, i * chunk + 1, F.lit(overlap)).rlike(BOUNDARY))
    others = [c for c in docs.columns if c != text]
    kept = [F.col(f"`{c}`") for c in others]
    yes = F.lit(True)

    short = docs.where(~cut).select(*kept, encoded(whole, yes, yes, ranks, chunk, overlap).alias("token_ids"))

    # The generated row number only ties a text's chunks together within this job.
    numbered = docs.where(cut).select(F.struct(*kept, F.lit(0).alias("_")).alias("_kept"), whole.alias("_text"),
                                      F.monotonically_increasing_id().alias("_row"))
    count = F.floor((F.length("_text") - 1) / chunk).cast("int")
    windows = (numbered.withColumn("_no", F.explode(F.sequence(F.lit(0), count)))
               .select("_row", "_no", (F.col("_no") == count).alias("_last"),
                       F.when(F.col("_no") == 0, F.col("_kept")).alias("_kept"),
                       F.substring("_text", F.col("_no") * chunk + 1, F.lit(chunk + overlap)).alias("_window"))
               .repartition("_row", "_no"))
    parts = windows.select("_row", "_no", "_kept",
                           encoded(F.col("_window"), F.col("_no") == 0, F.col("_last"), ranks, chunk, overlap).alias("_ids"))
    in_order = F.array_sort(F.collect_list(F.struct("_no", "_ids")))
    long = (parts.groupBy("_row").agg(F.first("_kept", ignorenulls=True).alias("_kept"), in_order.alias("_parts"))
            .select(*(F.col(f"_kept.`{c}`") for c in others),
                    F.aggregate("_parts", F.lit(b""), lambda ids, part: F.concat(ids, part["_ids"])).alias("token_ids")))
    return short.unionByName(long)
