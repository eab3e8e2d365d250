"""Token counts of whole texts without tokenising them.

A byte-level BPE tokenizer first splits a text into pre-tokens (words with their
leading space, numbers, punctuation) and never merges across them. So each distinct
pre-token of the corpus is tokenised once, and a document's count is the sum over its
own pre-tokens. The commonest pre-tokens are known to every task; the occurrences of
the others, few each, are joined to their counts.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cafebooks.llm.common import freeze, in_slices

# The published split pattern of byte-level BPE, with common beginnings taken together.
SPLIT_PATTERN = r"""'(?:s|t|re|ve|m|ll|d)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# Pre-tokens that every task knows: at most so many, each of so many bytes.
COMMON, COMMON_BYTES = 1 << 19, 32
# Longer texts are split in stretches, which end before a single space.
_STRETCH, _SPACE = 1 << 20, regex.compile(r"(?<=\S) (?=\S)")
_BEYOND_LATIN = re.compile("[^\\u0000-\\u024f]")


@cache
def _newer() -> re.Pattern:
    """Characters that this Python's Unicode tables do not know. Libraries with newer
    tables may disagree on whether they are letters."""
    ranges, start = [], None
    for c in range(0x110001):
        unknown = c < 0x110000 and unicodedata.category(chr(c)) == "Cn"
        if unknown and start is None:
            start = c
        elif not unknown and start is not None:
            ranges.append(f"\\U{start:08x}-\\U{c - 1:08x}")
            start = None
    return re.compile(f"[{''.join(ranges)}]")


class Splitter:
    """Splits texts into pre-tokens and special strings, as ``tokenizer`` does."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.split = tokenizer, regex.compile(SPLIT_PATTERN).findall
        special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(map(re.escape, special))})") if special else None

    def pieces(self, text: str) -> Iterator[list[str]]:
        parts = self.special.split(text) if self.special else [text]
        for number, part in enumerate(parts):
            if number % 2:
                yield [part]
            elif _BEYOND_LATIN.search(part) and _newer().search("".join(set(part))):
                yield [part[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]
            else:
                start = 0
                while start < len(part):
                    cut = _SPACE.search(part, start + _STRETCH) if len(part) - start > _STRETCH else None
                    end = cut.start() if cut else len(part)
                    yield self.split(part, start, end)
                    start = end


@cache
def _loaded(definition: str) -> Splitter:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores
    return Splitter(Tokenizer.from_str(definition))


def _definition(path: str) -> str:
    """The tokenizer file's text, checked to be of the kind whose pre-tokens add up."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    kind = json.loads(definition)
    before, added = kind["pre_tokenizer"] or {}, kind["added_tokens"]
    if (kind["model"]["type"], before.get("type"), before.get("use_regex"), before.get("add_prefix_space"),
            kind["normalizer"]) != ("BPE", "ByteLevel", True, False, None) or any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


def piece_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Each distinct pre-token of the texts: (piece, uses, tokens)."""
    shared = docs.sparkSession.sparkContext.broadcast(_definition(tokenizer))

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = _loaded(shared.value)
        for batch in in_slices(batches, "text", 4 << 20):
            uses = Counter()
            for text in batch.column("text"):
                for pieces in splitter.pieces(text.as_py()):
                    uses.update(pieces)
            yield pa.RecordBatch.from_arrays([pa.array(uses.keys(), pa.string()), pa.array(uses.values(), pa.int64())],
                                             ["piece", "uses"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _loaded(shared.value).tokenizer
        for batch in batches:
            coded = tokenizer.encode_batch_fast(batch.column("piece").to_pylist(), add_special_tokens=False)
            yield batch.append_column("tokens", pa.array([len(c) for c in coded], pa.int64()))

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    return (texts.mapInArrow(used, "piece string, uses long").groupBy("piece").agg(F.sum("uses").alias("uses"))
            .mapInArrow(counted, "piece string, uses long, tokens long"))


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of each row of ``docs``, other columns ignored.

    ``tokenizer`` is the path of a tokenizer.json of the byte-level BPE kind. No begin
    or end tokens are counted; its special strings inside a text count as one token.
    Null and empty texts have none. Repeated rows and ids get a row each.
    """
    spark = docs.sparkSession
    counts = freeze(piece_counts(docs, tokenizer))
    # Uses that a pre-token needs to be common: a power of two, so that they fit.
    short, least, n = F.octet_length("piece") <= COMMON_BYTES, 0, 0
    bits = counts.where(short).groupBy(F.length(F.bin("uses")).alias("bits")).count()
    for row in bits.orderBy(F.desc("bits")).collect():
        n += row["count"]
        if n > COMMON:
            least = 1 << row["bits"]
            break
    common = short & (F.col("uses") >= least)
    known = spark.sparkContext.broadcast({r.piece: r.tokens for r in counts.where(common).select("piece", "tokens").collect()})
    shared = spark.sparkContext.broadcast(_definition(tokenizer))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, tokens = _loaded(shared.value), known.value
        for batch in in_slices(batches, "text", 4 << 20):
            sums, others = [], []
            for text in batch.column("text"):
                uses, total, rest = Counter(), 0, []
                for pieces in splitter.pieces(text.as_py()):
                    uses.update(pieces)
                for piece, n in uses.items():
                    if piece in tokens:
                        total += n * tokens[piece]
                    else:
                        rest.append({"piece": piece, "n": n})
                sums.append(total)
                others.append(rest)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("n_bytes"), pa.array(sums, pa.int64()),
                 pa.array(others, pa.list_(pa.struct([("piece", pa.string()), ("n", pa.int64())])))],
                ["row", "doc_id", "n_bytes", "known", "others"])

    text = F.coalesce("text", F.lit(""))
    rows = freeze(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                              F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
                  .mapInArrow(add_up, "row long, doc_id long, n_bytes long, known long, "
                                      "others array<struct<piece: string, n: long>>"))
    rare = (rows.select("row", F.inline("others")).join(counts.where(~common), "piece")
            .groupBy("row").agg(F.sum(F.col("n") * F.col("tokens")).alias("rare")))
    return rows.join(rare, "row", "left").select(
        "doc_id", "n_bytes", (F.col("known") + F.coalesce("rare", F.lit(0))).alias("n_tokens"))


def token_listing(docs: DataFrame, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Token counts, and whether they exceed ``limit``. The tokenizer defaults to
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(docs, path).withColumn("over_limit", F.col("n_tokens") > limit)
