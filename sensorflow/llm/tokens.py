"""Byte-level BPE: texts to token ids and back, by a given rank file."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from sys import getsizeof

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import read_corpus

# How a text is cut into pieces before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a line for each token, with its bytes in base64 and its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece, by merging the leftmost pair of the lowest rank until none is left.

    A segment tree over the byte positions holds, for each live token, the rank
    of the pair it forms with the next one; its root is the leftmost minimum. A
    merge changes three leaves, each in logarithmic time, so a piece of n bytes
    takes O(n log n) however long it is.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    none = 1 << 62  # more than any rank and position
    rank_of = ranks.get
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    tree = [none] * (2 * size)
    for i in range(n - 1):
        rank = rank_of(piece[i:i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for node in range(size - 1, 0, -1):
        low, other = tree[2 * node], tree[2 * node + 1]
        tree[node] = low if low < other else other

    while (low := tree[1]) < none:
        left = low % size
        right = end[left]
        stop = end[left] = end[right]
        changed = [(right, none)]
        if stop < n:
            before[stop] = left
            rank = rank_of(piece[left:end[stop]])
            changed.append((left, none if rank is None else rank * size + left))
        else:
            changed.append((left, none))
        if (previous := before[left]) >= 0:
            rank = rank_of(piece[previous:stop])
            changed.append((previous, none if rank is None else rank * size + previous))
        for i, value in changed:
            node = size + i
            if tree[node] == value:
                continue
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return ids


class ByteBpe:
    """Encoder and decoder of one vocabulary, as a task uses it.

    Pieces met before are looked up. When they take ``max_bytes``, the table
    starts afresh, which bounds memory and changes no result.
    """

    def __init__(self, ranks: dict[bytes, int], max_bytes: int = 64 << 20):
        self.ranks, self.max_bytes = ranks, max_bytes
        self.known: dict[str, bytes] = {}
        self.used = 0
        self.tokens = dict(zip(ranks.values(), ranks.keys()))
        self.pieces = regex.compile(SPLIT_PATTERN).findall

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers, one after the other."""
        pieces = self.pieces(text or "")
        try:
            return b"".join(map(self.known.__getitem__, pieces))
        except KeyError:
            if self.used >= self.max_bytes:
                self.known.clear()
                self.used = 0
            for piece in set(pieces).difference(self.known):
                self.known[piece] = ids = np.array(merge_piece(piece.encode(), self.ranks), "<u4").tobytes()
                self.used += getsizeof(piece) + getsizeof(ids) + 100  # with its share of the table
            return b"".join(map(self.known.__getitem__, pieces))

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def add_tokens(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", out: str = "token_ids") -> DataFrame:
    """Add the column ``out``: each whole text's ids as packed little-endian unsigned 32-bit integers.

    That is the layout of token files for training; ``octet_length(out) / 4`` is
    the number of tokens. A null text has no tokens, like an empty one. The
    vocabulary is broadcast; it is bounded by its rank file. Every byte must be a
    token of its own, as in byte-level vocabularies. An existing column ``out``
    is replaced. Texts are handed to Python ``spark.sql.execution.arrow.maxRecordsPerBatch``
    at a time; lower it for tables of very long texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = ByteBpe(shared.value)
        for texts in batches:
            yield texts.map(coder.encode)

    return docs.withColumn(out, encode(F.col(text_col)))


def add_texts(docs: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the column ``out``: the bytes that the packed ids stand for (null: no bytes)."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = ByteBpe(shared.value)
        for ids in batches:
            yield ids.map(coder.decode)

    return docs.withColumn(out, decode(F.col(ids_col)))


def add_round_trip(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text", out: str = "coded") -> DataFrame:
    """Add the struct ``out``: a text's packed ``ids`` and the ``bytes`` they decode to, in one pass.

    Equal to :func:`add_tokens` and :func:`add_texts` after each other, with one
    Python worker for each task instead of two.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("ids binary, bytes binary")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = ByteBpe(shared.value)
        for texts in batches:
            ids = texts.map(coder.encode)
            yield pd.DataFrame({"ids": ids, "bytes": ids.map(coder.decode)})

    return docs.withColumn(out, code(F.col(text_col)))


def byte_bpe(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document: token count, digest of the ids, digest of the decoded bytes.

    ``ranks_path`` is by default the many-language vocabulary in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = add_round_trip(read_corpus(spark, data_dir).select("doc_id", "text"), ranks)
    return docs.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.bytes", 256).alias("decoded_sha256"))
