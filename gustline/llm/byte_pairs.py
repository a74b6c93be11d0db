"""Byte-pair encoding of whole texts to token ids, and decoding ids back to text.

The vocabulary comes from a ``tokenizer.json`` file of a byte-level BPE model. A
text is cut at special tokens and then by the byte-level split pattern. Within a
piece, a priority queue gives the pair with the lowest merge rank; symbols form a
doubly linked list, and queue entries whose symbols have changed are skipped.
Decoding concatenates the ids' vocabulary strings.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.wordhash import text_slices
from gustline.sources.tables import table_path

#: The split pattern of byte-level BPE vocabularies.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Encoded pieces that a Python worker remembers, and the longest one it keeps.
REMEMBERED_PIECES = 300_000
REMEMBERED_LENGTH = 40


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BytePairs:
    """One vocabulary: encodes texts to ids and ids to texts."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        vocabulary = parsed["model"]["vocab"]
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        letters = byte_letters()
        byte_of = {letter: b for b, letter in enumerate(letters)}
        self.symbols = [vocabulary[letter] for letter in letters]
        self.size = max([*vocabulary.values(), *special.values()]) + 1
        # A pair of ids as one number, and by rank: the pair and the id it becomes.
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in parsed["model"]["merges"]]
        self.pair = [vocabulary[left] * self.size + vocabulary[right] for left, right in merges]
        self.merged = [vocabulary[left + right] for left, right in merges]
        self.rank = {pair: rank for rank, pair in enumerate(self.pair)}
        self.strings = [b""] * self.size
        for token, i in vocabulary.items():
            self.strings[i] = bytes(byte_of[c] for c in token)
        for token, i in special.items():
            self.strings[i] = token.encode()
        self.special = {token: np.array([i], "<i4").tobytes() for token, i in special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.pieces = regex.compile(PIECES)
        self.known = _Remembered(self)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        parts = self.cut.split(text) if self.cut else [text]
        return b"".join([self.special[part] if k % 2 else b"".join(map(self.known.__getitem__, self.pieces.findall(part)))
                         for k, part in enumerate(parts)])

    def decode(self, ids: list[int]) -> str:
        """The text that the ids stand for; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")

    def merge(self, piece: bytes) -> list[int]:
        """Merge a piece's bytes into tokens, lowest rank first and leftmost of equal ranks."""
        symbols = [self.symbols[b] for b in piece]
        n, size, pairs, rank_of = len(symbols), self.size, self.pair, self.rank.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # An entry is rank * n + position of the left symbol.
        queue = [rank * n + i for i in range(n - 1)
                 if (rank := rank_of(symbols[i] * size + symbols[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), n)
            right = after[i]
            if right >= n or symbols[i] * size + symbols[right] != pairs[rank]:
                continue
            symbols[i] = merged = self.merged[rank]
            symbols[right] = -1
            after[i] = follower = after[right]
            if follower < n:
                before[follower] = i
                if (new := rank_of(merged * size + symbols[follower])) is not None:
                    heapq.heappush(queue, new * n + i)
            previous = before[i]
            if previous >= 0 and (new := rank_of(symbols[previous] * size + merged)) is not None:
                heapq.heappush(queue, new * n + previous)
        return [s for s in symbols if s >= 0]


class _Remembered(dict):
    """Ids of pieces seen before."""

    def __init__(self, pairs: BytePairs):
        super().__init__()
        self.pairs = pairs

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.pairs.merge(piece.encode()), "<i4").tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def _loaded(spec: str) -> BytePairs:
    return BytePairs(spec)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) for every document; null and empty texts have no ids.

    ``tokenizer_file`` is read where the job is submitted; executors get its
    content, a few megabytes. Other columns of ``docs`` are ignored, and repeated
    rows are encoded each.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _loaded(spec.value)
        for batch in batches:
            for part in text_slices(batch):
                encoded = [pairs.encode(text or "") for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, encoded)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], names=["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``text``, decoded from ``ids``, to rows of ``doc_id`` and ``ids``; null ids give an empty text."""
    spec = encoded.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _loaded(spec.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [pairs.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def run_byte_pairs(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode ``documents`` and decode the ids again: token counts and digests of ids and texts."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_texts(spark.read.parquet(table_path(data_dir, "documents")), tokenizer_file)
    return decode_ids(encoded, tokenizer_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
