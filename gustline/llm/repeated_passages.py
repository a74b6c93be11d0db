"""Removing passages that occur earlier in the corpus, by parsing each text relative to all others.

Every text is a reference for the texts after it. The parse works on windows of
20 consecutive words:

1. Index. A window's anchor is the smallest hash of the six-word runs inside it.
   Equal windows have equal anchors, and neighbouring windows mostly share one,
   so the index holds about one entry for eight words. Blocks of windows whose
   anchor occurs once in the corpus cannot repeat and are skipped.
2. Factoring. The remaining blocks meet by anchor, in document order. Each is
   factored greedily: a factor grows while the next window continues the same
   earlier occurrence. At a factor's end the next window is looked up afresh, so
   repeats that run across a boundary are found too.
3. Joining. Back in their document, factors that go on in the same earlier text
   become one, so a factor ends only where its source stops matching or where a
   still earlier text has the next window.
4. Words inside any factor are removed.

Anchors with very many occurrences are dealt over several tasks, and windows that
are first in their part are then compared across parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.wordhash import hash_words, mix, text_slices, windows
from gustline.sources.tables import table_path

WINDOW_WORDS = 20
ANCHOR_WORDS = 6
#: Occurrences of one anchor that a task compares at once.
PART_BLOCKS = 20_000

_BLOCK = "key long, doc_id long, row_key long, start int, hashes array<long>, in_parts boolean"
_REPEATS = pa.list_(pa.struct({"start": pa.int32(), "n_windows": pa.int32(), "source_id": pa.int64(), "source_start": pa.int32()}))
_FACTOR = "row_key long, doc_id long, start int, n_windows int, source_id long, source_row long, source_start int, first_hash long"


def _anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each block of windows that share one anchor starts, and the anchors' hashes.

    The leftmost of equal hashes is the anchor, so that two equal windows of one
    text, however close, have different anchors with equal hashes.
    """
    runs = windows(words, ANCHOR_WORDS)
    span = WINDOW_WORDS - ANCHOR_WORDS + 1
    least, done = runs, 1
    while done < span:
        step = min(done, span - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    place = np.arange(len(least))
    offset = np.zeros(len(least), dtype=np.int64)
    for k in range(span - 1, -1, -1):
        offset[runs[k:k + len(least)] == least] = k
    place += offset
    starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return starts, least[starts]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            words, keys = hash_words(part.column("text")), part.column("row_key").to_numpy()
            rows, starts, anchors = [], [], []
            for i in range(len(words)):
                if len(words.of(i)) >= WINDOW_WORDS:
                    at, hashes = _anchors(words.of(i))
                    rows.append(np.full(len(at), keys[i]))
                    starts.append(at.astype(np.int32))
                    anchors.append(hashes.view(np.int64))
            if rows:
                yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in (rows, starts, anchors)],
                                                 names=["row_key", "start", "anchor"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The window hashes of every block whose anchor repeats."""
    for batch in batches:
        for part in text_slices(batch):
            words, out = hash_words(part.column("text")), []
            for i, row in enumerate(part.drop_columns(["text"]).to_pylist()):
                hashes = windows(words.of(i), WINDOW_WORDS).view(np.int64)
                starts, anchors = _anchors(words.of(i))
                ends = np.append(starts[1:], len(hashes))
                wanted = np.array([(b["start"], b["parts"]) for b in row["blocks"]])
                at = np.searchsorted(starts, wanted[:, 0])
                keys = mix(anchors[at] + ((row["row_key"] + starts[at]) % wanted[:, 1]).astype(np.uint64)).view(np.int64)
                out += [(key, row["doc_id"], row["row_key"], start, hashes[start:end], parts > 1)
                        for key, start, end, parts in zip(keys.tolist(), starts[at].tolist(), ends[at].tolist(),
                                                          wanted[:, 1].tolist())]
            if out:
                columns = zip(*out)
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.bool_()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=["key", "doc_id", "row_key", "start", "hashes", "in_parts"])


def _factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Factor blocks sorted by key and document order; all blocks of a key are handled together."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        keys = held.column("key").to_numpy()
        done = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if done:
            yield _factor(held.slice(0, done).combine_chunks())
            held = held.slice(done).combine_chunks()
    if held is not None and held.num_rows:
        yield _factor(held.combine_chunks())


def _factor(blocks: pa.Table) -> pa.RecordBatch:
    column = {c: blocks.column(c).combine_chunks() for c in blocks.column_names}
    sizes = np.diff(column["hashes"].offsets.to_numpy())
    hashes = column["hashes"].flatten().to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    offset = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = column["start"].to_numpy()[row] + offset
    keys, documents = column["key"].to_numpy()[row], column["row_key"].to_numpy()[row]
    _, first, which = np.unique(mix(keys.view(np.uint64)) ^ hashes.view(np.uint64), return_index=True, return_inverse=True)
    source = first[which]
    repeated = (documents[source] != documents) | (at[source] != at)
    # A factor goes on while the next window repeats the next window of the same source.
    goes_on = np.zeros(len(hashes), dtype=bool)
    goes_on[1:] = (repeated[1:] & repeated[:-1] & (offset[1:] > 0) & (row[source[1:]] == row[source[:-1]])
                   & (at[source[1:]] == at[source[:-1]] + 1))
    begin = np.flatnonzero(repeated & ~goes_on)
    lengths = np.diff(np.append(np.cumsum(repeated)[begin] - 1, repeated.sum()))
    new = np.flatnonzero(~repeated & column["in_parts"].to_numpy(zero_copy_only=False)[row])
    take = np.concatenate([begin, new])
    is_new = np.arange(len(take)) >= len(begin)
    return pa.RecordBatch.from_arrays([
        pa.array(documents[take]), column["doc_id"].take(pa.array(row[take])), pa.array(at[take].astype(np.int32)),
        pa.array(np.append(lengths, np.zeros(len(new))).astype(np.int32)),
        column["doc_id"].take(pa.array(row[source[take]])), pa.array(documents[source[take]]),
        pa.array(at[source[take]].astype(np.int32)),
        pa.array(hashes[take], mask=~is_new),
    ], names=["row_key", "doc_id", "start", "n_windows", "source_id", "source_row", "source_start", "first_hash"])


def _joined(factors: list[dict]) -> list[dict]:
    """Join factors, sorted by start, that go on in the same earlier text; those inside a longer one go."""
    joined, latest = [], {}
    for f in factors:
        passage = f["source_row"], f["source_start"] - f["start"]
        before = latest.get(passage)
        if before and f["start"] <= before["start"] + before["n_windows"]:
            before["n_windows"] = max(before["n_windows"], f["start"] + f["n_windows"] - before["start"])
        else:
            latest[passage] = f
            joined.append(f)
    kept, reached = [], 0
    for f in sorted(joined, key=lambda f: (f["start"], -f["n_windows"])):
        if f["start"] + f["n_windows"] > reached:
            reached = f["start"] + f["n_windows"]
            kept.append(f)
    return kept


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            counts, removed, kept, repeats = [], [], [], []
            for text, factors in zip(part.column("text").to_pylist(), part.column("factors").to_pylist()):
                words = (text or "").encode().split()
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                repeats.append(_joined(factors) if factors else None)
                for f in repeats[-1] or ():
                    edges[f["start"]] += 1
                    edges[f["start"] + f["n_windows"] + WINDOW_WORDS - 1] -= 1
                stays = np.cumsum(edges)[:-1] == 0
                counts.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(compress(words, stays.tolist())))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string()), pa.array(repeats, _REPEATS)],
                names=["doc_id", "n_words", "n_removed", "text", "factors"])


def remove_repeated_passages(docs: DataFrame, part_blocks: int = PART_BLOCKS) -> DataFrame:
    """Remove every word that lies in a 20-word window which also starts earlier in the corpus.

    Needs ``doc_id`` (long) and ``text``; other columns are ignored. Earlier means a
    smaller doc_id, or an earlier start in the same document; null ids come last.
    Identical rows are one document, not copies of each other; different texts
    under one id are ordered by their hash. Returns one row for each input row:
    ``doc_id``, ``n_words``, ``n_removed``, ``text`` (kept words joined by one
    space; empty for null texts) and ``factors``, the repeats found: first word,
    number of windows, and the earlier document and word they repeat.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("row_key", F.xxhash64("doc_id", "text"))
    index = rows.select("row_key", "text").mapInArrow(_index, "row_key long, start int, anchor long")
    repeated = (index.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
                .select("anchor", F.ceil(F.col("n") / part_blocks).alias("parts")))
    wanted = (index.join(repeated, "anchor").groupBy("row_key")
              .agg(F.collect_set(F.struct("start", "parts")).alias("blocks")))
    blocks = rows.join(wanted, "row_key").select("row_key", "doc_id", "text", "blocks").mapInArrow(_blocks, _BLOCK)
    factored = _in_order(blocks).mapInArrow(_factors, _FACTOR)
    across = factored.where("first_hash is not null").select(
        F.col("first_hash").alias("key"), "doc_id", "row_key", "start", F.array("first_hash").alias("hashes"),
        F.lit(False).alias("in_parts"))
    factors = factored.where("first_hash is null").union(_in_order(across).mapInArrow(_factors, _FACTOR))
    by_row = factors.distinct().groupBy("row_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "n_windows", "source_id", "source_start", "source_row"))).alias("factors"))
    return rows.join(by_row, "row_key", "left").select("doc_id", "text", "factors").mapInArrow(
        _without_repeats, "doc_id long, n_words long, n_removed long, text string, "
        "factors array<struct<start: int, n_windows: int, source_id: long, source_start: int>>")


def _in_order(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("key").sortWithinPartitions("key", F.col("doc_id").asc_nulls_last(), "row_key", "start")


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` without repeated passages: word counts and the digest of what is kept."""
    kept = remove_repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
