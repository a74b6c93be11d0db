"""Join documents whose sets of word shingles have a Jaccard similarity of at least 0.8.

A text is the set of its distinct five-word shingles, A-Z folded to lower case; a
shorter text is one shingle. The join is exact: it finds every link between texts.

1. Equal sets become one node, so copies cost nothing further.
2. Similar sets share a shingle among the first fifth of each, in an order that puts
   widespread shingles last. Nodes that share one there become neighbours of the first of them.
3. Neighbours are dealt into tiles by size. A tile holds the sets of one size band and of
   the next smaller one, since sets too different in size cannot be similar.
4. In a tile stands only a bit map of each set's hashed shingles. The bits in which two maps
   differ bound the sets' overlap from above, and pairs that pass may be similar.
5. Sets that such pairs connect come together once, and are intersected as sorted arrays.

A tile or group too large for one task is cut into parts, and what is still apart is compared across them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.components import connected_components
from gustline.llm.lineage import saved
from gustline.llm.near_duplicates import set_key, shingles
from gustline.llm.screens import SCREEN_BITS, passes, screen_of
from gustline.llm.wordhash import hash_words, text_slices, windows
from gustline.sources.tables import table_path

SHINGLE_WORDS = 5
#: Least similarity of a link, in percent.
MIN_PERCENT = 80
#: Counters that tell widespread shingles from others; shingles share them by hash.
COUNTER_BITS = 16
#: Sizes in one band differ by less than this factor, a little more than a link allows.
BAND = 1.26
#: Shingles whose bits one tile holds in memory, at most half a byte each.
TILE_SHINGLES = 20_000_000
#: Shingles that are intersected in one task, about 24 bytes each.
GROUP_SHINGLES = 2_000_000


def least_overlap(sizes: np.ndarray) -> np.ndarray:
    """How many shingles two sets of these sizes together must share."""
    return -(-MIN_PERCENT * sizes // (100 + MIN_PERCENT))


def _spread(docs: DataFrame) -> np.ndarray:
    """How often the shingles of each counter occur in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch):
                found = windows(hash_words(part.column("text"), lower=True).hashes, SHINGLE_WORDS)
                counts += np.bincount(_counter(found), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], names=["counter", "n"])

    spread = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    for row in docs.select("text").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).collect():
        spread[row["counter"]] = row["n"]
    return spread


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def first_shingles(hashes: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """The least widespread shingles of a set: so many that a similar set must have one of them among its own."""
    wanted = len(hashes) + MIN_PERCENT * -len(hashes) // 100 + 1
    return hashes[np.lexsort((hashes, spread[_counter(hashes)]))[:wanted]]


def join_similar(docs: DataFrame) -> DataFrame:
    """Assign every document to the component of documents that links connect.

    Needs the columns ``doc_id`` (long) and ``text``; others are ignored. Returns one row
    for each input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id in
    the component. A null, empty or blank text has no shingles and is a component of its
    own. Repeated rows are copies of one another. Null ids take part but never name a
    component, unless it has no other.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    spread = docs.sparkSession.sparkContext.broadcast(_spread(texts))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in _sets(batch):
                part, sets = part.filter(pa.array([len(s) > 0 for s in sets], pa.bool_())), [s for s in sets if len(s)]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(map(set_key, sets), pa.binary()),
                    pa.array([first_shingles(s, spread.value).view(np.int64) for s in sets], pa.list_(pa.int64())),
                    pa.array([bit_map(s).tobytes() for s in sets], pa.binary()),
                ], names=["doc_id", "text_key", "size", "set_key", "marks", "bits"])

    nodes = saved(texts.mapInArrow(
        sets_of, "doc_id long, text_key long, size long, set_key binary, marks array<long>, bits binary").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_key")).alias("example"),
        F.first("size").alias("size"), F.first("marks").alias("marks"), F.first("bits").alias("bits"))
        .withColumn("node", F.monotonically_increasing_id()))
    roots = connected_components(_links(nodes, texts))
    placed = nodes.select("set_key", "node", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_set = placed.join(names, "root").select("set_key", "component_id")
    rows = texts.mapInArrow(_set_keys, "doc_id long, n_shingles long, set_key binary")
    return rows.join(by_set, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def _set_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, sets in _sets(batch):
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_key(s) if len(s) else None for s in sets], pa.binary())], names=["doc_id", "n_shingles", "set_key"])


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for part in text_slices(batch):
        words = hash_words(part.column("text"), lower=True)
        yield part, [shingles(words.of(i)) for i in range(len(words))]


def _neighbours(nodes: DataFrame) -> DataFrame:
    """(``head``, ``node``): nodes that share one of their first shingles with ``head``, the first node to have it."""
    posted = nodes.select("node", F.explode("marks").alias("mark"))
    shared = posted.groupBy("mark").agg(F.min("node").alias("head"), F.count("*").alias("holders")).where("holders > 1")
    return posted.join(shared, "mark").select("head", "node").distinct()


def _tiles(neighbours: DataFrame, nodes: DataFrame) -> DataFrame:
    """(``list``, ``node``, ``size``): neighbours of one head whose sizes allow a link."""
    band = F.floor(F.log("size") / F.log(F.lit(BAND))).cast("int")
    banded = (neighbours.join(nodes.select("node", "size", band.alias("own_band")), "node")
              .withColumn("band", F.explode(F.array(F.col("own_band"), F.col("own_band") + 1))))
    # A tile without sets of its own band only repeats the tile below.
    needed = banded.groupBy("head", "band").agg(F.count("*").alias("members"), F.max(F.col("own_band") == F.col("band")).alias("own"))
    return banded.join(needed.where("members > 1 and own"), ["head", "band"]).select(F.struct("head", "band").alias("list"), "node", "size")


def _links(nodes: DataFrame, texts: DataFrame, tile_shingles: int = TILE_SHINGLES, group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar nodes."""
    tiles = saved(_tiles(_neighbours(nodes), nodes))
    possible = connected_components(_links_in_lists(tiles, nodes.select("node", "bits"), _possible_links, tile_shingles))
    grouped = possible.union(possible.select(F.col("root").alias("node"), "root").distinct())
    groups = saved(grouped.join(nodes.select("node", "size", "example"), "node").withColumnRenamed("root", "list"))
    return _links_in_lists(groups.drop("example"), _texts_of(groups, texts), _real_links, group_shingles)


def _texts_of(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """(``node``, ``text``) of the nodes in ``groups``; a screen keeps most other texts where they are."""
    wanted = groups.select("node", "example.*")
    screen = screen_of(wanted.select(F.pmod("text_key", F.lit(SCREEN_BITS)).cast("int").alias("bit")))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(screen, batch.column("text_key").to_numpy().view(np.uint64))))

    found = texts.mapInArrow(listed, texts.schema).toDF("id", "text", "key")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    return wanted.join(found, same).select("node", "text").dropDuplicates(["node"])


def _links_in_lists(lists: DataFrame, sets: DataFrame, link, most_shingles: int) -> DataFrame:
    """Links that connect what ``link`` finds similar within each list (``list``, ``node``, ``size``); ``sets`` has its input."""
    parts = lists.groupBy("list").agg(F.min("node").alias("lead"), F.ceil(F.sum("size") / most_shingles).alias("parts"))
    dealt = lists.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    # The lead joins every part of its list, so that the parts hang together.
    leads = parts.where("parts > 1").select("list", F.col("lead").alias("node"), _each("parts").alias("part"))
    blocks = dealt.select("list", "node", "part").union(leads).distinct().join(sets, "node")
    links = saved(blocks.groupBy("list", "part").applyInArrow(link, "a long, b long"))
    large = dealt.where("parts > 1")
    if large.isEmpty():
        return links
    # Nodes not yet connected to their list's lead meet all others of the list.
    roots = connected_components(links)
    placed = (large.join(roots, "node", "left").join(roots.toDF("lead", "lead_root"), "lead", "left")
              .withColumn("apart", F.coalesce("root", "node") != F.coalesce("lead_root", "lead")))
    shares = placed.where("apart").groupBy("list").agg(F.ceil(F.sum("size") / most_shingles).alias("shares"))
    split = placed.join(shares, "list")
    asked = split.where("apart").withColumn("share", F.pmod(F.xxhash64("node", F.lit(1)), "shares")).select(
        "list", "share", _each("parts").alias("part"), "node")
    met = asked.union(split.select("list", _each("shares").alias("share"), "part", "node")).distinct().join(sets, "node")
    return links.union(saved(met.groupBy("list", "share", "part").applyInArrow(link, "a long, b long")))


def _each(count: str) -> F.Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def bit_map(hashes: np.ndarray) -> np.ndarray:
    """A bit for each hash, at least twice as many bits as hashes: first their number in 64-bit words, then the set's size."""
    bits = 64
    while bits < 2 * len(hashes):
        bits *= 2
    on = np.zeros(bits, dtype=bool)
    on[(hashes % np.uint64(bits)).astype(np.int64)] = True
    return np.concatenate([np.array([len(hashes)], dtype=np.uint64), np.packbits(on).view(np.uint64)])


def halved(maps: np.ndarray) -> np.ndarray:
    """The same maps with half as many bits."""
    return maps[..., :maps.shape[-1] // 2] | maps[..., maps.shape[-1] // 2:]


def _possible_links(tile: pa.Table) -> pa.Table:
    """Links between sets of which the bit maps allow a similarity of ``MIN_PERCENT``."""
    stored = [np.frombuffer(b, np.uint64) for b in tile.column("bits").to_pylist()]
    sizes, width = np.array([m[0] for m in stored]).astype(np.int64), min(map(len, stored)) - 1
    maps = np.zeros((len(stored), width), dtype=np.uint64)
    for i, words in enumerate(stored):
        words = words[1:]
        while len(words) > width:
            words = halved(words)
        maps[i] = words

    def similar(x: int, others: np.ndarray) -> np.ndarray:
        both = sizes[x] + sizes[others]
        differing = np.bitwise_count(maps[others] ^ maps[x]).sum(axis=1, dtype=np.int64)
        return (both - differing) // 2 >= least_overlap(both)

    return _star_links(tile.column("node").to_numpy(), similar)


def _real_links(group: pa.Table) -> pa.Table:
    """Links between sets with a similarity of ``MIN_PERCENT``."""
    nodes, sets = [], []
    for batch in group.select(["node", "text"]).combine_chunks().to_batches():
        for part, found in _sets(batch):
            nodes.append(part.column("node").to_numpy())
            sets += found
    sizes = np.array([len(s) for s in sets])

    def similar(x: int, others: np.ndarray) -> np.ndarray:
        every = np.concatenate([sets[i] for i in others])
        shared = sets[x][np.minimum(np.searchsorted(sets[x], every), sizes[x] - 1)] == every
        common = np.add.reduceat(shared, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        return common >= least_overlap(sizes[x] + sizes[others])

    return _star_links(np.concatenate(nodes), similar)


def _star_links(nodes: np.ndarray, similar) -> pa.Table:
    """Link every node to the first of its component under ``similar(one, others)``."""
    first, waiting = np.full(len(nodes), -1), np.arange(len(nodes))
    while len(waiting):
        seed, waiting = waiting[0], waiting[1:]
        first[seed], reached = seed, [seed]
        while reached and len(waiting):
            near = similar(reached.pop(), waiting)
            first[waiting[near]] = seed
            reached += waiting[near].tolist()
            waiting = waiting[~near]
    linked = np.flatnonzero(first != np.arange(len(first)))
    return pa.table({"a": nodes[linked], "b": nodes[first[linked]]})


def run_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of similar documents in the ``documents`` table."""
    return join_similar(spark.read.parquet(table_path(data_dir, "documents")))
