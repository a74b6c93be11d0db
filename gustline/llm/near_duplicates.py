"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

A text is the set of its distinct five-word shingles, A-Z folded to lower
case; a shorter text is one shingle. Two texts are near duplicates when their
sets have a Jaccard similarity of at least 0.75, and documents that such links
connect form one component.

1. Equal sets become one node, so copies cost nothing further.
2. A node's signature holds the smallest of 64 seeded hashes of its set. The
   node is posted under each coordinate-value pair that another node has too.
3. Similar sets agree on at least 34 coordinates. Nodes with fewer shared
   pairs are skipped, and the others post only their rarest pairs: two nodes
   with 34 pairs in common always meet in that prefix.
4. Posting lists merge around their most central node, and each merged block is
   confirmed on full sets. Blocks have a bounded size; a list too large for one
   is cut into several, and what is still apart is compared across them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.components import connected_components
from gustline.llm.lineage import saved
from gustline.llm.wordhash import hash_words, mix, text_slices, windows
from gustline.sources.tables import table_path

SHINGLE_WORDS = 5
#: Least similarity of a link, in percent.
MIN_PERCENT = 75
COORDINATES = 64
#: A pair exactly at the threshold agrees on 48 of 64 coordinates on average and on fewer than 34 once in 30,000 times.
MIN_COLLISIONS = 34
#: Shingles that one block holds in memory, about 24 bytes each.
BLOCK_SHINGLES = 2_000_000

_SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64))
_FACTORS, _SHIFTS = _SEEDS[:COORDINATES] | np.uint64(1), _SEEDS[COORDINATES:]


def shingles(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles."""
    return np.unique(windows(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def set_key(hashes: np.ndarray) -> bytes:
    """A 128-bit name for a set of hashes."""
    low, high = hashes.sum(dtype=np.uint64), mix(hashes ^ _SHIFTS[0]).sum(dtype=np.uint64)
    return np.array([low, high + np.uint64(len(hashes))], dtype="<u8").tobytes()


def signature(hashes: np.ndarray) -> np.ndarray:
    """For each coordinate, the smallest of its seeded hashes over a non-empty set."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096]
        np.minimum(least, (part[None, :] * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1), out=least)
    # A minimum is small, so its high bits are mostly zero; the low ones tell minima apart.
    return least.astype(np.uint32).view(np.int32)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            words = hash_words(part.column("text"), lower=True)
            sets = [shingles(words.of(i)) for i in range(len(words))]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("row_key"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_key(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([signature(s) if len(s) else None for s in sets], pa.list_(pa.int32())),
            ], names=["doc_id", "row_key", "n_shingles", "node", "signature"])


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Assign every document to its component of near duplicates.

    Needs the columns ``doc_id`` (long) and ``text``; others are ignored. Returns
    one row for each input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id in the component) and ``kept`` (whether the row has that id).
    A null, empty or blank text has no shingles and is a component of its own.
    Repeated rows are copies of one another. Null ids take part but never name a
    component, unless it has no other.
    """
    placed = _placed(docs)
    return placed.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each component, with all its columns: the one with the smallest doc_id.

    Rows whose text has no shingles all stay, but identical rows become one. Of
    different texts under that id, the one with the smallest hash stays.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("row_key"))
    placed = _placed(docs)
    first = placed.where("root is not null").groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")).select("first.row_key")
    chosen = first.union(placed.where("root is null").select("row_key"))
    return keyed.join(chosen, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def _placed(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, ``row_key``, ``n_shingles``, ``component_id``, and ``root``, the component's own name."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("row_key", F.xxhash64("doc_id", "text"))
    rows = saved(texts.mapInArrow(
        _signatures, "doc_id long, row_key long, n_shingles long, node binary, signature array<int>"))
    nodes = (rows.where("node is not null").groupBy("node")
             .agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"),
                  F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")))
    members = saved(_posted_members(nodes))
    links = _links(members, nodes.select("node", "row_key", "n_shingles"), texts.select("row_key", "text"))
    roots = connected_components(links)
    named = (nodes.select("node", "first_id").join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    names = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_node = named.join(names, "root").select("node", "root", "component_id")
    return (rows.drop("signature").join(by_node, "node", "left").drop("node")
            .withColumn("component_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))))


def _posted_members(nodes: DataFrame) -> DataFrame:
    """(``pivot``, ``node``): each posting list merged around its most central node."""
    pairs = nodes.select("node", F.posexplode("signature").alias("coordinate", "value")).select(
        "node", (F.shiftleft(F.col("coordinate").cast("long"), 32) + F.col("value")).alias("pair"))
    shared = pairs.groupBy("pair").agg(F.count("*").alias("holders")).where("holders > 1")
    owned = (pairs.join(shared, "pair").groupBy("node")
             .agg(F.array_sort(F.collect_list(F.struct("holders", "pair"))).alias("pairs"))
             .where(F.size("pairs") >= MIN_COLLISIONS))
    centrality = F.aggregate("pairs", F.lit(0.0), lambda total, p: total + F.log(p["holders"].cast("double")))
    posted = saved(owned.select("node", centrality.alias("centrality"), F.explode(
        F.slice("pairs", 1, F.size("pairs") - (MIN_COLLISIONS - 1))).alias("pair")).select("node", "centrality", "pair.pair"))
    lists = (posted.groupBy("pair").agg(F.max(F.struct("centrality", "node")).alias("top"), F.count("*").alias("length"))
             .where("length > 1").select("pair", F.col("top.node").alias("pivot")))
    return posted.join(lists, "pair").select("pivot", "node").distinct()


def _links(members: DataFrame, nodes: DataFrame, texts: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Links (``a``, ``b``) that connect all members of a merged list whose sets are similar."""
    posted = nodes.join(members.select("node").distinct(), "node")
    with_text = saved(posted.join(texts, "row_key").drop("row_key"))
    sized = members.join(nodes.select("node", "n_shingles"), "node")
    parts = sized.groupBy("pivot").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("parts"))
    dealt = members.join(parts, "pivot").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    # The pivot joins every part of its list, so that the parts hang together.
    pivots = parts.where("parts > 1").select("pivot", F.col("pivot").alias("node"), "parts", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    blocks = dealt.union(pivots).select("pivot", "part", "node").distinct().join(with_text, "node")
    links = saved(blocks.groupBy("pivot", "part").applyInArrow(_link_block, "a binary, b binary"))
    large = parts.where("parts > 1")
    if large.isEmpty():
        return links
    return links.union(_links_across(dealt.join(large.select("pivot"), "pivot", "left_semi"), connected_components(links),
                                     with_text, block_shingles))


def _links_across(dealt: DataFrame, roots: DataFrame, with_text: DataFrame, block_shingles: int) -> DataFrame:
    """Links between different parts of large lists, for members not yet connected to their pivot."""
    root_of_pivot = roots.select(F.col("node").alias("pivot"), F.col("root").alias("pivot_root"))
    placed = (dealt.join(roots, "node", "left").join(root_of_pivot, "pivot", "left")
              .withColumn("apart", F.coalesce("root", "node") != F.coalesce("pivot_root", "pivot")))
    apart = placed.where("apart").join(with_text.select("node", "n_shingles"), "node")
    shares = apart.groupBy("pivot").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("shares"))
    def upto(n):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    asked = (placed.where("apart").join(shares, "pivot").withColumn("share", F.pmod(F.xxhash64("node", F.lit(1)), "shares"))
             .select("pivot", "node", "share", upto("parts").alias("part")))
    others = placed.join(shares, "pivot").select("pivot", "node", upto("shares").alias("share"), "part")
    blocks = asked.union(others).distinct().join(with_text, "node")
    return saved(blocks.groupBy("pivot", "part", "share").applyInArrow(_link_block, "a binary, b binary"))


def _link_block(block: pa.Table) -> pa.Table:
    nodes, sets = [], []
    for batch in block.select(["node", "text"]).combine_chunks().to_batches():
        for part in text_slices(batch):
            words = hash_words(part.column("text"), lower=True)
            nodes += part.column("node").to_pylist()
            sets += [shingles(words.of(i)) for i in range(len(words))]
    first = first_similar(sets)
    linked = np.flatnonzero(first != np.arange(len(first)))
    return pa.table({"a": pa.array([nodes[i] for i in linked], pa.binary()),
                     "b": pa.array([nodes[first[i]] for i in linked], pa.binary())})


def first_similar(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the first set of its component under links of ``MIN_PERCENT`` similarity.

    An inverted index over the sets not reached yet gives one set's exact
    intersections with all of them at once.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    first = np.full(len(sets), -1)
    index, waiting = _Index(sets, np.arange(len(sets))), len(sets)
    for seed in np.argsort(-index.overlaps_with_all(), kind="stable"):
        if first[seed] >= 0:
            continue
        first[seed], waiting, reached = seed, waiting - 1, [seed]
        while reached and waiting:
            x = reached.pop()
            if 2 * waiting < len(index.members):
                index = _Index(sets, np.flatnonzero(first < 0))
            common = index.common(sets[x])
            near = 100 * common >= MIN_PERCENT * (sizes[x] + sizes[index.members] - common)
            new = index.members[near]
            new = new[first[new] < 0]
            first[new] = seed
            waiting -= len(new)
            reached += new.tolist()
    return first


class _Index:
    """Which of ``members`` hold a hash."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        self.members = members
        hashes = np.concatenate([sets[i] for i in members]) if len(members) else np.zeros(0, np.uint64)
        owners = np.repeat(np.arange(len(members)), [len(sets[i]) for i in members])
        order = np.argsort(hashes, kind="stable")
        self.owners = owners[order]
        self.values, self.begins = np.unique(hashes[order], return_index=True)
        self.ends = np.append(self.begins[1:], len(hashes))

    def common(self, hashes: np.ndarray) -> np.ndarray:
        """Size of the intersection with each member."""
        at = np.minimum(np.searchsorted(self.values, hashes), len(self.values) - 1)
        at = at[self.values[at] == hashes]
        counts = self.ends[at] - self.begins[at]
        places = np.arange(counts.sum()) + np.repeat(self.begins[at] - np.cumsum(counts) + counts, counts)
        return np.bincount(self.owners[places], minlength=len(self.members))

    def overlaps_with_all(self) -> np.ndarray:
        """For each member, how many hashes it shares with all, counted with repetition."""
        weights = np.repeat(self.ends - self.begins, self.ends - self.begins)
        return np.bincount(self.owners, weights=weights, minlength=len(self.members))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of near duplicates over the ``documents`` table."""
    return find_near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
