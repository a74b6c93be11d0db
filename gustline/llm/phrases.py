"""Mine collocations: phrases whose words keep company far more often than chance.

Counts come from the longest windows alone. Every word position of a text opens one
window of five words, padded where its piece of text ends; a ROLLUP over the window's
columns then sums the windows that begin alike, which counts every shorter phrase too.

A phrase is never more frequent than the words, pairs and triples in it. So a first pass
counts these by their hashes, and windows end before a run that is too rare. It leaves a
screen of fixed size; what that lets pass needlessly makes a window longer, and changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.lineage import saved
from gustline.llm.screens import SCREEN_BITS, passes, screen_of
from gustline.llm.wordhash import hash_words, mix, text_slices
from gustline.sources.tables import table_path

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"
#: Text that a task holds as words at a time, and windows that it hands on together.
SLICE_BYTES = 1 << 20
ROWS_A_BATCH = 50_000
WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]

_NEWLINE = 10
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[*b".,;:!?", 11, 12, 13]] = _NEWLINE


def _folded(texts: pa.Array) -> pa.Array:
    """Lower-case A-Z and turn every mark that ends a piece into a line break."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, values = texts.buffers()
    data = _FOLD[np.frombuffer(values, np.uint8)] if values else np.zeros(0, np.uint8)
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, offsets, pa.py_buffer(data)], offset=texts.offset)


class _Text:
    """The words of a batch: language, hash (different in every language), and whether the next word is in the same piece."""

    def __init__(self, part: pa.RecordBatch):
        self.words = hash_words(_folded(part.column("text")))
        langs = part.column("lang").dictionary_encode()
        self.langs, per_word = langs.dictionary, np.repeat(langs.indices.to_numpy(), np.diff(self.words.first))
        salts = hash_words(langs.dictionary).hashes if len(langs.dictionary) else np.zeros(0, np.uint64)
        self.lang = per_word
        self.hashes = mix(self.words.hashes + np.uint64(3) * salts[per_word]) if len(per_word) else self.words.hashes
        breaks = np.append(0, np.cumsum(self.words.data == _NEWLINE))
        self.joined = np.zeros(len(per_word), dtype=bool)
        self.joined[:-1] = breaks[self.words.starts[1:]] == breaks[self.words.ends[:-1]]
        last = self.words.first[1:] - 1
        self.joined[last[last >= 0]] = False

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """For each word a hash of it and those after it, ``size`` in all, and whether they are in one piece."""
        hashes, whole = self.hashes.copy(), np.ones(len(self.hashes), dtype=bool)
        for k in range(1, size):
            whole[len(whole) - k:] = False
            whole[:len(whole) - k] &= self.joined[k - 1:len(whole) - 1]
            hashes[:len(whole) - k] = mix(hashes[:len(whole) - k] * np.uint64(3) + self.hashes[k:])
        return hashes, whole


def _short_runs(text: _Text) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For runs of one to three words, a 48-bit key for each word's run and whether it is in one piece."""
    found = {}
    for size in (1, 2, 3):
        hashes, whole = text.runs(size)
        found[size] = hashes >> np.uint64(16), whole
    return found


def _frequent_runs(docs: DataFrame, min_count: int) -> Broadcast:
    """A screen for the runs of one to three words that occur at least ``min_count`` times."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, size=SLICE_BYTES):
                for keys, whole in _short_runs(_Text(part)).values():
                    keys, counts = np.unique(keys[whole], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["run", "n"])

    counted = docs.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    return screen_of(counted.where(F.col("n") >= min_count).select((F.col("run") % SCREEN_BITS).cast("int").alias("bit")))


def longest_windows(docs: DataFrame, min_count: int) -> DataFrame:
    """``lang`` and ``w1`` to ``w5``: the padded window of every word.

    A window that opens with a rare word is all padding: it counts for its language only.
    """
    frequent = _frequent_runs(docs, min_count)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, size=SLICE_BYTES):
                text = _Text(part)
                yield from _spelled_windows(text, _window_sizes(text, frequent))

    return docs.mapInArrow(windows, ", ".join(["lang string", *(f"{w} string" for w in WORDS)]))


def _window_sizes(text: _Text, screen: Broadcast) -> np.ndarray:
    """How many words the window of each word holds before its padding."""
    n = len(text.hashes)
    frequent = {size: whole & passes(screen, keys) for size, (keys, whole) in _short_runs(text).items()}
    going = frequent[1].copy()
    sizes = going.astype(np.int64)
    for k in range(1, LONGEST):
        # The last two or three words of the longer window must be frequent together.
        run = frequent[min(k + 1, 3)]
        back = max(k - 2, 0)
        going[n - back:] = False
        going[:n - back] &= run[back:]
        sizes += going
    return sizes


def _spelled_windows(text: _Text, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    _, example, number = np.unique(text.words.hashes, return_index=True, return_inverse=True)
    data, spans = text.words.data.tobytes(), zip(text.words.starts[example].tolist(), text.words.ends[example].tolist())
    spelled = pa.array([data[a:b] for a, b in spans], pa.binary()).cast(pa.string())
    number = np.append(number, np.zeros(LONGEST, dtype=number.dtype))
    for at in range(0, len(sizes), ROWS_A_BATCH):
        part = sizes[at:at + ROWS_A_BATCH]
        columns = [spelled.take(pa.array(number[at + k:at + k + len(part)], mask=part <= k)) for k in range(LONGEST)]
        yield pa.RecordBatch.from_arrays([text.langs.take(pa.array(text.lang[at:at + ROWS_A_BATCH])), *columns], names=["lang", *WORDS])


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``n`` for phrases of up to five words that occur ``min_count`` times or more.

    The row of size 0 holds a language's number of words, whatever it is.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.col("text").cast("string").alias("text"))
    windows = longest_windows(texts, min_count).groupBy("lang", *WORDS).agg(F.count("*").alias("n"))
    sums = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("level"))
    size = F.lit(LONGEST) - F.bit_count("level")
    last = F.element_at(F.array(F.lit(""), *WORDS), size + 1)
    return (sums.where(F.col("level") < 2 ** LONGEST).withColumn("size", size)
            .where((F.col("size") == 0) | ((F.col("n") >= min_count) & last.isNotNull()))
            .select("lang", "size", F.concat_ws(" ", *WORDS).alias("phrase"), "n"))


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language in ``docs`` (``text``, ``lang``).

    A phrase has two to five words between two marks of ``.,;:!?`` or line breaks, with A-Z
    in lower case. It is cut in two where that explains it best: ``score`` is 1000
    times its count ``a`` over the count expected from those of its parts, ``l`` and ``r``,
    among the language's ``n`` words. Phrases that always occur inside one longer phrase
    are left out. Ties go to the more frequent, then to the first in byte order.

    Null texts have no words and a null ``lang`` is ``und``; repeated rows count again,
    other columns are ignored, and an empty table gives no rows.
    """
    counted = saved(count_phrases(docs, min_count))
    totals = counted.where("size = 0").select("lang", F.col("n").alias("total"))
    phrases = counted.where("size > 0").select("lang", "size", "phrase", F.col("n").alias("a"))
    longer = phrases.where("size > 2")
    inner = longer.select("lang", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    # A longer phrase that holds all occurrences leaves none for one of a size between.
    free = phrases.where("size > 1").join(inner.distinct(), ["lang", "phrase", "a"], "left_anti")
    parts = phrases.select("lang", "phrase", "a")
    cuts = (free.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("head", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("tail", F.expr("substring_index(phrase, ' ', k - size)"))
            .join(parts.toDF("lang", "head", "l"), ["lang", "head"]).join(parts.toDF("lang", "tail", "r"), ["lang", "tail"])
            .join(totals, "lang"))
    exact = [F.col(c).cast("decimal(16,0)") for c in ("a", "total", "l", "r")]
    cuts = cuts.withColumn("over", F.lit(1000).cast("decimal(4,0)") * exact[0] * exact[1]).withColumn("under", exact[2] * exact[3])
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(
        F.expr("over div under").alias("score"), "k", "l", "r", "total")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                    F.col("cut.total").alias("n"), "cut.score"))


def run_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of each language in the ``documents`` table."""
    return mine_phrases(spark.read.parquet(table_path(data_dir, "documents")))
