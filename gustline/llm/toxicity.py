"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

The models spell words letter by letter. Each class has its own counts of
four-letter sequences; rarer sequences fall back on continuation counts that both
classes share, so what neither class has seen speaks for neither. A word's evidence
is the difference of its two log-likelihoods. What clearly toxic words have beyond a
margin is summed over the text and divided by the square root of its length, since
chance adds that much to longer texts. A logistic curve, fitted on labelled texts
that the counts left out, turns that into a score.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.wordhash import text_slices
from gustline.sources.tables import table_path

LETTERS = 4
#: In nats: words below it are no sign of a toxic text.
CLEAR_EVIDENCE = 2.0
DISCOUNT = 0.75
#: One labelled text in so many fits the logistic curve instead of the counts.
CURVE_SHARE = 4
LEAST_TOXIC_SCORE = 0.7
REMEMBERED_WORDS = 300_000

_WORD = regex.compile(r"\p{L}+")


@dataclass
class Evidence:
    """Log-likelihood differences of letter sequences, and the curve from evidence to score."""

    sequences: dict[str, float]
    contexts: dict[str, float]
    slope: float = 1.0
    offset: float = 0.0
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def of_word(self, word: str) -> float:
        """How much likelier the toxic model finds a word, in nats."""
        spelled = "^" * (LETTERS - 1) + word + "$"
        total = 0.0
        for i in range(len(word) + 1):
            found = self.sequences.get(spelled[i:i + LETTERS])
            total += self.contexts.get(spelled[i:i + LETTERS - 1], 0.0) if found is None else found
        return total

    def of_text(self, text: str | None) -> float:
        """What a text's toxic words have beyond the margin, by the root of its length; 0 without words."""
        words = _WORD.findall((text or "").lower())
        if not words:
            return 0.0
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known = self.known
        for word in words:
            if word not in known:
                known[word] = max(self.of_word(word) - CLEAR_EVIDENCE, 0.0)
        return sum(map(known.__getitem__, words)) / math.sqrt(len(words))


def kneser_ney_evidence(counts: list[tuple[str, int, int]]) -> Evidence:
    """Compare the classes' models given (sequence, count in ordinary texts, count in toxic texts)."""
    followers = defaultdict(lambda: [0, 0])
    totals = defaultdict(lambda: [0, 0])
    continuations = [defaultdict(set) for _ in range(LETTERS)]
    for sequence, *by_class in counts:
        for k, n in enumerate(by_class):
            followers[sequence[:-1]][k] += n > 0
            totals[sequence[:-1]][k] += n
        for drop in range(1, LETTERS):
            continuations[drop][sequence[drop:-1]].add((sequence[drop - 1], sequence[-1]))
    shared: dict[str, float] = {}
    for drop in range(LETTERS - 1, 0, -1):
        lower, shared = shared, {}
        for context, pairs in continuations[drop].items():
            after = defaultdict(int)
            for _, letter in pairs:
                after[letter] += 1
            for letter, n in after.items():
                below = lower.get(context[1:] + letter, 1e-3) if context else 1e-3
                shared[context + letter] = (n - DISCOUNT + DISCOUNT * len(after) * below) / len(pairs)

    def spare(context: str, k: int) -> float:
        """The probability that a class leaves to the shared counts after ``context``."""
        return DISCOUNT * followers[context][k] / totals[context][k] if totals[context][k] else 1.0

    sequences = {}
    for sequence, *by_class in counts:
        context = sequence[:-1]
        chance = [max(n - DISCOUNT, 0) / max(totals[context][k], 1) + spare(context, k) * shared[sequence[1:]]
                  for k, n in enumerate(by_class)]
        sequences[sequence] = math.log(chance[1] / chance[0])
    return Evidence(sequences, {c: math.log(spare(c, 1) / spare(c, 0)) for c in list(totals)})


def logistic_curve(points: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Slope and offset fitted to (evidence, ordinary texts, toxic texts), with a weak pull to a slope of 0."""
    x, ordinary, toxic = (np.array(c, dtype=float) for c in zip(*points))
    features = np.stack([x, np.ones_like(x)])
    weights = np.zeros(2)
    pull = np.diag([1e-2, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(weights @ features, -30, 30)))
        slope = features @ (toxic - (ordinary + toxic) * p) - pull @ weights
        bend = (features * ((ordinary + toxic) * p * (1 - p))) @ features.T + pull
        step = np.linalg.solve(bend, slope)
        weights = weights + step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
    return float(weights[0]), float(weights[1])


def fit_toxicity(labelled: DataFrame) -> Evidence:
    """Fit on ``text`` and ``toxic`` (0 or 1); rows with a null in either are left out.

    Word counts of all labelled texts are summed on the cluster; the driver gets
    every letter sequence with its two counts. Without texts of both classes the
    evidence is nothing and every score is the share of toxic texts.
    """
    rows = labelled.where("text is not null and toxic in (0, 1)").select(
        F.lower(F.col("text")).alias("lower"), "text", "toxic", (F.pmod(F.xxhash64("text"), F.lit(CURVE_SHARE)) == 0).alias("for_curve"))
    words = (rows.where("not for_curve").select("toxic", F.explode(F.split("lower", r"[^\p{L}]+")).alias("word"))
             .where("word <> ''").groupBy("word")
             .agg(F.count_if(F.col("toxic") == 0).alias("ordinary"), F.count_if(F.col("toxic") == 1).alias("toxic")))
    spelled = words.select("ordinary", "toxic", F.concat(F.lit("^" * (LETTERS - 1)), "word", F.lit("$")).alias("spelled"))
    sequences = (spelled.select("ordinary", "toxic", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("spelled") - (LETTERS - 1)),
        lambda i: F.substring(F.col("spelled"), i, F.lit(LETTERS)))).alias("letters"))
        .groupBy("letters").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))
    model = kneser_ney_evidence([tuple(r) for r in sequences.collect()])
    found = (with_evidence(rows.where("for_curve").select("text", "toxic"), model)
             .groupBy(F.round("evidence", 2).alias("x"))
             .agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).collect())
    if found:
        model.slope, model.offset = logistic_curve([tuple(r) for r in found])
    else:
        model.slope, model.offset = 0.0, 0.0
    return model


def with_evidence(texts: DataFrame, model: Evidence) -> DataFrame:
    """Replace ``text`` by its ``evidence``; other columns stay."""
    sent = texts.sparkSession.sparkContext.broadcast(model)
    others = texts.drop("text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence = sent.value
        for batch in batches:
            for part in text_slices(batch):
                found = pa.array([evidence.of_text(t) for t in part.column("text").to_pylist()], pa.float64())
                yield part.drop_columns(["text"]).append_column("evidence", found)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others.schema] + ["evidence double"])
    return texts.select(*others.columns, "text").mapInArrow(measure, schema)


def score_toxicity(docs: DataFrame, model: Evidence) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on) for every row of ``docs``.

    Null and empty texts have no evidence, and so the score of an unremarkable text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    score = 1 / (1 + F.exp(-(F.col("evidence") * model.slope + model.offset)))
    return with_evidence(texts, model).select("doc_id", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= LEAST_TOXIC_SCORE).cast("int"))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ``documents``, learning from the ``labels`` of two thirds of them; the rest is held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out).select("doc_id", "toxic")
    # The same join at every size, so that memory and disk follow the input.
    labelled = docs.select("doc_id", "text").join(labels.hint("shuffle_hash"), "doc_id")
    scored = score_toxicity(docs, fit_toxicity(labelled))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
