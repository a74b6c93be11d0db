"""Language identification by known words first, then by shorter and shorter letter sequences.

A word that the model knows votes with its log frequency in each language. An
unknown word votes with its letter sequences of the greatest length that the
model knows any of: four letters, then three, two and one. The language with the
highest total wins, and its share of the probability is the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.lineage import saved
from gustline.sources.tables import table_path

LONGEST = 4
#: The model is fitted on about so many texts of each language, chosen by the hash of their text.
TEXTS_PER_LANGUAGE = 2_000
#: Share of a text that the model must know for its language to count as identified.
LEAST_KNOWN = 0.25
REMEMBERED_WORDS = 300_000
UNDETERMINED = "und"

_WORD = regex.compile(r"\p{L}+")


@dataclass
class LanguageModel:
    """Log frequencies by language: of words, and of letter sequences by length."""

    languages: list[str]
    words: dict[str, np.ndarray]
    sequences: list[dict[str, np.ndarray]]
    known: dict[str, int] = field(default_factory=dict, repr=False)
    votes: np.ndarray | None = field(default=None, repr=False)
    shares: dict[str, float] = field(default_factory=dict, repr=False)

    def vote(self, word: str) -> np.ndarray:
        """A word's log frequency in each language."""
        if word in self.words:
            return self.words[word]
        marked = f" {word} "
        for n in range(LONGEST, 0, -1):
            table = self.sequences[n]
            if found := [v for i in range(len(marked) - n + 1) if (v := table.get(marked[i:i + n])) is not None]:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and its share of the probability; ``und`` and 0 without letters."""
        words = _WORD.findall((text or "").lower())
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        if self.votes is None or len(self.known) > REMEMBERED_WORDS:
            self.known, self.votes = {}, np.zeros((1024, len(self.languages)))
        for word in words:
            if word not in self.known:
                place = self.known[word] = len(self.known)
                if place == len(self.votes):
                    self.votes = np.concatenate([self.votes, np.zeros_like(self.votes)])
                self.votes[place] = self.vote(word)
        total = self.votes[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(axis=0)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())

    def known_share(self, text: str | None) -> float:
        """How much of a text the model knows, from 0 to 1: the mean over its words.

        An unknown word counts by the share of its four-letter sequences that are known.
        """
        words = _WORD.findall((text or "").lower())
        if len(self.shares) > REMEMBERED_WORDS:
            self.shares.clear()
        for word in words:
            if word not in self.shares:
                marked = f" {word} "
                parts = [marked[i:i + LONGEST] for i in range(max(1, len(marked) - LONGEST + 1))]
                table = self.sequences[min(LONGEST, len(marked))]
                self.shares[word] = 1.0 if word in self.words else sum(p in table for p in parts) / len(parts)
        return sum(map(self.shares.__getitem__, words)) / len(words) if words else 0.0

    def identify(self, text: str | None) -> str:
        """The predicted language, or ``und`` where the model knows too little of the text to tell."""
        return self.predict(text)[0] if self.known_share(text) >= LEAST_KNOWN else UNDETERMINED


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit on ``text`` and ``lang``; rows with a null in either are left out.

    Texts are counted on the cluster, and the driver gets every repeated word and
    every letter sequence of the chosen texts. Without labelled texts every prediction is ``und``.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], {}, [{} for _ in range(LONGEST + 1)])
    languages = sorted(sizes)
    share = F.create_map(*[x for lang in languages for x in (F.lit(lang), F.lit(TEXTS_PER_LANGUAGE / sizes[lang]))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    columns = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    words = saved(chosen.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("item")).where("item <> ''")
             .groupBy("lang", "item").agg(F.count("*").alias("n")).groupBy("item").agg(*columns))

    def log_frequencies(counts: DataFrame) -> dict[str, np.ndarray]:
        every = counts.collect()
        table = np.array([r[1:] for r in every], dtype=float).reshape(-1, len(languages)) + 0.5
        return dict(zip([r[0] for r in every], np.log(table / table.sum(axis=0))))

    marked = words.withColumn("item", F.concat(F.lit(" "), "item", F.lit(" ")))
    sums = [F.sum(f"n{i}").alias(f"n{i}") for i in range(len(languages))]
    sequences = [{}]
    for n in range(1, LONGEST + 1):
        cut = F.transform(F.sequence(F.lit(1), F.length("item") - (n - 1)), lambda i: F.substring(F.col("item"), i, F.lit(n)))
        parts = marked.where(F.length("item") >= n).select(F.explode(cut).alias("item"), *[f"n{i}" for i in range(len(languages))])
        sequences.append(log_frequencies(parts.groupBy("item").agg(*sums)))
    return LanguageModel(languages, log_frequencies(words.where(
        sum(F.col(f"n{i}") for i in range(len(languages))) > 1)), sequences)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``, from its text alone.

    A null text, or one without letters, is ``und`` with score 0. Ties go to the
    language that comes first by name.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.select("doc_id", _predictor(docs, model)("text").alias("found")).select(
        "doc_id", F.col("found.lang").alias("lang_pred"), "found.score")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that the model knows, with that language as ``lang``.

    Texts in other languages or scripts, of which it knows hardly any word or letter sequence,
    go, and so do null texts and texts without letters. All other columns and repeated rows stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def identify(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([sent.value.identify(t) for t in texts], dtype=object)

    # Called nondeterministic so that Spark identifies each text once, not again for the filter.
    identified = docs.withColumn("lang", identify.asNondeterministic()(F.col("text").cast("string")))
    return identified.where(F.col("lang") != UNDETERMINED)


def _predictor(docs: DataFrame, model: LanguageModel):
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            yield pd.DataFrame([sent.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict


def run_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of ``documents``, learning from three quarters of them; the rest is held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predicted = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predicted.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
