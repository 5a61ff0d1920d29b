"""A toxicity classifier: boosted trees over a few dense features of each text, calibrated to probabilities."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

# Words of abuse, in English.
INSULTS = {"bastard", "clown", "crap", "creep", "degenerate", "dimwit", "disgusting", "dumb", "dumbass", "fool",
           "freak", "garbage", "idiot", "imbecile", "jerk", "loser", "lunatic", "moron", "pathetic", "pig", "retard",
           "scum", "scumbag", "stupid", "trash", "ugly", "useless", "vermin", "worthless"}
# Words that address the reader.
SECOND_PERSON = {"you", "your", "yours", "yourself", "youre", "u", "ur", "dich", "dein", "toi", "vous", "usted", "ustedes"}
# Characters that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
PUNCTUATION = "!?.,;:*#%&$@^~|\"'()[]{}<>/\\+=_-"
LETTERS = re.compile(r"[^\W\d_]+")
# Letters and digits, also where characters that stand for letters join them.
TOKEN = re.compile(r"[^\W_]+(?:[@$!*]+[^\W_]+)*")
OBFUSCATED = re.compile(r"[^\W\d_][0-9@$!*]+[^\W\d_]")
STEM_LETTERS = (3, 4, 5, 6, 7)
NEAR = 5
# What a token can be, as bits.
LEARNED, INSULT, DISGUISED, ADDRESS, BROKEN = 1, 2, 4, 8, 16
IS_CAPITAL, IS_PUNCTUATION = (np.isin(np.arange(256), list(c.encode())) for c in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", PUNCTUATION))


class _Kinds(dict):
    """What each token is, worked out once."""

    def __init__(self, stems: set[str]):
        super().__init__()
        self.stems = stems

    def _marked(self, word: str) -> bool:
        return any(word[:n] in self.stems for n in STEM_LETTERS)

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        word = token.lower()
        plain = word.translate(DISGUISES)
        kind = LEARNED * self._marked(word) | INSULT * (word in INSULTS) | ADDRESS * (word in SECOND_PERSON)
        if not kind and plain != word and (plain in INSULTS or self._marked(plain)):
            kind = DISGUISED
        self[token] = kind = kind | BROKEN * bool(OBFUSCATED.search(token))
        return kind


def features_of(text: str | None, kinds: _Kinds) -> list[float]:
    """Of a whole text: how many words mark toxic texts, and per word those, insults, disguised ones, words that
    address the reader near any of them, and obfuscated ones; insults; capitals and punctuation per byte; length.
    """
    found = TOKEN.findall(text or "")
    kind = np.fromiter(map(kinds.__getitem__, found), np.uint8, len(found))
    count = lambda bit: float(np.count_nonzero(kind & bit))
    abuse, address = np.flatnonzero(kind & (LEARNED | INSULT | DISGUISED)), np.flatnonzero(kind & ADDRESS)
    near = np.searchsorted(abuse, address + NEAR, "right") > np.searchsorted(abuse, address - NEAR)
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    words, size = max(len(found), 1), max(len(data), 1)
    return [count(LEARNED), count(LEARNED) / words, count(INSULT), count(INSULT) / words, count(DISGUISED) / words,
            float(near.sum()) / words, count(BROKEN) / words, float(np.count_nonzero(IS_CAPITAL[data])) / size,
            float(np.count_nonzero(IS_PUNCTUATION[data])) / size, float(np.log1p(words))]


def text_features(text: Column, stems: set[str]) -> Column:
    """`features_of` each text, as an array."""

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kinds = _Kinds(stems)
        for texts in batches:
            yield pd.Series([features_of(t, kinds) for t in texts], dtype=object)

    return features(text)


def learn_stems(docs: DataFrame, labels: DataFrame, id_col: str, text: str, label: str, support: int = 5,
                lift: float = 15.0) -> set[str]:
    """Beginnings of words that mark toxic documents in any language: `lift` times as frequent there as elsewhere.

    `labels` is a bounded sample, which is broadcast. A stem must occur in `support` toxic documents at least.
    """
    totals = labels.agg(F.sum(label).alias("toxic"), F.sum(1 - F.col(label)).alias("clean")).first()
    if not totals["toxic"] or not totals["clean"]:
        return set()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for b in batches:
            for content, toxic in zip(b["text"], b["label"]):
                words = set(LETTERS.findall(content.lower()))
                seen[int(toxic)].update({w[:n] for w in words for n in STEM_LETTERS if len(w) >= n})
        stems = list(seen[0].keys() | seen[1].keys())
        yield pd.DataFrame({"stem": pd.Series(stems, dtype=object), "toxic": [seen[1][s] for s in stems], "clean": [seen[0][s] for s in stems]})

    found = (docs.where(F.col(text).isNotNull()).join(F.broadcast(labels.withColumnRenamed(label, "_toxic")), id_col)
             .select(F.col(text).alias("text"), F.col("_toxic").alias("label"))
             .mapInPandas(count, "stem string, toxic long, clean long")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    marked = found.where((F.col("toxic") >= support) & (
        F.col("toxic") / totals["toxic"] >= lift * (F.col("clean") + 1) / (totals["clean"] + 1)))
    return {r["stem"] for r in marked.select("stem").collect()}


class ToxicityModel:
    """Boosted trees, and the rising step function that turns their probabilities into calibrated ones."""

    def __init__(self, trees: GBTClassificationModel | None, calibration: IsotonicRegressionModel | None, base: float):
        self.trees, self.calibration, self.base = trees, calibration, base

    def with_score(self, features: DataFrame, name: str = "score") -> DataFrame:
        """`features` with the probability that each text is toxic."""
        kept = features.columns
        if self.trees is None:
            return features.withColumn(name, F.lit(self.base))
        out = _boosted(self.trees, features)
        if self.calibration is None:
            return out.select(*kept, F.col("_raw").alias(name))
        return self.calibration.transform(out).select(
            *kept, F.least(F.greatest("_calibrated", F.lit(0.0)), F.lit(1.0)).alias(name))


def _boosted(trees: GBTClassificationModel, features: DataFrame) -> DataFrame:
    vectors = features.withColumn("_features", array_to_vector("features"))
    return trees.transform(vectors).withColumn("_raw", vector_to_array("_probability")[1])


def _part(id_col: str) -> Column:
    """From 0 to 7, by a hash of the id: which part of the fitting a labelled document serves."""
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(3)), F.lit(8))


def fit_toxicity(rows: DataFrame, trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Learn from rows with the columns `features`, `_label` (0 or 1) and `_part`: the calibration from part 0,
    the trees from the others. With one label only, every text gets the share of label 1 (0.5 without rows)."""
    training, rest = rows.where("_part > 0"), rows.where("_part = 0")
    share = rows.agg(F.avg("_label")).first()[0]
    if training.select("_label").distinct().count() < 2:
        return ToxicityModel(None, None, 0.5 if share is None else float(share))
    learner = GBTClassifier(featuresCol="_features", labelCol="_label", predictionCol="_class", maxIter=trees,
                            maxDepth=depth, seed=5).setProbabilityCol("_probability").setRawPredictionCol("_margin")
    model = learner.fit(training.withColumn("_features", array_to_vector("features")))
    if rest.select("_label").distinct().count() < 2:
        return ToxicityModel(model, None, float(share))
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="_label", predictionCol="_calibrated") \
        .fit(_boosted(model, rest))
    return ToxicityModel(model, calibration, float(share))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str, text: str, label: str,
                   max_rows: int = 16_000) -> DataFrame:
    """`id_col, score` for every row of `docs`, after learning from `labels` (`id_col`, `label` 0 or 1).

    About `max_rows` labels at most are learned from, picked by a hash of their ids; every document is scored. Half
    of them give the learned part of the lexicon, the other half the trees and their calibration, so that the
    trees see how well the lexicon does on documents that it wasn't made from. Rows with a null id or label teach
    nothing. Null texts are scored as empty ones, repeated rows alike.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull())
    share = min(1.0, max_rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64(F.col(id_col), F.lit(9)), F.lit(1 << 20)) < int(share * (1 << 20))) \
        .select(id_col, F.col(label).cast("double").alias("_label"), _part(id_col).alias("_part"))
    stems = learn_stems(docs, known.where("_part >= 4").select(id_col, "_label"), id_col, text, "_label")
    features = stored(docs.select(id_col, text_features(F.col(text), stems).alias("features")), "text-features")
    # The sample is bounded and read many times, so one task holds it.
    rows = stored(features.join(F.broadcast(known.where("_part < 4")), id_col).repartition(1), "toxicity-training")
    return fit_toxicity(rows).with_score(features).select(id_col, "score")
