"""Quality grades by ordinal regression on hashed text.

Every document is graded on an ordered scale. One set of weights over hashed text features gives a
document's position, and ordered thresholds cut that line into grades (cumulative logits). A
prediction is the expected grade and the probability of reaching the grade that selection asks for.
Features are the words, their shapes (case, digits, attached symbols) and whether a word repeats the
one before.

Defined results: NULL and empty texts get the lowest grade; without at least two different grades to
learn from, every text with words gets the highest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructType

from cadenza.llm.common import bounded_sample, is_held_out, small_slices

BUCKETS = 1 << 16
MAX_TRAINING_DOCS = 10_000
# Documents are kept when they reach this grade with at least this probability.
KEEP_GRADE, KEEP_PROBABILITY = 1, 0.5

_UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]+")
_LOWER = re.compile(r"[a-zß-öø-ÿ]+")
_DIGITS = re.compile(r"[0-9]+")


def hashed_features(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of each text and the roots of their shares, which give every text the same length."""
    for part in small_slices(texts.fillna("")):
        words = [t.lower().split() for t in part]
        shapes = [_DIGITS.sub("0", _LOWER.sub("a", _UPPER.sub("A", t))).split() for t in part]
        hashes, shape_hashes = (
            pd.util.hash_array(np.array([x for xs in lists for x in xs] or [""], dtype=object), hash_key=key)
            for lists, key in ((words, "words of a text "), (shapes, "shapes of words "))
        )
        start = 0
        for n in map(len, words):
            own, own_shapes = hashes[start : start + n], shape_hashes[start : start + n]
            start += n
            repeats = (own[1:] == own[:-1]).astype(np.uint64)
            found, counts = np.unique(np.concatenate([own, own_shapes, repeats]) % np.uint64(BUCKETS), return_counts=True)
            yield found.astype(np.int32), np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def fit_ordinal(features: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, n_grades: int, passes: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that make the grades likely, by adaptive gradient steps.

    The first threshold is free and each later one adds a positive gap, so their order always holds.
    """
    weights, squares = np.zeros(BUCKETS), np.full(BUCKETS, 1e-3)
    cuts, cut_squares = np.zeros(n_grades - 1), np.full(n_grades - 1, 1e-3)
    order = np.random.default_rng(7)
    for _ in range(passes):
        for batch in np.array_split(order.permutation(len(grades)), max(1, len(grades) // 64)):
            thresholds = np.cumsum(np.r_[cuts[:1], np.exp(cuts[1:])])
            sizes = [len(features[i][0]) for i in batch]
            buckets = np.concatenate([features[i][0] for i in batch])
            values = np.concatenate([features[i][1] for i in batch])
            rows = np.repeat(np.arange(len(batch)), sizes)
            places = np.bincount(rows, values * weights[buckets], len(batch))
            # Chance of lying above the grade's lower and upper threshold.
            above = 1 / (1 + np.exp(np.clip(thresholds[None] - places[:, None], -30, 30)))
            above = np.hstack([np.ones((len(batch), 1)), above, np.zeros((len(batch), 1))])
            own = grades[batch]
            at = np.arange(len(batch))
            low, high = above[at, own], above[at, own + 1]
            slope_low, slope_high = low * (1 - low), high * (1 - high)
            likely = np.maximum(low - high, 1e-9)
            push = (slope_high - slope_low) / likely
            step = np.bincount(buckets, values * push[rows], BUCKETS) / len(batch) + 1e-6 * weights
            squares += step**2
            weights -= 0.5 * step / np.sqrt(squares)
            by_threshold = np.zeros(n_grades + 1)
            np.add.at(by_threshold, own, slope_low / likely)
            np.add.at(by_threshold, own + 1, -slope_high / likely)
            # A shift of one cut moves its own threshold and all after it.
            shift = np.cumsum(by_threshold[1:-1][::-1])[::-1] / len(batch) * np.r_[1.0, np.exp(cuts[1:])]
            cut_squares += shift**2
            cuts -= 0.1 * shift / np.sqrt(cut_squares)
    return weights, np.cumsum(np.r_[cuts[:1], np.exp(cuts[1:])])


def grade_documents(docs: DataFrame, ratings: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """(doc_id, held_out, expected_grade, tail_probability, kept) of every document.

    ``ratings`` has (doc_id, grade) with grades from 0 up. About ``max_docs`` of them at most, none held
    out, are learnt from; their hashed features are fitted on the driver.
    """
    known = ratings.where(~is_held_out("doc_id") & (F.col("grade") >= 0)).select("doc_id", "grade")
    schema = StructType().add("buckets", ArrayType(IntegerType())).add("values", ArrayType(FloatType()))

    @F.pandas_udf(schema)
    def featured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(hashed_features(texts)), columns=["buckets", "values"])

    sample = (
        docs.select("doc_id", "text")
        .where("text IS NOT NULL")
        .join(bounded_sample(known, "doc_id", max_docs), "doc_id")
        .select("doc_id", "grade", featured("text").alias("f"))
        .select("doc_id", "grade", "f.*")
        .toPandas()
        .sort_values("doc_id")
    )
    n_grades = int(sample["grade"].max()) + 1 if len(sample) else 1
    if sample["grade"].nunique() > 1:
        features = [(np.asarray(b), np.asarray(v)) for b, v in zip(sample["buckets"], sample["values"], strict=True)]
        weights, thresholds = fit_ordinal(features, sample["grade"].to_numpy(int), n_grades)
    else:
        weights, thresholds = np.zeros(BUCKETS), np.full(max(KEEP_GRADE, n_grades - 1), -30.0)
    model = docs.sparkSession.sparkContext.broadcast((weights.astype(np.float32), thresholds))

    @F.pandas_udf(StructType().add("expected_grade", DoubleType()).add("tail_probability", DoubleType()))
    def graded(texts: pd.Series) -> pd.DataFrame:
        weights, thresholds = model.value
        places = np.array([float(values @ weights[buckets]) for buckets, values in hashed_features(texts)])
        above = 1 / (1 + np.exp(np.clip(thresholds[None] - places.reshape(-1, 1), -30, 30)))
        above[[not (t or "").strip() for t in texts]] = 0
        return pd.DataFrame({"expected_grade": above.sum(1), "tail_probability": above[:, KEEP_GRADE - 1]})

    return docs.select("doc_id", is_held_out("doc_id").alias("held_out"), graded("text").alias("g")).select(
        "doc_id", "held_out", "g.expected_grade", "g.tail_probability", (F.col("g.tail_probability") >= KEEP_PROBABILITY).alias("kept")
    )
