"""Grade how toxic texts are with cumulative-link (ordinal) regression.

One set of weights scores a text; ordered thresholds turn the score into the
probability of each severity grade or worse:
P(grade > k) = sigmoid(score - threshold_k).  The expected severity is the sum
of these probabilities.

Features are a text's distinct words and their beginnings, so inflected forms of
an insult share its evidence.  The weights are fitted on a bounded sample of
labelled rows; every text is scored whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwise.llm.common import pieces, read_table, split_words, texts_of, with_row_columns
from sheetwise.session import materialize

TRAINING_ROWS = 12_000  # labelled rows used at most, chosen by a hash of their id
BEGINNINGS = (4, 5, 6, 8)  # characters of a word that make a feature
# Low bounds, so that languages with few labels have features too; the penalty of
# the fit keeps the weights of chance finds small.
LEAST_DOCUMENTS = 3  # training rows in which a feature must stand
LEAST_Z = 3.0  # standard errors by which its toxic rows must differ from their expected number
REJECT_FROM = 0.5  # probability of any toxic grade from which a text is rejected
REMEMBERED_WORDS = 200_000


def word_features(word: bytes) -> list[str]:
    """The word and its beginnings."""
    text = word.decode("utf-8", "replace")
    return [text, *(f"{text[:n]}*" for n in BEGINNINGS if len(text) > n)]


@dataclass(frozen=True)
class OrdinalModel:
    """Feature weights shared by all thresholds."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def exceedance(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text (row) and threshold (column)."""
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - scores[:, None], -50, 50)))


class WordScores(dict):
    """A word's summed weights, worked out when it is first met."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        score = self[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return score


def telling_features(rows: DataFrame) -> list[str]:
    """Features that stand in toxic rows more or less often than chance explains.

    Counted in the tasks over (toxic, text); only the chosen features come back.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for b in batches for piece in pieces(b, "text")):
            counts = (Counter(), Counter())
            for text, toxic in zip(texts_of(batch.column("text")), batch.column("toxic").to_pylist(), strict=True):
                counts[toxic].update({f for w in set(split_words(text)) for f in word_features(w)})
            features = list(counts[0].keys() | counts[1].keys())
            clean, toxic = ([c[f] for f in features] for c in counts)
            yield pa.RecordBatch.from_pydict(
                {"feature": pa.array(features, pa.string()), "clean": pa.array(clean, pa.int64()), "toxic": pa.array(toxic, pa.int64())}
            )

    n = rows.agg(F.count_if(~F.col("toxic")).alias("clean"), F.count_if("toxic").alias("toxic")).first()
    clean, toxic = max(1, n.clean), max(1, n.toxic)
    counts = rows.select("toxic", "text").mapInArrow(count, "feature string, clean bigint, toxic bigint")
    counts = counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    n_rows, stands = clean + toxic, F.col("clean") + F.col("toxic")
    error = F.sqrt(stands * (1 - stands / n_rows) * float(clean * toxic)) / n_rows
    # Half a row less, as counts are whole: a few rows alone would seem to tell too much.
    differs = F.abs(F.col("toxic") - stands * toxic / n_rows) - 0.5 >= LEAST_Z * error
    chosen = counts.where((stands >= LEAST_DOCUMENTS) & differs)
    return sorted(r.feature for r in chosen.select("feature").collect())


def feature_matrix(rows: DataFrame, features: list[str]) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Whether each row is toxic, and its features as sparse counts: row, column, value."""
    column = {f: i for i, f in enumerate(features)}

    def compute(batch: pa.RecordBatch) -> list[list]:
        found = [
            Counter(column[f] for w in set(split_words(t)) for f in word_features(w) if f in column)
            for t in texts_of(batch.column("text"))
        ]
        return [[sorted(c.elements()) for c in found]]

    counted = with_row_columns(rows, [T.StructField("found", T.ArrayType(T.IntegerType()))], compute)
    table = counted.select("doc_id", "toxic", "found").toArrow().sort_by("doc_id")
    found = table["found"].combine_chunks()
    owner = np.repeat(np.arange(len(table)), np.diff(found.offsets.to_numpy()))
    cells, values = np.unique(owner * (len(features) + 1) + found.flatten().to_numpy(), return_counts=True)
    row, place = np.divmod(cells, len(features) + 1)
    return table["toxic"].to_numpy(), (row, place, values.astype(float))


def toxic_evidence(toxic: np.ndarray, matrix: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """How often each row has features that stand more often in toxic rows than in clean ones.

    Features of clean texts don't count, so a long text isn't severe for its length.
    """
    rows, columns, values = matrix
    toxic_share = np.bincount(columns, toxic[rows]) / np.maximum(1, np.bincount(columns))
    return np.bincount(rows, values * (toxic_share > toxic.mean())[columns], len(toxic))


def severity_grades(toxic: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Grades for yes/no labels: 0 clean, then 1 or 2 by the amount of evidence.

    ``evidence`` counts the toxic features of each row; toxic rows above their
    median are severe (2), the others mild (1).
    """
    middle = np.median(evidence[toxic]) if toxic.any() else 0
    return np.where(toxic, 1 + (evidence > middle), 0)


def fit_ordinal(
    matrix: tuple[np.ndarray, np.ndarray, np.ndarray],
    features: list[str],
    grades: np.ndarray,
    penalty: float = 2e-4,
    steps: int = 600,
) -> OrdinalModel:
    """Maximum likelihood with a squared penalty, by accelerated gradient steps."""
    rows, columns, values = matrix
    n_thresholds = max(1, int(grades.max(initial=0)))
    weights = np.zeros(len(features))
    # The first threshold, then the logarithms of the gaps, which keeps them ordered.
    steps_up = np.array([2.0] + [0.5] * (n_thresholds - 1))
    level = np.arange(n_thresholds + 1)
    moments = [np.zeros(len(features) + n_thresholds) for _ in range(2)]
    for t in range(1, steps + 1):
        thresholds = np.cumsum(np.r_[steps_up[0], np.exp(steps_up[1:])])
        scores = np.bincount(rows, values * weights[columns], len(grades))
        above = 1 / (1 + np.exp(np.clip(thresholds - scores[:, None], -50, 50)))
        edges = np.c_[np.ones(len(grades)), above, np.zeros(len(grades))]
        slope = edges * (1 - edges)
        at = np.arange(len(grades))
        chance = np.maximum(edges[at, grades] - edges[at, grades + 1], 1e-9)
        by_score = (slope[at, grades] - slope[at, grades + 1]) / chance
        by_threshold = np.stack(
            [np.where(grades == k, -slope[:, k], 0) + np.where(grades + 1 == k, slope[:, k], 0) for k in level[1:]], 1
        ) / chance[:, None]
        up = by_threshold.mean(0)[::-1].cumsum()[::-1]
        up[1:] *= np.exp(steps_up[1:])
        gradient = np.r_[
            np.bincount(columns, values * by_score[rows], len(features)) / len(grades) - penalty * weights, up
        ]
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        step = 0.05 * (moments[0] / (1 - 0.9**t)) / (np.sqrt(moments[1] / (1 - 0.99**t)) + 1e-8)
        weights += step[: len(features)]
        steps_up += step[len(features) :]
    thresholds = np.cumsum(np.r_[steps_up[0], np.exp(steps_up[1:])])
    return OrdinalModel(dict(zip(features, weights.tolist(), strict=True)), tuple(thresholds.tolist()))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> OrdinalModel:
    """Fit on at most ``rows`` labelled documents.

    Rows without a label or a text teach nothing.  Without any toxic row the
    model calls nothing toxic.
    """
    usable = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where("text is not null")
    texts = materialize(texts.select("doc_id", (F.col("toxic") > 0).alias("toxic"), "text"), "toxicity-sample")
    if texts.where("toxic").isEmpty():
        return OrdinalModel({}, (50.0,))
    features = telling_features(texts)
    toxic, matrix = feature_matrix(texts, features)
    return fit_ordinal(matrix, features, severity_grades(toxic, toxic_evidence(toxic, matrix)))


def score_toxicity(docs: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxic_probability``, ``severity`` (expected grade) and ``toxic``.

    A null or empty text scores as one without any feature.  Repeated rows get
    the same result; input columns called like a result are replaced.
    """
    fields = [
        T.StructField("toxic_probability", T.DoubleType()),
        T.StructField("severity", T.DoubleType()),
        T.StructField("toxic", T.BooleanType()),
    ]
    scores = WordScores(model.weights)

    def compute(batch: pa.RecordBatch) -> list[list]:
        each = [sum(map(scores.__getitem__, set(split_words(t)))) for t in texts_of(batch.column(text))]
        above = model.exceedance(np.array(each, dtype=float))
        return [above[:, 0], above.sum(1), above[:, 0] >= REJECT_FROM]

    return with_row_columns(docs, fields, compute)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it is rejected."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).drop("text")
