"""Document quality learned from preferences (Bradley-Terry).

Every labelled pair of a good and a bad document is one preference: the good one wins.
The score is linear in the documents' features, and the probability that one document
beats another is the logistic function of their score difference, so the weights are a
logistic regression on feature differences. The cut-off is the score quantile that
splits the labelled documents as their labels do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.arrow_text import BYTE_VALUES, counts_in, lines, list_array, mix, shape, slices, word_hashes
from hearth.llm.storage import staged

# Score bins of the fit: an eighth of a logit wide, the outermost ones open.
BINS = 160
BINS_PER_UNIT = 8
CUT = 0.7
# The cut-off's rank among the labelled scores is off by at most one in this many.
RANKS = 100_000


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row for each text: its shape, and how much its words and lines repeat."""
    words, first = word_hashes(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    seen = np.zeros(len(offsets) - 1, np.int64)
    if len(words):
        own = np.unique(mix(words + text.astype(np.uint64) * BYTE_VALUES[0]), return_index=True)[1]
        seen = np.bincount(text[own], minlength=len(seen))
    same = np.zeros(len(words) + 1, bool)
    same[1:-1] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    total = np.maximum(np.diff(first), 1)
    row, _, _ = lines(data, offsets)
    per_line = total / np.bincount(row, minlength=len(total))
    return np.column_stack([shape(data, offsets[:-1], offsets[1:]), seen / total,
                            counts_in(same[:-1], first[:-1], first[1:]) / total, np.log1p(per_line)])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in slices(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[first:end], list_array(list(features(data, offsets)), np.float64)],
                ["doc_id", "features"])


def _sums(labelled: DataFrame, center: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Count, sum and products of the standardised features of the labelled documents, for
    each label (bad, good) and bin of the score."""
    width = len(weights)
    size = 1 + width + width * width

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2 * BINS, size))
        for batch in batches:
            if not batch.num_rows:
                continue
            x = (batch.column(0).flatten().to_numpy().reshape(-1, width) - center) / scale
            place = np.clip(np.floor((x @ weights) * BINS_PER_UNIT) + BINS // 2, 0, BINS - 1).astype(np.int64)
            place += BINS * batch.column(1).to_numpy(zero_copy_only=False)
            order = np.argsort(place, kind="stable")
            x, place = x[order], place[order]
            rows = np.column_stack([np.ones(len(x)), x, (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)])
            first = np.flatnonzero(np.diff(place, prepend=-1))
            total[place[first]] += np.add.reduceat(rows, first)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total.ravel()[slots])], ["slot", "value"])

    found = labelled.mapInArrow(task, "slot long, value double").groupBy("slot").agg(F.sum("value").alias("value"))
    slots = found.toPandas()  # at most one row for each sum
    total = np.zeros(2 * BINS * size)
    total[slots["slot"].to_numpy(np.int64)] = slots["value"].to_numpy(float)
    return total.reshape(2, BINS, size)


def fit_preferences(labelled: DataFrame, steps: int = 30, ridge: float = 1e-3) -> np.ndarray:
    """Weights of the features, learned from every pair of a good and a bad document of
    ``labelled`` (features, good); none without such a pair.

    How likely a pair is depends on its two scores alone. So each step sums the documents by
    score bin and compares the bins, each at its mean score, instead of the pairs. Values are
    rounded, so that the order in which tasks are summed does not show in the weights.
    """
    some = labelled.first()
    if some is None:
        return np.zeros(0)
    width = len(some["features"])
    weights = np.zeros(width)
    total = _sums(labelled, weights, np.ones(width), weights).sum(axis=1)
    if not total[:, 0].all():
        return np.zeros(0)
    mean = total.sum(axis=0) / total[:, 0].sum()
    center = np.round(mean[1:width + 1], 9)
    spread = np.sqrt(np.maximum(np.diag(mean[width + 1:].reshape(width, width)) - mean[1:width + 1] ** 2, 0))
    scale = np.where(spread > 1e-6, np.round(spread, 9), 1)
    for _ in range(steps):
        total = _sums(labelled, center, scale, weights)
        (m, n), (y, x) = total[:, :, 0], total[:, :, 1:width + 1]  # bad and good documents
        yy, xx = total[:, :, width + 1:].reshape(2, BINS, width, width)
        gap = (x @ weights / np.maximum(n, 1))[:, None] - (y @ weights / np.maximum(m, 1))[None, :]
        p = 1 / (1 + np.exp(np.clip(gap, -30, 30)))
        v, pairs = p * (1 - p), n.sum() * m.sum()
        gradient = ((p @ m) @ x - (n @ p) @ y) / pairs - ridge * weights
        cross = x.T @ v @ y
        curvature = (np.tensordot(v @ m, xx, 1) + np.tensordot(n @ v, yy, 1) - cross - cross.T) / pairs
        step = np.linalg.solve(curvature + ridge * np.eye(width), gradient)
        weights = np.round(weights + step, 9)
        if np.abs(step).max() < 1e-3:
            break
    return weights / scale


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, never used to fit."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs``.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with a null are ignored, and so
    are labels of held-out documents. Scores run from 0 to 1; ``predicted`` is 1 from 0.7
    on. Only the text counts: null and empty texts get the score of an empty text, repeated
    rows the same score each, rows without an id are scored and not held out. Without both
    kinds of labels every document scores 0.7. All labels count. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    table = staged(texts.mapInArrow(_features, "doc_id long, features array<double>"), "features")
    known = (labels.where("quality is not null").where(~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    labelled = staged(table.join(known, "doc_id").select("features", (F.col("quality") == 1).alias("good")), "labelled")
    weights = fit_preferences(labelled)
    raw, cut = F.lit(0.0), 0.0
    if len(weights):
        raw = F.aggregate(F.zip_with("features", F.array(*[F.lit(float(w)) for w in weights]),
                                     lambda f, w: f * w), F.lit(0.0), lambda a, b: a + b)
        # Between the scores on both sides of the split, which are exact up to RANKS documents.
        total, bad = labelled.agg(F.count(F.lit(1)), F.count_if(~F.col("good"))).first()
        sides = [(bad - 0.5) / total, (bad + 0.5) / total]
        low, high = labelled.agg(F.percentile_approx(raw, sides, RANKS)).first()[0]
        cut = low + (high - low) * (1 - bad / total)
    odds = raw - F.lit(cut) + F.lit(float(np.log(CUT / (1 - CUT))) + 1e-9)
    return (table.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         (1 / (1 + F.exp(-odds))).alias("score"))
            .withColumn("predicted", (F.col("score") >= CUT).cast("int")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from ``labels``."""
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/labels.parquet"))
