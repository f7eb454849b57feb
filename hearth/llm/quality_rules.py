"""Line-by-line quality: each line is content or boilerplate, decided along the whole text.

A linear-chain conditional random field labels the lines: a line's shape speaks for one
label, and neighbouring lines tend to share theirs. Viterbi decoding finds the most likely
labelling of a text, and a document is kept if enough of its words are in content lines.
The field is fitted on documents labelled good or bad, whose lines inherit the label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.arrow_text import (BYTE_VALUES, CODE_POINT, SPACE, SYMBOLS, counts_in, lines, mix,
                                   powers, prefix_sums, shape, slices, word_hashes, word_starts)

# The field is fitted on at most this many labelled documents, none of them of more lines
# than this; every document is decoded.
MAX_LABELLED = 600
MAX_FITTED_LINES = 2000
CONTENT_SHARE = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def line_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Shape of each line and a constant."""
    return np.column_stack([shape(data, starts, ends), np.ones(len(starts))])


def _padded(text: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines laid out as (text, position); the longest text sets the width."""
    count = np.bincount(text)
    at = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    out = np.zeros((len(count), int(count.max()), *values.shape[1:]))
    out[text, at] = values
    return out, at


def fit_field(features: list[np.ndarray], good: np.ndarray, steps: int = 80,
              rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Line weights (positive: content) and the 2x2 transition scores: gradient ascent with
    adaptive steps on the likelihood of the inherited labels."""
    width = features[0].shape[1] if features else 0
    if not features or good.all() or not good.any():
        return np.zeros(width), np.zeros((2, 2))
    flat, label = np.concatenate(features), np.repeat(good, [len(f) for f in features]).astype(int)
    text = np.repeat(np.arange(len(features)), [len(f) for f in features])
    centre, scale = flat.mean(axis=0), flat.std(axis=0)
    centre[-1], scale[-1] = 0, 1
    scale[scale < 1e-9] = 1
    z = (flat - centre) / scale
    inner = text[1:] == text[:-1]
    observed = np.zeros((2, 2))
    np.add.at(observed, (label[:-1][inner], label[1:][inner]), 1)
    values = np.zeros(width + 4)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for turn in range(1, steps + 1):
        content, pairs = _marginals(text, z @ values[:width], values[width:].reshape(2, 2))
        gradient = np.concatenate([(label - content) @ z, (observed - pairs).ravel()]) / len(z)
        gradient -= 1e-4 * values
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        values += rate * mean / (1 - 0.9 ** turn) / (np.sqrt(spread / (1 - 0.99 ** turn)) + 1e-8)
    w = values[:width] / scale
    w[-1] -= w[:-1] @ centre[:-1]
    return w, values[width:].reshape(2, 2)


def _marginals(text: np.ndarray, score: np.ndarray, trans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of content, and the expected number of each transition."""
    grid, at = _padded(text, score)
    live = _padded(text, np.ones(len(text)))[0] > 0
    emit = np.stack([np.ones_like(grid), np.exp(np.clip(grid, -30, 30))], axis=2)
    step, (rows, width) = np.exp(trans), grid.shape
    forward, backward = np.ones((rows, width, 2)), np.ones((rows, width, 2))
    forward[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, width):
        f = forward[:, t - 1] @ step * emit[:, t]
        forward[:, t] = f / f.sum(axis=1, keepdims=True)
    for t in range(width - 2, -1, -1):
        b = (backward[:, t + 1] * emit[:, t + 1]) @ step.T
        backward[:, t] = np.where(live[:, t + 1, None], b / b.sum(axis=1, keepdims=True), 1)
    both = forward * backward
    both /= both.sum(axis=2, keepdims=True)
    joint = (forward[:, :-1, :, None] * step
             * (backward[:, 1:] * emit[:, 1:])[:, :, None, :])[live[:, 1:]]
    joint /= joint.sum(axis=(1, 2), keepdims=True)
    return both[text, at, 1], joint.sum(axis=0)


def viterbi(text: np.ndarray, score: np.ndarray, trans: np.ndarray) -> np.ndarray:
    """The most likely labels (1: content) of all lines; texts are decoded side by side,
    those with more lines on their own towards their end."""
    if not len(text):
        return np.zeros(0, np.int8)
    count = np.bincount(text)
    first = np.cumsum(count) - count
    order = np.argsort(-count, kind="stable")
    reach = np.searchsorted(-count[order], -np.arange(int(count.max())), "left")
    best = np.zeros((len(count), 2))
    back = np.zeros((len(text), 2), np.int8)
    for t in range(int(count.max())):
        live = order[:reach[t]]
        line = first[live] + t
        if t:
            options = best[live][:, :, None] + trans
            back[line] = options.argmax(axis=1)
            best[live] = options.max(axis=1)
        best[live, 1] += score[line]
    label = np.zeros(len(text), np.int8)
    state = best.argmax(axis=1)
    for t in range(int(count.max()) - 1, -1, -1):
        live = order[:reach[t]]
        line = first[live] + t
        label[line] = state[live]
        state[live] = back[line, state[live]]
    return label


def _base_counts(data: np.ndarray, offsets: np.ndarray, text: np.ndarray, starts: np.ndarray,
                 ends: np.ndarray) -> list[np.ndarray]:
    """Words, word characters, symbols, repeated lines and words in repeated windows."""
    rows = np.arange(len(offsets) - 1, dtype=np.uint64)
    words, first = word_hashes(data, offsets, BYTE_VALUES)
    repeated = np.zeros(len(words), bool)
    if len(words) >= 3:
        of = np.repeat(rows, np.diff(first))
        windows = mix(words[:-2] * BYTE_VALUES[1] + words[1:-1] * BYTE_VALUES[2]
                      + words[2:] * BYTE_VALUES[3] + of[:-2] * BYTE_VALUES[4])
        inside = np.flatnonzero(of[:-2] == of[2:])
        _, which, count = np.unique(windows[inside], return_inverse=True, return_counts=True)
        hit = inside[count[which] > 1]
        repeated[hit] = repeated[hit + 1] = repeated[hit + 2] = True
    filled = counts_in(~SPACE[data], starts, ends) > 0
    down = powers(len(data) + 1)[1]
    sums = prefix_sums(data, BYTE_VALUES)
    line = mix((sums[ends] - sums[starts]) * down[starts] + text.astype(np.uint64) * BYTE_VALUES[5])
    chosen = np.flatnonzero(filled)
    once = np.unique(line[chosen], return_index=True)[1]
    duplicate = np.bincount(text[chosen], minlength=len(rows)) \
        - np.bincount(text[chosen[once]], minlength=len(rows))
    a, b = offsets[:-1], offsets[1:]
    return [np.diff(first), counts_in(~SPACE[data] & CODE_POINT[data], a, b),
            counts_in(SYMBOLS[data], a, b), duplicate, counts_in(repeated, first[:-1], first[1:])]


FIELDS = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "content_words")


def judge_lines(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, content_words) of every row of ``docs``.

    A text of fewer than 50 words, or with more than half of its words in three-word windows
    that recur in it, fails outright; of the others those are kept whose content lines hold
    at least half of the words. ``labels`` has doc_id and quality (1 good, 0 bad); rows with
    a null are ignored, and without both kinds all lines are content. Null texts have no
    words; repeated rows and rows without an id are judged like any other. Other columns
    are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    known = (labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))

    def line_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1)):
                text, starts, ends = lines(data, offsets)
                rows = line_features(data, starts, ends).astype(np.float32)
                cuts = np.searchsorted(text, np.arange(len(offsets)))
                fitted = np.flatnonzero(np.diff(cuts) <= MAX_FITTED_LINES)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end].take(pa.array(fitted)),
                     pa.array([rows[cuts[i]:cuts[i + 1]].tobytes() for i in fitted], pa.binary())],
                    ["quality", "lines"])

    sample = (texts.join(known, "doc_id").select("quality", "text")
              .mapInArrow(line_table, "quality int, lines binary").toPandas())
    width = line_features(np.zeros(0, np.uint8), np.zeros(0, int), np.zeros(0, int)).shape[1]
    w, trans = fit_field([np.frombuffer(x, np.float32).reshape(-1, width).astype(float)
                          for x in sample["lines"]], sample["quality"].to_numpy() == 1)
    w = w if len(w) else np.zeros(width)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1)):
                text, starts, ends = lines(data, offsets)
                label = viterbi(text, line_features(data, starts, ends) @ w + 1e-9, trans)
                in_line = counts_in(word_starts(data, starts), starts, ends) * (label == 1)
                content = np.bincount(text, in_line, minlength=len(offsets) - 1).astype(np.int64)
                columns = [*_base_counts(data, offsets, text, starts, ends), content]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], *[pa.array(c.astype(np.int64)) for c in columns]],
                    list(FIELDS))

    failed = (F.col("n_words") < MIN_WORDS) \
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (texts.mapInArrow(judge, ", ".join(f"{f} long" for f in FIELDS))
            .select(*FIELDS[:-1], failed.alias("base_failed"),
                    (~failed & (F.col("content_words") >= CONTENT_SHARE * F.col("n_words"))).alias("kept"),
                    "content_words"))


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line labelling of the whole ``documents`` table, fitted on ``labels``."""
    return judge_lines(spark.read.parquet(f"{data_dir}/documents.parquet"),
                       spark.read.parquet(f"{data_dir}/labels.parquet"))
