"""Removal of every passage of 200 bytes or more that occurs twice in a corpus.

All suffixes of all texts are sorted, but only through their first ``window`` bytes: a
radix sort from the most significant digit down. After the last digit, equal groups are
exactly the repeated windows. Two facts keep most suffixes out of the shuffles:

- A suffix whose group has one member after a digit is done. The first digit is a
  ``GRAM``-byte string, and each window is filed under one such string inside it, its
  smallest by hash. Equal windows choose alike, so about one position in eighty is
  posted, and a string posted once ends the search for all windows filed under it.
- The windows filed under one posted string lie side by side, in a region of the text. If
  all regions of a string are the same, all their windows repeat. Only strings with
  differing regions go on to the last digit, the whole window, and each region travels
  once, as text, instead of window by window.

Byte strings are compared by 64-bit hashes, regions of one string by 32 bits more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.arrow_text import BYTE_VALUES, mix, powers, prefix_sums, slices
from hearth.llm.storage import checkpointed, staged

WINDOW = 200
GRAM = 40
# Regions of one string are compared in one task up to this many; beyond it every window
# of theirs is grouped on its own.
CROWDED = 20_000
CHUNK_BYTES = 2 << 20
LOW = np.uint64(0xFFFFFFFF)


class _Text:
    """Window starts of one slice of texts, each filed under its chosen gram."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        self.window, n = window, len(data)
        self.sums, self.down = prefix_sums(data, BYTE_VALUES), powers(n)[1]
        self.offsets = offsets
        if n < window:
            self.starts = self.gram_of = np.zeros(0, np.int64)
            return
        at = np.arange(n - GRAM + 1)
        ranked = (mix(self.hash(at, at + GRAM)) & ~LOW) | at.astype(np.uint64)
        chosen = (_sliding_min(ranked, window - GRAM + 1) & LOW).astype(np.int64)
        inside = np.ones(len(chosen), bool)
        for end in offsets[1:-1].tolist():
            inside[max(0, end - window + 1):end] = False
        self.starts = np.flatnonzero(inside)
        self.gram_of = chosen[self.starts]

    def hash(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Position-free hashes of data[a:b]."""
        return (self.sums[b] - self.sums[a]) * self.down[np.minimum(a, len(self.down) - 1)]

    def regions(self) -> tuple[np.ndarray, ...]:
        """(text, start, size, gram, content) of the regions whose windows share a gram; equal
        contents are equal bytes with the gram at the same place."""
        if not len(self.starts):  # no text here is as long as a window
            none = np.zeros(0, np.int64)
            return none, none, none, none.view(np.uint64), none.view(np.uint64)
        first = np.flatnonzero(np.diff(self.gram_of, prepend=-1))
        last = np.append(first[1:], len(self.starts)) - 1
        start, end, at = self.starts[first], self.starts[last] + self.window, self.gram_of[first]
        text = np.searchsorted(self.offsets, start, "right") - 1
        content = mix(mix(self.hash(start, end)) + (at - start).astype(np.uint64))
        return text, start - self.offsets[text], end - start, mix(self.hash(at, at + GRAM)), content


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:len(values) - width + 1], before[width - 1:len(values)])


def _runs(starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows at ascending starts as maximal runs of neighbours: (start, end)."""
    breaks = np.flatnonzero(np.diff(starts) != 1) + 1
    first, last = np.append(0, breaks), np.append(breaks, len(starts)) - 1
    return (starts[first], starts[last] + window) if len(starts) else (starts, starts)


def _repeated_windows(regions: list[tuple[int, int, bytes]], window: int) -> pa.RecordBatch:
    """(doc, start, end) of the windows that occur twice in complete groups of regions."""
    doc, start, parts = zip(*regions) if regions else ((), (), ())
    data = np.frombuffer(b"".join(parts), np.uint8)
    offsets = np.cumsum([0] + [len(p) for p in parts])
    inside = np.concatenate([np.arange(a, b - window + 1) for a, b in zip(offsets[:-1], offsets[1:])]
                            or [np.zeros(0, np.int64)])
    sums, down = prefix_sums(data, BYTE_VALUES), powers(len(data))[1]
    hashes = mix((sums[inside + window] - sums[inside]) * down[inside])
    _, which, count = np.unique(hashes, return_inverse=True, return_counts=True)
    first, end = _runs(inside[count[which] > 1], window)
    of = np.searchsorted(offsets, first, "right") - 1
    shift = np.array(start, np.int64)[of] - offsets[of] if len(of) else of
    return pa.RecordBatch.from_arrays(
        [pa.array(np.array(doc, np.int64)[of] if len(of) else of, pa.int64()),
         pa.array(first + shift, pa.int64()), pa.array(end + shift, pa.int64())], ["doc", "start", "end"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every row of ``docs``.

    ``kept`` holds the UTF-8 bytes left after removing each byte covered by a string of
    ``window`` bytes that also starts anywhere else, in the same text or another; strings
    never reach over the end of a text. ``n_spans`` counts the maximal removed runs. Null
    texts are empty; shorter texts stay whole; repeated rows repeat each other's text,
    also without an id. Other columns are ignored.
    """
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, end, data, offsets in slices(batch.column(1)):
                text, start, size, gram, content = _Text(data, offsets, window).regions()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first:end][text]), pa.array(start.astype(np.int32)),
                     pa.array(size.astype(np.int32)), pa.array(gram.view(np.int64)),
                     pa.array((content >> np.uint64(32)).astype(np.uint32).view(np.int32))],
                    ["doc", "start", "size", "gram", "content"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts compressed for the shuffle."""
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([press.compress(t.as_py().encode()) for t in batch.columns[-1]],
                                               pa.binary())], batch.schema.names)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of every region that has to be compared."""
        for batch in batches:
            for doc, packed, regions in zip(*(batch.column(c) for c in ("doc", "text", "regions"))):
                text, found = zstandard.decompress(packed.as_py()), regions.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc.as_py()] * len(found)), pa.array([r["gram"] for r in found]),
                     pa.array([r["crowded"] for r in found]), pa.array([r["start"] for r in found]),
                     pa.array([text[r["start"]:r["start"] + r["size"]] for r in found])],
                    ["doc", "gram", "crowded", "start", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by gram; a chunk ends where a group does."""
        chunk, held, last = [], 0, None
        for batch in batches:
            for gram, doc, start, part in zip(*(batch.column(c).to_pylist()
                                                for c in ("gram", "doc", "start", "bytes"))):
                if gram != last and held > CHUNK_BYTES:
                    yield _repeated_windows(chunk, window)
                    chunk, held = [], 0
                chunk.append((doc, start, part))
                held, last = held + len(part), gram
        yield _repeated_windows(chunk, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for packed, spans in zip(batch.column("text"), batch.column("spans")):
                data = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8)
                steps = np.zeros(len(data) + 1, np.int32)
                if spans.is_valid:
                    np.add.at(steps, spans.values.field("start").to_numpy(), 1)
                    np.add.at(steps, spans.values.field("end").to_numpy(), -1)
                gone = np.cumsum(steps[:-1]) > 0
                runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                rows.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(
                    columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keyed = texts.select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", "text")
    packed = keyed.mapInArrow(pack, "doc long, doc_id long, text binary")
    posts = staged(keyed.select("doc", "text").mapInArrow(
        post, "doc long, start int, size int, gram long, content int"), "posts")
    shared = (posts.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("lo"),
                                        F.max("content").alias("hi")).where("n > 1")
              .select("gram", (F.col("lo") != F.col("hi")).alias("mixed"),
                      (F.col("n") > CROWDED).alias("crowded")))
    marks = checkpointed(posts.select("doc", "start", "size", "gram").join(shared, "gram"))
    same = marks.where("not mixed").select("doc", F.col("start").cast("bigint").alias("start"),
                                           (F.col("start") + F.col("size")).cast("bigint").alias("end"))
    open_ = (marks.where("mixed").groupBy("doc")
             .agg(F.collect_set(F.struct("start", "size", "gram", "crowded")).alias("regions")))
    regions = staged(packed.select("doc", "text").join(open_, "doc").mapInArrow(
        extract, "doc long, gram long, crowded boolean, start long, bytes binary"), "regions")
    few = (regions.where("not crowded").repartition("gram").sortWithinPartitions("gram")
           .mapInArrow(compare, "doc long, start long, end long"))
    windows = regions.where("crowded").select("doc", "start", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.octet_length("bytes") - window + 1),
        lambda i: F.xxhash64(F.substr("bytes", i, F.lit(window))))).alias("at", "hash"))
    twice = windows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    many = windows.join(twice, "hash").select(
        "doc", (F.col("start") + F.col("at")).cast("bigint").alias("start"),
        (F.col("start") + F.col("at") + window).cast("bigint").alias("end"))
    spans = (same.union(few).union(many).groupBy("doc")
             .agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    return packed.join(spans, "doc", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all ``documents`` after removing repeated passages of 200 bytes."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans",
                          F.sha2("kept", 256).alias("kept_sha256"))
