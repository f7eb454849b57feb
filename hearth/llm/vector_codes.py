"""Vectors compressed to four bytes: product quantization with exact nearest entries.

A vector is cut into equal consecutive parts, and each part is replaced by the index of the
nearest entry of its position's codebook. Codebooks start as the parts of the first vectors
and move to the means of the parts assigned to them, round by round, over all vectors.

The nearest entry is found by slicing: for each dimension the entries' coordinates are
sorted, and every place in that order carries a bitmask of the entries before it. The masks
at both ends of a range differ in exactly the entries inside it, so a radius around a part
gives one mask for each dimension, and their intersection holds every entry within the
radius. The nearest is chosen among those. A part whose best entry lies outside the radius
is searched again with that entry's distance as the radius.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.storage import checkpointed, small_enough, staged

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Components count up to this size; larger ones are drawn in to it, so squared distances fit 64 bits.
LARGEST = 1 << 16
BLOCK = 1024
NONE = np.int64(1 << 62)


class Codebook:
    """The entries of one part position, sliced along every dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries, self.squares = entries, (entries ** 2).sum(axis=1)
        count, dims = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        own = np.zeros((count, -(-count // 64)), np.uint64)
        own[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
        self.before = np.zeros((dims, count + 1, own.shape[1]), np.uint64)
        for d in range(dims):
            self.before[d, 1:] = np.bitwise_or.accumulate(own[order[:, d]], axis=0)
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2).astype(float)
        np.fill_diagonal(apart, np.inf)
        near = np.sqrt(apart.min(axis=1))
        self.radius = max(1, int(np.median(near[np.isfinite(near)]))) if count > 1 else 1

    def within(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each part, which entries differ from it by at most its radius in every dimension."""
        masks = None
        for d in range(parts.shape[1]):
            low = np.searchsorted(self.sorted[:, d], parts[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], parts[:, d] + radius, "right")
            inside = self.before[d, high] ^ self.before[d, low]
            masks = inside if masks is None else masks & inside
        bits = np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        return bits[:, :len(self.entries)].view(bool)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry (the first of equally near ones) and its squared distance."""
        entry, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        # |part - entry|^2 less the part's own square, which is the same for all entries.
        apart = self.squares - 2 * (parts @ self.entries.T)
        own = (parts ** 2).sum(axis=1)
        open_, radius = np.arange(len(parts)), np.full(len(parts), self.radius, np.int64)
        while len(open_):
            near = np.where(self.within(parts[open_], radius[open_]), apart[open_], NONE)
            entry[open_] = near.argmin(axis=1)
            best = near.min(axis=1)
            found = best < NONE
            error[open_] = best + own[open_]
            done = found & (error[open_] <= radius[open_] ** 2)
            open_, found = open_[~done], found[~done]
            reach = np.ceil(np.sqrt(np.maximum(error[open_], 0).astype(float))) + 1
            radius[open_] = np.where(found, reach, 2.0 * radius[open_]).astype(np.int64)
        return entry, error


def _parts(column: pa.Array) -> np.ndarray:
    """Vectors as integers, shaped (vector, part position, place in it)."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    return np.clip(values, -LARGEST * SCALE, LARGEST * SCALE).astype(np.int64).reshape(len(column), PARTS, -1)


def _coded(column: pa.Array, books: list[Codebook]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, parts, entries, squared distances) of successive blocks of vectors."""
    for first in range(0, len(column), BLOCK):
        parts = _parts(column.slice(first, BLOCK))
        found = [book.nearest(parts[:, p]) for p, book in enumerate(books)]
        yield first, parts, np.column_stack([f[0] for f in found]), np.column_stack([f[1] for f in found])


def _moved(vectors: DataFrame, entries: np.ndarray) -> np.ndarray:
    """The entries, each at the mean of the parts nearest to it; entries without any stay."""
    parts, count, width = entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(e) for e in entries]
        total = np.zeros((parts * count, width + 1), np.int64)
        for batch in batches:
            for _, rows, found, _ in _coded(batch.column(0), books):
                at = (found + np.arange(parts) * count).ravel()
                np.add.at(total, at, np.column_stack([rows.reshape(-1, width), np.ones(len(at), np.int64)]))
        used = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used]), pa.list_(pa.int64()))],
                                         ["entry", "sums"])

    # One row for each codebook entry comes back, whatever the number of vectors.
    means = (vectors.select("vector").mapInArrow(sums, "entry long, sums array<long>").groupBy("entry")
             .agg(*[F.sum(F.get("sums", F.lit(j))).alias(f"s{j}") for j in range(width + 1)]).collect())
    moved = entries.reshape(-1, width).copy()
    for row in means:
        moved[row[0]] = np.array(row[1:-1]) // row[-1]
    return moved.reshape(entries.shape)


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     group_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """((vec_id, code, error, label_error), codebooks) of the vectors in a table.

    Components count as floor(1024 * x). ``code`` has two hex digits for each of the four
    parts; ``error`` is the squared distance of the vector to its code's entries, and
    ``label_error`` the sum of it over the rows with the same label, nulls together. The
    codebooks, shaped (part, entry, place), are learned from all rows.

    Rows whose vector is null, empty or holds a null or non-finite component are dropped,
    as are vectors of another length than that of the smallest id. Rows without an id are
    coded but don't start a codebook entry; repeated rows count each. With fewer rows than
    entries there are as many entries as rows. Other columns are ignored.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite).select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector"),
        F.col(group_col).alias("label"))
    known = rows.where("vec_id is not null")
    shortest = known.orderBy("vec_id", "vector").select(F.size("vector")).first()
    length = shortest[0] if shortest else 0
    if length % PARTS:
        raise ValueError(f"vectors of {length} components can't be cut into {PARTS} equal parts")
    rows, known = rows.where(F.size("vector") == length), known.where(F.size("vector") == length)
    first = [r[0] for r in known.orderBy("vec_id", "vector").limit(ENTRIES).select("vector").collect()]
    entries = _parts(pa.array(first, pa.list_(pa.float64()))).transpose(1, 0, 2) if first else \
        np.zeros((PARTS, 0, 0), np.int64)
    if not first:
        rows = rows.limit(0)
    for _ in range(ROUNDS if first else 0):
        entries = _moved(rows, entries)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(e) for e in entries]
        for batch in batches:
            for first, _, found, error in _coded(batch.column(1), books):
                codes = found.astype(np.uint8).tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, BLOCK), batch.column(2).slice(first, BLOCK),
                     pa.array([codes[k:k + 2 * PARTS] for k in range(0, len(codes), 2 * PARTS)]),
                     pa.array(error.sum(axis=1))], ["vec_id", "label", "code", "error"])

    label = rows.schema["label"].dataType.simpleString()
    coded = staged(rows.mapInArrow(code, f"vec_id long, label {label}, code string, error long"), "codes")
    errors = checkpointed(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    return (coded.join(small_enough(errors, row_bytes=64), F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", "code", "error", "label_error")), entries


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the whole ``embeddings`` table, with a digest of the codebooks."""
    codes, entries = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()
    return codes.withColumn("codebooks_sha256", F.lit(digest))
