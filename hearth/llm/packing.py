"""Packing tokenized documents into as few training sequences as possible.

Only the histogram of piece lengths decides the packing: at most ``capacity`` numbers,
whatever the size of the corpus. A configuration is a multiset of lengths that fits one
sequence. The linear program over configurations (cover every length as often as it
occurs, use the fewest sequences) is solved by multiplicative weights: each round prices
the lengths by how far they are from covered, and one knapsack table yields the best
configuration around every length. The fractional solution is rounded down, and what it
leaves over is placed best fit, longest first, again by length and count.

Pieces then look up their place: the k-th piece of a length takes the k-th slot of that
length. Counting pieces needs per-partition counts only, never an order of all pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.storage import small_enough, staged
from hearth.llm.tokens import encoder, vocabulary_path

SEQUENCE_TOKENS = 2048
ROUNDS = 24
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

Runs = list[tuple[int, tuple[int, ...]]]


def _knapsack(lengths: np.ndarray, values: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best value within each capacity, and the last length taken to reach it (0: none)."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for c in range(int(lengths[0]), capacity + 1):
        fits = np.searchsorted(lengths, c, "right")
        total = best[c - lengths[:fits]] + values[:fits]
        k = int(total.argmax())
        if total[k] > best[c - 1]:
            best[c], last[c] = total[k], lengths[k]
        else:
            best[c] = best[c - 1]
    return best, last


def fractional_configurations(counts: dict[int, int], capacity: int,
                              rounds: int = ROUNDS) -> dict[tuple[int, ...], float]:
    """Configurations and how often each is used, covering every length about ``counts`` times."""
    lengths = np.array(sorted(counts))
    need = np.array([counts[int(n)] for n in lengths], float)
    at = {int(n): i for i, n in enumerate(lengths)}
    covered = np.zeros(len(lengths))
    used: Counter = Counter()
    for turn in range(1, rounds + 1):
        weight = np.exp(np.clip(4 * (turn / rounds - covered / need), -30, 30))
        _, last = _knapsack(lengths, weight * lengths / capacity, capacity)
        for i in np.argsort(-lengths):
            step = turn / rounds * need[i] - covered[i]
            if step <= 0:
                continue
            items, room = [int(lengths[i])], capacity - int(lengths[i])
            while room > 0:
                while room and not last[room]:
                    room -= 1
                if room:
                    items.append(int(last[room]))
                    room -= int(last[room])
            config = Counter(items)
            step /= config[int(lengths[i])]
            for n, k in config.items():
                covered[at[n]] += step * k
            used[tuple(sorted(items, reverse=True))] += step
    return used


def best_fit(counts: dict[int, int], capacity: int) -> Runs:
    """Best-fit decreasing over a histogram: alike sequences are filled together."""
    open_at: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, count: int, items: tuple[int, ...]) -> None:
        if not open_at[room]:
            insort(rooms, room)
        open_at[room].append((count, items))

    for n in sorted(counts, reverse=True):
        left = counts[n]
        while left:
            k = bisect_left(rooms, n)
            if k == len(rooms):
                fit = capacity // n
                if left >= fit:
                    put(capacity - fit * n, left // fit, (n,) * fit)
                if left % fit:
                    put(capacity - left % fit * n, 1, (n,) * (left % fit))
                break
            room = rooms[k]
            count, items = open_at[room].pop()
            if not open_at[room]:
                rooms.pop(k)
            take = min(count, left)
            if count > take:
                put(room, count - take, items)
            put(room - n, take, (*items, n))
            left -= take
    return [run for runs in open_at.values() for run in runs]


def plan_sequences(counts: dict[int, int], capacity: int) -> Runs:
    """Runs of alike sequences (how many, the lengths in each) holding every piece once."""
    rest = {n: c for n, c in counts.items() if c}
    runs: Runs = []
    if rest:
        used = fractional_configurations(rest, capacity)
        for items in sorted(used, key=lambda c: (capacity - sum(c), -used[c], c)):
            times = min(int(used[items]), *(rest.get(n, 0) // k for n, k in Counter(items).items()))
            if times > 0:
                runs.append((times, items))
                for n in items:
                    rest[n] -= times
    return runs + best_fit({n: c for n, c in rest.items() if c}, capacity)


def _slots(runs: Runs) -> dict[int, np.ndarray]:
    """For each length, rows (first slot, slots in a sequence, first sequence, offset)."""
    table, taken, sequence = defaultdict(list), Counter(), 0
    for times, items in runs:
        offset = 0
        for n, k in Counter(items).items():
            table[n].append((taken[n], k, sequence, offset))
            taken[n] += times * k
            offset += n * k
        sequence += times
    return {n: np.array(rows, np.int64) for n, rows in table.items()}


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = 0, with_ids: bool = False, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pieces of all documents and their places: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset, and with ``with_ids`` the piece's ids (little-endian, 32 bits each).

    A document is its token ids under ``vocabulary`` (a ``tokenizers`` file every executor
    can read) and ``end_id``. Only documents longer than ``capacity`` are cut: into full
    pieces after a first one that takes the remainder. Null and empty texts are the end id
    alone; repeated rows and rows without an id are packed like any other; no rows give no
    pieces. Sequences are filled without gaps. Other columns are ignored.
    """
    fields = PIECES + ", task int, nth long" + (", ids binary" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, task, seen = encoder(vocabulary), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(enc.ids(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                start, piece = 0, 0
                while start < len(ids):
                    end = start + ((len(ids) - start - 1) % capacity + 1)
                    part = ids[start:end].tobytes()
                    rows.append((doc.as_py(), piece, start, end - start, zlib.crc32(part), task,
                                 seen[end - start], part))
                    seen[end - start] += 1
                    start, piece = end, piece + 1
            columns = list(zip(*rows)) if rows else [()] * 8
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(),
                     pa.int64(), pa.binary()][:7 + with_ids]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                [f.split()[0] for f in fields.split(", ")])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = staged(texts.mapInArrow(cut, fields), "pieces")
    by_task = staged(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "lengths")
    counts = {r["length"]: r["n"] for r in
              by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(plan_sequences(counts, capacity))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            nth = batch.column("nth").to_numpy()
            sequence, offset = np.zeros(len(nth), np.int64), np.zeros(len(nth), np.int64)
            for n in np.unique(lengths):
                rows, table = np.flatnonzero(lengths == n), slots[int(n)]
                t = table[np.searchsorted(table[:, 0], nth[rows], "right") - 1]
                inside = nth[rows] - t[:, 0]
                sequence[rows] = t[:, 2] + inside // t[:, 1]
                offset[rows] = t[:, 3] + inside % t[:, 1] * n
            kept = [c for c in batch.schema.names if c != "nth"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(sequence), pa.array(offset)],
                [*kept, "sequence_id", "offset"])

    numbered = (pieces.join(small_enough(first, row_bytes=32), ["task", "length"])
                .select("doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids,
                        (F.col("nth") + F.col("base")).alias("nth")))
    return numbered.mapInArrow(
        place, PIECES + (", ids binary" if with_ids else "") + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary_path())
