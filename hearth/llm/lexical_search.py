"""Ranked search for words: the best documents for each query text, exactly.

Every document has a Bloom signature of its terms. Signatures are stored bit-sliced: a block
of documents keeps one bitmap over its documents for each signature bit, so a term's bits,
ANDed, mark all documents of the block that may hold the term. Signatures never miss a term,
they only add some, and they also say whether a term may occur twice, three times or more.
Weighted sums of these bitmaps are therefore upper bounds of the documents' scores.

The documents with the highest bounds are scored first. Their exact scores give each query a
score to beat, and all documents whose bound reaches it are scored exactly. The others
provably can't be among the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.arrow_text import _constants, list_array, mix, slices, word_hashes
from hearth.llm.storage import checkpointed, small_enough, staged

BEST = 20
# Bytes between terms: all of ASCII but digits and letters.
BETWEEN = np.zeros(256, bool)
BETWEEN[:128] = [not chr(b).isalnum() for b in range(128)]
# Signatures tell apart terms that occur at least this often.
LEVELS = (1, 2, 3, 5)
LEVEL_KEYS = _constants(len(LEVELS), np.random.default_rng(20240301))
HASHES = 4
BITS_PER_ENTRY = 12
BLOCK_BITS = 1 << 24
# Queries are answered in blocks of about this many terms, held by the driver and every worker.
QUERY_TERMS = 200_000


def _term_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, term hash, occurrences) sorted by text and hash, and each text's number of terms."""
    terms, first = word_hashes(data, offsets, between=BETWEEN)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    order = np.lexsort((terms, text))
    text, terms = text[order], terms[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], terms[at], np.diff(at, append=len(terms)), np.diff(first)


def _signature_bits(keys: np.ndarray, bits: int) -> np.ndarray:
    """The signature bits of each key, one column for each hash."""
    step = (keys >> np.uint64(32)) | np.uint64(1)
    return ((keys[:, None] + step[:, None] * np.arange(HASHES, dtype=np.uint64)) % np.uint64(bits)).astype(np.int64)


class _Blocks:
    """Documents gathered by signature size until a block of them is full."""

    NAMES = ("bits", "docs", "lengths", "slices")

    def __init__(self):
        self.waiting: dict[int, list] = {}

    def add(self, ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        text, terms, count, length = _term_counts(data, offsets)
        keys = [(text[count >= least], mix(terms[count >= least] ^ key)) for least, key in zip(LEVELS, LEVEL_KEYS)]
        text, keys = np.concatenate([k[0] for k in keys]), np.concatenate([k[1] for k in keys])
        order = np.argsort(text, kind="stable")
        cuts = np.searchsorted(text[order], np.arange(len(ids) + 1))
        keys = keys[order]
        for i in np.flatnonzero(length).tolist():
            own = keys[cuts[i]:cuts[i + 1]]
            bits = BITS_PER_ENTRY << (len(own) - 1).bit_length()
            self.waiting.setdefault(bits, []).append((ids[i], length[i], own))
            if len(self.waiting[bits]) * bits >= BLOCK_BITS:
                yield self.block(bits)

    def block(self, bits: int) -> pa.RecordBatch:
        docs, lengths, keys = zip(*self.waiting.pop(bits))
        marks = np.zeros((bits, len(docs)), bool)
        of = np.repeat(np.arange(len(docs)), [len(k) for k in keys])
        marks[_signature_bits(np.concatenate(keys), bits), of[:, None]] = True
        return pa.RecordBatch.from_arrays(
            [pa.array([bits]), list_array([np.array(docs, np.int64)]), list_array([np.array(lengths, np.int64)]),
             pa.array([np.packbits(marks, axis=1).tobytes()], pa.large_binary())], list(self.NAMES))


def signatures(texts: DataFrame) -> DataFrame:
    """Bit-sliced signature blocks (bits, docs, lengths, slices) of texts (doc_id, text) that hold a term."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _Blocks()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, end, data, offsets in slices(batch.column(1)):
                yield from blocks.add(ids[first:end], data, offsets)
        for bits in list(blocks.waiting):
            yield blocks.block(bits)

    return texts.mapInArrow(build, "bits long, docs array<long>, lengths array<long>, slices binary")


class Queries:
    """A block of queries: distinct term hashes with weights, and each query's terms."""

    def __init__(self, rows: list, holders: dict[int, int], n_docs: int, n_terms: int):
        self.ids, self.n_docs, self.n_terms = [r[0] for r in rows], n_docs, n_terms
        self.terms = [r[1] for r in rows]
        self.times = [r[2] for r in rows]
        self.weights = [np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(int(t), 0) + 1)))
                                  for t in terms.view(np.int64)], np.int64) * times
                        for terms, times in zip(self.terms, self.times)]
        self._places: dict[int, list] = {}

    def length_factor(self, length: np.ndarray) -> np.ndarray:
        return 75 + 25 * length * self.n_docs // self.n_terms

    def bounds(self, block: dict) -> Iterator[np.ndarray]:
        """For each query, upper bounds of all documents' scores in a signature block."""
        docs, bits = len(block["docs"]), block["bits"]
        table = np.frombuffer(block["slices"], np.uint8).reshape(bits, -1)
        length = np.array(block["lengths"])
        factor = 12 * self.length_factor(length)
        # What a term can add once it may occur as often as a level says, and no oftener than the next.
        most = [*(np.full(docs, after - 1) for after in LEVELS[1:]), length]
        worth = np.array([1e9 * m / (1000 * m + factor) for m in most])
        gain = np.diff(np.maximum.accumulate(worth), axis=0, prepend=0)
        for places, weights in zip(self.places(bits), self.weights):
            total, live = np.zeros(docs), np.arange(len(weights))
            for at, more in zip(places, gain):
                held = np.bitwise_and.reduce(table[at[live]], axis=1)
                some = held.any(axis=1)
                live = live[some]
                marks = np.unpackbits(held[some], axis=1, count=docs)
                total += (weights[live].astype(np.float32) @ marks.astype(np.float32)) * more
            yield total * (1 + 1e-5) + 1

    def places(self, bits: int) -> list[list[np.ndarray]]:
        """The signature bits of each query's terms at each level, kept for every signature size."""
        if bits not in self._places:
            self._places[bits] = [[_signature_bits(mix(terms ^ key), bits) for key in LEVEL_KEYS]
                                  for terms in self.terms]
        return self._places[bits]

    def scores(self, terms: np.ndarray, counts: np.ndarray, length: int, query: int) -> int:
        """The exact score of one document, given its sorted distinct terms."""
        at = np.minimum(np.searchsorted(terms, self.terms[query]), len(terms) - 1)
        held = terms[at] == self.terms[query]
        times = counts[at[held]]
        part = 1_000_000_000 * times // (1000 * times + 12 * int(self.length_factor(np.int64(length))))
        return int((self.weights[query][held] * part).sum())


def _rows(query, doc: np.ndarray, value: np.ndarray | None = None, name: str = "") -> pa.RecordBatch:
    columns = [pa.array(np.asarray(query, np.int32)), pa.array(np.asarray(doc, np.int64))]
    return pa.RecordBatch.from_arrays(columns + ([pa.array(value)] if name else []),
                                      ["query", "doc_id"] + ([name] if name else []))


def _highest(bounds: DataFrame, wanted: str, best: int) -> DataFrame:
    """The rows of each query with the highest values, smallest doc_id first among equals."""
    order = Window.partitionBy("query").orderBy(F.desc(wanted), "doc_id")
    return bounds.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _answer(texts: DataFrame, index: DataFrame, queries: Queries, best: int) -> DataFrame:
    """(item_id, rank, doc_id, score) of one block of queries."""
    def first_guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each task's documents with the highest bounds, a few for every query."""
        top = [(np.zeros(0), np.zeros(0, np.int64)) for _ in queries.ids]
        for batch in batches:
            for block in batch.to_pylist():
                docs = np.array(block["docs"])
                for q, bound in enumerate(queries.bounds(block)):
                    value, doc = np.append(top[q][0], bound), np.append(top[q][1], docs)
                    keep = np.argpartition(-value, best - 1)[:best] if len(value) > best else slice(None)
                    top[q] = value[keep], doc[keep]
        yield _rows(np.repeat(np.arange(len(top)), [len(t[0]) for t in top]),
                    np.concatenate([t[1] for t in top]), np.concatenate([t[0] for t in top]), "bound")

    def not_excluded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                docs = np.array(block["docs"])
                found = [(q, np.flatnonzero(bound >= beat[q])) for q, bound in enumerate(queries.bounds(block))]
                yield _rows(np.repeat([q for q, _ in found], [len(f) for _, f in found]),
                            docs[np.concatenate([f for _, f in found])])

    def scored(pairs: DataFrame) -> DataFrame:
        """Exact scores above 0 of (query, doc_id) pairs; rows that share an id count by their best."""
        wanted = checkpointed(pairs.groupBy("doc_id").agg(F.collect_set("query").alias("queries")))
        wanted = small_enough(wanted, row_bytes=32 + 4 * F.size("queries"))
        return checkpointed(texts.join(wanted, "doc_id").select("doc_id", "text", "queries")
                            .mapInArrow(rescore, "query int, doc_id long, score long")
                            .groupBy("query", "doc_id").agg(F.max("score").alias("score")))

    def rescore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column(0).to_numpy(), batch.column(2)
            for first, end, data, offsets in slices(batch.column(1)):
                text, terms, count, length = _term_counts(data, offsets)
                cuts = np.searchsorted(text, np.arange(end - first + 1))
                found = []
                for i in range(end - first):
                    own = slice(cuts[i], cuts[i + 1])
                    found += [(q, ids[first + i], score) for q in wanted[first + i].as_py()
                              if length[i] and (score := queries.scores(terms[own], count[own], length[i], q)) > 0]
                query, doc, score = np.array(found, np.int64).reshape(-1, 3).T
                yield _rows(query, doc, score, "score")

    guess = _highest(index.mapInArrow(first_guess, "query int, doc_id long, bound double"), "bound", best)
    last = _highest(scored(guess.select("query", "doc_id")), "score", best).where(F.col("rank") == best)
    beat = np.ones(len(queries.ids))
    for row in last.select("query", "score").collect():  # one row for each query of the block
        beat[row.query] = row.score
    pairs = index.mapInArrow(not_excluded, "query int, doc_id long")
    items = texts.sparkSession.createDataFrame(list(enumerate(queries.ids)), "query int, item_id long")
    return (_highest(scored(pairs), "score", best).join(F.broadcast(items), "query")
            .select("item_id", "rank", "doc_id", "score"))


def _query_blocks(items: DataFrame) -> Iterator[list]:
    """Lists of (item_id, term hashes, times each occurs), cut at QUERY_TERMS terms."""
    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1)):
                text, terms, count, _ = _term_counts(data, offsets)
                cuts = np.searchsorted(text, np.arange(1, end - first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], list_array(np.split(terms, cuts)), list_array(np.split(count, cuts))],
                    ["item_id", "terms", "times"])

    once = items.where("item_id is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    block, held = [], 0
    for row in once.mapInArrow(terms_of, "item_id long, terms array<long>, times array<long>") \
            .where(F.size("terms") > 0).toLocalIterator():
        block.append((row.item_id, np.array(row.terms, np.int64).view(np.uint64), np.array(row.times, np.int64)))
        held += len(row.terms)
        if held >= QUERY_TERMS:
            yield block
            block, held = [], 0
    if block:
        yield block


def _holders(texts: DataFrame, terms: np.ndarray) -> dict[int, int]:
    """How many texts hold each of the given terms, at most QUERY_TERMS or one query's."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                found = _term_counts(data, offsets)[1]
                at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
                total += np.bincount(at[terms[at] == found], minlength=len(terms))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(terms[used].view(np.int64)), pa.array(total[used])], ["term", "n"])

    return dict(texts.select("text").mapInArrow(count, "term long, n long")
                .groupBy("term").agg(F.sum("n")).toLocalIterator())


def search(docs: DataFrame, items: DataFrame, best: int = BEST, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``best`` highest-scoring documents for each item.

    Terms are runs of ASCII letters, digits and all other characters beyond ASCII, with A-Z
    lower-cased. A rare term weighs more, repeats of it in a document count less and less, and
    long documents need more of them; scores are whole numbers and only those above 0 count.
    Equal scores rank by doc_id.

    ``items`` has item_id and text. Items and documents without a term, or without an id,
    take no part; rows that share an item_id are one item, with the smallest text. Repeated
    documents count each; of rows that share a doc_id the best one stands for it. Other
    columns are ignored.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    index = staged(signatures(texts), "signatures")
    n_docs, n_terms = index.agg(F.sum(F.size("docs")), F.sum(F.aggregate(
        "lengths", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for rows in _query_blocks(items) if n_docs else ():
        terms = np.unique(np.concatenate([r[1] for r in rows]))
        found = found.union(_answer(texts, index, Queries(rows, _holders(texts, terms), n_docs, n_terms), best))
    return found


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best documents of the whole ``documents`` table for each ``benchmark`` item."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"),
                  spark.read.parquet(f"{data_dir}/benchmark.parquet"))
