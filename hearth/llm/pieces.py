"""SentencePiece ids of whole texts under a merge-type (BPE) vocabulary, and texts from ids.

Encoding starts from single characters. An agenda holds every pair of neighbouring symbols
that the vocabulary knows as one piece, best score first and leftmost on a tie; the best
pair merges, its new neighbours join the agenda, and what is left in the end are the pieces.

No merge joins characters that never share a piece, or reaches into a space from the left,
so texts are cut there. The distinct parts of a stretch of texts are merged once, and their
agendas advance side by side. They are encoded by the ``sentencepiece`` library as well: a
difference stops the job, so a vocabulary with rules that merging doesn't cover can't give
wrong ids. Most parts are words that come again in later texts, so an encoder remembers the
ids of those it has merged. Equal parts are told by 64-bit hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from hearth.llm.arrow_text import list_array, mix, powers
from hearth.llm.tokens import vocabulary_path

SPACE = "▁"  # how vocabularies write a space
NEXT_WORD = re.compile(f"(?<!{SPACE}){SPACE}").search
STRETCH = 1 << 19
SLICE_ROWS = 2000
LONG = 64
CHECKED = 200
REMEMBERED = 1 << 22  # ids; with more, an encoder forgets all
NEVER = 1 << 30


class PieceEncoder:
    """Encodes texts to the library's own results."""

    def __init__(self, path: str):
        self.library = lib = SentencePieceProcessor(model_file=path)
        plain = [i for i in range(lib.vocab_size())
                 if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        scores = sorted({lib.get_score(i) for i in plain}, reverse=True)
        place = {score: k for k, score in enumerate(scores)}
        self.rank = {p: place[lib.get_score(i)] for p, i in self.ids.items() if len(p) > 1}
        self.size = lib.vocab_size()
        pairs = sorted((self.ids[p[:k]] * self.size + self.ids[p[k:]], rank, self.ids[p])
                       for p, rank in self.rank.items() for k in range(1, len(p))
                       if p[:k] in self.ids and p[k:] in self.ids)
        self.pairs = np.array(pairs or [(-1, 0, 0)], np.int64).T.copy()
        self.character = np.full(0x110000, -1)
        for p, i in self.ids.items():
            if len(p) == 1:
                self.character[ord(p)] = i
        # What each character can merge with: those of its own kind, and nothing for kind 0.
        self.kind = np.zeros(0x110000, np.int16)
        self.kind[ord(SPACE)] = -1
        spaced = any(SPACE in p.lstrip(SPACE) for p in self.rank)
        for k, group in enumerate(_sharing(self.rank, apart="" if spaced else SPACE), 1):
            self.kind[[ord(c) for c in group]] = k
        self.forget()

    def forget(self) -> None:
        """Drop the ids of parts merged so far."""
        self.known, self.known_ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.begin, self.count = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _remember(self, hashes: np.ndarray, part: np.ndarray, ids: np.ndarray) -> None:
        """Keep the ids of parts 0, 1 and so on under their hashes, which ascend."""
        begin = np.searchsorted(part, np.arange(len(hashes) + 1))
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.begin = np.insert(self.begin, at, begin[:-1] + len(self.known_ids))
        self.count = np.insert(self.count, at, np.diff(begin))
        self.known_ids = np.concatenate([self.known_ids, ids.astype(np.int32)])

    def merged(self, part: str) -> tuple[int, ...]:
        """The ids of one part of any length and characters, by its agenda."""
        symbols, rank = list(part), self.rank
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(rank[pair], i, pair) for i, pair in enumerate(map(add, symbols, symbols[1:]))
                  if pair in rank]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if not symbols[i] or j == n or symbols[i] + symbols[j] != pair:
                continue  # one of the two has merged with another neighbour since
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (longer := pair + symbols[k]) in rank:
                    heappush(agenda, (rank[longer], i, longer))
            h = before[i]
            if h >= 0 and (longer := symbols[h] + pair) in rank:
                heappush(agenda, (rank[longer], h, longer))
        return tuple(chain.from_iterable(self._id(s) for s in symbols if s))

    def _id(self, symbol: str) -> tuple[int, ...]:
        """A piece's id; a character that is no piece falls back to its bytes, or to unknown."""
        if symbol in self.ids:
            return (self.ids[symbol],)
        return tuple(self.library.piece_to_id(f"<0x{b:02X}>") for b in symbol.encode())

    def merged_together(self, codes: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(part, id) of all ids, in order; ``codes`` are the characters of parts 0, 1 and so on.
        In each step every part merges the best pair of its agenda; long parts, and those with
        characters that are no pieces, go one by one."""
        symbol, cuts = self.character[codes], np.searchsorted(of, np.arange(of[-1] + 2 if len(of) else 1))
        alone = np.diff(cuts) > LONG
        alone[of[symbol < 0]] = True
        done = []
        for i in np.flatnonzero(alone):
            ids = self.merged(_text(codes[cuts[i]:cuts[i + 1]]))
            done.append((np.full(len(ids), i), np.array(ids)))
        symbol, of = symbol[~alone[of]], of[~alone[of]]
        rank, piece = self._pairs(symbol, of, np.arange(len(of)))
        while len(of):
            first = np.flatnonzero(np.diff(of, prepend=-1))
            best = np.minimum.reduceat((rank << 32) | np.arange(len(of)), first)
            ended = (best >> 32) == NEVER
            over = np.repeat(ended, np.diff(first, append=len(of)))
            done.append((of[over], symbol[over]))
            at = best[~ended] & 0xFFFFFFFF
            symbol[at] = piece[at]
            keep = ~over
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            symbol, of, rank, piece = symbol[keep], of[keep], rank[keep], piece[keep]
            for near in (at, at - 1):
                rank[near], piece[near] = self._pairs(symbol, of, near)
        part, ids = (np.concatenate(d) for d in zip(*done)) if done else (of, symbol)
        order = np.argsort(part, kind="stable")
        return part[order], ids[order]

    def _pairs(self, symbol: np.ndarray, of: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, piece) of the symbols at these places, each merged with its right neighbour."""
        right = np.minimum(at + 1, len(of) - 1)
        key = symbol[at] * self.size + symbol[right]
        row = np.minimum(np.searchsorted(self.pairs[0], key), len(self.pairs[0]) - 1)
        fits = (self.pairs[0][row] == key) & (of[at] == of[right]) & (at >= 0) & (right > at)
        return np.where(fits, self.pairs[1][row], NEVER), self.pairs[2][row]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids and the end id."""
        found = [[] for _ in texts]
        for rows, stretch in self._stretches(texts):
            codes = np.frombuffer("".join(stretch).encode("utf-32-le"), "<u4")
            cuts = np.cumsum([0, *map(len, stretch)])
            ids, ends = self._encoded(codes, cuts)
            for row, a, b in zip(rows, ends, ends[1:]):
                found[row].append(ids[a:b])
        end = np.array([self.library.eos_id()], np.int32)
        return [np.concatenate([*parts, end]) for parts in found]

    def _stretches(self, texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
        """Texts in groups of about STRETCH characters, with their places; a longer text is cut
        before a space and takes several groups."""
        rows, stretch, held = [], [], 0
        for row, text in enumerate(map(self.library.normalize, texts)):
            at = 0
            while at < len(text):
                cut = self.kind[ord(SPACE)] < 0 and NEXT_WORD(text, at + STRETCH)
                end = cut.start() if cut else len(text)
                rows.append(row)
                stretch.append(text[at:end])
                held, at = held + end - at, end
                if held >= STRETCH:
                    yield rows, stretch
                    rows, stretch, held = [], [], 0
        if rows:
            yield rows, stretch

    def _encoded(self, codes: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all characters, and where each text between ``cuts`` begins among them."""
        kind = self.kind[codes]
        begins = kind == 0
        begins[1:] |= (kind[1:] != kind[:-1]) & ~((kind[:-1] < 0) & (kind[1:] > 0))
        begins[cuts[:-1]] = True
        start = np.flatnonzero(begins)
        size = np.diff(start, append=len(codes))
        up, down = powers(len(codes), least=20)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * up)])
        hashes, first, which = np.unique((sums[start + size] - sums[start]) * down[start],
                                         return_index=True, return_inverse=True)
        if len(self.known_ids) > REMEMBERED:
            self.forget()
        new = np.isin(hashes, self.known, assume_unique=True, invert=True)
        if new.any():
            distinct = _spread(codes, start[first[new]], size[first[new]])
            part, ids = self.merged_together(*distinct)
            self._check(*distinct, part, ids)
            self._remember(hashes[new], part, ids)
        at = np.searchsorted(self.known, hashes)[which]
        count = self.count[at]
        ends = np.concatenate([[0], np.cumsum(count)])
        return _spread(self.known_ids, self.begin[at], count)[0], ends[np.searchsorted(start, cuts)]

    def _check(self, parts: np.ndarray, of: np.ndarray, part: np.ndarray, ids: np.ndarray) -> None:
        """Compare ids with the library's for texts of CHECKED parts, a line feed before each."""
        count, feed = of[-1] + 1, self.merged("\n")
        start, begin = (np.searchsorted(x, np.arange(count + 1)) for x in (of, part))
        lined = np.insert(parts, start[:-1], 10)
        due = np.insert(ids, np.repeat(begin[:-1], len(feed)), np.tile(feed, count))
        start, begin = start + np.arange(count + 1), begin + len(feed) * np.arange(count + 1)
        lead = len(self.merged(SPACE)) if self.library.normalize("a") != "a" else 0
        for a in range(0, count, CHECKED):
            b = min(a + CHECKED, count)
            found = self.library.encode(_text(lined[start[a]:start[b]]).replace(SPACE, " "))
            if not np.array_equal(found[lead:], due[begin[a]:begin[b]]):
                raise ValueError("the vocabulary has rules beyond merging: ids would differ from the library's")


def _text(codes: np.ndarray) -> str:
    return codes.astype("<u4").tobytes().decode("utf-32-le")


def _spread(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` that begin at ``start``, one after the other, and each one's number."""
    of = np.repeat(np.arange(len(start)), size)
    return values[np.arange(len(of)) + np.repeat(start - np.cumsum(size) + size, size)], of


def _sharing(pieces: Iterable[str], apart: str) -> list[set[str]]:
    """Characters grouped so that those of one piece are together, but for those kept ``apart``."""
    groups: dict[str, set[str]] = {}
    for piece in pieces:
        own = set(piece) - set(apart)
        joined = own.union(*(groups.get(c, ()) for c in own))
        if any(groups.get(c) != joined for c in own):
            groups |= dict.fromkeys(joined, joined)
    return list({id(g): g for g in groups.values()}.values())


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per worker process and vocabulary file."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(doc_id, ids) of every row of ``docs``: its text's ids and the end id.

    ``vocabulary`` is the path of a merge-type ``sentencepiece`` model that every executor
    can read. Null texts count as empty and have the end id alone; repeated rows and rows
    without an id are encoded like any other. Other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(vocabulary)
        for batch in batches:
            for first in range(0, len(batch), SLICE_ROWS):
                rows = batch.slice(first, SLICE_ROWS)
                ids = encoder.encode([text or "" for text in rows.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), list_array(ids, np.int32)], ["doc_id", "ids"])
        encoder.forget()  # the worker may do other work next

    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, "doc_id long, ids array<int>"))


def decode_pieces(encoded: DataFrame, vocabulary: str, ids_col: str = "ids") -> DataFrame:
    """The rows of ``encoded`` with the text of their ids as column ``decoded``, which takes
    the place of one of that name. Without ids, or with null for them, the text is empty."""
    kept = [c for c in encoded.columns if c != "decoded"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = SentencePieceProcessor(model_file=vocabulary)
        for batch in batches:
            texts = [library.decode(ids.values.tolist() if ids.is_valid else []) for ids in batch.column(ids_col)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())],
                                             [*kept, "decoded"])

    return encoded.mapInArrow(decode, StructType([*(encoded.schema[c] for c in kept),
                                                  StructField("decoded", StringType())]))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the ids of all ``documents``, and of the texts decoded from them."""
    vocabulary = vocabulary_path("piece_bpe_32k.model")
    encoded = encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decode_pieces(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
