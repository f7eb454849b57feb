"""Token ids and counts of whole texts under a byte-level BPE vocabulary file.

No token reaches over a cut before a space that follows a word, so the parts between
such cuts encode alone as they do in place. Which parts are one token each is proved
before any text is read: every vocabulary string goes through the library by itself,
and those that come back as one token are kept. Counting a text then takes one lookup
for each such part, and only the rest is merged.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies, as published with them.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Texts with a space beside other white space are merged whole: without the words between
# them, separate spaces would join.
SPACE_RUN = re.compile(r"\s | \s")
WORD_AFTER_SPACE = re.compile(r" [^\s\ufffd]+")

# Vocabulary files write every byte as one printable character: printable Latin-1
# stands for itself, the other bytes follow from U+0100 on in order.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(b): b for b in _PRINTABLE} | {
    chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class Encoder:
    """Encodes texts to the ``tokenizers`` library's own results.

    Special strings inside a text become special tokens, as the library's default has
    it. Vocabularies of another kind than plain byte-level BPE go to the library whole.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.merge = self._merger(spec, set(special))
        self.whole = self._whole_tokens() if self.merge else frozenset()

    def _merger(self, spec: dict, special: set[str]):
        """A fast merger of ordinary text, if this is a plain byte-level BPE vocabulary
        whose ids follow the order of its merges; otherwise none."""
        before, model = spec.get("pre_tokenizer") or {}, spec["model"]
        if (spec.get("normalizer") or before.get("type") != "ByteLevel" or model["type"] != "BPE"
                or not before.get("use_regex", True) or before.get("add_prefix_space")):
            return None
        vocab = {t: i for t, i in model["vocab"].items() if t not in special}
        merged = [vocab.get("".join(m if isinstance(m, list) else m.split(" ")))
                  for m in model["merges"]]
        if None in merged or merged != sorted(merged):
            return None
        ranks = {bytes(BYTE_OF[c] for c in t): i for t, i in vocab.items()}
        return tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks,
                                 special_tokens={}).encode_ordinary

    def _whole_tokens(self) -> frozenset[str]:
        """Words that the library encodes, after a space, as one token."""
        texts = {self.library.decode([i], skip_special_tokens=False)
                 for i in range(self.library.get_vocab_size())}
        texts = sorted(t for t in texts if WORD_AFTER_SPACE.fullmatch(t))
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return frozenset(t[1:] for t, e in zip(texts, found) if len(e.ids) == 1)

    def ids(self, text: str) -> np.ndarray:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        if not self.merge or (self.special and self.special.search(text)):
            ids = self.library.encode(text, add_special_tokens=False).ids
        else:
            ids = self.merge(text)
        return np.array(ids, "<u4")

    def count(self, text: str) -> int:
        """The number of tokens: parts that are whole tokens at once, the rest merged."""
        if not self.whole or (self.special and self.special.search(text)) \
                or SPACE_RUN.search(text):
            return len(self.ids(text))
        first, *parts = text.split(" ")
        rest = [p for p in parts if p not in self.whole]
        return len(parts) - len(rest) + len(self.merge(" ".join([first, *rest])))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and vocabulary file."""
    return Encoder(path)


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row of ``docs``.

    ``vocabulary`` is the path of a ``tokenizers`` file that every executor can read;
    counts are that library's own, without added special tokens, and ``over_limit``
    marks texts of more than ``limit`` tokens. Null texts count as empty; repeated rows
    and rows without an id are counted like any other. Other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(vocabulary)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([enc.count(t.as_py() or "") for t in batch.column(2)], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                        F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary_path())
