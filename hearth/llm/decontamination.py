"""Benchmark items inside long documents: MinHash containment search, then exact shingles.

An item is short and a document long, so their similarity says little; what counts is the
share of the item found in the document. Of n shingles an item may miss m and still reach that
share, so among its m + 4 smallest shingle hashes at least four are in every such document.
These form its sketch. Items are partitioned by size, and each partition says which hashes it
can use: none above its own limit, the largest hash in its sketches, and none outside a bitmap of
them. A document posts only the shingles that some partition can use. Documents that hit enough
of an item's sketch are confirmed on all shingles of the item.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.storage import checkpointed, small_enough

SHINGLE_WORDS = 5
CONTAINED = 0.75
# Longer sketches are cut. An item of which three quarters are in a document then misses 13 or
# more of 16 sketched shingles about once in 250,000 cases.
SKETCH = 16
HITS = 4
# 64-bit words of a partition's bitmap. With more sketched hashes than that it lets more pass.
MAX_WORDS = 1 << 14


def shingles(text: Column) -> Column:
    """Hashes of a text's runs of five words (ASCII case folded), in order; all words as one
    run when there are fewer; none without words."""
    folded = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(folded, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    # The one-element array names the split words, so every shingle reads them in place.
    return F.flatten(F.transform(F.array(F.struct(words.alias("w"))), lambda s: F.transform(
        F.slice(s["w"], 1, F.greatest(F.size(s["w"]) - SHINGLE_WORDS + 1,
                                      F.least(F.size(s["w"]), F.lit(1)))),
        lambda _, i: F.xxhash64(*[F.get(s["w"], i + k) for k in range(SHINGLE_WORDS)]))))


def item_sketches(items: DataFrame, share: float) -> DataFrame:
    """(item_id, all, n, partition, hits, sketch): an item's sorted shingle hashes, the smallest of
    them as its sketch, and how many of the sketch a document with ``share`` of the item holds."""
    needed = F.ceil(F.col("n") * share - 1e-9).cast("int")
    return (items.where("item_id is not null and text is not null")
            .select("item_id", F.explode(shingles(F.col("text"))).alias("shingle"))
            .groupBy("item_id").agg(F.sort_array(F.collect_set("shingle")).alias("all"))
            .withColumn("n", F.size("all"))
            .withColumn("partition", F.floor(F.log2("n")).cast("int"))
            .withColumn("hits", F.greatest(F.lit(1), F.least(F.lit(HITS), needed)))
            .withColumn("sketch", F.slice("all", 1, F.least(
                F.lit(SKETCH), F.col("n"), F.col("n") - needed + F.col("hits")))))


def usable(sketches: DataFrame):
    """A test of a shingle hash: whether some size partition of ``sketches`` (partition, shingle) can
    use it. The bitmaps are all that reaches the driver, whatever the number of items."""
    limits = sketches.groupBy("partition").agg(
        F.max("shingle").alias("limit"), F.count(F.lit(1)).alias("n")).collect()
    words = min(MAX_WORDS, 1 << max((r["n"] for r in limits), default=1).bit_length())

    def word(h: Column) -> Column:
        return F.shiftright(h, 6).bitwiseAND(F.lit(words - 1)).cast("int")

    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("shingle").bitwiseAND(F.lit(63)).cast("int"))
    bitmaps = {r["partition"]: [0] * words for r in limits}
    for r in sketches.groupBy("partition", word(F.col("shingle")).alias("word")).agg(
            F.bit_or(bit).alias("bits")).collect():
        bitmaps[r["partition"]][r["word"]] = r["bits"]

    def test(h: Column) -> Column:
        return reduce(or_, [(h <= F.lit(r["limit"])) & (F.bit_get(
            F.get(F.split(F.lit(",".join(map(str, bitmaps[r["partition"]]))), ",").cast("array<bigint>"), word(h)),
            h.bitwiseAND(F.lit(63)).cast("int")) == 1) for r in limits], F.lit(False))

    return test


def contained_items(docs: DataFrame, items: DataFrame, share: float = CONTAINED,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, item_shingles, found, containment) of every item of which at least
    ``share`` of the distinct shingles occur in a document.

    ``items`` has item_id and text. Items or documents without words match nothing; an item
    of fewer than five words matches only a text of the same words. Repeated rows give one
    result for each document and item, rows without an id are left out, and rows that share
    an id count as one text. Other columns are ignored.
    """
    item_sets = checkpointed(item_sketches(items, share))
    sketches = checkpointed(item_sets.select("item_id", "partition", "hits", F.explode("sketch").alias("shingle")))
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    posted = texts.select("doc_id", F.explode(F.array_distinct(F.filter(
        shingles(F.col("text")), usable(sketches)))).alias("shingle"))
    candidates = checkpointed(
        posted.join(small_enough(sketches, row_bytes=40), "shingle")
        .groupBy("doc_id", "item_id", "hits").agg(F.countDistinct("shingle").alias("met"))
        .where("met >= hits")
        .groupBy("doc_id").agg(F.collect_set("item_id").alias("items")))
    wanted = small_enough(candidates, row_bytes=64 + 8 * F.size("items"))
    own = texts.join(wanted, "doc_id").select(
        "doc_id", F.array_distinct(shingles(F.col("text"))).alias("shingles"), "items")
    pairs = own.select("doc_id", "shingles", F.explode("items").alias("item_id")).join(
        item_sets.select("item_id", "all", "n"), "item_id")
    return (pairs.select("doc_id", "item_id", F.col("n").cast("bigint").alias("item_shingles"),
                         F.size(F.array_intersect("all", "shingles")).cast("bigint").alias("found"))
            .groupBy("doc_id", "item_id", "item_shingles").agg(F.max("found").alias("found"))
            .withColumn("containment", F.col("found") / F.col("item_shingles"))
            .where(F.col("containment") >= share))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the whole ``documents`` table."""
    return contained_items(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/benchmark.parquet"))
