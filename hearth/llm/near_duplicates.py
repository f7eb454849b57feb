"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

Every distinct shingle set gets a signature of ``COORDINATES`` minima. Sets are
posted under their (coordinate, value) pairs; pairs held by one set alone are
dropped, and with them every set that shares fewer than ``MATCHES`` coordinates with
the rest. Of the others only a prefix is posted, rarest pairs first: two sets that
agree in ``MATCHES`` coordinates meet in at least one prefix posting, so the long
postings of very common passages are skipped. Pairs that meet are counted on all
coordinates, and those that agree often enough are confirmed on the full sets.

A posting of at most ``PAIRED`` sets links all of them pairwise. A longer one first
compares every member with a few hubs (its first document, its most typical and its
smallest set), which joins a large group of copies without its pairs. Members that
the hubs left outside the posting's largest group are then compared with every member
of another group, so no link that could join two groups is missed. That comparison runs
in blocks, on the sets themselves, and a block returns one link for each two groups it
joins: the links grow in line with the posting, not with its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.arrow_text import DIGEST_WEIGHTS, _constants, list_array, mix, shingle_sets, slices
from hearth.llm.components import components
from hearth.llm.storage import checkpointed, small_enough, staged, tasks_for

COORDINATES = 48
# A pair at similarity 0.75 agrees in 36 of 48 coordinates on average, with a standard
# deviation of 3; fewer than 22 happen about once in 100,000 such pairs.
MATCHES = 22
PAIRED = 48
# In long postings sets of up to this many shingles are compared in full. Of longer ones a
# share is compared, between half and all of this number; a pair at similarity 0.75 falls short
# of the limit by five standard deviations about three times in ten million.
COMPARED = 4096
DEVIATIONS = 5
BLOCK_ROWS = 1024

PERMUTATIONS = _constants(COORDINATES, np.random.default_rng(20240302))


def _signatures(sets: list[np.ndarray]) -> list[np.ndarray]:
    filled = [s for s in sets if len(s)]
    if not filled:
        return [np.zeros(0, np.uint64)] * len(sets)
    flat = np.concatenate(filled)
    starts = np.cumsum([0] + [len(s) for s in filled[:-1]])
    sig = np.empty((len(filled), COORDINATES), np.uint64)
    for k, p in enumerate(PERMUTATIONS):
        sig[:, k] = np.minimum.reduceat(flat * p, starts)
    sig = (mix(sig) >> np.uint64(6)) | (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(58))
    rows = iter(sig)
    return [next(rows) if len(s) else np.zeros(0, np.uint64) for s in sets]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for first, end, data, offsets in slices(texts):
            sets = shingle_sets(data, offsets)
            digests = np.array([[mix(s * w).sum(dtype=np.uint64) for w in DIGEST_WEIGHTS]
                                for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [ids[first:end], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(digests[:, 0]), pa.array(digests[:, 1]), list_array(_signatures(sets))],
                ["doc_id", "n_shingles", "d1", "d2", "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in slices(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[first:end], list_array(shingle_sets(data, offsets))],
                ["id", "shingles"])


def _shared_posts(sketches: DataFrame) -> DataFrame:
    """(id, n, posts) of set representatives: the posts that other sets hold too, rarest
    first, where there are at least MATCHES of them."""
    reps = sketches.groupBy("d1", "d2").agg(F.min("doc_id").alias("id"),
                                            F.first("n_shingles").alias("n"),
                                            F.first("signature").alias("signature"))
    posts = reps.select("id", "n", F.explode("signature").alias("post"))
    common = posts.groupBy("post").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    return (posts.join(common, "post").groupBy("id", "n")
            .agg(F.sort_array(F.collect_list(F.struct("held", "post"))).alias("posts"))
            .where(F.size("posts") >= MATCHES)
            .select("id", "n", F.col("posts.post").alias("posts")))


def _postings(shared: DataFrame) -> DataFrame:
    """(post, id, n, members, hubs) of every prefix posting that several sets share."""
    prefix = shared.select("id", "n", F.size("posts").alias("common"), F.explode(
        F.slice("posts", F.lit(1), F.size("posts") - MATCHES + 1)).alias("post"))
    lists = prefix.groupBy("post").agg(
        F.count(F.lit(1)).alias("members"),
        F.array_distinct(F.array(F.min(F.struct("id", "n")),
                                 F.max_by(F.struct("id", "n"), F.struct("common", -F.col("id"))),
                                 F.min_by(F.struct("id", "n"), F.struct("n", "id")))).alias("hubs")
    ).where("members > 1")
    return prefix.drop("common").join(lists, "post")


def _first_meetings(postings: DataFrame) -> DataFrame:
    """Pairs (id, b) of short postings, and of members and hubs of long ones."""
    short = postings.where(F.col("members") <= PAIRED).select("post", "id", "n")
    pairs = (short.join(short.select("post", F.col("id").alias("b"), F.col("n").alias("nb")), "post")
             .where((F.col("id") < F.col("b")) & _sizes_fit("n", "nb")).select("id", "b"))
    hubs = (postings.where(F.col("members") > PAIRED)
            .select("id", "n", F.explode("hubs").alias("hub"))
            .where((F.col("id") != F.col("hub.id")) & _sizes_fit("n", "hub.n"))
            .select("id", F.col("hub.id").alias("b")))
    return pairs.union(hubs)


def _compared_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set as 32-bit hashes. ``level`` says how often it was halved: what stays are the
    hashes with so many zero bits at the end, the same ones in every set."""
    for batch in batches:
        for first, end, data, offsets in slices(batch.column(1)):
            level, kept = [], []
            for s in shingle_sets(data, offsets):
                level.append(max(0, (len(s) - 1) // COMPARED).bit_length())
                short = (s >> np.uint64(32)).astype("<u4")
                kept.append(short[short & ((1 << level[-1]) - 1) == 0].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[first:end], pa.array(level, pa.int32()), pa.array(kept, pa.binary())],
                ["id", "level", "part"])


def _joining_links(block: pa.Table) -> pa.Table:
    """Links (a, b) that join the components of one block, between sets outside the largest
    component and members of others. Of sets compared in full, one link joins two components;
    of longer ones all likely links are returned."""
    ids, outside, level = (block.column(c).to_numpy() for c in ("id", "outside", "level"))
    group = np.unique(block.column("component").to_numpy(), return_inverse=True)[1]
    parts = [np.frombuffer(p, "<u4") for p in block.column("part").to_pylist()]
    cuts = np.cumsum([0] + [len(p) for p in parts])
    values, flat = np.unique(np.concatenate(parts), return_inverse=True)
    # Sizes at a set's own level and at the next one, for comparison with a longer set.
    count = lambda marked: np.diff(np.concatenate([[0], np.cumsum(marked)])[cuts])
    size = np.diff(cuts), count((values[flat] >> np.repeat(level, np.diff(cuts)).astype("u4")) & 1 == 0)
    held, found = np.zeros(len(values), bool), [np.zeros((0, 2), np.int64)]
    for row in np.flatnonzero(outside):
        own = flat[cuts[row]:cuts[row + 1]]
        held[own] = True
        shared = count(held[flat])
        held[own] = False
        top = np.maximum(level, level[row])
        union = np.where(level == top, *size) + np.where(level[row] == top, size[0][row], size[1][row]) - shared
        slack = np.where(top > 0, DEVIATIONS * np.sqrt(0.1875 * union), 0)
        near = ~outside & (abs(level - level[row]) < 2) & (group != group[row]) & (shared + slack >= 0.75 * union)
        sure = np.flatnonzero(near & (top == 0))
        joined, first = np.unique(group[sure], return_index=True)
        hit = np.concatenate([sure[first], np.flatnonzero(near & (top > 0))])
        found.append(np.column_stack([np.full(len(hit), ids[row]), ids[hit]]))
        group[np.isin(group, joined)] = group[row]
    pairs = np.sort(np.concatenate(found), axis=1)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _links_across(crowded: DataFrame, of_set: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) within long postings that join sets still in different components: one of
    the two lies outside the posting's largest component."""
    tasks = tasks_for(crowded.count(), crowded.sparkSession)
    placed = (crowded.repartition(tasks, "id")
              .join(of_set.withColumnRenamed("node", "id").repartition(tasks, "id"), "id", "left")
              .select("post", "id", "members", F.coalesce("component", "id").alias("component"))
              .repartition(tasks, "post"))
    largest = (placed.groupBy("post", "component").agg(F.count(F.lit(1)).alias("held"))
               .groupBy("post").agg(F.max_by("component", F.struct("held", "component")).alias("largest"),
                                    (F.sum("held") - F.max("held")).alias("others"))
               .where("others > 0"))
    placed = checkpointed(placed.join(largest, "post"))
    ids = small_enough(checkpointed(placed.select(F.col("id").alias("doc_id")).repartition(tasks, "doc_id")
                                    .distinct()), row_bytes=16)
    parts = checkpointed(texts.join(ids, "doc_id", "left_semi")
                         .mapInArrow(_compared_parts, "id long, level int, part binary").dropDuplicates(["id"]))

    def blocks(rows: str):
        return F.ceil(F.col(rows) / BLOCK_ROWS).cast("int")

    def dealt(rows: DataFrame, own: str, other: str, outside: bool) -> DataFrame:
        """Rows in blocks by a hash of the id, each repeated for every block of the other side."""
        mine = F.pmod(F.xxhash64("id"), blocks(own)).cast("int")
        theirs = F.explode(F.sequence(F.lit(0), blocks(other) - 1))
        at = (mine, theirs) if outside else (theirs, mine)
        return (rows.select("post", "id", "component", F.lit(outside).alias("outside"),
                            at[0].alias("row_block"), at[1].alias("column_block")))

    sides = dealt(placed.where("component <> largest"), "others", "members", True).union(
        dealt(placed, "members", "others", False))
    return (sides.join(parts, "id").groupBy("post", "row_block", "column_block")
            .applyInArrow(_joining_links, "a long, b long").distinct())


def _agreeing(met: DataFrame, shared: DataFrame) -> DataFrame:
    """Of the pairs that met, those (a, b) that agree in at least MATCHES coordinates."""
    met = met.select(F.greatest("id", "b").alias("b"), F.least("id", "b").alias("a")).distinct()
    posts_of = shared.select("id", "posts")
    return (met.join(posts_of.toDF("b", "posts_b"), "b").join(posts_of.toDF("a", "posts_a"), "a")
            .where(F.size(F.array_intersect("posts_a", "posts_b")) >= MATCHES).select("a", "b"))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Of the pairs (a, b), those whose full shingle sets are similar enough."""
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    ids = small_enough(checkpointed(ids), row_bytes=16)
    sets = checkpointed(texts.join(ids, "doc_id", "left_semi").mapInArrow(
        _sets, "id long, shingles array<long>"))
    overlap = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(sets.toDF("b", "sb"), "b").join(sets.toDF("a", "sa"), "a")
            .where(100 * overlap >= 75 * (F.size("sa") + F.size("sb") - overlap)).select("a", "b"))


def _sizes_fit(a: str, b: str):
    """Sets of these sizes can reach a similarity of 0.75."""
    return 100 * F.least(a, b) >= 75 * F.greatest(a, b)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs``.

    Documents are linked when their sets of distinct five-word shingles (ASCII case
    folded) share at least 0.75 of their union. ``component_id`` is the smallest id
    reachable over links; ``kept`` marks the document that carries it. A text of fewer
    than five words is one shingle; empty and null texts link with nothing. Rows that
    share an id count as one document. A row without an id links with nothing, has no
    component and is kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = staged(texts.mapInArrow(
        _sketch, "doc_id long, n_shingles long, d1 long, d2 long, signature array<long>"), "sketches")
    usable = sketches.where("doc_id is not null and n_shingles > 0")
    shared = checkpointed(_shared_posts(usable))
    postings = checkpointed(_postings(shared))
    links = checkpointed(_confirmed(checkpointed(_agreeing(_first_meetings(postings), shared)), texts))
    of_set = components(links)
    crowded = postings.where(F.col("members") > PAIRED)
    across = checkpointed(_links_across(crowded, of_set, texts))
    if not across.isEmpty():
        of_set = components(of_set.toDF("a", "b").union(_confirmed(across, texts)))
    copies = (usable.groupBy("d1", "d2").agg(F.min("doc_id").alias("rep")))
    sets_of = (copies.join(of_set, copies["rep"] == of_set["node"], "left")
               .select("d1", "d2", F.coalesce("component", "rep").alias("component_id")))
    return (sketches.join(sets_of, ["d1", "d2"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(),
                                               F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
