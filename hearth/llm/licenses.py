"""Licences of files: notices matched to templates, then inherited down the directories.

A notice is any line of a file that holds a telling word of a licence template; it is
compared with every template by the cosine of sparse TF-IDF vectors. Word weights come from
the lines of all files. Full licence texts and standard headers run over many lines: short
runs of their words show where one may stand in a file, and the passage of its length there
is compared with it in the same way, whatever the line breaks and comment marks. SPDX tags
count as they are. Files without a notice of their own take the licence of the nearest
directory above them that has a licence file.
"""

from __future__ import annotations

import math
from collections import Counter
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.storage import checkpointed, staged

# Short notices as their publishers word them, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
}
LICENSE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying)(?:\.[a-z]+)?$"
SIMILAR = 0.75
TERM = r"[\p{L}\p{N}](?:[\p{L}\p{N}.-]*[\p{L}\p{N}])?"

# Every long template and every tag holds one of these.
MENTION = r"(?i)licen[cs]e|permission|permitted"
# A tag's expression, without what closes the comment around it.
SPDX_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.:+-]*[A-Za-z0-9+])?\)*"
SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*({SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_ID})*)"
# Words in a run, and runs in a long template.
RUN = 4
RUNS = 12


def terms(line: Column) -> Column:
    """A line's words in lower case: runs of letters, digits, dots and hyphens, without
    dots or hyphens at their ends."""
    return F.regexp_extract_all(F.lower(line), F.lit(TERM), 0)


def _vectors(rows: DataFrame, key: list[str], weights: DataFrame, other: float) -> DataFrame:
    """Unit TF-IDF vectors, one row for each term of the vocabulary; terms outside of it
    weigh ``other`` and count in the length only."""
    counted = (rows.select(*key, F.explode("terms").alias("term")).groupBy(*key, "term")
               .agg(F.count(F.lit(1)).alias("tf")).join(weights, "term", "left")
               .withColumn("w", F.col("tf") * F.coalesce("idf", F.lit(other))))
    length = counted.groupBy(*key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    return (counted.where("idf is not null").join(length, key)
            .select(*key, "term", (F.col("w") / F.col("length")).alias("w")))


def _telling(model: list, similar: float) -> list[str]:
    """Words of which every matching line holds one. A line that shares only words whose
    squared weights in a template sum to less than the squared limit cannot reach it, so
    each template's most common words are left out as far as that sum allows."""
    words, by_license = set(), {}
    for r in model:
        by_license.setdefault(r["license"], []).append((r["w"] ** 2, r["term"]))
    for weights in by_license.values():
        left_out = 0.0
        for w, term in sorted(weights):
            left_out += w
            if left_out >= similar ** 2 - 1e-9:
                words.add(term)
    return sorted(words)


def long_templates() -> list[tuple[str, str]]:
    """(SPDX identifier, text) of full licences, standard headers and, where a licence is
    known by its first paragraph, openings."""
    folder = resources("hearth.llm") / "license_texts"
    return sorted((f.name.removesuffix(".txt").split("_")[0], f.read_text(encoding="utf-8"))
                  for f in folder.iterdir() if f.name.endswith(".txt"))


def _passages(files: DataFrame, similar: float) -> DataFrame:
    """(path, license, similarity) of the passages that match a long template. Words weigh by
    how few of the long templates hold them; words outside of these, names mostly, weigh like
    their average word."""
    spark = files.sparkSession
    known = spark.createDataFrame(long_templates(), "license string, text string").select(
        "license", terms(F.col("text")).alias("terms")).collect()
    rare = math.log(len(known) + 2)
    held = Counter(t for r in known for t in set(r["terms"]))
    idf = {t: rare - math.log(1 + n) for t, n in held.items()}
    usual = sum(idf[t] for r in known for t in r["terms"]) / sum(len(r["terms"]) for r in known)
    model, runs = [], []
    for nth, (name, words) in enumerate(known):
        weights = {t: n * idf[t] for t, n in Counter(words).items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        model += [(nth, name, t, w / length) for t, w in weights.items()]
        # The most telling run of each stretch.
        last, step = len(words) - RUN, max(RUN, len(words) // RUNS)
        for at in range(0, last + 1, step):
            best = max(range(at, min(at + step, last + 1)), key=lambda i: sum(idf[t] for t in words[i:i + RUN]))
            runs.append((nth, " ".join(words[best:best + RUN]), best, len(words)))

    def run(i: Column) -> Column:
        return F.concat_ws(" ", *[F.get("terms", i + k) for k in range(RUN)])

    places = F.filter(F.transform("terms", lambda t, i: F.struct(i.alias("at"), run(i).alias("run"))),
                      lambda p: p["run"].isin(sorted({r[1] for r in runs})))
    start = F.col("p.at") - F.col("place")
    passage = F.slice("terms", F.greatest(start, F.lit(0)) + 1, F.col("size") + F.least(start, F.lit(0)))
    found = (files.where("path is not null").where(F.col("text").rlike(MENTION))
             .select("path", terms(F.col("text")).alias("terms"))
             .select("path", "terms", F.explode(places).alias("p")).withColumn("run", F.col("p.run"))
             .join(F.broadcast(spark.createDataFrame(runs, "nth int, run string, place int, size int")), "run")
             .select("path", "nth", passage.alias("terms"))
             .withColumn("passage", F.md5(F.array_join("terms", " "))))
    key = ["path", "nth", "passage"]
    cut = staged(found.dropDuplicates(key), "passages")
    weights = F.broadcast(spark.createDataFrame(sorted(idf.items()), "term string, idf double"))
    return (_vectors(cut, key, weights, usual)
            .join(F.broadcast(spark.createDataFrame(model, "nth int, license string, term string, v double")),
                  ["nth", "term"])
            .groupBy(*key, "license").agg(F.sum(F.col("w") * F.col("v")).alias("similarity"))
            .where(F.col("similarity") >= similar).select("path", "license", "similarity"))


def _tags(files: DataFrame, names: list[str]) -> DataFrame:
    """(path, license) of every SPDX tag. Identifiers are written as in ``names``, whatever
    their case, and without "-only", "-or-later" and "+", which notices do not tell apart."""
    usual = F.create_map(*[F.lit(x) for n in names for x in (n.lower(), n)])
    plain = F.regexp_replace("tag", r"(?i)(?:-only|-or-later|\+)(?=[\s)]|$)", "")
    return (files.where("path is not null").where(F.contains("text", F.lit("SPDX-License-Identifier:")))
            .select("path", F.explode(F.regexp_extract_all("text", F.lit(SPDX_TAG), 1)).alias("tag"))
            .select("path", F.array_join(F.transform(F.split(plain, r"\s+"), lambda x: F.coalesce(
                usual[F.lower(x)], x)), " ").alias("license")))


def scan_licenses(files: DataFrame, templates: dict[str, str] = TEMPLATES,
                  similar: float = SIMILAR) -> DataFrame:
    """(path, license, similarity, source) of every row of ``files`` (path, text).

    ``source`` is "notice" for a file's own best notice (tags first; ties: the first identifier),
    "inherited" for the licence of the nearest licence file in or above its directory, and
    null with a null licence when there is neither. A text may hold its notice anywhere. Null
    and empty texts have none; a null path inherits nothing and keeps no notice; rows that
    share a path share the best notice among them. Other columns are ignored.
    """
    spark = files.sparkSession
    known = spark.createDataFrame(sorted(templates.items()), "license string, text string").select(
        "license", terms(F.col("text")).alias("terms"))
    vocabulary = sorted({t for r in known.collect() for t in r["terms"]})
    inside = F.array(*[F.lit(t) for t in vocabulary])
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(r"\S"))
    hits = F.filter(F.transform(lines, lambda x: F.array_intersect(terms(x), inside)),
                    lambda t: F.size(t) > 0)
    # Weights: in how many of all lines a template's word occurs.
    counts = files.select(F.size(lines).alias("n"), F.flatten(hits).alias("terms"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    seen = (counts.select(F.explode("terms").alias("term")).groupBy("term")
            .agg(F.count(F.lit(1)).alias("df")))
    rare = F.lit(float(total + 2))
    weights = checkpointed(spark.createDataFrame([(t,) for t in vocabulary], "term string")
                           .join(seen, "term", "left")
                           .select("term", F.log(rare / (1 + F.coalesce("df", F.lit(0)))).alias("idf")))
    top = spark.range(1).select(F.log(rare)).first()[0]
    model = checkpointed(_vectors(known, ["license"], weights, top))

    telling = F.array(*[F.lit(t) for t in _telling(model.collect(), similar)]).cast("array<string>")
    notices = files.where("path is not null").select("path", F.posexplode(F.filter(
        lines, lambda x: F.arrays_overlap(terms(x), telling))).alias("nth", "line"))
    marked = notices.select("path", "nth", terms(F.col("line")).alias("terms"))
    cosine = (_vectors(marked, ["path", "nth"], F.broadcast(weights), top)
              .join(F.broadcast(model.withColumnRenamed("w", "v")), "term")
              .groupBy("path", "nth", "license").agg(F.sum(F.col("w") * F.col("v")).alias("similarity"))
              .where(F.col("similarity") >= similar))
    names = sorted({*templates, *(name for name, _ in long_templates())})
    found = (cosine.select("path", "license", "similarity").union(_passages(files, similar))
             .select("path", "license", "similarity", F.lit(1).alias("rank"))
             .union(_tags(files, names).select("path", "license", F.lit(1.0), F.lit(0))))
    own = staged(found.groupBy("path").agg(F.min(F.struct("rank", -F.col("similarity"), "license")).alias("b"))
                 .select("path", "b.license", (-F.col("b.col2")).alias("similarity")), "notices")
    grants = (own.where(F.col("path").rlike(LICENSE_FILE))
              .groupBy(_directory(F.col("path")).alias("directory"))
              .agg(F.max_by("license", F.struct("similarity", "path")).alias("given"),
                   F.max("similarity").alias("given_similarity")))
    places = files.select("path", _directory(F.col("path")).alias("own")).distinct()
    above = (places.select("own").distinct().select("own", F.explode(_ancestors(F.col("own"))).alias("directory"))
             .join(grants, "directory")
             .groupBy("own").agg(F.max_by(F.struct("given", "given_similarity"), F.length("directory"))
                                 .alias("g")))
    return (files.select("path", _directory(F.col("path")).alias("own")).join(own, "path", "left")
            .join(above, "own", "left")
            .select("path", F.coalesce("license", "g.given").alias("license"),
                    F.coalesce("similarity", "g.given_similarity").alias("similarity"),
                    F.when(F.col("license").isNotNull(), "notice")
                    .when(F.col("g").isNotNull(), "inherited").alias("source")))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _ancestors(directory: Column) -> Column:
    """The directory, those above it, and the root (empty)."""
    parts = F.split(directory, "/")
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(parts)),
                                        lambda n: F.array_join(F.slice(parts, 1, n), "/")))
