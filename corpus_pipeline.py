"""From raw documents to training sequences: five stages, each over all that the last one kept.

Low-quality documents go, one document of each near-duplicate group stays, documents that
hold benchmark items go, personal data is blacked out, and the rest is packed into
sequences. Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.decontamination import contained_items
from hearth.llm.near_duplicates import near_duplicates
from hearth.llm.packing import pack_documents
from hearth.llm.personal_data import find_personal_data, redacted
from hearth.llm.quality_classifier import score_quality
from hearth.llm.storage import staged
from hearth.llm.tokens import vocabulary_path


def _keep(docs: DataFrame, verdicts: DataFrame, rejected: str) -> DataFrame:
    """Documents whose id has no rejected verdict; rows without an id stay."""
    out = verdicts.where(rejected).where("doc_id is not null").select("doc_id").distinct()
    return docs.join(out, "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _keep(docs, score_quality(docs, labels), "predicted = 0")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group. Rows that repeat an id are one document:
    any one of them stays."""
    groups = near_duplicates(docs)
    unique = _keep(docs, groups, "not kept")
    again = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    single = unique.join(again, "doc_id", "left_anti").select(*docs.columns)
    return single.union(unique.join(again, "doc_id", "left_semi").select(*docs.columns)
                        .dropDuplicates(["doc_id"]))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _keep(docs, contained_items(docs, items), "true")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind; n_chars follows the text."""
    found = "_" + "_".join(docs.columns)  # a name that no column has
    text = redacted(F.col("text"), F.col(found))
    return (find_personal_data(docs, spans_col=found).withColumn("text", text)
            .withColumn("n_chars", F.when(F.size(found) > 0, F.length("text"))
                        .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, each with its ids and its place in a sequence."""
    return pack_documents(docs, vocabulary_path(), with_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_items),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each result written and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
