"""A training corpus from raw documents: filtered, deduplicated, decontaminated, masked and encoded.

Each stage takes (spark, docs, sf_dir): the documents that the stage before it kept, and the folder of
the other tables.  All but the last return documents with their columns unchanged.

In every stage a null text counts as empty, an empty table of documents gives an empty one, and
documents without a doc_id are never rejected.  Rows that share a doc_id are one document: they stay or
go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.contamination import contaminated_documents
from staylens.llm.near_duplicates import near_duplicate_classes
from staylens.llm.personal_data import mask_personal_data
from staylens.llm.quality_rules import score_quality
from staylens.llm.tokens import encode_documents, model_content
from staylens.plans.workspace import new_run_dir
from staylens.sources.tables import table_path

#: Documents with a lower quality score are rejected.
LEAST_QUALITY = 0.3


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in ``rejected``; documents without one stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; without labels, all of them."""
    scores = score_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return _without(docs, scores.where(F.col("score") < LEAST_QUALITY))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the least doc_id; empty texts are one class."""
    return _without(docs, near_duplicate_classes(docs).where("doc_id != class_id"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; without items, all of them."""
    return _without(docs, contaminated_documents(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked; a null text stays null, with n_chars null as well."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as token ids, one row for each row; null and empty texts have none."""
    return encode_documents(docs, model_content())


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written as Parquet and read by the next."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
