"""Each operator applied to its whole table in a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.contamination import contaminated_documents
from staylens.llm.language_model import score_documents
from staylens.llm.lexical_search import best_documents
from staylens.llm.near_duplicates import near_duplicate_classes
from staylens.llm.personal_data import personal_data_report
from staylens.llm.quality_rules import score_quality
from staylens.llm.repeated_bytes import remove_repeated_passages
from staylens.llm.source_mixing import mix_documents
from staylens.llm.token_alignment import align_tokens, model_files
from staylens.llm.tokens import encode_documents, model_content
from staylens.llm.top_k_search import integer_vectors, top_k
from staylens.sources.tables import table_path


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(_documents(spark, tables_dir))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data spans of every document."""
    return personal_data_report(_documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the documents, by id, teaches nothing (held_out)."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    scored = score_quality(_documents(spark, tables_dir), labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each hundredth vector, by id, the ten others with the highest inner product."""
    vectors = integer_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return top_k(vectors, vectors.where("vec_id % 100 = 0").select(F.col("vec_id").alias("query_id")), 10)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to its text."""
    return encode_documents(_documents(spark, tables_dir), model_content())


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the 200-byte passages that occur again, as a digest."""
    kept = remove_repeated_passages(_documents(spark, tables_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contaminated_documents(_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability; a tenth of the documents, by id, teaches nothing (held_out)."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = score_documents(_documents(spark, tables_dir).withColumn("training", ~held_out))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with the groups as a digest."""
    aligned = align_tokens(_documents(spark, tables_dir), *model_files(), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return best_documents(_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")), 20)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 1, 2 and 3 in turn."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return mix_documents(documents, (1.0, 2.0, 3.0)).select("doc_id", "size", "source_size", "target", "taken")
