"""Publishing preference rows to the search index ``preferences``.

``SearchIndexSink`` writes through the Elasticsearch Spark connector when it is on the class
path.  Without a document id every row becomes a new document (a cumulative snapshot), and a
replayed micro-batch adds copies; with ``id_column`` each row replaces the document of that id,
so the index holds one current document per hotel and a replay changes nothing.

The same requests can be produced offline as bulk-API lines (``bulk_lines``): one action line
and one document line per row, kept together in one row so that no partitioning can separate
them.  ``BulkFileSink`` writes them per micro-batch and ``read_bulk_index`` replays the files
into the contents an index would hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.paths import path_exists
from staylens.schemas import PREFERENCE_COLUMNS, PREFERENCES_SCHEMA
from staylens.sinks.files import BATCH_ID, latest_per_key

INDEX = "preferences"
ES_FORMAT = "org.elasticsearch.spark.sql"


def bulk_lines(df: DataFrame, index: str = INDEX, id_column: str | None = None,
               columns: list[str] | None = None) -> DataFrame:
    """Bulk-indexing requests: ``action`` ({"index":{"_index":...}}) and ``doc`` (the row as JSON).

    NULL fields are left out of ``doc``.  With ``id_column`` the action carries ``_id``.
    """
    target = [F.lit(index).alias("_index")]
    if id_column:
        target.append(F.col(id_column).cast("string").alias("_id"))
    cols = list(columns or PREFERENCE_COLUMNS)
    return df.select(
        F.to_json(F.struct(F.struct(*target).alias("index"))).alias("action"),
        F.to_json(F.struct(*cols)).alias("doc"),
    )


def bulk_text(lines: DataFrame) -> DataFrame:
    """One text row per request: the action line and the document line joined by a newline."""
    return lines.select(F.concat_ws("\n", "action", "doc").alias("value"))


REPLAY_ID = "_doc_id"


def with_replay_id(batch: DataFrame, batch_id: int, key: str = "hotelId") -> DataFrame:
    """``batch`` with a document id ``<key>-<batch id>``: one document per update, and sending a
    micro-batch again overwrites its documents instead of adding copies."""
    return batch.withColumn(REPLAY_ID, F.concat_ws("-", F.col(key).cast("string"), F.lit(str(batch_id))))


class BulkFileSink:
    """``foreachBatch`` writer of bulk requests: micro-batch N goes to ``<path>/batch_id=N``.

    With ``replay_safe`` (and no ``id_column``) each request carries the id of
    ``with_replay_id``, so the files can be sent to an index more than once.
    """

    def __init__(self, path: str, index: str = INDEX, id_column: str | None = None, replay_safe: bool = False):
        self.path, self.index, self.id_column = path.rstrip("/"), index, id_column
        self.replay_safe = replay_safe and id_column is None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        id_column = self.id_column
        if self.replay_safe:
            batch, id_column = with_replay_id(batch, batch_id), REPLAY_ID
        (bulk_text(bulk_lines(batch, self.index, id_column))
         .write.mode("overwrite").text(f"{self.path}/{BATCH_ID}={batch_id}"))


def _action_schema() -> T.StructType:
    target = T.StructType([T.StructField("_index", T.StringType()), T.StructField("_id", T.StringType())])
    return T.StructType([T.StructField("index", target)])


def read_bulk_documents(spark: SparkSession, path: str, schema: T.StructType = PREFERENCES_SCHEMA) -> DataFrame:
    """Every document line a ``BulkFileSink`` wrote, parsed with ``schema``, with its batch_id.

    Files are read line by line; action lines are recognised by their ``index`` object and
    skipped, since a document carries its own id column.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField(BATCH_ID, T.LongType())]))
    lines = spark.read.text(path)
    is_action = F.from_json("value", _action_schema())["index"].isNotNull()
    docs = lines.where(~is_action).select(F.from_json("value", schema).alias("_d"),
                                          F.col(BATCH_ID).cast("long").alias(BATCH_ID))
    return docs.select(*[F.col(f"_d.{c}").alias(c) for c in schema.fieldNames()], BATCH_ID)


def read_bulk_index(spark: SparkSession, path: str, id_column: str | None = None,
                    schema: T.StructType = PREFERENCES_SCHEMA) -> DataFrame:
    """The documents an index would hold after the requests under ``path``.

    With ``id_column`` (the id the requests were written with) only the latest document of each
    id, by batch, remains; without it every request added a document.  Output: the fields of
    ``schema`` and batch_id.
    """
    docs = read_bulk_documents(spark, path, schema)
    if id_column is None:
        return docs
    return latest_per_key(docs, key=id_column, order=BATCH_ID, keep_order=True).select(docs.columns)


class SearchIndexSink:
    """``foreachBatch`` writer to an Elasticsearch index through the Spark connector.

    By default every row is a new document.  With ``id_column`` each row replaces the document
    of that id.  With ``replay_safe`` (and no ``id_column``) each row is still its own document,
    under the id of ``with_replay_id``, so a micro-batch replayed after a failure overwrites its
    documents instead of adding copies.
    """

    def __init__(self, index: str = INDEX, nodes: str = "localhost", port: int = 9200,
                 id_column: str | None = None, options: dict[str, str] | None = None,
                 replay_safe: bool = False):
        self.index = index
        self.replay_safe = replay_safe and id_column is None
        self.options = {"es.nodes": nodes, "es.port": str(port), "es.nodes.wan.only": "true"}
        if id_column or self.replay_safe:
            self.options["es.mapping.id"] = id_column or REPLAY_ID
            self.options["es.write.operation"] = "index"
        if self.replay_safe:
            self.options["es.mapping.exclude"] = REPLAY_ID
        self.options.update(options or {})

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.replay_safe:
            batch = with_replay_id(batch, batch_id)
        batch.write.format(ES_FORMAT).options(**self.options).mode("append").save(self.index)
