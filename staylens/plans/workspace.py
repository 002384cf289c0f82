"""Where jobs keep snapshots, checkpoints and sink output.

Everything a job writes for itself lives under the session's ``spark.checkpoint.dir``, the
shared folder a cluster names for reliable state; each run takes a fresh sub-folder.  A session
without that setting uses a folder in its warehouse, which executors share as well.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from staylens.paths import fs_path, path_exists


def shared_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, or else a folder in its warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/staylens-runs").rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path for one run of job ``name``."""
    return f"{shared_root(spark)}/staylens/{name}-{uuid.uuid4().hex[:16]}"


_BUCKETED = "buckets_"


def _table_name(path: str) -> str:
    return "staylens_snapshot_" + hashlib.sha1(path.encode()).hexdigest()[:16]


def _attempt_name(prefix: str) -> str:
    """A new attempt folder name; names sort in the order attempts were made."""
    return f"{prefix}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _first_complete(spark: SparkSession, path: str, prefix: str) -> str | None:
    """The earliest attempt folder under ``path`` named ``prefix...`` that holds a commit marker.

    Attempts that stopped half-way have no marker and are ignored (never deleted), so a job
    that failed while storing a snapshot can simply run again.
    """
    if not path_exists(spark, path):
        return None
    fs, hpath = fs_path(spark, path)
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())
    for name in names:
        if name.startswith(prefix) and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    return None


def join_snapshot(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Store ``df`` once under ``path``, keyed for joining on ``keys``, and return the side to join with.

    The rows are written bucketed by ``keys`` into as many buckets as the session has shuffle
    partitions (``<path>/buckets_<n>-...``) and returned as a catalog table with a merge-join hint.
    A join then reads the snapshot already partitioned on ``keys``, shuffles only the other side and
    broadcasts nothing, whatever the snapshot's size.  A complete snapshot under ``path`` is reused,
    so a restarted job joins exactly what it joined before; attempts that failed half-way are skipped.
    """
    spark = df.sparkSession
    folder = _first_complete(spark, path, _BUCKETED)
    name = _table_name(path)
    if folder is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        folder = f"{path}/{_attempt_name(f'{_BUCKETED}{buckets}-')}"
        staging = f"{name}_{uuid.uuid4().hex[:8]}"
        (df.repartition(buckets, *keys).write.format("parquet").mode("errorifexists")
         .bucketBy(buckets, *keys).option("path", folder).saveAsTable(staging))
        spark.sql(f"DROP TABLE {staging}")  # external table: the files stay
    buckets = int(folder.rsplit("/", 1)[1][len(_BUCKETED):].split("-", 1)[0])
    schema = spark.read.parquet(folder).schema
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    key_list = ", ".join(f"`{k}`" for k in keys)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"CLUSTERED BY ({key_list}) INTO {buckets} BUCKETS LOCATION '{folder}'")
    return spark.table(name).hint("merge")
