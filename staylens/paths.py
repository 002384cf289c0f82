"""File-system questions asked through the session's Hadoop configuration, so they work for
local folders, HDFS and object stores alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def fs_path(spark: SparkSession, path: str):
    """(file system, Hadoop path) of ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hpath = fs_path(spark, path)
    return bool(fs.exists(hpath))
