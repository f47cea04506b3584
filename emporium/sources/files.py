"""Files and folders on any file system that Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file rather than a folder."""
    fs, p = file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()
