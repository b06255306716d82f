"""Folders on whatever file system holds them: local, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` from the root of its file system, without the file system's own name."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in ``path``; none when it does not exist."""
    fs, hadoop_path = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory()] if fs.exists(hadoop_path) else []
