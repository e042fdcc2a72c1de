"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark supports."""

import re

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark treats every input path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under a directory that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def fingerprint_files(spark: SparkSession, directory: str, pattern: str) -> str:
    """Hash the path, size and modification time of all files at or under the paths matching a pattern.

    File contents are not read.
    """
    files = spark.read.load(
        f"{escape_glob(directory)}/{pattern}",
        format="binaryFile",
        recursiveFileLookup=True,
    )
    return (
        files.selectExpr(
            "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
        )
        .first()[0]
        .lower()
    )
