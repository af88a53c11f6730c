"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def join_path(directory: str, *names: str) -> str:
    """Join path segments onto a directory."""
    return "/".join([str(directory).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob characters so Spark reads a path such as ``Leave [2025].csv`` literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_input_smaller_than(df: DataFrame, limit_bytes: int) -> bool:
    """Return whether the DataFrame is file-backed and its total input size is below the limit.

    The file list stays in the JVM and iteration stops at the limit, so a huge table costs one lookup.
    """
    total_bytes = 0
    for uri in df._jdf.inputFiles():
        fs, hadoop_path = resolve_hadoop_path(df.sparkSession, unquote(uri))
        total_bytes += fs.getFileStatus(hadoop_path).getLen()
        if total_bytes >= limit_bytes:
            return False
    return total_bytes > 0


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted, non-hidden entry names, or an empty list if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file without overwriting an existing one."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, join_path(hadoop_path.getParent().toString(), f"_draft-{uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
