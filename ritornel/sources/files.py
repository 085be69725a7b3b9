"""File operations that Spark does not provide, for any Hadoop-compatible file system."""

import os
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or folder exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return sorted entry names starting with ``prefix``; empty if the folder does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if name.startswith(prefix))


def find_max_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the glob match that sorts last, without fetching the rest from the JVM."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(path)
    return matches[-1].getPath().getName() if matches else None


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small text file."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, data: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file, or raise ``FileExistsError`` if it already exists.

    Exactly one concurrent writer succeeds on HDFS, where rename never overwrites, and on local or
    mounted file systems, where a hard link gives the same guarantee. This does not hold on object
    stores that implement rename as a copy.
    """
    file_system, path = resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    write_bytes(spark, temp_path.toString(), text.encode())
    try:
        if file_system.getUri().getScheme() == "file":
            os.link(
                *(
                    file_system.makeQualified(p).toUri().getPath()
                    for p in (temp_path, path)
                )
            )
        elif file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(location)
    finally:
        file_system.delete(temp_path, False)
