"""Tables that a merge replaces as a whole, kept as numbered versions in one folder.

A merge reads the newest complete version and writes the next one beside it. A
version counts only once Spark has marked it as complete, so a merge stopped
midway leaves the table as it was, and running it again starts from there.
Earlier versions stay until their owner deletes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postsift.sources.sinks import path_exists

PREFIX = "version-"


def _versions(spark: SparkSession, destination: str) -> list[int]:
    if not path_exists(spark, destination):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(destination)
    entries = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [e.getPath().getName() for e in entries]
    return sorted(int(n.removeprefix(PREFIX)) for n in names if n.startswith(PREFIX))


def _location(destination: str, version: int) -> str:
    return f"{destination.rstrip('/')}/{PREFIX}{version}"


def read_snapshot(spark: SparkSession, destination: str, schema) -> DataFrame:
    """The newest complete version; without one, an empty table of ``schema``."""
    for version in reversed(_versions(spark, destination)):
        location = _location(destination, version)
        if path_exists(spark, f"{location}/_SUCCESS"):
            return spark.read.schema(schema).parquet(location)
    return spark.createDataFrame([], schema)


def write_snapshot(table: DataFrame, destination: str) -> DataFrame:
    """Writes ``table`` as the next version and returns it read back."""
    spark = table.sparkSession
    location = _location(destination, max(_versions(spark, destination), default=0) + 1)
    table.write.parquet(location)
    return spark.read.schema(table.schema).parquet(location)


def newest_version(spark: SparkSession, destination: str) -> int:
    """The number of the version written last; 0 without one."""
    return max(_versions(spark, destination), default=0)


def delete_version(spark: SparkSession, destination: str, version: int) -> None:
    """Deletes a version that this run wrote itself and has since replaced."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_location(destination, version))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
