"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxlake.model import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table under ``root`` with its declared schema.

    Passing the schema avoids inference and keeps ids such as ``01001`` as text.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


class FrameTables:
    """The ``Tables`` interface over DataFrames already at hand (for example landed stream rows)."""

    def __init__(self, frames: dict[str, DataFrame], fallback: Tables | None = None):
        self.frames = frames
        self.fallback = fallback

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.fallback is None:
            raise KeyError(name)
        return self.fallback[name]


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stored table read as a stream of arriving files.

    A table folder is watched as a whole; a table stored as one file is
    watched through its parent folder with a file-name filter.
    """
    import os

    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is something at ``path``, on whatever file system it names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
