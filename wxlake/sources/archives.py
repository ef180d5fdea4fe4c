"""Members of landed ZIP and KMZ archives, decoded inside the tasks that hold them."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The function below runs in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Thousands of packed archives fit into one input split, and their lines would all fall to one task.
ARCHIVES_PER_TASK = 16


def _members(batches):
    import io
    import posixpath
    import zipfile
    import zlib

    import pandas as pd

    for pdf in batches:
        for path, landed_at, content in zip(pdf["path"], pdf["landed_at"], pdf["content"]):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    texts = [(m.filename, archive.read(m)) for m in archive.infolist()]
            except (zipfile.BadZipFile, zlib.error, EOFError, OSError, NotImplementedError, RuntimeError):
                continue
            products = [i for i, (name, _) in enumerate(texts) if posixpath.basename(name).startswith("produkt")]
            wanted = 0 if path.lower().endswith(".kmz") else products[-1] if products else None
            rows = []
            for i, (name, raw) in enumerate(texts):
                try:
                    text = raw.decode("utf-8")
                except UnicodeDecodeError:
                    text = raw.decode("latin-1")
                rows.append((path, landed_at, name, i, text, i == wanted))
            yield pd.DataFrame(rows, columns=["path", "landed_at", "member", "position", "text", "chosen"])


def archive_members(archives: DataFrame) -> DataFrame:
    """(path, landed_at, member, position, text, chosen) for every member of ``archives`` (path, landed_at, content).

    ``chosen`` marks the member a feed reads: in a ZIP the last one whose name starts with ``produkt``, in a KMZ the
    first one.  Archives that cannot be read are skipped.  Texts stay in the task that unpacked them, and a task gets
    about ``ARCHIVES_PER_TASK`` archives.
    """
    tasks = -(-archives.count() // ARCHIVES_PER_TASK) or 1
    return archives.select("path", "landed_at", "content").repartition(tasks, "path", "landed_at").mapInPandas(
        _members, "path string, landed_at timestamp_ntz, member string, position int, text string, chosen boolean")


def archive_files(spark: SparkSession, folder: str, glob: str = "*.{zip,kmz}") -> DataFrame:
    """The archives under a folder as (path, landed_at, content), landed when the file was last changed."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
    return files.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"), "content")


def member_records(members: DataFrame, sep: str = ";") -> DataFrame:
    """The chosen members' lines as (path, landed_at, line_no, header, fields), names and values trimmed.

    The first line of a member names its fields.
    """
    def fields(line):
        return F.transform(F.split(line, sep), lambda x: F.trim(x))

    lines = members.where("chosen").select("path", "landed_at", F.split("text", "\r?\n").alias("lines"))
    # Named before the lines part, or every line would carry all lines of its member along.
    named = lines.withColumn("header", fields(F.col("lines")[0]))
    return named.select("path", "landed_at", "header", F.posexplode("lines").alias("line_no", "line")).where(
        "line_no > 0 and trim(line) <> ''").select("path", "landed_at", "line_no", "header", fields(F.col("line")).alias("fields"))
