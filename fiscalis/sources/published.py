"""Folders of data that count only once an entry naming them is published, in one step.

``<path>/_entries/<number>`` is a small text file written aside and renamed. Data folders
that no entry names are leftovers of failed runs and are never read. Nothing is
overwritten or removed, so readers keep the state they started from.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

ENTRIES = "_entries"


def file_system(spark: SparkSession, path: str):
    """The JVM, ``path`` as a Hadoop path, and its file system."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, root, root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    _, folder, fs = file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []


def has_entries(spark: SparkSession, path: str) -> bool:
    return any(n.isdigit() for n in names(spark, f"{path}/{ENTRIES}"))


def last_entry(spark: SparkSession, path: str) -> tuple[int, dict]:
    """Number and content of the last published entry; (0, {}) when there is none."""
    last = max((int(n) for n in names(spark, f"{path}/{ENTRIES}") if n.isdigit()), default=0)
    if not last:
        return 0, {}
    jvm, file, fs = file_system(spark, f"{path}/{ENTRIES}/{last}")
    stream = fs.open(file)
    try:
        return last, json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish(spark: SparkSession, path: str, number: int, entry: dict) -> None:
    """Publish ``entry`` under ``number``; raises if that number was published meanwhile."""
    jvm, aside, fs = file_system(spark, f"{path}/{ENTRIES}/{uuid.uuid4().hex}.new")
    final = jvm.org.apache.hadoop.fs.Path(aside.getParent(), str(number))
    out = fs.create(aside, False)
    out.write(bytearray(json.dumps(entry, sort_keys=True).encode()))
    out.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.makeQualified(aside).toUri(), spark.sparkContext._jsc.hadoopConfiguration()) \
        .rename(fs.makeQualified(aside), fs.makeQualified(final), options)
