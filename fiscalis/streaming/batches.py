"""Tables that a stream builds batch by batch, each batch counted exactly once.

A batch writes its rows to new folders and then publishes one entry that names
them, so a batch that is repeated after a failure either finds its entry and does
nothing, or starts afresh. Once a table has gathered ``FOLD_AFTER`` folders they are
rewritten as one, so the number of files to read does not grow with the batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fiscalis.sources import published

FOLD_AFTER = 20


class BatchTables:
    """Named tables under one path; ``schemas`` gives each table's columns.

    ``folds`` may give a function that shortens a table when it is rewritten, for
    example by adding up its rows; reading must give the same result either way.
    """

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, str],
                 folds: dict[str, Callable[[DataFrame], DataFrame]] | None = None):
        self.spark, self.path, self.schemas, self.folds = spark, path.rstrip("/"), schemas, folds or {}

    def counted(self, batch_id: int) -> bool:
        """Whether this batch was published already; the rows loaded before the first batch have id -1."""
        return published.last_entry(self.spark, self.path)[0] >= batch_id + 2

    def _folders(self, name: str) -> list[str]:
        return published.last_entry(self.spark, self.path)[1].get(name, [])

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*[f"{self.path}/{f}" for f in folders])

    def read(self, name: str) -> DataFrame:
        """All rows of the published batches."""
        return self._read(name, self._folders(name))

    def write(self, name: str, rows: DataFrame) -> tuple[str, DataFrame]:
        """Write rows that count once published; return their folder and the written rows."""
        folder = f"{name}/{uuid.uuid4().hex}"
        rows.select(*self._read(name, []).columns).write.parquet(f"{self.path}/{folder}")
        return folder, self._read(name, [folder])

    def publish(self, batch_id: int, written: dict[str, str]) -> None:
        """Make the batch's folders, one per table, part of the tables."""
        entry = {}
        for name in self.schemas:
            folders = self._folders(name) + ([written[name]] if name in written else [])
            if len(folders) > FOLD_AFTER:
                folders = [self.write(name, self.folds.get(name, lambda rows: rows)(self._read(name, folders)))[0]]
            entry[name] = folders
        published.publish(self.spark, self.path, batch_id + 2, entry)
