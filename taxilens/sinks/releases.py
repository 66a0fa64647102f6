"""Tables that change together, readable at every moment and restartable.

A store keeps every result in a folder of its own and never changes it.  A
release is one small record that says which folders make up each table, by the
load that brought them.  Writing that record publishes all tables at once;
until then, readers see the release before.  A run that stopped is run again:
results that it had finished are taken over, the others are written anew.
"""

from __future__ import annotations

import json
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from taxilens.sinks.files import _fs_path, list_subfolders, path_exists, write_partitioned
from taxilens.sinks.tables import _quote, create_namespace

# Folders of each load, by table.
Folders = dict[str, dict[str, list[str]]]


class Release(NamedTuple):
    """The state of a store: ``folders[table][load]`` lists folders below its root."""

    number: int
    folders: Folders

    def paths(self, table: str) -> list[str]:
        return [folder for folders in self.folders.get(table, {}).values() for folder in folders]


class ReleaseStore:
    """Tables below ``root``.  One run at a time may publish; a second one fails when it commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> Release:
        """The newest release; number 0 without tables if there is none."""
        fs, folder = _fs_path(self.spark, f"{self.root}/releases")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        numbers = [int(name.removesuffix(".json")) for name in names if name.endswith(".json")]
        if not numbers:
            return Release(0, {})
        text = self.spark.read.text(self._record(max(numbers)), wholetext=True).first()[0]
        return Release(max(numbers), json.loads(text))

    def _record(self, number: int) -> str:
        return f"{self.root}/releases/{number:08d}.json"

    def write(self, df: DataFrame, after: Release, run: str, step: str, *partition_by: str) -> str:
        """Write one result of a run that builds on release ``after``, unless the run has finished it before.

        Returns its folder below the root.  ``run`` names the run and its
        inputs.  Folders of earlier releases stay, so their readers can finish.
        """
        steps = f"runs/{after.number + 1:08d}-{run}/{step}"
        tries = list_subfolders(self.spark, f"{self.root}/{steps}")
        for name in tries:
            if path_exists(self.spark, f"{self.root}/{steps}/{name}/_SUCCESS"):
                return f"{steps}/{name}"
        folder = f"{steps}/{len(tries)}"
        write_partitioned(df, f"{self.root}/{folder}", *partition_by)
        return folder

    def commit(self, after: Release, folders: Folders) -> Release:
        """Publish all tables at once as the release that follows ``after``."""
        number = after.number + 1
        fs, draft = _fs_path(self.spark, f"{self.root}/releases/{uuid4().hex}.draft")
        _, record = _fs_path(self.spark, self._record(number))
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(folders, indent=1).encode()))
        out.close()
        if fs.exists(record) or not fs.rename(draft, record):
            raise RuntimeError(f"another run has published release {number} of {self.root}")
        return Release(number, folders)

    def read(self, release: Release, table: str, load: str | None = None) -> DataFrame:
        """A table of a release, or what one load brought to it."""
        folders = release.paths(table) if load is None else release.folders[table][load]
        return self.spark.read.parquet(*(f"{self.root}/{folder}" for folder in folders))

    def name_tables(self, release: Release, namespace: str, tables: tuple[str, ...]) -> None:
        """Let ``namespace.table`` mean the tables of a release."""
        create_namespace(self.spark, namespace)
        for table in tables:
            source = f"{self.root}/{{{','.join(release.paths(table))}}}"
            self.spark.sql(f"CREATE OR REPLACE VIEW {_quote(namespace)}.{_quote(table)} AS SELECT * FROM parquet.`{source}`")
