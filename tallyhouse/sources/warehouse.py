"""Writing tables and publishing several of them at once.

A warehouse is a folder holding one sub-folder per table version and a
``_manifests`` folder. A manifest is one small JSON file naming, for every
table, the list of data folders that make up its current version. Jobs write
their data folders first and publish by writing the next manifest, one file
written under a temporary name and renamed, so readers see either the old
tables or all of the new ones, never a mix.

Appending to a table (new customers, new fact lines) writes only the new rows
and lists their folder next to the existing ones; existing files are never
copied. A data folder counts as written once Spark's ``_SUCCESS`` marker is
in it, which lets a restarted job skip the folders a stopped run finished.
"""

from __future__ import annotations

import json
import logging
import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import local_path, path_exists
from tallyhouse.sources.tables import table_path

log = logging.getLogger("tallyhouse")


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: a lineage cut that survives lost executors.

    Fails when ``path`` exists already, so no earlier copy is ever lost.
    """
    write_table(df, path, mode="errorifexists")
    return df.sparkSession.read.parquet(path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def write_once(df: DataFrame, folder: str) -> str:
    """Write ``df`` to ``folder`` unless a finished write is already there.

    A stopped write leaves no ``_SUCCESS`` marker and is simply overwritten,
    so the folder ends up holding each row exactly once.
    """
    spark = df.sparkSession
    if is_complete(spark, folder):
        log.info("skip %s: already written", folder)
        return folder
    write_table(df, folder, mode="overwrite")
    return folder


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file atomically: write a hidden temporary file, then give it its name.

    Fails when the file exists, so of two jobs that write it at once only one succeeds.
    """
    local = local_path(path)
    if local is not None:
        os.makedirs(os.path.dirname(local), exist_ok=True)
        tmp = os.path.join(os.path.dirname(local), f".tmp-{uuid.uuid4().hex}-{os.path.basename(local)}")
        with open(tmp, "w", encoding="utf-8") as fh:
            fh.write(text)
        try:
            os.link(tmp, local)
        finally:
            os.remove(tmp)
        return
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    final = jvm.org.apache.hadoop.fs.Path(path)
    tmp = jvm.org.apache.hadoop.fs.Path(final.getParent(), f".tmp-{uuid.uuid4().hex}-{final.getName()}")
    fs = final.getFileSystem(conf)
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(final) or not fs.rename(tmp, final):
        raise OSError(f"could not publish {path}")


def _read_text(spark: SparkSession, path: str) -> str:
    local = local_path(path)
    if local is not None:
        with open(local, encoding="utf-8") as fh:
            return fh.read()
    return "\n".join(r.value for r in spark.read.text(path).collect())


def _list_names(spark: SparkSession, folder: str) -> list[str]:
    local = local_path(folder)
    if local is not None:
        return os.listdir(local) if os.path.isdir(local) else []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


class Warehouse:
    """Tables published together through numbered manifests under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_dir(self) -> str:
        return f"{self.root}/_manifests"

    def versions(self) -> list[int]:
        names = _list_names(self.spark, self.manifest_dir)
        return sorted(int(n[2:-5]) for n in names if n.startswith("v-") and n.endswith(".json"))

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def manifest(self, version: int | None = None) -> dict[str, list[str]]:
        version = self.current_version() if version is None else version
        if version is None:
            return {}
        return json.loads(_read_text(self.spark, f"{self.manifest_dir}/v-{version:08d}.json"))["tables"]

    def table(self, name: str, version: int | None = None) -> DataFrame:
        paths = self.manifest(version)[name]
        return self.spark.read.parquet(*paths)

    def table_names(self) -> list[str]:
        return sorted(self.manifest())

    def publish(self, tables: dict[str, list[str]], expected_version: int | None) -> int:
        """Make ``tables`` (name -> data folders) current, with all other tables kept.

        ``expected_version`` is the version the job started from; if another
        job published meanwhile the commit is refused rather than lost.
        """
        current = self.current_version()
        if current != expected_version:
            raise RuntimeError(f"{self.root}: version moved from {expected_version} to {current}")
        merged = {**self.manifest(current), **tables}
        version = 0 if current is None else current + 1
        body = json.dumps({"version": version, "created": time.time(), "tables": merged}, indent=1)
        _write_text(self.spark, f"{self.manifest_dir}/v-{version:08d}.json", body)
        log.info("published %s version %d: %s", self.root, version, sorted(tables))
        return version

    def data_folder(self, name: str, run_id: str, part: str = "rows") -> str:
        return f"{self.root}/{name}/run-{run_id}/{part}"


def publish_tables(wh: Warehouse, tables: dict[str, DataFrame],
                   check: Callable[[dict[str, DataFrame]], None] | None = None) -> dict[str, DataFrame]:
    """Write every table to a new folder, then make all of them current at once; returns them as written.

    ``check`` gets the written tables before they are published. If it raises, or
    the job stops at any point before the end, readers keep the old tables.
    """
    start, run = wh.current_version(), uuid.uuid4().hex
    folders = {name: wh.data_folder(name, run) for name in tables}
    for name, df in tables.items():
        write_table(df, folders[name], mode="errorifexists")
    written = {name: wh.spark.read.parquet(folder) for name, folder in folders.items()}
    if check:
        check(written)
    wh.publish({name: [folder] for name, folder in folders.items()}, expected_version=start)
    return written


def append_rows_to(wh: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Publish table ``name`` with ``rows`` added; its existing files stay as they are. Returns the whole table."""
    start = wh.current_version()
    folder = wh.data_folder(name, uuid.uuid4().hex)
    write_table(rows, folder, mode="errorifexists")
    wh.publish({name: [*wh.manifest(start)[name], folder]}, expected_version=start)
    return wh.table(name)


def bootstrap(spark: SparkSession, root: str, data_dir: str, names: list[str]) -> Warehouse:
    """A warehouse whose first version points at existing tables in ``data_dir``.

    Nothing is copied: version 0 lists the original files.
    """
    wh = Warehouse(spark, root)
    if wh.current_version() is None:
        wh.publish({n: [table_path(data_dir, n)] for n in names}, expected_version=None)
    return wh
