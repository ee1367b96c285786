"""Versioned table store: every write goes to a new folder, published whole.

A table (or a set of tables built together, such as the four marts) is
written into a fresh version folder and becomes visible only once its
``_manifest.json`` is written last. Readers always open the newest complete
version, so a job stopped midway leaves at worst an incomplete folder that
nobody reads, and a rerun simply publishes a newer version: no reader ever
sees a mix of two builds, and no earlier output is deleted or overwritten.
Folder retention is left to the storage's own lifecycle rules.
"""

from __future__ import annotations

import datetime
import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from salegrain.session import source_namespace, warehouse_dir

MANIFEST = "_manifest.json"
MANIFEST_SCHEMA = "table_name string, row_count bigint, bytes bigint, path string"
MANIFEST_COLUMNS = ["table_name", "row_count", "bytes"]


# So that a CSV file reads back as it was written: values may hold line breaks,
# and an empty text (a quoted empty field) is not a NULL (an empty field).
READ_OPTIONS = {"csv": {"multiLine": "true", "nullValue": "\u0001"}}


class MissingOutput(RuntimeError):
    """Raised when a job needs stored tables that do not exist yet."""


def new_version_id() -> str:
    """Sortable, unique version name: UTC time, then a random suffix."""
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class Store:
    """Versioned folders under one root on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, *source_paths: str) -> Store:
        """The store for outputs built from the given landed folder(s), under
        the session's warehouse folder."""
        ns = source_namespace(*source_paths)
        return cls(spark, f"{warehouse_dir(spark)}/salegrain/{ns}")

    # Hadoop file system access, so the same code works on any cluster storage.
    def _path(self, p: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def _children(self, p: str) -> list[str]:
        if not self._exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs(p).listStatus(self._path(p))
                      if s.isDirectory())

    def versions(self, group: str) -> list[str]:
        """Complete versions of a group, oldest first."""
        base = f"{self.root}/{group}"
        return [v for v in self._children(base) if self._exists(f"{base}/{v}/{MANIFEST}")]

    def latest(self, group: str) -> str | None:
        """The newest complete version of a group (checked newest first)."""
        base = f"{self.root}/{group}"
        for v in reversed(self._children(base)):
            if self._exists(f"{base}/{v}/{MANIFEST}"):
                return f"{base}/{v}"
        return None

    def begin(self, group: str) -> str:
        """A new, empty version folder of ``group``."""
        return f"{self.root}/{group}/{new_version_id()}"

    def write(self, version: str, name: str, df: DataFrame, fmt: str = "parquet",
              options: Mapping[str, str] | None = None, suffix: str = "",
              partition_by: Sequence[str] = ()) -> str:
        """Write one table into a version folder that is not yet committed."""
        path = f"{version}/{name}{suffix}"
        df.write.mode("errorifexists").format(fmt).options(**dict(options or {})).partitionBy(*partition_by).save(path)
        return path

    def commit(self, version: str, names: list[str], fmt: str = "parquet",
               options: Mapping[str, str] | None = None, suffix: str = "",
               count_rows: bool = True) -> DataFrame:
        """Publish a version: count what was written (unless ``count_rows`` is
        off, for internal tables) and write the manifest last. Returns the
        manifest (table_name, row_count, bytes)."""
        paths = {n: f"{version}/{n}{suffix}" for n in names}
        if count_rows:
            entries = self._measure_entries(version, names, fmt, options, suffix, paths)
        else:
            entries = [{"table_name": n, "row_count": None, "bytes": None, "path": paths[n]}
                       for n in names]
        self._write_small_file(f"{version}/{MANIFEST}",
                               "\n".join(json.dumps(e) for e in entries) + "\n")
        return self._manifest_frame(entries).select(*MANIFEST_COLUMNS)

    def publish_folders(self, group: str, folders: Mapping[str, str]) -> None:
        """Publish a version made of existing folders, by name; folders of earlier versions may stay in use."""
        entries = [{"table_name": n, "row_count": None, "bytes": None, "path": p} for n, p in sorted(folders.items())]
        self._write_small_file(f"{self.begin(group)}/{MANIFEST}", "\n".join(map(json.dumps, entries)) + "\n")

    def folders(self, group: str) -> dict[str, str]:
        """The folders of the newest complete version by name; fails when there is none."""
        version = self.latest(group)
        if version is None:
            raise MissingOutput(f"no complete '{group}' under {self.root}: build it first")
        return self.table_paths(version)

    def _manifest_frame(self, entries: list[dict]) -> DataFrame:
        rows = [(e["table_name"], e["row_count"], e["bytes"], e["path"]) for e in entries]
        return self.spark.createDataFrame(rows, MANIFEST_SCHEMA)

    def _read_manifest(self, version: str) -> list[dict]:
        text = self._read_small_file(f"{version}/{MANIFEST}")
        return [json.loads(line) for line in text.splitlines() if line.strip()]

    def table_paths(self, version: str) -> dict[str, str]:
        """Where each table of a committed version lives."""
        return {e["table_name"]: e["path"] for e in self._read_manifest(version)}

    def _write_small_file(self, path: str, text: str) -> None:
        """Create a small file whole: written under a temporary name, then
        renamed, so readers see either no file or the complete file."""
        tmp = f"{path}.{uuid.uuid4().hex}.tmp"
        fs = self._fs(tmp)
        out = fs.create(self._path(tmp), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(self._path(tmp), self._path(path)):
            raise OSError(f"could not publish {path}")

    def _read_small_file(self, path: str) -> str:
        stream = self._fs(path).open(self._path(path))
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish(self, group: str, tables: Mapping[str, DataFrame], fmt: str = "parquet",
                options: Mapping[str, str] | None = None, suffix: str = "",
                count_rows: bool = True) -> tuple[str, DataFrame]:
        """Write tables into a new version of ``group`` and commit it."""
        version = self.begin(group)
        for name, df in tables.items():
            self.write(version, name, df, fmt, options, suffix)
        return version, self.commit(version, list(tables), fmt, options, suffix, count_rows)

    def measure(self, folder: str, names: list[str], fmt: str = "parquet",
                options: Mapping[str, str] | None = None, suffix: str = "",
                paths: Mapping[str, str] | None = None) -> DataFrame:
        """Rows (read back from the files) and bytes of each named table."""
        return self._manifest_frame(self._measure_entries(folder, names, fmt, options, suffix, paths))

    def _measure_entries(self, folder: str, names: list[str], fmt: str,
                         options: Mapping[str, str] | None, suffix: str,
                         paths: Mapping[str, str] | None) -> list[dict]:
        entries = []
        for name in names:
            path = (paths or {}).get(name, f"{folder}/{name}{suffix}")
            n = self.read(path, fmt, options).count()
            size = int(self._fs(path).getContentSummary(self._path(path)).getLength())
            entries.append({"table_name": name, "row_count": n, "bytes": size, "path": path})
        return entries

    def tables_in(self, folder: str) -> list[str]:
        """Names of the table folders inside a version folder."""
        return [c for c in self._children(folder) if not c.startswith("_")]

    def read(self, path: str, fmt: str = "parquet", options: Mapping[str, str] | None = None,
             schema=None) -> DataFrame:
        reader = self.spark.read.format(fmt).options(**{**dict(options or {}), **READ_OPTIONS.get(fmt, {})})
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)

    def open_latest(self, group: str, names: list[str], fmt: str = "parquet") -> dict[str, DataFrame]:
        """The tables of the newest complete version; fails when there is none."""
        folder = self.latest(group)
        if folder is None:
            raise MissingOutput(f"no complete '{group}' under {self.root}: build it first")
        paths = self.table_paths(folder)
        return {n: self.read(paths.get(n) or f"{folder}/{n}", fmt) for n in names}

    def manifest(self, group: str) -> DataFrame:
        folder = self.latest(group)
        if folder is None:
            raise MissingOutput(f"no complete '{group}' under {self.root}")
        return self._manifest_frame(self._read_manifest(folder)).select(*MANIFEST_COLUMNS)
