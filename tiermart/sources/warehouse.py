"""A layered Parquet warehouse with safe full-refresh replacement.

Each table lives under ``<root>/<layer>/<name>/`` and every load writes a
new version folder ``run=<run_id>``. Spark's output committer marks a
finished write with ``_SUCCESS``; readers take the newest finished version.
So a failed or interrupted write never hides or damages the previous
version, and a rerun simply publishes a newer one. Tables that refer to each
other are staged as ``set=<run_id>`` folders instead, which readers pass over
until one marker file publishes them all. Old versions are kept;
pruning them is a housekeeping decision left to the operator.

A table may be stored in parts (``part=<value>`` folders). An update then writes only the
parts that it changes, as a ``merge=<run_id>`` version, and readers take the newest
copy of each part since the last full load.

With ``named=True`` every table also has a name in Spark's catalog, such as
``silver.crm_cust_info``. Names are persistent views over the current files that each
load repoints in one step, so any session can query them, and views over these names
see the latest load.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold")
_VERSION_PREFIX = "run="
_SET_PREFIX = "set="
_MERGE_PREFIX = "merge="
PART = "part"


def new_run_id() -> str:
    """A run identifier that sorts by start time and is unique across runs."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def shared_scratch(spark: SparkSession, purpose: str) -> str:
    """A new folder under the session's checkpoint folder (shared by all executors)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return f"{base.rstrip('/')}/tiermart-{purpose}-{new_run_id()}"


class Warehouse:
    """Bronze, silver and gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, named: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.named = named
        self._views: set[tuple[str, str]] = set()

    # -- file system ------------------------------------------------------
    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _list_dirs(self, path: str) -> list[str]:
        hpath, fs = self._fs(path)
        if not fs.exists(hpath):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())

    def exists(self, path: str) -> bool:
        hpath, fs = self._fs(path)
        return bool(fs.exists(hpath))

    # -- tables -----------------------------------------------------------
    def versions(self, layer: str, name: str) -> list[str]:
        """Finished versions of a table, oldest first."""
        return [d for d in self._version_folders(layer, name) if self._finished(layer, name, d)]

    def _version_folders(self, layer: str, name: str) -> list[str]:
        found = [d for d in self._list_dirs(self._path(layer, name)) if d.startswith((_VERSION_PREFIX, _SET_PREFIX, _MERGE_PREFIX))]
        return sorted(found, key=lambda d: d.split("=", 1)[1])

    def _finished(self, layer: str, name: str, version: str) -> bool:
        if version.startswith(_SET_PREFIX):
            return self.exists(self._path("_sets", layer, version))
        return self.exists(self._path(layer, name, version, "_SUCCESS"))

    def current_parts(self, layer: str, name: str) -> dict[str, str]:
        """Folder of the newest finished copy of each part, looking from the newest version back to the last full one.

        A table that is not stored in parts has one, named ``""``.
        """
        parts: dict[str, str] = {}
        for version in reversed(self._version_folders(layer, name)):
            if not self._finished(layer, name, version):
                continue
            folder = self._path(layer, name, version)
            found = {d: f"{folder}/{d}" for d in self._list_dirs(folder) if d.startswith(f"{PART}=")}
            if not found and not version.startswith(_MERGE_PREFIX):
                found = {"": folder}
            parts = {d.removeprefix(f"{PART}="): path for d, path in found.items()} | parts
            if not version.startswith(_MERGE_PREFIX):
                break
        return dict(sorted(parts.items()))

    def current_path(self, layer: str, name: str) -> str | None:
        """The current files of a table as one path, a pattern when they lie in several folders."""
        paths = list(self.current_parts(layer, name).values())
        if len(paths) < 2:
            return paths[0] if paths else None
        root = self._path(layer, name)
        return f"{root}/{{{','.join(p.removeprefix(root + '/') for p in paths)}}}"

    def tables(self, layer: str) -> list[str]:
        """Names of the stored tables of a layer that have a finished version."""
        return [n for n in self._list_dirs(self._path(layer)) if self.current_parts(layer, n)]

    def replace_table(self, df: DataFrame, layer: str, name: str, run_id: str) -> int:
        """Write ``df`` as the new version of ``layer.name``; return rows written.

        The row count is observed during the write itself, so no second pass
        over the data is needed. Rewriting the same ``run_id`` replaces only
        that run's own unfinished or finished folder.
        """
        return self._publish(df, layer, name, f"{_VERSION_PREFIX}{run_id}")

    def replace_parts(self, df: DataFrame, layer: str, name: str, run_id: str) -> int:
        """As :meth:`replace_table`, stored in parts by the column ``part``, which readers do not see."""
        return self._publish(df, layer, name, f"{_VERSION_PREFIX}{run_id}", in_parts=True)

    def update_parts(self, df: DataFrame, layer: str, name: str, run_id: str, emptied: Sequence[str] = ()) -> int:
        """Write new copies of the parts that ``df`` holds; all other parts stay as they are.

        ``emptied`` names parts that are replaced even if ``df`` has no rows for them. ``df`` may read the
        table's current rows, and ``run_id`` must be new. Returns the rows written.
        """
        version = f"{_MERGE_PREFIX}{run_id}"
        for part in emptied:
            folder, fs = self._fs(self._path(layer, name, version, f"{PART}={part}"))
            fs.mkdirs(folder)
        return self._publish(df, layer, name, version, in_parts=True)

    def _publish(self, df: DataFrame, layer: str, name: str, version: str, in_parts: bool = False) -> int:
        rows = self._write(df, layer, name, version, in_parts)
        self._views.discard((layer, name))
        if self.named:
            self._name(layer, name)
        return rows

    def _write(self, df: DataFrame, layer: str, name: str, version: str, in_parts: bool = False) -> int:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:6]}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = observed.write.mode("append" if version.startswith(_MERGE_PREFIX) else "overwrite")
        (writer.partitionBy(PART) if in_parts else writer).parquet(self._path(layer, name, version))
        rows = int(obs.get["rows"])
        if in_parts and not rows and version.startswith(_VERSION_PREFIX):
            df.drop(PART).write.mode("overwrite").parquet(self._path(layer, name, version))  # keeps the columns
        return rows

    def stage_table(self, df: DataFrame, layer: str, name: str, set_id: str) -> tuple[DataFrame, int]:
        """Write ``df`` as a member of an unpublished set; return the stored table and its row count."""
        version = f"{_SET_PREFIX}{set_id}"
        rows = self._write(df, layer, name, version)
        return self.spark.read.parquet(self._path(layer, name, version)), rows

    def publish_set(self, layer: str, names: Sequence[str], set_id: str) -> None:
        """Make all staged tables of a set current at once, by writing its marker file."""
        marker, fs = self._fs(self._path("_sets", layer, f"{_SET_PREFIX}{set_id}"))
        fs.create(marker, False).close()
        for name in names:
            self._views.discard((layer, name))
            if self.named:
                self._name(layer, name)

    def read_set(self, layer: str, names: Sequence[str]) -> dict[str, DataFrame]:
        """Tables that were published together, all from the same set."""
        if any((layer, name) in self._views for name in names):
            return {name: self.read_table(layer, name) for name in names}
        current = self.current_parts(layer, names[0])
        if not current:
            raise LookupError(f"{layer}.{names[0]} has no finished version under {self.root}")
        if list(current) != [""] or f"/{_SET_PREFIX}" not in current[""]:
            return {name: self.read_table(layer, name) for name in names}
        version = current[""].rsplit("/", 1)[1]
        return {name: self.spark.read.parquet(self._path(layer, name, version)) for name in names}

    def reload_table(self, df: DataFrame, layer: str, name: str, schema: StructType, run_id: str) -> int:
        """Full refresh into a declared table: the table's column order and
        types win. Columns are picked by name and cast to the declared type;
        a value that does not fit fails the load."""
        shaped = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        return self.replace_table(shaped, layer, name, run_id)

    def read_table(self, layer: str, name: str, parts: Sequence[str] | None = None) -> DataFrame:
        """The published view, or else the current rows of the table, of the given parts alone if any are named."""
        if (layer, name) in self._views:
            return self.spark.table(f"{layer}.{name}")
        current = self.current_parts(layer, name)
        if not current:
            raise LookupError(f"{layer}.{name} has no finished version under {self.root}")
        return self.spark.read.parquet(*(path for part, path in current.items() if parts is None or part in parts))

    def kind(self, layer: str, name: str) -> str:
        return "view" if (layer, name) in self._views else "table"

    # -- names and views --------------------------------------------------
    def _name(self, layer: str, name: str) -> None:
        path = self.current_path(layer, name).replace("`", "``")
        self.publish_view(f"SELECT * FROM parquet.`{path}`", layer, name)
        self._views.discard((layer, name))

    def publish_view(self, query: str, layer: str, name: str) -> None:
        """Create or replace ``<layer>.<name>`` in Spark's catalog as a view of a SQL query.

        The view outlives the session as far as the catalog does, and follows its inputs. A
        table of that name that someone else made is left alone: Spark then raises an error.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS {query}")
        self._views.add((layer, name))

    def objects(self) -> list[tuple[str, str, str]]:
        """Every table and view as ``(layer, name, kind)``."""
        out = {(layer, n): "table" for layer in LAYERS for n in self.tables(layer)}
        out.update({key: "view" for key in self._views})
        return [(layer, n, kind) for (layer, n), kind in sorted(out.items(), key=lambda kv: (LAYERS.index(kv[0][0]), kv[0][1]))]

    def register_catalog(self) -> list[str]:
        """Name the current files of all stored tables in Spark's catalog; return the names.

        A warehouse with ``named=True`` does this for each table as it is loaded.
        """
        stored = [(layer, name) for layer in LAYERS for name in self.tables(layer)]
        for layer, name in stored:
            self._name(layer, name)
        return [f"{layer}.{name}" for layer, name in stored]

    # -- append-only logs ---------------------------------------------------
    def append(self, df: DataFrame, name: str) -> None:
        """Append rows to the log table ``<root>/_logs/<name>``."""
        df.write.mode("append").parquet(self._path("_logs", name))

    def read_log(self, name: str) -> DataFrame | None:
        path = self._path("_logs", name)
        return self.spark.read.parquet(path) if self.exists(path) else None
