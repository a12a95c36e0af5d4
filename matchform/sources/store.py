"""Atomic commits for Parquet tables, with CSV exports stored alongside them.

Spark's own overwrite deletes the old files before the new ones exist, so a job that fails midway
leaves nothing to read. Here each write goes to a new directory, and a small manifest then lists the
directories that make up each table, excluding any files that a merge has rewritten::

    <root>/<table>/<version>-<write id>/part-*
    <root>/_versions/00000001.json

Readers use the latest manifest, so they never see a partial write, and all tables in a transaction
become visible together. Nothing is ever deleted. A store supports only one writer at a time.
"""

import copy
import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchform.sources.csv_files import CSV_OPTIONS, put_export, read_csv
from matchform.sources.filesystem import FileSystem, list_files
from matchform.sources.scratch import (
    broadcast_if_small,
    materialize,
    resolve_output_dir,
)

_SMALL_FILE_BYTES = 8 << 20
# Maximum number of key values pushed down as an IN list; larger sets use a range predicate.
_MAX_IN_LIST_KEYS = 200
_DATA_FILE_PATTERN = re.compile(r"(?P<write>[^/]+/(?P<version>\d{8})-[0-9a-f]{12})/.+")


class Store:
    """A snapshot of the tables under a root directory, plus changes made through this instance.

    The snapshot is taken when the store is opened. If ``root`` is omitted, the store uses a new
    directory under the session's checkpoint directory. Tables written with ``keys`` are
    range-partitioned by them, so a merge of nearby keys reads and rewrites few files.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = resolve_output_dir(spark, root)
        self._storage = FileSystem(spark, self.root)
        self._drafts: ExitStack | None = None
        self._exports: list[Callable[[], None]] = []
        self._manifest = {"version": 0, "tables": {}, "folders": {}, "notes": {}}
        if versions := self._storage.names(f"{self.root}/_versions", "[0-9]*.json"):
            manifest_path = f"{self.root}/_versions/{versions[-1]}"
            self._manifest = json.loads(self._storage.read_text(manifest_path))
        if any("parts" not in entry for entry in self._manifest["tables"].values()):
            raise ValueError(
                f"{self.root} was written by matchform 0.1; use a new output folder"
            )

    @property
    def tables(self) -> list[str]:
        """The table names, sorted."""
        return sorted(self._manifest["tables"])

    @property
    def notes(self) -> dict:
        """Small JSON metadata values, such as progress markers, committed with a transaction."""
        return self._manifest["notes"]

    def version(self, table: str) -> str:
        """Return a version token that changes whenever the Parquet table changes."""
        return json.dumps(self._parts(table))

    def files(self, table: str) -> list[str]:
        """Return the paths of a table's current data files, sorted by name."""
        return [
            f"{self.root}/{folder}/{name}"
            for folder, part in sorted(self._parts(table).items())
            for name in self._storage.names(f"{self.root}/{folder}", "part-*")
            if name not in part["rewritten"]
        ]

    def unused_files(self) -> list[str]:
        """List unreferenced files from older versions and failed runs, for a retention job.

        Excludes files not written by the store and files from transactions that may be in progress.
        """
        active_files = {file for table in self.tables for file in self.files(table)}
        prefix = f"{self._storage.qualified(self.root)}/"
        file_rows = list_files(self.spark, self.root).toLocalIterator()
        relative_paths = (row.path.removeprefix(prefix) for row in file_rows)
        return sorted(
            f"{self.root}/{path}"
            for path in relative_paths
            if (match := _DATA_FILE_PATTERN.match(path))
            and int(match["version"]) <= self._manifest["version"]
            and match["write"] not in self._manifest["folders"].values()
            and f"{self.root}/{path}" not in active_files
        )

    def folder(self, name: str) -> str:
        """Return the path to the current version of an artifact saved with ``publish_folder``."""
        return f"{self.root}/{self._manifest['folders'][name]}"

    def read(self, table: str) -> DataFrame:
        """Read a table using the schema recorded in the manifest."""
        if table not in self.tables:
            raise FileNotFoundError(
                f"{self.root} has no table {table}; it has {self.tables}"
            )
        return self._scan(table, self._parts(table))

    def matching(self, table: str, keys: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the stored rows that match a row of ``keys``, which must be cheap to recompute.

        A filter on the first key column is pushed down to the scan.
        """
        stored_df = (
            self.read(table)
            .filter(build_pushdown_filter(keys))
            .select("*", *extra_columns)
        )
        return stored_df.join(broadcast_if_small(keys), keys.columns, "left_semi")

    def unseen(self, table: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Materialise the rows whose keys are not yet in the table. Input keys must be unique."""
        df = materialize(df)
        if not self._parts(table):
            return df
        existing_df = self.matching(table, df.select(*keys))
        return materialize(df.join(existing_df, list(keys), "left_anti"))

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes made inside the block atomically, or roll back if it raises."""
        if self._drafts is not None:
            yield
            return
        previous_manifest = copy.deepcopy(self._manifest)
        try:
            with ExitStack() as self._drafts:
                yield
                for export in self._exports:
                    export()
            self._manifest["version"] += 1
            path = f"{self.root}/_versions/{self._manifest['version']:08d}.json"
            self._storage.create_text(path, json.dumps(self._manifest))
        except BaseException:
            self._manifest = previous_manifest
            raise
        finally:
            self._drafts, self._exports = None, []

    def overwrite(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        keys: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a Parquet table. Like other single-table writes, return a scan of new files."""
        return self._write(table, df, {}, keys, partition_by)

    def overwrite_csv(self, table: str, df: DataFrame) -> None:
        """Overwrite the CSV files in ``<root>/<table>``, which external tools can read directly.

        Every file has a header, and reading the files in name order preserves row order. Files are
        replaced one at a time at commit, which is not atomic; rerun the job if that step fails.
        """
        with self.transaction():
            staging_dir = self._drafts.enter_context(
                self._storage.draft_folder(self.root)
            )
            df.write.save(staging_dir, "csv", **CSV_OPTIONS)
            target = f"{self.root}/{table}"
            self._exports.append(
                partial(put_export, self._storage, staging_dir, target, df.columns)
            )
            self._publish(table, df, {table: {"rewritten": []}}, file_format="csv")

    def overwrite_partition(
        self, table: str, df: DataFrame, column: str, value: str
    ) -> DataFrame:
        """Overwrite one partition, setting ``column`` to ``value``. Other files are untouched."""
        replaced = _filter_files_by_partition(self._parts(table), column, value)
        retained = {
            f: part for f, part in self._parts(table).items() if f not in replaced
        }
        return self._write(
            table, df.withColumn(column, F.lit(value)), retained, partition_by=column
        )

    def overwrite_each(
        self, tables: Sequence[str], df: DataFrame, table_expr: str
    ) -> None:
        """Overwrite several tables in one pass. The SQL ``table_expr`` gives each row's table."""
        new_parts = self._save("+".join(tables), df, "table", table_expr)
        with self.transaction():
            for table in tables:
                self._publish(
                    table, df, _filter_files_by_partition(new_parts, "table", table)
                )

    def append(self, table: str, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Append rows to a table, creating it if it does not exist."""
        return self._write(table, df, self._parts(table), keys)

    def merge(
        self,
        table: str,
        changes_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Merge changes into a table, rewriting only the files that contain a changed key.

        All rows in those files are replaced by ``merge_fn(affected_df, changes_df)``. Only the key
        columns are read to find the files. A new table is initialised with ``changes_df``.
        """
        if not self._parts(table):
            return self.append(table, changes_df, keys)
        changes_df = materialize(changes_df)
        affected_df, retained = self._take_files(table, changes_df.select(*keys))
        return self._write(table, merge_fn(affected_df, changes_df), retained, keys)

    def upsert(self, table: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Insert rows, replacing any stored rows with the same keys."""
        if not self._parts(table):
            return self.append(table, df, keys)
        df = materialize(df)
        return self.replace_keys(table, df.select(*keys), df)

    def replace_keys(self, table: str, keys: DataFrame, df: DataFrame) -> DataFrame:
        """Delete the stored rows that match a row of ``keys``, and insert ``df``.

        Keys are matched to stored rows within the shuffle that range-partitions the new files,
        which avoids a separate shuffle for a join.
        """
        if not self._parts(table):
            return self.append(table, df, keys.columns)
        affected_df, retained = self._take_files(table, keys)
        key_cols = keys.columns
        sources = {"new": df, "stored": affected_df, "key": keys.dropna()}
        new_df, stored_df, delete_keys_df = (
            source.withColumn("_source", F.lit(name))
            for name, source in sources.items()
        )
        is_dropped = F.bool_or(F.col("_source") == "key").over(
            Window.partitionBy(*key_cols)
        )
        merged_df = (
            new_df.unionByName(stored_df)
            .unionByName(delete_keys_df, allowMissingColumns=True)
            .repartitionByRange(*key_cols)
            .withColumn("_dropped", is_dropped)
            .filter("_source = 'new' OR NOT _dropped")
            .drop("_source", "_dropped")
            .sortWithinPartitions(*key_cols)
        )
        new_parts = self._save(table, merged_df, None, None)
        self._publish(table, merged_df, retained | new_parts, key_cols)
        return self._scan(table, new_parts)

    def compact(self, table: str, tolerated: int = 64) -> None:
        """Compact an unpartitioned table's small-file writes once they exceed ``tolerated``."""
        parts = self._parts(table)
        large = {
            f: p
            for f, p in parts.items()
            if p["bytes"] >= p["files"] * _SMALL_FILE_BYTES
        }
        small = {folder: part for folder, part in parts.items() if folder not in large}
        if len(small) > tolerated:
            keys = self._manifest["tables"][table]["keys"]
            df = self._scan(table, small)
            self._write(table, df if keys else df.hint("rebalance"), large, keys)

    def publish_folder(self, name: str, save_fn: Callable[[str], None]) -> str:
        """Save a non-table artifact, such as a Spark ML model, to a new path and commit it."""
        folder = self._new_folder(name)
        save_fn(f"{self.root}/{folder}")
        with self.transaction():
            self._manifest["folders"][name] = folder
        return self.folder(name)

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self._manifest['version'] + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _parts(self, table: str) -> dict[str, dict]:
        return self._manifest["tables"].get(table, {}).get("parts", {})

    def _load(self, table: str, paths: Sequence[str]) -> DataFrame:
        entry = self._manifest["tables"][table]
        schema = StructType.fromJson(entry["schema"])
        paths = [f"{self.root}/{path}" for path in paths]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        if entry["format"] == "csv":
            return read_csv(self.spark, paths, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _scan(self, table: str, parts: Mapping[str, dict]) -> DataFrame:
        """Scan parts. Spark lists the folders and prunes rewritten files without opening them."""
        df = self._load(table, sorted(parts))
        excluded = ", ".join(
            f"'{name}'" for part in parts.values() for name in part["rewritten"]
        )
        return df.filter(f"_metadata.file_name NOT IN ({excluded})") if excluded else df

    def _take_files(
        self, table: str, keys: DataFrame
    ) -> tuple[DataFrame, dict[str, dict]]:
        """Return all rows of files containing any of the keys, and the parts minus those files."""
        paths_df = (
            self.matching(table, keys, "_metadata.file_path")
            .select("file_path")
            .distinct()
        )
        parts = copy.deepcopy(self._parts(table))
        files = []
        for row in paths_df.collect():
            *_, write_dir, name = row.file_path.split("/")
            parts[f"{table}/{write_dir}"]["rewritten"].append(name)
            files.append(f"{table}/{write_dir}/{name}")
        retained = {
            f: part
            for f, part in parts.items()
            if len(part["rewritten"]) < part["files"]
        }
        return self._load(table, files), retained

    def _write(
        self,
        table: str,
        df: DataFrame,
        retained: dict[str, dict],
        keys: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> DataFrame:
        output_df = (
            df.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else df
        )
        new_parts = self._save(table, output_df, partition_by, partition_by)
        self._publish(table, df, retained | new_parts, keys)
        return self._scan(table, new_parts)

    def _save(
        self, name: str, df: DataFrame, column: str | None, partition_expr: str | None
    ) -> dict[str, dict]:
        """Write to a new folder, optionally partitioned by a SQL expression; return file stats."""
        folders = [write_dir := self._new_folder(name)]
        if column:
            # Partition by a copy of the value so that every file retains all its columns.
            partition_col = f"{column}_part"
            output_df = df.selectExpr("*", f"{partition_expr} AS {partition_col}")
            output_df.write.parquet(
                f"{self.root}/{write_dir}", partitionBy=partition_col
            )
            partitions = self._storage.names(
                f"{self.root}/{write_dir}", f"{partition_col}=*"
            )
            folders = [f"{write_dir}/{partition}" for partition in partitions]
        else:
            df.write.parquet(f"{self.root}/{write_dir}")
        return {
            folder: {
                "files": self._storage.count(f"{self.root}/{folder}"),
                "bytes": self._storage.size(f"{self.root}/{folder}"),
                "rewritten": [],
            }
            for folder in folders
        }

    def _publish(
        self,
        table: str,
        df: DataFrame,
        parts: dict[str, dict],
        keys: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        with self.transaction():
            self._manifest["tables"][table] = {
                "format": file_format,
                "schema": df.schema.jsonValue(),
                "keys": list(keys),
                "parts": parts,
            }


def build_pushdown_filter(keys: DataFrame) -> Column:
    """Build a pushdown predicate on the first key column that covers all the given keys."""
    values_df = keys.select(key_col := keys.columns[0])
    key_values = [
        value for (value,) in values_df.distinct().take(_MAX_IN_LIST_KEYS + 1)
    ]
    if len(key_values) <= _MAX_IN_LIST_KEYS:
        return F.col(key_col).isin(key_values)
    return F.col(key_col).between(
        *values_df.select(F.min(key_col), F.max(key_col)).first()
    )


def _filter_files_by_partition(
    parts: Mapping[str, dict], column: str, value: str
) -> dict[str, dict]:
    partition_dir = f"{column}_part={value}"
    return {
        f: part
        for f, part in parts.items()
        if unquote(f.rpartition("/")[2]) == partition_dir
    }
