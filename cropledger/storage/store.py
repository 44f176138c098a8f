"""Versioned Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes the old files before writing the new ones, so a failed job leaves
readers with no data. Here every write goes to a new folder, and a small commit file then lists
the folders that make up each table::

    <store>/<table>/version=00000002-1f3a9c0e/part-*.parquet
    <store>/_commits/00000002.json

Uncommitted output is never visible to readers. The store never deletes files;
``TableStore.unused_folders`` lists the folders that a retention policy may expire.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, fields
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from cropledger.execution import (
    broadcast_if_small,
    copartition_for_join,
    run_concurrently,
    scan_filters,
)
from cropledger.storage import files
from cropledger.storage.scratch import materialize, scratch_folder

# A table is compacted when it reaches either limit, to keep reads cheap.
MAX_PATCHES = 64
MAX_VERSIONS = 1024

_VERSION = "version"
_REPLACED = ".replaced"


@dataclass(frozen=True)
class _Table:
    """Table metadata recorded in a commit, with methods to read and write the data files.

    ``patches`` maps each version that supersedes older rows to the path suffix of the superseded
    ``key`` values: ``""`` for the version's own rows, or ``".replaced"`` for a sidecar key list.
    """

    schema: str
    versions: list[str]
    key: list[str] = field(default_factory=list)
    patches: dict[str, str] = field(default_factory=dict)

    @classmethod
    def write(cls, df: DataFrame, path: str, version: str) -> "_Table":
        df.write.parquet(_version_path(path, version))
        return cls(
            ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes), [version]
        )

    def read(
        self,
        spark: SparkSession,
        path: str,
        filters: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Read the current rows with per-column ``filters``. Key filters also prune the superseded key lists."""

        def scan(
            base_path: str, versions: Sequence[str], columns: Sequence[str]
        ) -> DataFrame:
            reader = spark.read.schema(f"{self.schema}, {_VERSION} string").option(
                "basePath", base_path
            )
            df = reader.parquet(
                *[_version_path(base_path, version) for version in versions]
            ).select(*columns)
            return reduce(
                DataFrame.filter,
                [filters[name] for name in filters or () if name in df.columns],
                df,
            )

        df = scan(path, self.versions, ["*"])
        patch_key_dfs = [
            scan(
                path + suffix,
                [v for v in self.patches if self.patches[v] == suffix],
                [*self.key, _VERSION],
            )
            for suffix in sorted(set(self.patches.values()))
        ]
        if patch_key_dfs:
            df = self._without_superseded(df, reduce(DataFrame.union, patch_key_dfs))
        return df.drop(_VERSION)

    def _without_superseded(self, df: DataFrame, patch_keys: DataFrame) -> DataFrame:
        """Drop rows whose key appears in ``patch_keys`` with a later version.

        Keys are compared as structs, which is null-safe and lets both sides be co-partitioned.
        Replaced groups can be any size, so that join is left to Spark, which splits skewed partitions.
        """
        old_key, new_key = (
            struct(*[f"{side}.{key}" for key in self.key]) for side in ("old", "new")
        )
        is_superseded = (old_key == new_key) & expr(f"old.{_VERSION} < new.{_VERSION}")
        if _REPLACED in self.patches.values():
            return df.alias("old").join(
                patch_keys.alias("new"), is_superseded, "left_anti"
            )
        df, patch_keys = copartition_for_join(df, patch_keys, [struct(*self.key)])
        # Use a left join and filter, since Spark would push an anti join below the repartition.
        joined_df = df.alias("old").join(patch_keys.alias("new"), is_superseded, "left")
        return joined_df.filter(f"new.{_VERSION} IS NULL").select("old.*")


def _version_path(table_path: str, version: str) -> str:
    return f"{table_path}/{_VERSION}={version}"


class TableStore:
    """The tables under ``path`` as of the latest commit. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Open the store at ``path``, or a new store in the checkpoint folder if no path is given."""
        self.spark = spark
        self.path = str(path).rstrip("/") if path else scratch_folder(spark, "tables")
        self.commit_no = 0
        self.last_batches: dict[str, int] = {}
        self._tables: dict[str, _Table] = {}
        self._commits = f"{self.path}/_commits"
        if commits := [
            name
            for name in files.list_names(spark, self._commits)
            if name.endswith(".json")
        ]:
            self._load(
                json.loads(files.read_text(spark, f"{self._commits}/{max(commits)}"))
            )

    def _load(self, commit: dict) -> None:
        self.commit_no, self.last_batches = commit["commit_no"], commit["last_batches"]
        self._tables = {
            name: _Table(*(table[f.name] for f in fields(_Table)))
            for name, table in commit["tables"].items()
        }

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of a table's committed rows. Later commits don't affect the result."""
        return self._tables[name].read(self.spark, f"{self.path}/{name}")

    def read_related(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        keep_superseded: bool = False,
    ) -> DataFrame:
        """Read the committed rows whose ``key`` appears in ``df``, which should be a plain scan.

        Used to compare an update with existing rows. If the table was written sorted by key, the
        cost scales with the update rather than the table. If the table doesn't exist, returns an
        empty DataFrame with the schema of ``df``.

        With ``keep_superseded``, the result may include superseded rows, and the table need not be
        shuffled. The keys are then materialized, so the broadcast decision uses their actual size.
        """
        if name not in self._tables:
            return df.limit(0)
        table = self._tables[name]
        keys_df = df.select(*key).distinct()
        if keep_superseded:
            table = _Table(table.schema, table.versions)
            keys_df = materialize(keys_df)
        pruned_df = table.read(self.spark, f"{self.path}/{name}", scan_filters(keys_df))
        return pruned_df.join(broadcast_if_small(keys_df), list(key), "left_semi")

    def folders(self, name: str) -> list[str]:
        """List a table's data folders. A table written in full is one folder that any Parquet reader can load."""
        return [
            _version_path(f"{self.path}/{name}", version)
            for version in self._tables[name].versions
        ]

    def unused_folders(self) -> list[str]:
        """List folders of replaced or uncommitted output that the latest commit doesn't reference."""
        unreferenced = {
            f"{self.path}/{name}/{child}"
            for name in files.list_names(self.spark, self.path)
            for child in files.list_names(self.spark, f"{self.path}/{name}")
            if child.startswith(f"{_VERSION}=")
        }
        for name, table in self._tables.items():
            unreferenced -= set(self.folders(name))
            unreferenced -= {
                _version_path(f"{self.path}/{name}{suffix}", version)
                for version, suffix in table.patches.items()
            }
        return sorted(unreferenced)

    @contextmanager
    def transaction(
        self, batch_ids: Mapping[str, int] | None = None
    ) -> Iterator["Transaction"]:
        """Open a transaction that commits atomically if the block exits without an error.

        A stream passes ``batch_ids``, mapping its name to the current batch ID. This is recorded in
        ``last_batches`` so that it can detect replayed batches.
        """
        transaction = Transaction(self, dict(self._tables))
        yield transaction
        commit = {
            "commit_no": self.commit_no + 1,
            "last_batches": {**self.last_batches, **(batch_ids or {})},
            "tables": {
                name: asdict(table) for name, table in transaction.tables.items()
            },
        }
        path = f"{self._commits}/{commit['commit_no']:08d}.json"
        files.create_text(
            self.spark,
            path,
            json.dumps(commit),
            draft=f"{self._commits}/{transaction.version}.draft",
        )
        self._load(commit)


class Transaction:
    """Uncommitted writes to a store, at most one per table.

    Each method returns a scan of the rows it wrote, so downstream steps don't recompute them.
    Different tables may be written from different threads.
    """

    def __init__(self, store: TableStore, tables: dict[str, _Table]):
        self.store = store
        self.tables = tables
        self.version = f"{store.commit_no + 1:08d}-{uuid.uuid4().hex[:8]}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``."""
        self.tables[name] = _Table.write(df, self._path(name), self.version)
        return self.tables[name].read(self.store.spark, self._path(name))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently."""
        writes = [partial(self.replace, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.store.spark, writes)))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table."""
        return self._extend(name, df, [], {})

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``df``, replacing existing rows with the same ``key``."""
        return self._extend(name, df, list(key), {self.version: ""})

    def replace_groups(self, name: str, df: DataFrame, groups: DataFrame) -> DataFrame:
        """Delete all existing rows that match a row of ``groups`` and insert ``df``.

        A group with no rows in ``df`` becomes empty. Other groups are not rewritten.
        """
        if name in self.tables:
            _Table.write(groups, self._path(name) + _REPLACED, self.version)
        return self._extend(name, df, groups.columns, {self.version: _REPLACED})

    def _path(self, name: str) -> str:
        return f"{self.store.path}/{name}"

    def _extend(
        self, name: str, df: DataFrame, key: list[str], patch: dict[str, str]
    ) -> DataFrame:
        old = self.tables.get(name)
        written_df = self.replace(name, df)
        if old:
            new, key = self.tables[name], key or old.key
            if (new.schema, key) != (old.schema, old.key or key):
                raise ValueError(
                    f"The rows for {name} differ from the stored ones in columns or key"
                )
            table = _Table(
                old.schema, old.versions + new.versions, key, old.patches | patch
            )
            if len(table.patches) >= MAX_PATCHES or len(table.versions) >= MAX_VERSIONS:
                snapshot_df = table.read(self.store.spark, self._path(name))
                table = _Table.write(
                    snapshot_df, self._path(name), f"{self.version}-whole"
                )
            self.tables[name] = table
        return written_df


def publish(df: DataFrame, name: str, folder: str | None) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` with ``df`` and return a scan of the written table."""
    with TableStore(df.sparkSession, folder).transaction() as transaction:
        return transaction.replace(name, df)
