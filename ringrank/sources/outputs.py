"""Parquet output tables with atomic commits.

Each write goes to a new `write=<id>` directory. Once it completes, a numbered JSON file listing
the table's current directories is added under `_commits`. Readers use the latest commit, so they
always see a consistent snapshot, and partial output from an interrupted job is never visible.
Nothing is overwritten or deleted; `unused_folders` lists the directories a retention job can
remove. Each table supports one writer at a time.

Outputs for external systems that don't read the commit log use `ParquetExport` instead.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from itertools import takewhile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringrank.functions.joins import join_null_safe
from ringrank.operators.lookups import with_join_hint
from ringrank.sources.files import Location
from ringrank.sources.layout import PARTITION_COLUMN, Layout, PartitionFilter

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class CommitLog:
    """Numbered JSON commit records under `<path>/_commits`; the latest is the current state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = f"{path}/_commits"
        names = Location(spark, self._folder).names()
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self.number = max(versions, default=0)
        self.record = (
            json.loads(self._file(self.number).read_text()) if versions else {}
        )

    def commit(self, record: dict) -> None:
        """Commit `record`; fails if another writer has committed since this log was opened."""
        self._file(self.number + 1).create(json.dumps(record, indent=1))
        self.number, self.record = self.number + 1, record

    def _file(self, version: int) -> Location:
        return Location(self._spark, f"{self._folder}/{version:08d}.json")


class StoredTable:
    """A table snapshot as of when it was opened, plus changes committed through this instance."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._log = CommitLog(spark, path)

    def exists(self) -> bool:
        return bool(self._log.record)

    def note(self, name: str, default=None):
        """Return a metadata value from the current commit."""
        return self._log.record.get(name, default)

    def read(self) -> DataFrame:
        return self._scan(self._folders())

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories, safe to delete while the table is idle."""
        in_use = {folder.partition("/")[0] for folder in self._folders()}
        names = Location(self.spark, self.path).names()
        return [
            f"{self.path}/{n}"
            for n in names
            if n.startswith("write=") and n not in in_use
        ]

    def _folders(self) -> list[str]:
        return self.note("folders", [])

    def _committed(self, name: str):
        if not self.exists():
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        return self.note(name)

    def _schema(self) -> StructType:
        return StructType.fromJson(self._committed("schema"))

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema()).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _write(self, rows: DataFrame, *partition_columns: str) -> str:
        folder = f"write={self._log.number + 1:08d}-{uuid4().hex[:8]}"
        rows.write.partitionBy(*partition_columns).parquet(f"{self.path}/{folder}")
        return folder

    def _commit(self, folders: Sequence[str], schema: StructType, **notes) -> None:
        manifest = {"folders": folders, "schema": schema.jsonValue()}
        self._log.commit({**self._log.record, **manifest, **notes})


class OverwriteTable(StoredTable):
    """A table that is fully replaced on every run."""

    def publish(
        self,
        rows: DataFrame,
        check: Callable[[DataFrame], object] | None = None,
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Write `rows` and return the committed table. Files read in name order keep row order.

        `check` validates the written rows before the commit; if it raises, the table is unchanged.
        """
        folder = self._write(rows)
        if check:
            check(self.spark.read.schema(rows.schema).parquet(f"{self.path}/{folder}"))
        self._commit([folder], rows.schema, **(notes or {}))
        return self.read()

    def folder(self) -> str:
        """Return the current data directory, for consumers that read the files directly."""
        return f"{self.path}/{self._committed('folders')[0]}"


class ParquetExport(StoredTable):
    """An output directory that contains only current rows, so any Parquet reader can load it.

    A new version is staged in the sibling `_versions` directory and swapped in with two renames.
    Between the renames, or if the job stops there, the directory is missing and reads fail. This
    requires a file system with atomic directory renames. Old versions remain under `_versions`.
    """

    def publish(
        self,
        rows: DataFrame,
        check: Callable[[DataFrame], object] | None = None,
        notes: Mapping | None = None,
        **options,
    ) -> DataFrame:
        """Like `OverwriteTable.publish`, with `options` passed to the Parquet writer."""
        staging_path = self._beside("draft")
        rows.write.options(**options).parquet(staging_path)
        if check:
            check(self.spark.read.schema(rows.schema).parquet(staging_path))
        return self._put_in_place(staging_path, rows.schema, **(notes or {}))

    def publish_lists(
        self, rows: DataFrame, list_column: str, sort_column: str
    ) -> DataFrame:
        """Write one `list=<name>` directory per list. Input partitions must be in list order."""
        staging_path = self._beside("draft")
        df = rows.withColumn(
            "list", _safe_folder_name(F.col(list_column).cast("string"))
        )
        df.sortWithinPartitions("list", sort_column).write.partitionBy("list").parquet(
            staging_path
        )
        return self._put_in_place(staging_path, rows.schema)

    def _beside(self, state: str) -> str:
        parent, _, name = self.path.rpartition("/")
        return f"{parent}/_versions/{name.replace('=', '-')}-{state}-{uuid4().hex[:8]}"

    def _put_in_place(
        self, staging_path: str, schema: StructType, **notes
    ) -> DataFrame:
        record = {"folders": [""], "schema": schema.jsonValue(), **notes}
        CommitLog(self.spark, staging_path).commit(record)
        target = Location(self.spark, self.path)
        if self.exists():
            target.move_to(Location(self.spark, self._beside("replaced")))
        Location(self.spark, staging_path).move_to(target)
        self._log = CommitLog(self.spark, self.path)
        return self.read()


def _safe_folder_name(text: Column) -> Column:
    """Return `text` if it is a safe directory name on every file system, else its SHA-256 hash."""
    return F.when(text.rlike(r"\A[a-z0-9_-]{1,63}\z"), text).otherwise(
        F.sha2(text, 256)
    )


class DatePartitionedTable(StoredTable):
    """A table partitioned by date, whose partitions are overwritten independently."""

    def __init__(
        self, spark: SparkSession, path: str, date_column: str | None = None
    ) -> None:
        super().__init__(spark, path)
        self.date_column = date_column or self.note("date_column")

    def dates(self) -> set[date | None]:
        """Return the committed partition dates, including those with no rows."""
        names = self.note("dates", [])
        return {
            None if name == _NULL_PARTITION else date.fromisoformat(name)
            for name in names
        }

    def replace(
        self, rows: DataFrame, dates: Iterable[date | None] = (), **notes
    ) -> None:
        """Overwrite the date partitions present in `rows` and truncate any others in `dates`."""
        # Rebalance so a small partition gets one file and a large one is split across tasks.
        write_dir = self._write(
            rows.hint("rebalance", self.date_column), self.date_column
        )
        names = Location(self.spark, f"{self.path}/{write_dir}").names()
        written = [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{self.date_column}=")
        ]
        replaced = {
            *map(_get_partition_date, written),
            *(str(day or _NULL_PARTITION) for day in dates),
        }
        retained = [
            folder
            for folder in self._folders()
            if _get_partition_date(folder) not in replaced
        ]
        all_dates = sorted(replaced.union(self.note("dates", [])))
        self._commit(
            retained + written,
            rows.schema,
            date_column=self.date_column,
            dates=all_dates,
            **notes,
        )

    def folders(self, dates: Iterable[date | None]) -> list[str]:
        """Return the current directories for `dates`. Overwriting a date changes its directory."""
        names = {str(day or _NULL_PARTITION) for day in dates}
        return sorted(
            folder for folder in self._folders() if _get_partition_date(folder) in names
        )

    def read(self, dates: Iterable[date | None] | None = None) -> DataFrame:
        """Read the partitions for `dates`, or all partitions by default."""
        schema = self._schema()
        selected = self._folders() if dates is None else self.folders(dates)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        paths = [f"{self.path}/{folder}" for folder in selected]
        return reader.parquet(*paths).select(*schema.names) if paths else self._scan([])


def _get_partition_date(folder: str) -> str:
    return folder.rpartition("=")[2]


class Ledger(StoredTable):
    """An append-only table that ignores replayed micro-batches.

    `compact` is applied to the rows on every write, for example to merge partial aggregates.
    With a `layout`, each write is partitioned so that readers can prune partitions.

    Writes use tiered compaction: the newest are merged into one write in the next tier, and so on.
    Each row is rewritten O(log n) times, and most appends leave older data untouched.
    """

    # A tier is compacted into one directory when it has more than this many.
    max_folders = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compact: Transform = _identity,
        layout: Layout | None = None,
    ) -> None:
        super().__init__(spark, path)
        self._condense = compact
        self.layout = Layout(*self.note("layout")) if self.note("layout") else layout

    def has_batch(self, batch: int | None) -> bool:
        """Return whether the micro-batch with this ID has already been committed."""
        return None not in (batch, self.note("batch")) and batch <= self.note("batch")

    def append(self, rows: DataFrame, batch: int | None = None, **notes) -> None:
        if self.has_batch(batch):
            return
        if batch is not None:
            notes["batch"] = batch
        self._add(self._condense(rows), tier=0, kept=self._folders(), **notes)
        while len(tier_dirs := self._newest_tier()) > self.max_folders:
            compacted = self._merged(tier_dirs)
            tier = self.note("tiers")[tier_dirs[0]] + 1
            self._add(compacted, tier, kept=self._folders()[: -len(tier_dirs)])

    def read(self, partition_filter: PartitionFilter | None = None) -> DataFrame:
        """Read all rows, or only matching partitions; files in pruned partitions aren't listed."""
        return self._scan_parts(self._folders(), partition_filter)

    def _newest_tier(self) -> list[str]:
        folders = self._folders()[::-1]
        tiers = self.note("tiers")
        return list(
            takewhile(lambda folder: tiers[folder] == tiers[folders[0]], folders)
        )[::-1]

    def _merged(self, folders: Sequence[str]) -> DataFrame:
        return self._condense(self._scan(folders))

    def _add(self, rows: DataFrame, tier: int, kept: Sequence[str], **notes) -> None:
        folder = (
            self._write(self.layout.arrange(rows), PARTITION_COLUMN)
            if self.layout
            else self._write(rows)
        )
        names = Location(self.spark, f"{self.path}/{folder}").names()
        partitions = [
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]
        for key, value in (("tiers", tier), ("parts", partitions)):
            notes[key] = {name: self.note(key)[name] for name in kept} | {folder: value}
        self._commit([*kept, folder], rows.schema, layout=self.layout, **notes)

    def _scan_parts(
        self, folders: Sequence[str], partition_filter: PartitionFilter | None
    ) -> DataFrame:
        if partition_filter is None:
            return self._scan(folders)
        partitions = (
            (folder, part) for folder in folders for part in self.note("parts")[folder]
        )
        return self._scan(
            f"{folder}/{PARTITION_COLUMN}={part}"
            for folder, part in partitions
            if partition_filter(part)
        )


class KeyedTable(Ledger):
    """A merge-on-read table with one row per key, using null-safe key equality.

    A merge writes only its own rows, regardless of table size. Each row has a `_change` version
    that increases with every merge and is even for tombstones; the highest per key is current.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        layout: Layout | None = None,
    ) -> None:
        super().__init__(spark, path, layout=layout)
        self.keys = list(keys or self.note("keys"))

    def merge(
        self,
        rows: DataFrame,
        deleted: DataFrame | None = None,
        batch: int | None = None,
        **notes,
    ) -> None:
        """Delete the stored rows in `deleted`, then upsert `rows`, in one atomic commit."""
        version = 2 * self._log.number
        changes = rows.withColumn("_change", F.lit(version + 1))
        if deleted is not None and self.exists():
            changes = changes.union(deleted.select(*rows.columns, F.lit(version)))
        self.append(changes, batch, keys=self.keys, **notes)

    def read(
        self,
        partition_filter: PartitionFilter | None = None,
        row_filter: Transform = _identity,
    ) -> DataFrame:
        """Read the current rows, optionally restricted by `partition_filter` and `row_filter`.

        Both filters run before versions are resolved, to avoid shuffling excluded rows. A filter
        that keeps a row must therefore also keep all later versions of that row.
        """

        def scan(folders: Sequence[str]) -> DataFrame:
            return row_filter(self._scan_parts(folders, partition_filter))

        return self._live_rows(scan).drop("_change")

    def _merged(self, folders: Sequence[str]) -> DataFrame:
        """Compact `folders`. Tombstones must be kept unless the oldest directory is included."""
        is_full_compaction = folders == self._folders()
        return (
            self._live_rows(self._scan)
            if is_full_compaction
            else self._newest(self._scan(folders))
        )

    def _live_rows(self, scan: Callable[[Sequence[str]], DataFrame]) -> DataFrame:
        base = scan(self._folders()[:1])
        delta_dirs = self._folders()[1:]
        if not delta_dirs:
            return base
        changes = scan(delta_dirs)
        unchanged = join_null_safe(
            base, with_join_hint(changes.select(*self.keys)), self.keys, "anti"
        )
        latest_changes = self._newest(changes) if len(delta_dirs) > 1 else changes
        return unchanged.unionByName(latest_changes.filter("_change % 2 = 1"))

    def _newest(self, changes: DataFrame) -> DataFrame:
        latest_version = F.max("_change").over(Window.partitionBy(*self.keys))
        return (
            changes.withColumn("_last", latest_version)
            .filter("_change = _last")
            .drop("_last")
        )


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows at `path`, detecting the table type from its commit metadata."""
    table = StoredTable(spark, path)
    if table.note("keys"):
        return KeyedTable(spark, path).read()
    return (
        DatePartitionedTable(spark, path).read()
        if table.note("date_column")
        else table.read()
    )
