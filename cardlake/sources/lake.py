"""Reads and idempotent writes for declared tables under a single data lake root."""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from cardlake.errors import MissingDataError
from cardlake.operators.joins import join_dimension
from cardlake.operators.validation import check_columns
from cardlake.sources import folders, scratch
from cardlake.tables import Table

Partition = tuple[dt.date | None, ...]

LOAD = "load"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Lake:
    """Tables stored under ``root``, which can be any path or URI that the session can write to.

    Every write first validates the DataFrame's columns against the table's declared schema. Each
    table supports only one writer at a time.
    """

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's shared scratch space."""
        return cls(spark, scratch.new_scratch_folder(spark))

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.zone}/{table.name}"

    def folder_of(
        self,
        table: Table,
        partition: Iterable[dt.date | str | None],
        load: str | None = None,
    ) -> str:
        segments = [
            f"{name}={value or _NULL_PARTITION}"
            for name, value in zip(table.partition_by, partition)
        ]
        if table.by_load and load is not None:
            segments.append(f"{LOAD}={load}")
        return "/".join([self.path(table), *segments])

    def no_rows(self, table: Table) -> DataFrame:
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name) for field in table.schema
        )
        return self.spark.range(0).select(*null_cols).limit(0)

    def exists(self, table: Table) -> bool:
        return self._current_folder(table) is not None

    def read(
        self,
        table: Table,
        partitions: Iterable[Partition] | None = None,
        load: str | Collection[str] | None = None,
        with_load: bool = False,
    ) -> DataFrame:
        """Read a table, optionally filtered by partition or load. Raise ``MissingDataError`` if it is missing.

        ``with_load`` includes each row's load ID as a column.
        """
        base_path = self._required_folder(table)
        paths = [base_path]
        if partitions is not None:
            # Pass explicit partition paths so that Spark doesn't list the files of all other partitions.
            partition_paths = (
                self.folder_of(table, partition) for partition in set(partitions)
            )
            paths = sorted(
                folder
                for folder in partition_paths
                if folders.exists(self.spark, folder)
            )
        if paths:
            reader = self.spark.read.schema(
                f"{table.ddl}, {LOAD} string" if table.by_load else table.ddl
            )
            df = reader.load(paths, table.format, basePath=base_path, mode="FAILFAST")
        else:
            df = self.no_rows(table).withColumn(LOAD, lit(""))
        df = (
            df
            if load is None
            else df.filter(col(LOAD).isin([load] if isinstance(load, str) else [*load]))
        )
        return df.select(*table.columns, *([LOAD] if with_load else []))

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a table, or return an empty DataFrame if it has never been written."""
        return self.read(table) if self.exists(table) else self.no_rows(table)

    def read_latest(self, table: Table) -> DataFrame:
        """Read the latest partition of an existing table, or return an empty DataFrame if it has none."""
        latest = self.latest_partition(table)
        return self.read(table, [latest] if latest else [])

    def latest_partition(self, table: Table) -> Partition | None:
        """Return the latest partition in partition column order. Raise ``MissingDataError`` if the table is missing."""
        self._required_folder(table)
        return max(self.partitions(table), default=None)

    def partitions(self, table: Table, load: str = "*") -> list[Partition]:
        """List the non-empty partitions in date order, parsed from folder names without reading any data."""
        return list(
            dict.fromkeys(partition for partition, _ in self.loads(table, load))
        )

    def loads(
        self, table: Table, load: str = "*"
    ) -> list[tuple[Partition, str | None]]:
        """List the non-empty (partition, load ID) pairs whose load ID matches the glob ``load``."""
        non_empty_folders = self._filled(table, ["*"] * len(table.partition_by), load)
        return [_parse_partition_path(folder, table) for folder in non_empty_folders]

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table with ``df`` and return the stored result.

        Each call writes a new version folder, and readers use the latest published one. This lets
        ``df`` derive from the table itself, and an interrupted write leaves the previous version intact.
        """
        output_df = check_columns(df, table)
        version_path = folders.next_version(self.spark, self.path(table))
        (
            output_df.sortWithinPartitions(*table.sort_by)
            if table.sort_by
            else output_df
        ).write.save(version_path, table.format)
        folders.publish_version(self.spark, version_path)
        return self.read(table)

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        load: str | Column | None = None,
        covering: Iterable[Partition] = (),
        superseding: Iterable[tuple[Partition, str]] = (),
        parts: int = 1,
    ) -> None:
        """Overwrite the partitions present in ``df`` and leave all others unchanged.

        For tables written by load, only the given ``load`` is overwritten in each partition. It is either
        a load ID or a column expression over ``df``, which may supply it in an extra ``load`` column.

        ``covering`` lists partitions to overwrite even if ``df`` has no rows for them.
        ``superseding`` does the same for (partition, load glob) pairs.

        Spark can't split the shuffle block that one task sends to one partition. If ``df`` is ordered by
        date, one block holds most of a partition, so use ``parts`` to salt large partitions.
        """
        targets = {*((partition, load) for partition in covering), *superseding}
        old_files = {
            folder: file
            for target in targets
            for folder, file in self._filled(table, *target).items()
        }
        writer = self._partition_writer(table, df, load, parts).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(self.path(table), mode="overwrite")
        # A folder that still contains its old file received no new rows, so truncate it explicitly.
        for folder in (
            folder
            for folder, file in old_files.items()
            if folders.exists(self.spark, file)
        ):
            self._empty(folder)

    @contextmanager
    def saved_first(
        self, table: Table, step: str, df: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield a durable snapshot of ``df`` so that the caller can overwrite the partitions it derives from.

        A job interrupted during the overwrite may have lost stored rows, so a retry of the same
        ``step`` resumes from the snapshot written by its first attempt.
        """
        folder = f"{self.root}/pending/{table.zone}/{table.name}"
        marker = f"{folder}/_{step}"
        if not folders.exists(self.spark, marker):
            df.write.parquet(folder, mode="overwrite")
            folders.write_atomic(self.spark, marker, b"")
        yield self.spark.read.schema(df.schema).parquet(folder)
        self._empty(folder)

    def append_missing(self, table: Table, df: DataFrame) -> None:
        """Append the rows whose key is not yet in the table. Existing rows are never updated."""
        if self.partitions(table):
            existing_keys_df = self.read(table, get_partitions(df, table)).select(
                *table.key
            )
            df = join_dimension(df, existing_keys_df, table.key, "left_anti")
        writer = self._partition_writer(table, df, None).options(
            **folders.WRITE_SUCCESS_MARKER
        )
        # Without a unique attempt ID, appends share a temporary folder, and this one would commit
        # any files left there by a killed job.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
        writer.save(self.path(table), mode="append")

    def has_completed_append(self, table: Table) -> bool:
        """Return whether any append to the table has completed."""
        return folders.is_complete(self.spark, self.path(table))

    def _partition_writer(
        self, table: Table, df: DataFrame, load: str | Column | None, parts: int = 1
    ) -> DataFrameWriter:
        if table.by_load != (load is not None):
            raise ValueError(
                f"{table.name} is {'' if table.by_load else 'not '}written by load"
            )
        output_df = check_columns(df.drop(LOAD), table)
        partition_cols = list(table.partition_by)
        if table.by_load:
            output_df = df.select(*table.columns, lit(load).alias(LOAD))
            partition_cols = [*partition_cols, LOAD]
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        salt = (
            {"_part": pmod(xxhash64(*table.columns), lit(parts))} if parts > 1 else {}
        )
        output_df = (
            output_df.withColumns(salt)
            .hint("rebalance", *table.partition_by, *salt)
            .drop(*salt)
        )
        if table.sort_by:
            output_df = output_df.sortWithinPartitions(*partition_cols, *table.sort_by)
        return output_df.write.format(table.format).partitionBy(*partition_cols)

    def _empty(self, folder: str) -> None:
        """Truncate a folder by overwriting it with an empty partitioned write, which leaves no data files."""
        writer = (
            self.spark.range(0)
            .withColumn("level", col("id"))
            .write.partitionBy("level")
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            folder, mode="overwrite"
        )

    def _filled(
        self, table: Table, partition: Iterable[dt.date | str | None], load: str | None
    ) -> dict[str, str]:
        """Map each matching non-empty folder to one of its data files."""
        matching_folders = folders.glob_paths(
            self.spark, self.folder_of(table, partition, load)
        )
        return {
            folder: file
            for folder in matching_folders
            if (file := folders.find_data_file(self.spark, folder))
        }

    def _current_folder(self, table: Table) -> str | None:
        if table.partition_by or table.by_load:
            return (
                self.path(table)
                if folders.exists(self.spark, self.path(table))
                else None
            )
        return folders.current_version(self.spark, self.path(table))

    def _required_folder(self, table: Table) -> str:
        folder = self._current_folder(table)
        if folder is None:
            raise MissingDataError(
                f"table {table.name} is missing at {self.path(table)}"
            )
        return folder


def get_partitions(df: DataFrame, table: Table) -> set[Partition]:
    """Return the distinct partitions in ``df``. Partition values are dates, so there are few enough to collect."""
    return {tuple(row) for row in df.select(*table.partition_by).distinct().collect()}


def _parse_partition_path(folder: str, table: Table) -> tuple[Partition, str | None]:
    spec = dict(
        segment.split("=", 1) for segment in folder.split("/") if "=" in segment
    )
    values = (spec[name] for name in table.partition_by)
    return tuple(
        None if value == _NULL_PARTITION else dt.date.fromisoformat(value)
        for value in values
    ), spec.get(LOAD)
