"""Partitioned Parquet tables with upserts that replace all rows for a key."""

import posixpath
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import filesystem
from tillbook.distributed.joins import lookup_join, union_by_name
from tillbook.distributed.scratch import materialize, scratch_scope
from tillbook.distributed.selective import filter_by_keys
from tillbook.functions.checksums import rows_checksum
from tillbook.schemas import INT, build_schema

BUCKET = "bucket"
SMALL_FILE_BYTES = 4 << 20

Partition = Mapping[str, object]


@dataclass(frozen=True)
class Layout:
    """The schema, key and partitioning of a table.

    Partitioning by site would create millions of small files, so tables are partitioned by time
    and by ``BUCKET``, a hash of the ``bucket_by`` column. ``sort_by`` orders rows within a file
    and distinguishes rows that share a key. ``required`` names a non-null column.
    ``names_per_bucket`` is the target number of distinct ``bucket_by`` values per bucket in a new
    table; the default gives about half a million lines per bucket per day.
    """

    schema: StructType
    key: tuple[str, ...]
    partition_by: tuple[str, ...]
    bucket_by: str
    sort_by: tuple[str, ...]
    required: str
    names_per_bucket: int = 20_000

    @classmethod
    def by_name(cls, schema: StructType, key_column: str, sort_by: str) -> "Layout":
        """Build a single-key layout without time partitioning. ``sort_by`` must be non-null."""
        return cls(schema, (key_column,), (BUCKET,), key_column, (sort_by,), sort_by)


class KeyedTable:
    """A table that is updated by rewriting only the partitions containing changed keys.

    Concurrent writers are not supported. ``buckets`` applies only at table creation: more buckets
    make small updates cheaper, while fewer produce larger files. By default the count is derived
    from the distinct ``bucket_by`` values in the first write. ``split_buckets`` can increase it.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout, buckets: int | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self._buckets_if_new = buckets
        self._buckets_note = f"{self.path}/_buckets"
        self._splits_folder = f"{self.path}/_splits"
        self._backup_note = f"{self.path}/_backup"

    def is_empty(self) -> bool:
        """Return whether the table has no partitions yet."""
        return not self.partition_values()

    def expect_names(self, count: int) -> None:
        """Size a new table for ``count`` distinct bucket keys, avoiding a count on first write."""
        self.expect_buckets(count // self.layout.names_per_bucket + 1)

    def expect_buckets(self, buckets: int) -> None:
        """Set the bucket count for a new table, unless one is already set."""
        self._buckets_if_new = self._buckets_if_new or buckets

    def buckets(self) -> int:
        """Return the bucket count, or the target count if a split is in progress."""
        return self._bucket_counts()[-1]

    def partition_values(self) -> set[str]:
        """Return the values of the first partition column that have a directory."""
        return set(self._subfolders("", self.layout.partition_by[0]))

    def read(self) -> DataFrame:
        """Read all rows. Return an empty DataFrame if the table has never been written."""
        return self._scan_partitions([{}]).select(*self.layout.schema.names)

    def read_partitions(
        self, values: Collection, bucket_of: str | None = None
    ) -> DataFrame:
        """Read the rows whose first partition column is in ``values``.

        Other partition directories are not listed. If ``bucket_of`` is given, only rows with that
        ``bucket_by`` value are returned, and only their bucket is scanned.
        """
        df = self._scan_partitions(
            [{self.layout.partition_by[0]: value} for value in values]
        )
        if bucket_of is not None:
            buckets = [
                _hash_bucket(F.lit(bucket_of), count) for count in self._bucket_counts()
            ]
            in_bucket = F.col(BUCKET).isin(*buckets)
            df = df.filter(in_bucket & (F.col(self.layout.bucket_by) == bucket_of))
        return df.select(*self.layout.schema.names)

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read all partitions that may contain ``keys``, without listing any others.

        ``keys`` must include the ``bucket_by`` column. Any partition columns are used for pruning.
        """
        pruning_columns = [
            name for name in self.layout.partition_by if name in (*keys.columns, BUCKET)
        ]
        partitions = _collect_partitions(self._conform(keys), pruning_columns)
        return self._scan_partitions(partitions).select(*self.layout.schema.names)

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Semi-join the result of ``read_near`` with ``keys`` on all columns of ``keys``."""
        return self._filter(self.read_near(keys), keys, "semi", match_nulls=False)

    def read_with_files(self) -> DataFrame:
        """Read an existing table with its placeholder rows, ``BUCKET`` and ``file`` metadata."""
        return self._read_folders([""]).withColumn("file", F.col("_metadata"))

    def append(self, df: DataFrame) -> None:
        """Append rows, filling missing columns with nulls."""
        self.recover()
        self._create_if_absent(df)
        self._write(self._conform(df), "append")

    def append_in_place(self, df: DataFrame) -> None:
        """Append rows without a shuffle. Each task writes one file per table partition it holds.

        Use this for data that has just been shuffled. ``compact`` merges any small files.
        """
        self.recover()
        self._create_if_absent(df)
        self._write_in_place(self._conform(df), "append")

    def replace(
        self,
        df: DataFrame,
        keys: DataFrame | None = None,
        dropped: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, first removing all existing rows for its keys and the ``dropped`` keys.

        If the keys of ``df`` and their partition columns are already available, pass them as
        ``keys``. Otherwise ``df`` is materialized to a scratch table because it is read twice.
        """
        self.recover()
        with scratch_scope(self.spark):
            if keys is None and not (self._buckets_if_new and self.is_empty()):
                keys = df = materialize(df)
            if self._create_if_absent(keys):
                self._write(self._conform(df), "append")
                return
            changes_df = self._conform(keys).withColumn("_filled", F.lit(True))
            if dropped is not None:
                changes_df = union_by_name(
                    changes_df,
                    self._conform(dropped).withColumn("_filled", F.lit(False)),
                )
            affected_partitions = _collect_partitions(
                changes_df, [*self.layout.partition_by, "_filled"]
            )
            # Prune only on key columns and the bucket: other partition values may have changed.
            pruning_columns = set(self.layout.partition_by) & {*self.layout.key, BUCKET}
            existing_df = self._scan_partitions(
                [
                    {name: spec[name] for name in pruning_columns}
                    for spec in affected_partitions
                ]
            )
            placeholders_df = self._blanks(
                existing_df, [spec for spec in affected_partitions if spec["_filled"]]
            )
            with self._backed_up(existing_df) as backup_df:
                unchanged_df = self._without_keys(backup_df, changes_df)
                self._write(
                    union_by_name(self._conform(df), unchanged_df, placeholders_df),
                    "overwrite",
                )

    def compact(self) -> bool:
        """Compact partitions with multiple small files. Return whether any were rewritten."""
        self.recover()
        if self.is_empty():
            return False
        columns = self.layout.partition_by
        small_files_df = self.read_with_files().filter(
            F.col("file.file_size") < SMALL_FILE_BYTES
        )
        file_counts_df = small_files_df.groupBy(*columns).agg(
            F.count_distinct("file.file_path").alias("files")
        )
        fragmented_partitions = _collect_partitions(
            file_counts_df.filter("files > 1"), columns
        )
        for value in {spec[columns[0]] for spec in fragmented_partitions}:
            self._rewrite(
                [spec for spec in fragmented_partitions if spec[columns[0]] == value]
            )
        return bool(fragmented_partitions)

    def split_buckets(self, buckets: int) -> bool:
        """Increase the bucket count to a multiple of the current one. Return whether it changed.

        Rows are migrated one top-level partition at a time. Until the migration completes, readers
        scan both the old and new bucket for a key. The next writer resumes an interrupted split.
        """
        self.recover()
        if self.is_empty() or buckets == self.buckets():
            return False
        if buckets < 1 or buckets % self.buckets():
            raise ValueError(f"{self.buckets()} buckets cannot be split into {buckets}")
        filesystem.write_text_file(
            self.spark, f"{self._splits_folder}/{buckets}/begun", ""
        )
        self.recover()
        return True

    def recover(self) -> None:
        """Restore an interrupted rewrite from backup for retry, and finish any pending split.

        Jobs that read from this table and then write to it must call this first.
        """
        if backup_dir := filesystem.read_text_file(self.spark, self._backup_note):
            self._write(self._read_folders([f"{backup_dir}/rows"]), "overwrite")
            filesystem.write_text_file(self.spark, self._backup_note, "")
        if len(counts := self._bucket_counts()) > 1:
            self._finish_split(f"{self._splits_folder}/{counts[-1]}")

    def _finish_split(self, marker_dir: str) -> None:
        column = self.layout.partition_by[0]
        partitions = {
            value: {column: value} for value in sorted(self.partition_values())
        }
        for name, partition in (
            {"all": {}} if column == BUCKET else partitions
        ).items():
            marker_path = f"{marker_dir}/moved-{quote(name, safe='')}"
            if not filesystem.exists(self.spark, marker_path):
                self._rewrite([partition])
                filesystem.write_text_file(self.spark, marker_path, "")
        filesystem.write_text_file(self.spark, f"{marker_dir}/finished", "")

    def _rewrite(self, partitions: Sequence[Partition]) -> None:
        """Rewrite the given partitions, rebucketing rows with the current bucket count.

        The backup already uses the new layout, so restoring it completes the rewrite.
        """
        existing_df = self._scan_partitions(partitions)
        data_columns = self.layout.schema.names
        checksum = existing_df.agg(rows_checksum(*data_columns)).first()
        partition_columns = self.layout.partition_by
        rebucketed_df = self._conform(existing_df)
        old_partitions_df, new_partitions_df = (
            df.select(*partition_columns).distinct()
            for df in (existing_df, rebucketed_df)
        )
        with self._backed_up(
            union_by_name(rebucketed_df, old_partitions_df.exceptAll(new_partitions_df))
        ) as backup_df:
            self._write(backup_df, "overwrite")
            if (
                self._scan_partitions(partitions)
                .agg(rows_checksum(*data_columns))
                .first()
                != checksum
            ):
                raise OSError(f"rows of {self.path} changed while they were rewritten")

    @contextmanager
    def _backed_up(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield a backup of ``df``, deleting it only if the block succeeds.

        Spark's partition overwrite is not atomic. A crash between its two steps would lose the
        rows for all other keys in the partition.
        """
        backup_dir = f"_backup-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{backup_dir}/rows")
        filesystem.write_text_file(self.spark, self._backup_note, backup_dir)
        yield self._read_folders([f"{backup_dir}/rows"])
        filesystem.write_text_file(self.spark, self._backup_note, "")
        file_system, backup_path = filesystem.hadoop_path(
            self.spark, f"{self.path}/{backup_dir}"
        )
        file_system.delete(backup_path, True)

    def _without_keys(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return self._filter(
            existing_df, changes_df.select(*self.layout.key), "anti", match_nulls=True
        )

    def _filter(
        self, df: DataFrame, keys: DataFrame, how: str, match_nulls: bool
    ) -> DataFrame:
        options = {"spread_by": self.layout.sort_by, "match_nulls": match_nulls}
        if partition_columns := [
            name for name in self.layout.partition_by if name in keys.columns
        ]:
            return filter_by_keys(
                df, keys.distinct(), how, per=partition_columns, **options
            )
        return lookup_join(df, keys.distinct(), keys.columns, how, **options)

    def _blanks(
        self, existing_df: DataFrame, upserted_partitions: Sequence[Partition]
    ) -> DataFrame:
        """Build a placeholder row, hidden from reads, for each partition receiving no new rows.

        Dynamic partition overwrite skips partitions with no output rows, even if all their
        existing rows should be deleted.
        """
        columns = self.layout.partition_by
        return (
            existing_df.filter(~_build_partition_filter(upserted_partitions, columns))
            .select(*columns)
            .distinct()
        )

    def _scan_partitions(self, partitions: Sequence[Partition]) -> DataFrame:
        if partitions and BUCKET in partitions[0]:
            counts = self._bucket_counts()
            partitions = [
                {**spec, BUCKET: spec[BUCKET] % count}
                for spec in partitions
                for count in counts
            ]
        folders = (
            self._find_folders("", partitions, self.layout.partition_by)
            if partitions
            else []
        )
        if not folders:
            return self._conform(self.spark.range(0).limit(0))
        df = self._read_folders(folders, basePath=self.path)
        return df.filter(F.col(self.layout.required).isNotNull())

    def _find_folders(
        self, parent: str, partitions: Sequence[Partition], columns: Sequence[str]
    ) -> list[str]:
        """Return the fewest directories under ``parent`` that cover exactly ``partitions``.

        A column omitted from the partition specs matches any value. Only intermediate directory
        names are listed, never the files of other partitions.
        """
        filter_columns = [column for column in columns if column in partitions[0]]
        if (
            filter_columns == [BUCKET]
            and len({spec[BUCKET] for spec in partitions}) == self.buckets()
        ):
            filter_columns = []
        if not filter_columns:
            return [parent] if parent or not self.is_empty() else []
        specs_by_value = defaultdict(list)
        for spec in partitions:
            specs_by_value[str(spec.get(columns[0]))].append(spec)
        children = self._subfolders(parent, columns[0])
        folders = []
        for value, child in children.items():
            if matching_specs := (
                specs_by_value[value] if columns[0] in filter_columns else partitions
            ):
                folders += self._find_folders(child, matching_specs, columns[1:])
        return [parent] if folders and folders == list(children.values()) else folders

    def _subfolders(self, parent: str, column: str) -> dict[str, str]:
        """Map each value of a partition column to its directory, relative to the table root."""
        names = filesystem.list_child_names(self.spark, f"{self.path}/{parent}")
        return {
            unquote(name.partition("=")[2]): posixpath.join(parent, name)
            for name in sorted(names)
            if name.startswith(f"{column}=")
        }

    def _read_folders(self, names: list[str], **options: str) -> DataFrame:
        reader = self.spark.read.schema(
            build_schema(self.layout.schema, **{BUCKET: INT})
        )
        paths = [filesystem.literal_glob(f"{self.path}/{name}") for name in names]
        return reader.options(**options).parquet(*paths)

    def _conform(self, df: DataFrame) -> DataFrame:
        input_columns = set(df.columns)
        columns = [
            (F.col(field.name) if field.name in input_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in self.layout.schema
        ]
        bucket = _hash_bucket(F.col(self.layout.bucket_by), self.buckets())
        return df.select(*columns).withColumn(BUCKET, bucket)

    def _bucket_counts(self) -> list[int]:
        """Return the current bucket count, or the old and new counts during a split."""
        splits = sorted(
            map(int, filesystem.list_child_names(self.spark, self._splits_folder))
        )
        if splits and filesystem.exists(
            self.spark, f"{self._splits_folder}/{splits[-1]}/finished"
        ):
            return splits[-1:]
        return [
            int(filesystem.read_text_file(self.spark, self._buckets_note) or 1),
            *splits,
        ][-2:]

    def _create_if_absent(self, keys: DataFrame) -> bool:
        """Initialize the bucket count if the table is empty. Return whether it was empty."""
        if not self.is_empty():
            return False
        if self._buckets_if_new is None:
            self.expect_names(
                *keys.agg(F.approx_count_distinct(self.layout.bucket_by)).first()
            )
        filesystem.write_text_file(
            self.spark, self._buckets_note, str(self._buckets_if_new)
        )
        return True

    def _write(self, df: DataFrame, mode: str) -> None:
        # Rebalance to write one file per small partition and split large partitions across tasks.
        self._write_in_place(df.hint("rebalance", *self.layout.partition_by), mode)

    def _write_in_place(self, df: DataFrame, mode: str) -> None:
        partition_by = self.layout.partition_by
        (
            df.sortWithinPartitions(*partition_by, *self.layout.sort_by)
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path)
        )


class BatchTable(KeyedTable):
    """A table partitioned by ``batch_id``. Writing a batch again overwrites its partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sort_by: tuple[str, ...],
    ):
        key = ("batch_id",)
        layout = Layout(
            schema, key, (*key, BUCKET), "batch_id", sort_by, required=sort_by[0]
        )
        super().__init__(spark, path, layout, buckets=1)

    def store(self, df: DataFrame, batch_id: str) -> None:
        """Overwrite one batch with ``df``. An empty DataFrame clears the batch."""
        self.store_batches(df.withColumn("batch_id", F.lit(batch_id)), [batch_id])

    def store_batches(self, df: DataFrame, batch_ids: Collection[str]) -> None:
        """Overwrite the given batches with ``df``, partitioned by its ``batch_id`` column."""
        self._create_if_absent(df)
        if existing_batch_ids := sorted(self.partition_values() & set(batch_ids)):
            # Add a placeholder row per existing batch so it is overwritten even with no new rows.
            single_row_df = self.spark.range(1, numPartitions=1)
            df = union_by_name(
                df,
                single_row_df.select(
                    F.explode(F.lit(existing_batch_ids)).alias("batch_id")
                ),
            )
        self._write(self._conform(df), "overwrite")


def _hash_bucket(column: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast(INT)


def _collect_partitions(df: DataFrame, columns: Sequence[str]) -> list[Partition]:
    """Collect distinct partition specs. The date range and bucket count bound the result size."""
    return [row.asDict() for row in df.select(*columns).distinct().collect()]


def _build_partition_filter(
    partitions: Sequence[Partition], columns: Sequence[str]
) -> Column:
    partition_keys = {
        "/".join(str(partition[column]) for column in columns)
        for partition in partitions
    }
    return F.concat_ws("/", *columns).isin(sorted(partition_keys))
