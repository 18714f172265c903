"""Keyed Parquet tables, partitioned by calendar period.

Parquet does not enforce unique keys, so they are checked before each write, against only the partitions that
the batch touches. This is safe as long as each table has one writer at a time.

Partition overwrites are written once, through ``staging.publication``, and renamed into place. The table remains a
plain partitioned directory that any tool can read. Use ``catalog`` for tables that are queried during writes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    pmod,
    spark_partition_id,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from fairweather.operators.joins import without_keys_of
from fairweather.operators.quality import find_key_conflicts
from fairweather.session import get_shuffle_partitions
from fairweather.sources import staging
from fairweather.sources.files import create_empty_df
from fairweather.sources.paths import (
    exists,
    get_dir_size,
    ensure_dir,
    list_dir,
    list_partition_values,
)

# Length of the ISO date prefix used as the partition value: 2024, 2024-08 or 2024-08-15.
GRAIN_PREFIX_LENGTHS = {"year": 4, "month": 7, "day": 10}
UNDATED_PARTITION = "undated"
PARTITION_DIR_PREFIX = "period="
# Lets several tasks write a partition even when it is too small for Spark to split.
_WRITE_TASKS_PER_PARTITION = 8
# Below this size, opening a file costs more than reading it.
_SMALL_FILE_BYTES = 1 << 20


class DuplicateKeyError(ValueError):
    """Raised when a batch is rejected because of duplicate keys. ``clashes`` lists every conflicting key."""

    def __init__(self, path: str, conflicts_df: DataFrame) -> None:
        super().__init__(
            f"The batch repeats keys of {path} or of its own; nothing was written."
        )
        self.clashes = conflicts_df


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``path`` with at most one row per ``key``.

    ``dated_by`` is the SQL expression for a row's date, which must be the same for all rows with the same key. Rows
    are partitioned by that date at the given ``grain``. Without ``dated_by``, the table has a single partition.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    dated_by: str | None = None
    grain: str = "month"
    compression: str = "snappy"

    @classmethod
    def like(
        cls,
        df: DataFrame,
        path: str,
        key: Sequence[str],
        dated_by: str | None = None,
        grain: str = "month",
    ) -> "Table":
        """Return a table at ``path`` with the schema of ``df``."""
        schema = ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
        return cls(df.sparkSession, path, schema, key, dated_by, grain)

    def period_of(self, date_col: Column) -> Column:
        """Return the partition value for ``date_col``."""
        return coalesce(
            substring(
                date_col.cast("date").cast("string"),
                1,
                GRAIN_PREFIX_LENGTHS[self.grain],
            ),
            lit(UNDATED_PARTITION),
        )

    def _period(self) -> Column:
        return self.period_of(expr(self.dated_by or "NULL")).alias("period")

    def _is_split(self) -> bool:
        return bool(self.dated_by)

    def conformed(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match the table schema."""
        return df.select(
            *(
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            )
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        self._check_layout()
        output_df = self.conformed(df).select("*", self._period())
        # Both strategies write few files per partition and split large partitions. Rebalancing only considers size,
        # so it would assign hundreds of small daily partitions to a single task.
        if self.dated_by and self.grain == "day":
            output_df = output_df.repartitionByRange(
                get_shuffle_partitions(self.spark), "period", *self.key
            )
        elif self._is_split():
            output_df = output_df.withColumn(
                "lane", spark_partition_id() % _WRITE_TASKS_PER_PARTITION
            )
            output_df = output_df.hint("rebalance", "period", "lane").drop("lane")
        writer = output_df.sortWithinPartitions("period", *self.key).write.format(
            "parquet"
        )
        return writer.option("compression", self.compression).partitionBy("period")

    def _check_layout(self) -> None:
        """Reject mixed partition grains, which would make key lookups read the wrong partitions."""
        if any(
            len(period) != GRAIN_PREFIX_LENGTHS[self.grain]
            for period in self.periods() - {UNDATED_PARTITION}
        ):
            raise ValueError(f"{self.path} is not partitioned by {self.grain}.")

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return exists(self.spark, self.path)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        ensure_dir(self.spark, self.path)

    def periods_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``. Their number is bounded by the calendar."""
        return [row.period for row in df.select(self._period()).distinct().collect()]

    def folders(self) -> dict[str, str]:
        """Map each partition value to its path. After an interrupted commit, some may still be in staging."""
        committed_paths = {
            name: f"{self.path}/{name}" for name in list_dir(self.spark, self.path)
        }
        entries = (
            committed_paths | staging.find_pending_outputs(self.spark, self.path)
        ).items()
        return {
            name.removeprefix(PARTITION_DIR_PREFIX): path
            for name, path in entries
            if name.startswith(PARTITION_DIR_PREFIX)
        }

    def periods(self) -> set[str]:
        """Return the values of the existing partitions."""
        return set(self.folders())

    def read(self, periods: Sequence[str] | None = None) -> DataFrame:
        """Read the current rows, or none if the table does not exist. ``periods`` limits the partitions listed and read."""
        partition_paths = self.folders()
        paths = [
            partition_paths[period]
            for period in sorted(
                partition_paths.keys()
                & (partition_paths if periods is None else periods)
            )
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        can_read_root = set(paths) == {
            f"{self.path}/{PARTITION_DIR_PREFIX}{period}" for period in partition_paths
        }
        reader = self.spark.read.schema(f"{self.schema}, period string")
        return reader.parquet(*([self.path] if can_read_root else paths)).drop("period")

    def read_to_write(self, periods: Sequence[str] | None = None) -> DataFrame:
        """Commit pending partitions, then ``read``. Use this for input to a write of this table, which would move them."""
        staging.commit_pending_outputs(self.spark, self.path)
        return self.read(periods)

    def _periods_at_stake(self, batch_df: DataFrame) -> list[str]:
        """Return the partitions affected by the batch, without scanning it if the table has none or can have only one."""
        if not self._is_split():
            return [UNDATED_PARTITION]
        return self.periods_of(batch_df) if self.periods() else []

    def read_around(self, batch_df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions that ``batch_df`` will be written to."""
        return self.read_to_write(self._periods_at_stake(batch_df))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without checking its keys. Columns not in the table schema are dropped."""
        staging.commit_pending_outputs(self.spark, self.path)
        self._writer(df).mode("append").save(self.path)

    def check_keys(self, batch_df: DataFrame, against_stored: bool = True) -> None:
        """Raise ``DuplicateKeyError`` if a key is duplicated in the batch or, with ``against_stored``, already exists."""
        existing_df = (
            self.read_around(batch_df)
            if against_stored
            else create_empty_df(self.spark, self.schema)
        )
        conflicts_df = find_key_conflicts(batch_df, existing_df, self.key)
        if not conflicts_df.isEmpty():
            raise DuplicateKeyError(self.path, conflicts_df)

    def append_unique(self, batch_df: DataFrame) -> None:
        """Append the whole batch, or raise ``DuplicateKeyError`` and write nothing."""
        self.check_keys(batch_df)
        self.append(batch_df)

    def insert_new(self, df: DataFrame, periods: Sequence[str] | None = None) -> None:
        """Insert the rows whose key is not in the table, using null-safe equality. ``df`` must have one row per key.

        Existing rows are never rewritten, so a failed insert loses no data and can be retried. Pass the
        ``periods`` of ``df`` to avoid computing them.
        """
        existing_df = (
            self.read_around(df) if periods is None else self.read_to_write(periods)
        )
        self.append(without_keys_of(df, existing_df, self.key))

    def upsert(self, df: DataFrame, periods: Sequence[str] | None = None) -> None:
        """Upsert ``df`` by key, leaving all other rows unchanged. ``df`` must have one row per key.

        Only the affected partitions are read and rewritten. Pass them as ``periods`` to avoid computing them.
        """
        periods = self._periods_at_stake(df) if periods is None else periods
        unchanged_df = without_keys_of(self.read_to_write(periods), df, self.key)
        self.replace_periods(self.conformed(df).union(unchanged_df), periods)

    def replace_periods(self, df: DataFrame, periods: Sequence[str] = ()) -> None:
        """Overwrite the partitions present in ``df``, and truncate any of ``periods`` that receive no rows.

        After a crash at any point, ``read`` returns either all the old rows or all the new ones.
        """
        with staging.publication(self.spark, self.path) as staging_path:
            self._writer(df).mode("append").save(staging_path)
            written_periods = list_partition_values(self.spark, staging_path, "period")
            for period in (
                self.periods().intersection(periods).difference(written_periods)
            ):
                ensure_dir(self.spark, f"{staging_path}/{PARTITION_DIR_PREFIX}{period}")

    def _is_fragmented(self, partition_path: str) -> bool:
        """Return whether a partition's files are small and over twice as many as compaction could produce."""
        n_files, n_bytes = get_dir_size(self.spark, partition_path)
        return n_files > 2 * max(
            get_shuffle_partitions(self.spark),
            _WRITE_TASKS_PER_PARTITION,
            n_bytes / _SMALL_FILE_BYTES,
        )

    def compact(self, periods: Sequence[str]) -> None:
        """Compact any of ``periods`` that appends have fragmented into many small files. The data is unchanged.

        A stream reading the table's directory would treat the rewritten rows as new.
        """
        partition_paths = self.folders()
        if fragmented_periods := [
            period
            for period in partition_paths.keys() & periods
            if self._is_fragmented(partition_paths[period])
        ]:
            self.replace_periods(
                self.read_to_write(fragmented_periods), fragmented_periods
            )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite an undated table. If the write fails before it completes, the existing rows are preserved."""
        if self._is_split():
            raise ValueError("A dated table is replaced period by period.")
        self.replace_periods(df, [UNDATED_PARTITION])


@dataclass(frozen=True)
class ShardedTable(Table):
    """An undated table hash-partitioned by key into ``shards``, so that a small upsert rewrites little data."""

    shards: int = 8

    def _period(self) -> Column:
        shard = pmod(xxhash64(*self.key), lit(self.shards)) + 1
        return concat(shard.cast("string"), lit(f"-of-{self.shards}")).alias("period")

    def _is_split(self) -> bool:
        return True

    def _check_layout(self) -> None:
        if not all(period.endswith(f"-of-{self.shards}") for period in self.periods()):
            raise ValueError(f"{self.path} is not cut into {self.shards} shards.")
