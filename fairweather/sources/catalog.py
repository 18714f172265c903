"""Catalog tables that stay consistent for external readers while partitions are overwritten.

Each overwrite goes to a new, immutable version directory, and the catalog's partition locations are then updated.
No files are moved or modified, so a query sees either the old or the new version of each partition, even if it
started before the write or the writer fails::

    <path>/v000000/period=2024-07        partitions that have only been appended to
    <path>/v000001-<id>/period=2024-08   an overwrite, visible once its completion marker exists

The directory layout is the source of truth, so a new or stale catalog is synced automatically. Rows are
bucketed by the first key column, so an equality filter on that column reads only one bucket's files.
"""

import hashlib
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from fairweather.sources.paths import (
    Folder,
    to_qualified_uri,
    list_dir_nested,
    ensure_dir,
    list_dir,
    touch,
)
from fairweather.sources.staging import COMPLETE
from fairweather.sources.tables import PARTITION_DIR_PREFIX, UNDATED_PARTITION, Table

BUCKETS = 8
_VERSION_PATTERN = re.compile(r"v(\d{6})(-\w+)?")
_FIRST_VERSION = "v000000"
_PARTITION_CLAUSE = "PARTITION (period = :period)"
# Metadata directories of empty marker files, whose names record the bucket count and the registered table names.
_BUCKETS, _NAMES = "_buckets", "_names"


def _list_partition_versions(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Return the (period, version) pairs of all committed versions, oldest version first."""
    return [
        (name.removeprefix(PARTITION_DIR_PREFIX), version)
        for version, names in list_dir_nested(spark, path).items()
        if version == _FIRST_VERSION
        or (_VERSION_PATTERN.fullmatch(version) and COMPLETE in names)
        for name in names
        if name.startswith(PARTITION_DIR_PREFIX)
    ]


def _partition_path(path: str, period: str, version: str) -> str:
    return f"{path}/{version}/{PARTITION_DIR_PREFIX}{period}"


def list_superseded_dirs(spark: SparkSession, path: str) -> list[str]:
    """List superseded partition directories. The table owner can delete them once in-flight queries finish."""
    versions = _list_partition_versions(spark, path)
    return sorted(
        _partition_path(path, *superseded)
        for superseded in set(versions) - dict(versions).items()
    )


@dataclass(frozen=True)
class CatalogTable(Table):
    """A ``Table`` registered in the session catalog. ``buckets`` only applies when the table is created."""

    buckets: int = BUCKETS

    def folders(self) -> dict[str, str]:
        """Map each period to its directory in the latest committed version that contains it."""
        return {
            period: _partition_path(self.path, period, version)
            for period, version in _list_partition_versions(self.spark, self.path)
        }

    def _n_buckets(self) -> int:
        if not (bucket_markers := list_dir(self.spark, f"{self.path}/{_BUCKETS}")):
            if super().folders():
                raise ValueError(
                    f"{self.path} holds a table without buckets; copy its rows to a new folder."
                )
            touch(self.spark, f"{self.path}/{_BUCKETS}/{self.buckets}")
        return int(bucket_markers[0]) if bucket_markers else self.buckets

    def _own_name(self) -> str:
        return f"fairweather_{hashlib.sha256(to_qualified_uri(self.spark, self.path).encode()).hexdigest()[:16]}"

    def names(self) -> list[str]:
        """Return the registered table names, falling back to a unique name derived from the path."""
        return list_dir(self.spark, f"{self.path}/{_NAMES}") or [self._own_name()]

    def _update_entry(self, name: str) -> None:
        """Create the catalog entry if needed and update the locations of partitions written since the last sync."""

        def run_sql(statement: str, **params: str) -> DataFrame:
            return self.spark.sql(statement, args={"name": name, **params})

        def get_location(period: str) -> str:
            return _partition_path(
                root, period, latest_versions.get(period, _FIRST_VERSION)
            )

        root = to_qualified_uri(self.spark, self.path)
        versions = _list_partition_versions(self.spark, self.path)
        latest_versions = dict(versions)
        if not self.spark.catalog.tableExists(name):
            table_location = (
                f"{root}/{_FIRST_VERSION}"
                if self.dated_by
                else get_location(UNDATED_PARTITION)
            )
            bucket_clause = f"CLUSTERED BY ({self.key[0]}) SORTED BY ({', '.join(self.key)}) INTO {self._n_buckets()}"
            ensure_dir(self.spark, table_location)
            run_sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema}) USING parquet "
                f"OPTIONS (compression :compression) {'PARTITIONED BY (period string)' if self.dated_by else ''} "
                f"{bucket_clause} BUCKETS LOCATION :home TBLPROPERTIES (kept_by = :own_name)",
                compression=self.compression,
                home=table_location,
                own_name=self._own_name(),
            )
        properties = dict(run_sql("SHOW TBLPROPERTIES IDENTIFIER(:name)").collect())
        if properties.get("kept_by") != self._own_name():
            raise ValueError(
                f"The name {name} belongs to another table than {self.path}."
            )
        synced_version = next(
            (
                version
                for _, version in versions
                if version == properties.get("version")
            ),
            _FIRST_VERSION,
        )
        stale_periods = {
            period
            for period, version in latest_versions.items()
            if version > synced_version
        }
        if self.dated_by:
            catalog_periods = {
                row[0].removeprefix(PARTITION_DIR_PREFIX)
                for row in run_sql("SHOW PARTITIONS IDENTIFIER(:name)").collect()
            }
            for period in sorted(
                stale_periods | latest_versions.keys() - catalog_periods
            ):
                alter_clause = (
                    f"{_PARTITION_CLAUSE} SET"
                    if period in catalog_periods
                    else f"ADD IF NOT EXISTS {_PARTITION_CLAUSE}"
                )
                run_sql(
                    f"ALTER TABLE IDENTIFIER(:name) {alter_clause} LOCATION :folder",
                    period=period,
                    folder=get_location(period),
                )
        elif stale_periods:
            run_sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder",
                folder=get_location(UNDATED_PARTITION),
            )
        if stale_periods:
            run_sql(
                "ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES (version = :version)",
                version=max(latest_versions.values()),
            )
        self.spark.catalog.refreshTable(name)

    def create(self) -> None:
        """Create an empty table if it does not exist, and sync its catalog entries."""
        for name in self.names():
            self._update_entry(name)

    def register(self, name: str) -> None:
        """Register the table in the catalog as ``name``. Subsequent writes from any run keep the entry in sync."""
        self._update_entry(name)
        touch(self.spark, f"{self.path}/{_NAMES}/{name}")
        if self._own_name() not in self.names():
            self.spark.sql(f"DROP TABLE IF EXISTS {self._own_name()}")

    def as_catalogued(self) -> DataFrame:
        """Read the table via the catalog. Best for lookups: a full group-by on the key gets only one task per bucket."""
        if not self.exists():
            return self.read()
        self.create()
        return self.spark.table(self.names()[0]).drop("period")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        self._check_layout()
        bucket = pmod(F.hash(self.key[0]), lit(self._n_buckets())).alias("bucket")
        rebalanced_df = (
            self.conformed(df)
            .select("*", self._period(), bucket)
            .hint("rebalance", "period", "bucket")
        )
        writer = rebalanced_df.drop(
            "bucket", *([] if self.dated_by else ["period"])
        ).write
        return writer.format("parquet").option("compression", self.compression)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without checking for duplicate keys. Columns not in the table schema are dropped."""
        self.create()
        primary_name, *aliases = self.names()
        self._writer(df).insertInto(primary_name)
        for name in aliases:
            self._update_entry(name)

    def replace_periods(self, df: DataFrame, periods: Sequence[str] = ()) -> None:
        """Overwrite the partitions present in ``df``, and truncate any of ``periods`` that receive no rows."""
        writer = (
            self._writer(df).bucketBy(self._n_buckets(), self.key[0]).sortBy(*self.key)
        )
        version_numbers = (
            int(match[1])
            for match in map(
                _VERSION_PATTERN.fullmatch, list_dir(self.spark, self.path)
            )
            if match
        )
        version = f"v{max(version_numbers, default=0) + 1:06d}-{uuid.uuid4().hex}"
        version_dir = f"{to_qualified_uri(self.spark, self.path)}/{version}"
        temp_table = f"fairweather_{version.replace('-', '_')}"
        # Bucketed writes require saveAsTable. The temporary table is external, so dropping it keeps the files.
        try:
            if self.dated_by:
                writer.saveAsTable(temp_table, partitionBy="period", path=version_dir)
            else:
                writer.saveAsTable(
                    temp_table,
                    path=f"{version_dir}/{PARTITION_DIR_PREFIX}{UNDATED_PARTITION}",
                )
        except Exception:
            Folder(self.spark, self.path).remove(version)
            raise
        self.spark.sql(f"DROP TABLE {temp_table}")
        for period in self.periods().intersection(periods):
            ensure_dir(self.spark, f"{version_dir}/{PARTITION_DIR_PREFIX}{period}")
        touch(self.spark, f"{version_dir}/{COMPLETE}")
        self.create()
