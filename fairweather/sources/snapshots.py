"""Storage for raw snapshots, with one snapshot per source and day.

Snapshots arrive in two layouts::

    [<yyyy-MM-dd>/]<source>/**/<source>_weather_<yyyyMMdd>[_<collector>_<file id>].json|csv    from collectors
    extracted/<source>/json|csv/snapshot_date=<day>/part-*                                    from the extract job

Collectors should write to the daily directories, so that a run can skip listing files for other days.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from fairweather.days import ALL_DAYS, Days
from fairweather.operators.joins import lookup
from fairweather.operators.observations import parse_raw_records, union_sources
from fairweather.operators.snapshots import json_records, recover_records_from_csv
from fairweather.schemas import DATASET_SCHEMAS, HISTORICAL, REALTIME, SOURCES
from fairweather.session import (
    cached,
    run_concurrently,
    frees_scratch,
    get_shuffle_partitions,
    materialize_to_parquet,
)
from fairweather.sources.files import (
    CSV_WRITE_OPTIONS,
    JSON_WRITE_OPTIONS,
    DYNAMIC_OVERWRITE_OPTIONS,
    create_empty_df,
    rename_to_file_fields,
)
from fairweather.sources.paths import list_input_files, list_dir, list_partition_values
from fairweather.sources.splitting import (
    LargeFiles,
    get_max_split_bytes,
    with_prefix_sum,
)

# Sort order of records within a source and day. Nulls sort first, so extracted records come last.
ARRIVAL_ORDER_COLUMNS = ("response_id", "file_id", "record_index")

_FILE_NAME_PATTERN = (
    r"^(.*)_weather_(\d{4})(\d{2})(\d{2})(?:_(-?\d+)_(-?\d+))?.*\.(\w+)$"
)
_FILE_NAME_GROUPS = ("source", "year", "month", "day", "collector", "file", "format")
_EXTRACTED_FOLDER = "extracted"
# Parsing makes several copies of the text, so larger files are not read as a single value.
_MAX_WHOLE_FILE_BYTES = 16 << 20
_DAY_FOLDER_PATTERN = re.compile(r"\d{4}-\d{2}-\d{2}")
_WRITE_OPTIONS = {"json": JSON_WRITE_OPTIONS, "csv": CSV_WRITE_OPTIONS}
_EXTRACTED_SCHEMA = (
    "response_id bigint, ville string, pays string, date string, heure string, temperature double, "
    "humidite double, pression double, vent_vitesse double, description string, lat double, lon double, "
    "snapshot_date date"
)


def _with_file_metadata(
    files: DataFrame, file_name: Column, text: Column, *extra_columns: Column | str
) -> DataFrame:
    """Project ``files`` to the ``snapshot_files`` schema plus ``extra_columns``, dropping names without a valid date."""

    def extract_group(group: str) -> Column:
        return regexp_extract(
            file_name, _FILE_NAME_PATTERN, _FILE_NAME_GROUPS.index(group) + 1
        )

    snapshot_date = concat_ws(
        "-", extract_group("year"), extract_group("month"), extract_group("day")
    ).try_cast("date")
    return files.filter(snapshot_date.isNotNull()).select(
        coalesce(extract_group("file").try_cast("bigint"), lit(0)).alias("file_id"),
        coalesce(extract_group("collector").try_cast("bigint"), lit(0)).alias(
            "collector_id"
        ),
        extract_group("source").alias("data_type"),
        snapshot_date.alias("snapshot_date"),
        extract_group("format").alias("file_format"),
        text.alias("file_text"),
        *extra_columns,
    )


def _list_empty_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``name`` of each zero-byte file, which Spark lists for ``scan_df`` but skips when reading."""

    def strip_scheme(uri_column: str) -> Column:
        return regexp_replace(uri_column, r"^[^/]+:/+", "").alias("path")

    listed_df = list_input_files(scan_df).select(strip_scheme("uri"))
    skipped_df = listed_df.subtract(scan_df.select(strip_scheme("_metadata.file_path")))
    file_name = url_decode(
        replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))
    )
    return skipped_df.select(file_name.alias("name"))


@frees_scratch
def _read_json_in_parts(files: LargeFiles) -> DataFrame:
    """Return one summary row per JSON file, plus one row per chunk unless any chunk shows the file is malformed."""
    chunks_df = materialize_to_parquet(files.json_parts())
    is_complete = bool_and(col("n_elements").isNotNull()) & bool_or("is_last")
    n_records = when(is_complete, F.sum("n_elements")).alias("n_records")
    summary_df = materialize_to_parquet(
        chunks_df.groupBy("path", "name", col("size").alias("n_bytes")).agg(n_records)
    )
    valid_chunks_df = lookup(
        chunks_df,
        summary_df.filter("n_records > 0").select("path"),
        ["path"],
        "left_semi",
    )
    indexed_df = with_prefix_sum(valid_chunks_df, col("n_elements"), "first_record")
    df = summary_df.unionByName(indexed_df, allowMissingColumns=True)
    return _with_file_metadata(
        df, col("name"), col("text"), "first_record", "n_records", "n_bytes"
    )


def _read_csv_in_parts(files: LargeFiles, scan_df: DataFrame) -> DataFrame:
    """Return one summary row per CSV file in ``scan_df``, plus one row per record with the header prepended."""
    summary_df = scan_df.select(
        col("_metadata.file_name").alias("name"), col("length").alias("n_bytes")
    )
    indexed_df = with_prefix_sum(files.csv_records(), lit(1), "first_record")
    df = summary_df.unionByName(indexed_df, allowMissingColumns=True)
    return _with_file_metadata(
        df, col("name"), concat("header", lit("\n"), "text"), "first_record", "n_bytes"
    )


@dataclass(frozen=True)
class SnapshotStore:
    """Reads and writes the snapshots under ``root``. Missing paths are treated as empty."""

    spark: SparkSession
    root: str

    def files(
        self,
        file_format: str = "*",
        sources: Sequence[str] | None = None,
        days: Days = ALL_DAYS,
        with_blank: bool = False,
    ) -> DataFrame:
        """Read collector files, one row per file. Other days and sources are excluded from Spark's file index.

        Zero-byte files have no records and are only included if ``with_blank`` is set. Large files are split
        across tasks and returned in chunks, as described in ``operators.snapshots``.
        """
        date_prefixes = tuple(days.stamp_prefixes())

        def should_scan(dir_name: str) -> bool:
            if _DAY_FOLDER_PATTERN.fullmatch(dir_name):
                return dir_name.replace("-", "").startswith(date_prefixes)
            return dir_name != _EXTRACTED_FOLDER and (
                sources is None or dir_name in sources
            )

        input_dirs = [
            f"{self.root}/{name}"
            for name in list_dir(self.spark, self.root)
            if should_scan(name)
        ]
        if not input_dirs:
            return create_empty_df(self.spark, DATASET_SCHEMAS["snapshot_files"])
        stem_glob = (
            f"{{{','.join(sources or '*')}}}_weather_{{{','.join(date_prefixes)}}}*"
        )
        # The binaryFile reader opens small files about three times faster than the wholetext reader.
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=f"{stem_glob}.{file_format}"
        )
        scan_df = reader.load(input_dirs, "binaryFile")
        file_name = col("_metadata.file_name")
        get_large_files = partial(
            LargeFiles,
            self.spark,
            input_dirs,
            min(_MAX_WHOLE_FILE_BYTES, get_max_split_bytes(self.spark)),
        )
        is_large = {
            ext: get_large_files().include() & file_name.endswith(f".{ext}")
            for ext in ("json", "csv")
        }
        dfs = [
            _with_file_metadata(
                scan_df.filter(~is_large["json"] & ~is_large["csv"]),
                file_name,
                col("content").cast("string"),
            )
        ]
        if file_format != "csv" and not scan_df.filter(is_large["json"]).isEmpty():
            dfs.append(_read_json_in_parts(get_large_files(f"{stem_glob}.json")))
        if file_format != "json" and not scan_df.filter(is_large["csv"]).isEmpty():
            dfs.append(
                _read_csv_in_parts(
                    get_large_files(f"{stem_glob}.csv"), scan_df.filter(is_large["csv"])
                )
            )
        if with_blank:
            dfs.append(
                _with_file_metadata(_list_empty_files(scan_df), col("name"), lit(""))
            )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def _extracted_path(self, source: str, file_format: str) -> str:
        return f"{self.root}/{_EXTRACTED_FOLDER}/{source}/{file_format}"

    def write(
        self, records_df: DataFrame, source: str, replacing: Collection[date] = ()
    ) -> None:
        """Overwrite the daily partitions present in ``records_df``, in both JSON and CSV.

        Days in ``replacing`` that have no records are truncated. All other partitions are left unchanged.
        """

        def write_format(df: DataFrame, file_format: str) -> None:
            writer = df.write.options(
                **DYNAMIC_OVERWRITE_OPTIONS, **_WRITE_OPTIONS[file_format]
            )
            writer.save(
                self._extracted_path(source, file_format),
                file_format,
                "overwrite",
                "snapshot_date",
            )

        # Range partitioning keeps a low-volume day in one file while spreading a high-volume day across tasks.
        repartitioned_df = records_df.repartitionByRange(
            get_shuffle_partitions(self.spark), "snapshot_date", "response_id"
        )
        with cached(rename_to_file_fields(repartitioned_df)) as output_df:
            run_concurrently(
                self.spark,
                *(
                    partial(write_format, output_df, file_format)
                    for file_format in _WRITE_OPTIONS
                ),
            )
            nonempty_days = (
                {
                    day
                    for (day,) in output_df.select("snapshot_date").distinct().collect()
                }
                if replacing
                else set()
            )
        empty_df = output_df.drop("snapshot_date").limit(0)
        for day, (file_format, options) in product(
            set(replacing) - nonempty_days, _WRITE_OPTIONS.items()
        ):
            partition_dir = (
                f"{self._extracted_path(source, file_format)}/snapshot_date={day}"
            )
            empty_df.write.save(partition_dir, file_format, "overwrite", **options)

    def written_days(self, source: str) -> set[date]:
        """Return the days that ``write`` has stored for a source, in either format."""
        return {
            day
            for file_format in _WRITE_OPTIONS
            for day in self._day_folders(source, file_format)
        }

    def _day_folders(self, source: str, file_format: str) -> dict[date, str]:
        base_path = self._extracted_path(source, file_format)
        partition_values = list_partition_values(self.spark, base_path, "snapshot_date")
        return {
            date.fromisoformat(day): f"{base_path}/snapshot_date={day}"
            for day in partition_values
        }

    def _read_extracted(self, source: str, days: Days) -> DataFrame:
        base_path = self._extracted_path(source, "json")
        dirs_by_day = self._day_folders(source, "json")
        input_dirs = [
            partition_dir for day, partition_dir in dirs_by_day.items() if day in days
        ]
        if not input_dirs:
            return create_empty_df(self.spark, _EXTRACTED_SCHEMA)
        reader = self.spark.read.option("basePath", base_path)
        return reader.json(
            base_path if len(input_dirs) == len(dirs_by_day) else input_dirs,
            _EXTRACTED_SCHEMA,
        )

    def extracted(self, source: str, days: Days = ALL_DAYS) -> DataFrame:
        """Read typed records from the JSON snapshots stored by ``write``, listing only the files for ``days``."""
        return parse_raw_records(self._read_extracted(source, days))

    def extracted_days(self) -> DataFrame:
        """Return the source, date and ``path`` of each partition stored by ``write``, without opening any files."""
        partitions = [
            (source, day, partition_dir)
            for source, file_format in product(SOURCES, _WRITE_OPTIONS)
            for day, partition_dir in self._day_folders(source, file_format).items()
        ]
        return self.spark.createDataFrame(
            partitions, "data_type string, snapshot_date date, path string"
        )

    def records(self, days: Days = ALL_DAYS, recover: bool = False) -> DataFrame:
        """Read typed records from all JSON snapshots for ``days``, including the ``ARRIVAL_ORDER_COLUMNS``.

        If ``recover`` is set, fall back to a collector's CSV file when its JSON file yields no records.
        """
        collector_df = json_records(self.files("json", days=days))
        if recover:
            collector_df = collector_df.unionByName(
                recover_records_from_csv(self.files(days=days))
            )
        extracted_df = union_sources(
            self._read_extracted(HISTORICAL, days), self._read_extracted(REALTIME, days)
        )
        return collector_df.unionByName(extracted_df, allowMissingColumns=True)
