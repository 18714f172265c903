"""History table of scored daily readings. The first row stored for a city and day is never overwritten.

Old rows may be moved to archive tables. The history tracks their locations, so archived rows are still included
in deduplication and aggregates.
"""

import hashlib
import json
from collections import defaultdict
from collections.abc import Collection
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StructType

from fairweather.operators import advice
from fairweather.operators.dedup import keep_first_per_key
from fairweather.operators.feed import (
    CITY_DAY_KEY,
    convert_archive_to_history,
    convert_feed_to_history,
)
from fairweather.operators.joins import bloom_filter_by_key, without_keys_of
from fairweather.schemas import HISTORY_SCHEMA
from fairweather.sources.paths import to_qualified_uri, list_dir, read_text, write_text
from fairweather.sources.tables import GRAIN_PREFIX_LENGTHS, UNDATED_PARTITION, Table

# Flag column for rows rewritten to new files during archiving, so streaming readers can tell them from new rows.
REWRITTEN = "rewritten"
_ARCHIVE_LINKS = "_archives"
_TOTALS_SCHEMA = (
    "city string, month_start date, n_days bigint, n_archived bigint, points bigint, best_score int, last_date date, "
    "origin string, origin_id bigint, temperature double, score int"
)


def get_history_table(spark: SparkSession, path: str, grain: str = "month") -> Table:
    """Return the history table at ``path``. The table is created on first write."""
    return Table(
        spark, path, HISTORY_SCHEMA, key=CITY_DAY_KEY, dated_by="obs_date", grain=grain
    )


def get_cold_storage_table(live_table: Table, path: str) -> Table:
    """Return the compressed, month-partitioned table at ``path`` for rows archived from ``live_table``.

    The key spans all live columns, so a row is only removed from ``live_table`` once an exact copy is archived.
    """
    columns = StructType.fromDDL(live_table.schema).names
    return Table(
        live_table.spark,
        path,
        f"{live_table.schema}, archive_cutoff date",
        columns,
        live_table.dated_by,
        compression="zstd",
    )


def _sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def get_archive_tables(live_table: Table) -> list[Table]:
    """Return the archive tables linked to ``live_table``.

    Raises ``FileNotFoundError`` if one is missing, because its city-days would otherwise be treated as new.
    """
    links_dir = f"{live_table.path}/{_ARCHIVE_LINKS}"
    paths = (
        read_text(live_table.spark, f"{links_dir}/{name}")
        for name in list_dir(live_table.spark, links_dir)
    )
    archives = [get_cold_storage_table(live_table, path) for path in paths if path]
    if missing := [archive.path for archive in archives if not archive.exists()]:
        raise FileNotFoundError(
            f"{links_dir} names archives that are not there: {missing}"
        )
    return archives


def _find_overlapping_periods(table: Table, periods: Collection[str]) -> list[str]:
    """Return the table's partitions that overlap ``periods``, which may be of any grain."""
    return [
        stored
        for stored in table.periods()
        if any(
            stored.startswith(other) or other.startswith(stored) for other in periods
        )
    ]


def _insert_new_city_days(df: DataFrame, history: Table) -> None:
    """Insert the first row of each city-day that is not in the live or archive tables.

    All rows in ``df`` must have the same origin. A late-arriving row requires scanning a whole stored month, so a
    Bloom filter limits the shuffle to keys that may be in the batch.
    """
    new_rows = keep_first_per_key(df, ["origin", *CITY_DAY_KEY], ["origin_id"])
    if tables := [
        table for table in (history, *get_archive_tables(history)) if table.periods()
    ]:
        periods = history.periods_of(df)
        keys = (
            table.read_to_write(_find_overlapping_periods(table, periods)).select(
                *CITY_DAY_KEY
            )
            for table in tables
        )
        new_rows = without_keys_of(
            new_rows,
            bloom_filter_by_key(reduce(DataFrame.union, keys), df, CITY_DAY_KEY),
            CITY_DAY_KEY,
        )
    history.append(new_rows)


def import_archive(archive: DataFrame, history: Table) -> None:
    """Score previously validated and stored readings, and insert the new city-days."""
    _insert_new_city_days(convert_archive_to_history(archive), history)


def merge_feed(feed: DataFrame, history: Table) -> None:
    """Validate and score a feed batch, and insert its new city-days regardless of how late they arrive."""
    _insert_new_city_days(convert_feed_to_history(feed), history)


def archive_old_rows(live_table: Table, cold_table: Table, cutoff: date) -> None:
    """Move rows dated before ``cutoff`` from ``live_table`` to ``cold_table``. Undated rows are not moved.

    Rows are only removed after they have been read back from ``cold_table``, and rows that are already archived are
    not inserted again. Retrying after a failure at any point therefore neither loses nor duplicates rows.
    """
    is_old = coalesce(expr(live_table.dated_by) < lit(cutoff), lit(False))
    candidate_periods = [
        period
        for period in live_table.periods() - {UNDATED_PARTITION}
        if period < cutoff.isoformat()
    ]
    periods = live_table.periods_of(live_table.read(candidate_periods).filter(is_old))
    if not periods:
        return
    cold_table.create()
    if (uri := to_qualified_uri(live_table.spark, cold_table.path)) not in (
        archive.path for archive in get_archive_tables(live_table)
    ):
        write_text(
            live_table.spark,
            f"{live_table.path}/{_ARCHIVE_LINKS}/{_sha256_hex(uri)}",
            uri,
        )
    live_rows = live_table.read_to_write(periods)
    old_rows = live_rows.filter(is_old)
    months = cold_table.periods_of(live_rows)
    cold_table.insert_new(old_rows.withColumn("archive_cutoff", lit(cutoff)), months)
    if not without_keys_of(old_rows, cold_table.read(months), cold_table.key).isEmpty():
        raise RuntimeError(
            f"{cold_table.path} lacks rows that were just written to it; {live_table.path} was left as it is."
        )
    flagged_table = replace(
        live_table, schema=f"{live_table.schema}, {REWRITTEN} boolean"
    )
    flagged_table.replace_periods(
        live_rows.filter(~is_old).withColumn(REWRITTEN, lit(True)), periods
    )


def read_full_history(
    history: Table, periods: Collection[str] | None = None
) -> DataFrame:
    """Read live and archived rows with an ``archived`` flag, optionally limited to the given months or years.

    A row left in both tables by an interrupted archive run is returned once, as archived.
    """

    def read_table(table: Table) -> DataFrame:
        df = table.read(
            None if periods is None else _find_overlapping_periods(table, periods)
        )
        return history.conformed(df).withColumn("archived", lit(table is not history))

    history_df = read_table(history)
    for archived_df in map(read_table, get_archive_tables(history)):
        history_df = without_keys_of(history_df, archived_df, CITY_DAY_KEY).union(
            archived_df
        )
    return history_df


def refresh_history_totals(history: Table) -> DataFrame:
    """Incrementally refresh and return the monthly totals of the full history.

    The totals come from ``advice.aggregate_monthly_totals`` and are stored under the history's path. Only partitions
    whose files have changed are read. Comparing file names detects changes from any writer, including a stream or a
    run that failed before refreshing the totals.
    """
    spark = history.spark
    grain = "year" if history.grain == "year" else "month"
    totals = Table(
        spark,
        f"{history.path}/_totals",
        _TOTALS_SCHEMA,
        ("city", "month_start"),
        "month_start",
        grain,
    )
    files = defaultdict(list)
    for table in (history, *get_archive_tables(history)):
        for period, folder in sorted(table.folders().items()):
            files[
                (
                    period
                    if period == UNDATED_PARTITION
                    else period[: GRAIN_PREFIX_LENGTHS[grain]]
                )
            ] += list_dir(spark, folder)
    current_hashes = {
        period: _sha256_hex("/".join(names)) for period, names in files.items()
    }
    manifest_path = f"{totals.path}/_summed_files.json"
    # Treat a truncated manifest as empty, so that every partition is recomputed.
    previous_hashes = (
        json.loads(text)
        if (text := read_text(spark, manifest_path)).endswith("}")
        else {}
    )
    if changed := [
        period
        for period in {*current_hashes, *previous_hashes}
        if current_hashes.get(period) != previous_hashes.get(period)
    ]:
        totals.replace_periods(
            advice.aggregate_monthly_totals(read_full_history(history, changed)),
            changed,
        )
        write_text(spark, manifest_path, json.dumps(current_hashes))
    return totals.read(list(current_hashes))
