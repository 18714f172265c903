"""Streaming versions of the daily job's steps: feed ingestion, alerting and city status updates."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fairweather.operators import advice, feed
from fairweather.operators.cities import with_tracked_flag
from fairweather.operators.joins import without_keys_of
from fairweather.plans.history import REWRITTEN, merge_feed
from fairweather.schemas import DATASET_SCHEMAS, HISTORY_SCHEMA
from fairweather.session import cached, get_shuffle_partitions
from fairweather.sources.tables import ShardedTable, Table
from fairweather.streaming.landing import LandingZone


def ingest_feed(landing: LandingZone, history_table: Table) -> Table:
    """Validate and score incoming feed files, and add their new city-days to ``history_table``."""
    landing.process(
        landing.read(DATASET_SCHEMAS["daily_feed"]),
        lambda batch_df: merge_feed(batch_df, history_table),
    )
    return history_table


def raise_alerts(landing: LandingZone, path: str, grain: str = "month") -> Table:
    """Write one alert for each valid feed row that reports adverse weather, ignoring duplicate deliveries."""
    alerts_df = advice.alerts(landing.read(DATASET_SCHEMAS["daily_feed"]))
    table = Table.like(
        alerts_df, path, key=["feed_id"], dated_by="extracted_at", grain=grain
    )
    landing.process(alerts_df, lambda batch_df: table.insert_new(batch_df.distinct()))
    return table


@dataclass(frozen=True)
class CityStatus:
    """Persisted city status. ``table`` has one row for every city that has reported, with a ``tracked`` flag."""

    table: ShardedTable

    def read(self) -> DataFrame:
        """Return the status of the tracked cities."""
        return self.table.read().filter("tracked").drop("tracked")


def _maintain_city_status(
    landing: LandingZone,
    history_df: DataFrame,
    cities: DataFrame,
    path: str,
    shards: int,
) -> CityStatus:
    """Run a stateful aggregation over the ``history_df`` stream, maintaining one row per city.

    Each micro-batch emits only the changed cities and rewrites only their shards. Untracked cities are stored too,
    so a newly tracked city has its full status after the next run, even if no new rows arrive.
    """
    status_df = advice.city_status(history_df)
    table = replace(
        ShardedTable.like(
            status_df.withColumn("tracked", lit(True)), path, key=["city"]
        ),
        shards=shards,
    )
    # Shards whose tracked flags may be based on an outdated city list.
    unchecked_shards = table.periods()

    def write_batch(batch_df: DataFrame) -> None:
        # Coalesce to hide the batch's sort order: Spark fails to plan a query that reads a sorted cache twice.
        with cached(
            batch_df.coalesce(get_shuffle_partitions(landing.spark)), fill=False
        ) as changed_df:
            affected_shards = table.periods_of(changed_df) if table.periods() else []
            unchanged_df = without_keys_of(
                table.read_to_write(affected_shards).drop("tracked"),
                changed_df,
                table.key,
            )
            table.replace_periods(
                with_tracked_flag(changed_df.union(unchanged_df), cities)
            )
        unchecked_shards.difference_update(affected_shards)

    def refresh_tracked_flags() -> None:
        if unchecked_shards:
            existing_df = table.read_to_write(
                sorted(unchecked_shards)
            ).withColumnRenamed("tracked", "was_tracked")
            if not (
                updates_df := with_tracked_flag(existing_df, cities).filter(
                    "tracked != was_tracked"
                )
            ).isEmpty():
                table.upsert(updates_df)
            unchecked_shards.clear()

    # A polling query never ends, so refresh first. A finite run can wait and refresh only the shards it did not rewrite.
    if landing.poll_every:
        refresh_tracked_flags()
    landing.process(status_df, write_batch, mode="update")
    refresh_tracked_flags()
    return CityStatus(table)


def keep_city_status(
    landing: LandingZone,
    cities: DataFrame,
    path: str,
    shards: int = ShardedTable.shards,
) -> CityStatus:
    """Incrementally update each tracked city's status as files of validated readings arrive."""
    return _maintain_city_status(
        landing,
        feed.convert_archive_to_history(landing.read(DATASET_SCHEMAS["feed_history"])),
        cities,
        path,
        shards,
    )


def follow_history(
    landing: LandingZone,
    cities: DataFrame,
    path: str,
    shards: int = ShardedTable.shards,
) -> CityStatus:
    """Like ``keep_city_status``, but stream from the history table written by the daily job or by feed ingestion.

    Archiving does not affect the status, provided the stream has already processed the months being archived.
    """
    history_df = landing.read(f"{HISTORY_SCHEMA}, {REWRITTEN} boolean")
    return _maintain_city_status(
        landing, history_df.filter(col(REWRITTEN).isNull()), cities, path, shards
    )
