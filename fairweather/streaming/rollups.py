"""Streaming aggregations that count each event exactly once, even with late or duplicate delivery.

A watermark would drop late rows, and deduplicating without one would keep every event in the state store
indefinitely. Distinct events are therefore written to an append-only ledger table. Each micro-batch reads the
affected ledger partitions once, filters them to the groups in the batch, and recomputes only those groups' summary
rows. Partitions are daily unless the summary is monthly, and are compacted once they accumulate many small
files. Every step is idempotent.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, trunc

from fairweather.operators import advice, feed, observations, responses, series
from fairweather.operators.joins import lookup, without_keys_of
from fairweather.schemas import DATASET_SCHEMAS
from fairweather.session import cached
from fairweather.sources.tables import Table
from fairweather.streaming.landing import LandingZone


def _maintain_summary(
    landing: LandingZone,
    events_df: DataFrame,
    ledger_table: Table,
    aggregate: Callable[[DataFrame], DataFrame],
    path: str,
    groups: Mapping[str, Column],
    dated_by: str,
    deduplicate: Callable[
        [DataFrame], DataFrame
    ] = lambda batch_df: batch_df.distinct(),
) -> Table:
    """Incrementally maintain the ``aggregate`` of the ledger at ``path``, partitioned by the key column ``dated_by``.

    ``groups`` maps each key column of the summary to an expression over the events. A group must not span ledger
    partitions. ``deduplicate`` reduces a batch to one row per ledger key.
    """
    summary_table = Table.like(
        aggregate(events_df), path, list(groups), dated_by, ledger_table.grain
    )
    # Wrap the keys in a struct to make the join null-safe.
    group_key = struct(*(expr.alias(name) for name, expr in groups.items())).alias(
        "_group"
    )

    def write_batch(batch_df: DataFrame) -> None:
        with cached(deduplicate(batch_df), fill=False) as incoming_df:
            periods = ledger_table.periods_of(incoming_df)
            ledger_table.compact(periods)
            # An event can only duplicate a stored event, or share its group, if its ledger partition already exists.
            partition_exists = ledger_table.period_of(
                F.expr(ledger_table.dated_by)
            ).isin(sorted(ledger_table.periods().intersection(periods)))
            new_partition_df = incoming_df.filter(~partition_exists)
            existing_partition_df = incoming_df.filter(partition_exists)
            affected_groups_df = existing_partition_df.select(group_key).distinct()
            matched_events_df = lookup(
                ledger_table.read_to_write(periods).select("*", group_key),
                affected_groups_df,
                ["_group"],
                "left_semi",
            )
            with cached(
                matched_events_df.drop("_group"), fill=False
            ) as stored_events_df:
                new_events_df = new_partition_df.union(
                    without_keys_of(
                        existing_partition_df, stored_events_df, ledger_table.key
                    )
                )
                # Cache because the upsert scans its input for the keys, for range partitioning, and for the write.
                with cached(
                    aggregate(
                        stored_events_df.union(ledger_table.conformed(new_events_df))
                    ),
                    fill=False,
                ) as updates_df:
                    summary_table.upsert(updates_df, periods)
                ledger_table.append(new_events_df)

    landing.process(events_df, write_batch)
    return summary_table


def keep_service_health(landing: LandingZone, root: str, grain: str = "day") -> Table:
    """Maintain daily counts of successful, rejected and failed API calls as responses arrive."""
    responses_df = responses.parse_responses(
        landing.read(DATASET_SCHEMAS["api_responses"])
    )
    calls_df = responses_df.select(
        "response_id", "request_kind", "status_code", "outcome", "snapshot_date"
    )
    return _maintain_summary(
        landing,
        calls_df,
        Table.like(
            calls_df,
            f"{root}/calls",
            key=["response_id"],
            dated_by="snapshot_date",
            grain=grain,
        ),
        responses.service_health,
        f"{root}/service_health",
        groups={
            "fetch_date": col("snapshot_date"),
            "request_kind": col("request_kind"),
        },
        dated_by="fetch_date",
    )


def keep_daily_temperatures(
    landing: LandingZone, root: str, grain: str = "day"
) -> Table:
    """Maintain each station's daily minimum, maximum, mean and amplitude as hourly readings arrive."""
    readings_df = series.select_station_readings(
        series.with_hourly_features(landing.read(DATASET_SCHEMAS["hourly_series"]))
    )
    return _maintain_summary(
        landing,
        readings_df,
        Table.like(
            readings_df,
            f"{root}/readings",
            key=readings_df.columns,
            dated_by="obs_time",
            grain=grain,
        ),
        series.daily_temperatures,
        f"{root}/daily_temperatures",
        groups={
            "station_id": col("station_id"),
            "obs_date": col("obs_time").cast("date"),
        },
        dated_by="obs_date",
    )


def keep_monthly_scores(landing: LandingZone, root: str) -> Table:
    """Maintain the mean daily score per city and month, using the first valid reading for each city and day."""
    readings_df = feed.with_daily_score(
        feed.filter_valid_readings(landing.read(DATASET_SCHEMAS["daily_feed"]))
    )
    return _maintain_summary(
        landing,
        readings_df,
        Table.like(
            readings_df, f"{root}/city_days", key=feed.CITY_DAY_KEY, dated_by="obs_date"
        ),
        advice.monthly_summary,
        f"{root}/monthly_scores",
        groups={"city": col("city"), "month_start": trunc("obs_date", "month")},
        dated_by="month_start",
        deduplicate=feed.city_days,
    )


def upsert_best_observations(
    landing: LandingZone, root: str, grain: str = "day"
) -> Table:
    """Maintain the best observation per city and day, replacing a row when a higher-ranked record arrives.

    No ledger is needed: each batch is ranked against the stored rows for its days, and a duplicate cannot outrank them.
    """
    records_df = (
        observations.filter_valid_dates(
            observations.parse_raw_records(
                landing.read(DATASET_SCHEMAS["raw_observations"])
            )
        )
        .filter(col("city").isNotNull())
        .select(
            *feed.CITY_DAY_KEY,
            "record_id",
            "data_type",
            "snapshot_date",
            "country",
            *observations.MEASURES,
        )
    )
    table = Table.like(
        records_df, f"{root}/best_observations", feed.CITY_DAY_KEY, "obs_date", grain
    )

    def write_batch(batch_df: DataFrame) -> None:
        with cached(
            observations.deduplicate_observations(batch_df), fill=False
        ) as incoming_df:
            periods = table.periods_of(incoming_df)
            candidates_df = incoming_df.unionByName(table.read_to_write(periods))
            table.replace_periods(
                observations.merge_deduplicated_observations(candidates_df), periods
            )

    landing.process(records_df, write_batch)
    return table
