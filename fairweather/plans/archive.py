"""State for cleaning observations incrementally, with the same result as a full recompute.

Missing values are imputed with the city's mean for that calendar month, and a later batch can change that mean
or contain a higher-priority record. The archive therefore stores each day's deduplicated record before imputation,
with its precedence columns, along with totals per city and month. A batch then only needs to reprocess its own
months and the same calendar months of other years that have missing values.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    month,
    trunc,
    try_divide,
)

from fairweather.functions.labels import EXCELLENT_THRESHOLD
from fairweather.functions.numeric import round_half_even
from fairweather.operators import observations
from fairweather.operators.cities import filter_tracked_cities
from fairweather.operators.observations import MEASURES
from fairweather.session import cached, materialize_to_parquet
from fairweather.sources.snapshots import ARRIVAL_ORDER_COLUMNS
from fairweather.sources.tables import Table

_DEDUPLICATED_SCHEMA = (
    "city string, obs_date date, country string, temperature double, humidity double, pressure double, "
    "wind_ms double, data_type string, snapshot_date date, response_id bigint, file_id bigint, record_index int"
)
_CITY_MONTH_KEY = ["city", "month_start"]
_SCORED_MEASURES = ("temperature", "humidity", "wind_ms", "score")


def _get_monthly_totals_table(
    spark: SparkSession, path: str, measures: tuple[str, ...], extra_fields: str = ""
) -> Table:
    measure_fields = "".join(
        f", sum_{name} double, n_{name} bigint" for name in measures
    )
    return Table(
        spark,
        path,
        f"city string, month_start date, n_days bigint{measure_fields}{extra_fields}",
        _CITY_MONTH_KEY,
        "month_start",
    )


def _with_month_start(daily_df: DataFrame) -> DataFrame:
    return daily_df.withColumn("month_start", trunc("obs_date", "month"))


def _compute_monthly_totals(
    daily_df: DataFrame, measures: tuple[str, ...], *extra_aggs: Column
) -> DataFrame:
    measure_aggs = (
        agg
        for name in measures
        for agg in (F.sum(name).alias(f"sum_{name}"), count(name).alias(f"n_{name}"))
    )
    return (
        _with_month_start(daily_df)
        .groupBy(*_CITY_MONTH_KEY)
        .agg(count("*").alias("n_days"), *measure_aggs, *extra_aggs)
    )


class ObservationArchive:
    """Three tables under ``root`` that hold the deduplicated observations and their totals.

    ``winners`` holds the observations. ``measured_months`` and ``scored_months`` hold the totals per city and month
    before and after imputation, respectively. In ``scored_months``, ``points`` and ``n_excellent`` are based on the
    rounded scores that the warehouse stores.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.winners = Table(
            spark,
            f"{root}/winners",
            _DEDUPLICATED_SCHEMA,
            key=("city", "obs_date"),
            dated_by="obs_date",
        )
        self.measured_months = _get_monthly_totals_table(
            spark, f"{root}/measured_months", MEASURES
        )
        self.scored_months = _get_monthly_totals_table(
            spark,
            f"{root}/scored_months",
            _SCORED_MEASURES,
            ", points bigint, n_excellent bigint, last_date date",
        )

    def take_in(self, records: DataFrame, cities: DataFrame) -> DataFrame:
        """Merge the typed ``records`` of tracked cities into the archive by precedence. This is idempotent.

        Returns all daily rows, imputed and scored, for every city and month that may have changed.
        """
        incoming_df = self.winners.conformed(observations.filter_valid_dates(records))
        with cached(
            filter_tracked_cities(
                observations.deduplicate_observations(
                    incoming_df, ARRIVAL_ORDER_COLUMNS
                ),
                cities,
            ),
            fill=False,
        ) as batch:
            periods = self.winners.periods_of(batch)
            merged_df = observations.merge_deduplicated_observations(
                batch.unionByName(self.winners.read_to_write(periods)),
                ARRIVAL_ORDER_COLUMNS,
            )
            self.winners.replace_periods(merged_df, periods)
            self.measured_months.replace_periods(
                _compute_monthly_totals(self.winners.read(periods), MEASURES), periods
            )
            affected_months = materialize_to_parquet(
                self._months_to_fill(
                    _with_month_start(batch).select(*_CITY_MONTH_KEY).distinct(),
                    periods,
                )
            )
        daily_df = _with_month_start(
            self.winners.read(self.measured_months.periods_of(affected_months))
        ).join(affected_months, _CITY_MONTH_KEY)
        imputed_df = daily_df.withColumns(
            {name: coalesce(name, f"mean_{name}") for name in MEASURES}
        )
        return observations.with_comfort_score(
            observations.with_month_and_year(imputed_df)
        )

    def _months_to_fill(
        self, updated_months: DataFrame, periods: list[str]
    ) -> DataFrame:
        """Return the city-months to reprocess, with the means used for imputation.

        These are the ``updated_months`` plus the same calendar months of other years that have missing values.
        """
        calendar_months = {period[-2:] for period in periods}
        matching_periods = [
            period
            for period in self.measured_months.periods()
            if period[-2:] in calendar_months
        ]
        month_window = Window.partitionBy("city", month("month_start"))
        means = (
            try_divide(
                F.sum(f"sum_{name}").over(month_window),
                F.sum(f"n_{name}").over(month_window),
            ).alias(f"mean_{name}")
            for name in MEASURES
        )
        has_missing_values = least(*(f"n_{name}" for name in MEASURES)) < col("n_days")
        may_change = col("touched") | (
            has_missing_values & bool_or("touched").over(month_window)
        )
        return (
            self.measured_months.read(matching_periods)
            .join(
                updated_months.withColumn("touched", lit(True)), _CITY_MONTH_KEY, "left"
            )
            .select(*_CITY_MONTH_KEY, *means, may_change.alias("may_change"))
            .filter("may_change")
        )

    def total_up(self, cleaned_df: DataFrame) -> None:
        """Upsert totals into ``scored_months`` for the complete months returned by ``take_in``."""
        rounded_score = round_half_even(col("score"), 0)
        self.scored_months.upsert(
            _compute_monthly_totals(
                cleaned_df,
                _SCORED_MEASURES,
                F.sum(rounded_score).alias("points"),
                count_if(rounded_score >= EXCELLENT_THRESHOLD).alias("n_excellent"),
                F.max("obs_date").alias("last_date"),
            )
        )

    def monthly_scores(self) -> DataFrame:
        """Compute ``observations.monthly_scores`` for the whole archive from stored totals, without reading daily rows."""
        means = (
            round_half_even(
                try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")), 1
            ).alias(f"avg_{name}")
            for name in _SCORED_MEASURES
        )
        grouped = self.scored_months.read().groupBy(
            "city", month("month_start").alias("obs_month")
        )
        return grouped.agg(*means, F.sum("n_days").alias("n_days"))
