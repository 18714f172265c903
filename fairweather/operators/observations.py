"""Clean raw observations into one scored row per city and day, and aggregate them into monthly scores.

Records are deduplicated by city and day before any other shuffle. This limits skew downstream: a city has
at most one row per calendar day, regardless of how many records it sent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    month,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    when,
    xxhash64,
    year,
)

from fairweather.functions.comfort import compute_comfort_components, comfort_score
from fairweather.functions.dates import parse_date
from fairweather.functions.numeric import finite, parse_number, round_half_even
from fairweather.operators.cities import filter_tracked_cities, resolve_aliases
from fairweather.operators.dedup import keep_last_per_key, keep_last_per_key_hash_agg
from fairweather.operators.feed import VALID_RANGES
from fairweather.operators.ranking import get_top_k_per_group
from fairweather.schemas import HISTORICAL, KMH_PER_MS, REALTIME, RECORD_FIELDS

MEASURES = ("temperature", "humidity", "pressure", "wind_ms")
_NUMERIC_COLUMNS = (*MEASURES, "lat", "lon")
_COMFORT_INPUTS = ("temperature", "humidity", "wind_ms")


def parse_raw_records(raw: DataFrame) -> DataFrame:
    """Rename raw fields to the library's column names and parse the measures as numbers.

    Missing fields and unparseable numbers become null. The date is kept unvalidated as ``date_text``. Columns
    outside the record schema pass through, and records that are already typed are returned unchanged.
    """
    renamed = raw.withColumnsRenamed({**RECORD_FIELDS, "obs_date": "date_text"})
    dtypes = dict(renamed.dtypes)

    def cast_field(name: str) -> Column | str:
        if name not in dtypes:
            return (
                lit(None)
                .cast("double" if name in _NUMERIC_COLUMNS else "string")
                .alias(name)
            )
        is_string = dtypes[name] == "string"
        if name in _NUMERIC_COLUMNS:
            return (parse_number if is_string else finite)(col(name)).alias(name)
        return name if is_string else col(name).cast("string")

    fields = RECORD_FIELDS.values()
    return renamed.select(
        *(name for name in dtypes if name not in fields), *map(cast_field, fields)
    )


def union_sources(historical: DataFrame, realtime: DataFrame) -> DataFrame:
    """Parse and union both sources, tagging each in ``data_type``. Either may be empty or lack columns."""
    historical_records = parse_raw_records(historical).withColumn(
        "data_type", lit(HISTORICAL)
    )
    realtime_records = parse_raw_records(realtime).withColumn(
        "data_type", lit(REALTIME)
    )
    return historical_records.unionByName(realtime_records, allowMissingColumns=True)


def with_month_and_year(rows: DataFrame) -> DataFrame:
    """Add ``obs_month`` and ``obs_year``, derived from ``obs_date``."""
    return rows.withColumns(
        {"obs_month": month("obs_date"), "obs_year": year("obs_date")}
    )


def filter_valid_dates(records: DataFrame) -> DataFrame:
    """Keep the typed records that have a valid date, adding ``obs_date``, ``obs_month`` and ``obs_year``."""
    return (
        records.withColumn("obs_date", parse_date(col("date_text")))
        .filter(col("obs_date").isNotNull())
        .transform(with_month_and_year)
        .drop("date_text")
    )


def filter_invalid_dates(records: DataFrame) -> DataFrame:
    """Return the typed records that ``filter_valid_dates`` drops."""
    return records.filter(parse_date(col("date_text")).isNull())


def with_validation_error(records: DataFrame) -> DataFrame:
    """Add each typed record's first validation error as ``fault``, or null if the record is valid.

    A missing measure is not an error, because it is imputed during cleaning.
    """
    error = when(coalesce("city", lit("")) == "", "no city")
    error = error.when(parse_date(col("date_text")).isNull(), "malformed date")
    values = {
        "temperature": col("temperature"),
        "humidity": col("humidity"),
        "wind_speed": col("wind_ms") * KMH_PER_MS,
    }
    for name, value in values.items():
        error = error.when(~VALID_RANGES[name].contains(value), f"impossible {name}")
    return records.withColumn("fault", error)


def get_source_priority() -> Column:
    """Return the priority of a record's source: 1 for realtime, 0 for historical."""
    return (col("data_type") == REALTIME).cast("int").alias("source_rank")


def _get_precedence_order(arrival_order: Sequence[str]) -> list[Column | str]:
    return [get_source_priority(), "snapshot_date", *arrival_order]


def deduplicate_observations(
    observations: DataFrame,
    arrival_order: Sequence[str] = ("record_id",),
    within: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate ``filter_valid_dates`` output to one whole record per city and day, even if its measures are null.

    Prefer realtime over historical, then the latest snapshot, then the last record by ``arrival_order``. Columns
    in ``within`` extend the deduplication key, so each group is deduplicated independently.
    """
    return keep_last_per_key_hash_agg(
        observations,
        [*within, "city", "obs_date"],
        _get_precedence_order(arrival_order),
        count_as,
    )


def merge_deduplicated_observations(
    days: DataFrame,
    arrival_order: Sequence[str] = ("record_id",),
    within: Sequence[str] = (),
) -> DataFrame:
    """Apply the ``deduplicate_observations`` rules in a single pass to deduplicated rows that now share a key."""
    return keep_last_per_key(
        days, [*within, "city", "obs_date"], _get_precedence_order(arrival_order)
    )


def fill_with_monthly_means(days: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Impute null measures with the city's mean for that calendar month, and count them in ``n_filled``.

    ``days`` has one row per city and day, so a window partition holds at most 31 rows per year of data.
    """
    month_window = Window.partitionBy(*within, "city", "obs_month")
    means = {name: col(f"_mean_{name}") for name in MEASURES if name in days.columns}
    n_filled = sum(
        (col(name).isNull() & mean.isNotNull()).cast("int")
        for name, mean in means.items()
    )
    return (
        days.withColumns(
            {f"_mean_{name}": avg(name).over(month_window) for name in means}
        )
        .withColumn("n_filled", n_filled)
        .withColumns({name: coalesce(name, mean) for name, mean in means.items()})
        .select(*days.columns, "n_filled")
    )


def with_comfort_score(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Add the comfort ``score``. A measure whose column is missing from the schema defaults to 0."""
    inputs = (
        col(name) if name in rows.columns else lit(0.0) for name in _COMFORT_INPUTS
    )
    return rows.withColumn("score", comfort_score(*inputs, strict=strict))


def with_comfort_breakdown(records: DataFrame) -> DataFrame:
    """Add the three comfort components, the ``score``, and the ``strict_score``, which requires all three."""
    inputs = [col(name) for name in _COMFORT_INPUTS]
    return records.withColumns(
        {
            **compute_comfort_components(*inputs)._asdict(),
            "score": comfort_score(*inputs),
            "strict_score": comfort_score(*inputs, strict=True),
        }
    )


def select_scoring_columns(records: DataFrame) -> DataFrame:
    """Drop columns unused in scoring. Spark cannot prune them, as ``clean_observations`` keeps whole records."""
    return records.drop("country", "pressure")


def clean_observations(
    records: DataFrame,
    cities: DataFrame,
    aliases: DataFrame | None = None,
    arrival_order: Sequence[str] = ("record_id",),
    within: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Deduplicate, impute and score typed records, returning one row per tracked city and day.

    Without ``aliases``, a localized or misspelled name is dropped like any untracked city. With ``aliases``, such
    records are deduplicated together with the tracked city's records, and those kept are flagged as ``aliased``.
    See ``deduplicate_observations`` for ``arrival_order`` and ``within``, and ``comfort_score`` for ``strict``.
    """
    needed_columns = {
        *within,
        "city",
        "country",
        "obs_date",
        *MEASURES,
        "data_type",
        "snapshot_date",
        *arrival_order,
    }
    valid = filter_valid_dates(records).filter(col("city").isNotNull())
    days = deduplicate_observations(
        valid.select(*(name for name in valid.columns if name in needed_columns)),
        arrival_order,
        within,
    )
    if aliases is not None:
        days = merge_deduplicated_observations(
            resolve_aliases(days, aliases, cities), arrival_order, within
        )
    tracked = with_month_and_year(filter_tracked_cities(days, cities))
    return with_comfort_score(fill_with_monthly_means(tracked, within), strict)


def monthly_scores(
    cleaned: DataFrame, within: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute mean measures and score, rounded to one decimal, and the day count per city and calendar month.

    Years are pooled unless ``within`` includes ``obs_year``. ``extra`` specifies additional aggregates.
    """
    means = (
        round_half_even(avg(name), 1).alias(f"avg_{name}")
        for name in (*_COMFORT_INPUTS, "score")
    )
    return cleaned.groupBy(*within, "city", "obs_month").agg(
        *means, count("*").alias("n_days"), *extra
    )


def best_months(scores: DataFrame, limit: int = 3) -> DataFrame:
    """Return each city's top ``limit`` months by published score. Ties go to the earlier month."""
    top_months = get_top_k_per_group(
        scores, [desc("avg_score"), "obs_month"], limit, by=["city"]
    )
    return top_months.select("city", "rank", "obs_month", "avg_score", "n_days")


def estimate_coverage(observations: DataFrame, precision: int = 14) -> DataFrame:
    """Count ``filter_valid_dates`` records per month, and estimate their distinct cities and city-days.

    The sketches are exact up to ``2**precision`` values, with a relative error of about ``2**(-precision / 2)``
    beyond that. They depend only on the set of values, so duplicates and partitioning do not affect an estimate.
    """

    def approx_distinct(*columns: str) -> Column:
        # Hash the values first: sketches skip empty strings, which count as city names here.
        return theta_sketch_estimate(theta_sketch_agg(xxhash64(*columns), precision))

    return (
        observations.filter(col("city").isNotNull())
        .groupBy(trunc("obs_date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            approx_distinct("city").alias("approx_cities"),
            approx_distinct("city", "obs_date").alias("approx_city_days"),
        )
    )
