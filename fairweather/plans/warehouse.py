"""Star schema warehouse: a weather fact table with city, date and category dimensions."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from fairweather.operators import star
from fairweather.operators.cities import filter_tracked_cities
from fairweather.operators.joins import lookup, without_keys_of
from fairweather.operators.ranking import RangePartitionedRows
from fairweather.session import cached, run_concurrently
from fairweather.sources.tables import Table

log = logging.getLogger(__name__)

_CITY_DIM_SCHEMA = (
    "city_key bigint, city_name string, country string, latitude decimal(10,8), longitude decimal(11,8), "
    "timezone string, climate_zone string"
)
_DATE_DIM_SCHEMA = (
    "date_key int, full_date date, obs_year int, obs_month int, month_name string, quarter int, "
    "season string, is_weekend boolean, day_of_week int"
)
_CATEGORY_DIM_SCHEMA = (
    "category_key int, category_name string, low_score int, high_score int, score_range string, "
    "description string, color_code string, recommendation string"
)
_FACT_SCHEMA = (
    "fact_id bigint, city_key bigint, date_key int, "
    + "".join(f"{name} {data_type}, " for name, data_type in star.FACT_MEASURES.items())
    + "load_number int, created_at timestamp"
)
_FACT_DATE_EXPR = (
    "make_date(date_key div 10000, date_key div 100 % 100, date_key % 100)"
)


class IntegrityError(RuntimeError):
    """Raised when the warehouse has a duplicate key, or a fact references a missing city or date."""


@dataclass(frozen=True)
class LoadCounts:
    """Input row counts by load status. A row that fails both checks counts as ``unlisted_city``."""

    accepted: int = 0
    unlisted_city: int = 0
    invalid_date: int = 0


class Warehouse:
    """The fact table and three dimension tables under ``root``. Facts are partitioned by date at ``grain``."""

    def __init__(self, spark: SparkSession, root: str, grain: str = "month") -> None:
        self.spark = spark
        self.cities = Table(spark, f"{root}/dim_city", _CITY_DIM_SCHEMA, ["city_key"])
        self.dates = Table(spark, f"{root}/dim_date", _DATE_DIM_SCHEMA, ["date_key"])
        self.categories = Table(
            spark,
            f"{root}/dim_weather_category",
            _CATEGORY_DIM_SCHEMA,
            ["category_key"],
        )
        self.facts = Table(
            spark,
            f"{root}/fact_weather",
            _FACT_SCHEMA,
            ["fact_id"],
            _FACT_DATE_EXPR,
            grain,
        )

    def load(
        self,
        measures: DataFrame,
        cities: DataFrame,
        load_number: int = 1,
        replace: bool = False,
    ) -> LoadCounts:
        """Load ``measures``, with one row per city and date as returned by the ``star.*_measures`` functions.

        Only cities currently in ``cities`` are loaded, and their dimension attributes are updated.
        Existing facts are left unchanged unless ``replace`` is set, which overwrites those whose measures differ.
        Surrogate keys never change once assigned. Dimensions are written first, so an interrupted load leaves
        no orphaned facts. The load is idempotent.
        """
        self._update_cities(cities)
        city_keys = filter_tracked_cities(
            self.cities.read().select(col("city_name").alias("city"), "city_key"),
            cities,
        )
        status_col = (
            when(col("city_key").isNull(), "unlisted_city")
            .when(star.has_date_key(col("full_date")), "accepted")
            .otherwise("invalid_date")
        )
        with cached(
            measures.join(city_keys, "city", "left").withColumn("fate", status_col),
            fill=False,
        ) as keyed_df:
            rows_by_status, periods = Counter(), []
            period_col = when(
                col("fate") == "accepted", self.facts.period_of(col("full_date"))
            )
            for status, period, count in (
                keyed_df.groupBy("fate", period_col).sum("n_rows").collect()
            ):
                rows_by_status[status] += count
                periods += [period] if period else []
            accepted_df = keyed_df.filter(col("fate") == "accepted")
            run_concurrently(
                self.spark,
                lambda: self.dates.insert_new(
                    star.build_date_dimension(
                        accepted_df.select("full_date").distinct()
                    )
                ),
                lambda: self.categories.replace_all(
                    star.build_category_dimension(self.spark)
                ),
            )
            self._store_facts(star.facts(accepted_df, load_number), periods, replace)
        self.check(periods)
        counts = LoadCounts(**rows_by_status)
        log.info("Load %d into %s: %s", load_number, self.facts.path, counts)
        return counts

    def _store_facts(
        self, facts: DataFrame, periods: Sequence[str], replace: bool
    ) -> None:
        if replace:
            # Skip unchanged facts to preserve their load number and creation time and avoid rewriting partitions.
            existing_df = self.facts.read_to_write(periods)
            self.facts.upsert(
                without_keys_of(facts, existing_df, ["fact_id", *star.FACT_MEASURES])
            )
        else:
            self.facts.insert_new(facts, periods)

    def _update_cities(self, cities: DataFrame) -> None:
        """Update the attributes of existing cities, and assign the next surrogate keys to new ones in list order.

        Cities removed from the list stay in the dimension because existing facts still reference them.
        """
        incoming_df = star.build_city_dimension(cities, by=["city_name"])
        existing_df = self.cities.read_to_write()
        max_key = (
            existing_df.agg(F.max("city_key")).first()[0]
            if self.cities.exists()
            else None
        )
        if max_key is not None:
            matched_df = incoming_df.drop("city_key").join(
                existing_df.select("city_name", "city_key"), "city_name"
            )
            changed_df = without_keys_of(matched_df, existing_df, existing_df.columns)
            if not changed_df.isEmpty():
                self.cities.upsert(changed_df)
            incoming_df = without_keys_of(
                incoming_df, self.cities.read(), ["city_name"]
            )
            if incoming_df.isEmpty():
                return
        numbered_df = RangePartitionedRows(
            incoming_df, by=(), order_by=["city_key"]
        ).with_running_total(lit(1))
        self.cities.append(
            numbered_df.withColumn("city_key", col("running_total") + (max_key or 0))
        )

    def check(self, periods: Sequence[str] | None = None) -> None:
        """Raise ``IntegrityError`` on duplicate keys, or on facts in ``periods`` with no matching dimension row."""
        facts = self.facts.read(periods)
        cities = self.cities.read()
        dates = self.dates.read()

        def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
            return (
                df.groupBy(key)
                .count()
                .filter(col("count") > 1)
                .select(lit(f"repeated {key}"))
            )

        def find_orphaned_keys(dimension: DataFrame, key: str) -> DataFrame:
            foreign_keys = facts.select(key).distinct()
            return foreign_keys.join(dimension, key, "left_anti").select(
                lit(f"unknown {key}")
            )

        violations = (
            find_duplicate_keys(facts, "fact_id"),
            find_duplicate_keys(cities, "city_key"),
            find_duplicate_keys(dates, "date_key"),
            find_orphaned_keys(cities, "city_key"),
            find_orphaned_keys(dates, "date_key"),
        )
        violation_counts = dict(
            reduce(DataFrame.union, violations)
            .toDF("fault")
            .groupBy("fault")
            .count()
            .collect()
        )
        if violation_counts:
            raise IntegrityError(
                f"{self.facts.path} is inconsistent: {violation_counts}"
            )

    def read(self) -> DataFrame:
        """Return the facts joined with their ``city_name``, ``country`` and ``full_date``."""
        cities = self.cities.read().select("city_key", "city_name", "country")
        dates = self.dates.read().select("date_key", "full_date")
        return lookup(self.facts.read(), dates, ["date_key"]).join(cities, "city_key")

    def category_usage(self) -> DataFrame:
        """Return each category with its fact count. Facts have no category key, so they are matched by score."""
        return star.category_usage(self.facts.read(), self.categories.read())


def build_monthly_warehouse(
    climate: DataFrame, cities: DataFrame, root: str
) -> Warehouse:
    """Build the monthly climate warehouse. A rerun upserts new and revised months and leaves the rest unchanged."""
    warehouse = Warehouse(climate.sparkSession, root, grain="year")
    warehouse.load(star.build_monthly_measures(climate), cities, replace=True)
    return warehouse
