"""End-to-end morning pipeline, from landed responses to the warehouse, recommendations and reports.

Each stage reads only the persisted output of earlier stages and writes a completion marker, so a retry for the
same date resumes at the failed stage. Each stage is a method, so an orchestrator can also run them as separate
tasks.

Incremental daily runs produce the same observations, facts and recommendations as a single backfill over the same
days, and each run reads only the months it changes. See ``archive`` for details. A failed run must be completed
before the next one starts.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fairweather.days import Days
from fairweather.functions.dates import month_name
from fairweather.functions.labels import travel_advice
from fairweather.operators import observations, quality, snapshots, star
from fairweather.plans.archive import ObservationArchive
from fairweather.plans.daily import publish_quality_report
from fairweather.plans.extract import run_extract
from fairweather.plans.load import WeatherTables
from fairweather.plans.transform import publish_cleaned, read_cleaned_parquet
from fairweather.plans.warehouse import Warehouse
from fairweather.session import run_concurrently
from fairweather.sources.files import write_csv, write_parquet
from fairweather.sources.paths import exists, touch
from fairweather.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)

STAGES = (
    "extract",
    "validate",
    "transform",
    "build_star",
    "load",
    "recommend",
    "report",
    "clean_up",
)


class DataQualityError(RuntimeError):
    """Raised when too many records fail validation for the run to continue."""


@dataclass(frozen=True)
class MorningPipeline:
    """Pipeline run for ``run_date``, covering responses fetched that day or, for a backfill, from ``since`` onward.

    The snapshots, archive, tables and warehouse under ``root`` are shared by all runs. Run-specific output is
    written to ``<root>/runs/<run_date>``.
    """

    landed: DataFrame
    cities: DataFrame
    root: str
    run_date: date
    since: date | None = None
    max_rejected_share: float = 0.5

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the input DataFrames."""
        return self.landed.sparkSession

    @property
    def days(self) -> Days:
        """The range of fetch dates covered by this run."""
        return Days(self.since or self.run_date, self.run_date)

    @property
    def raw(self) -> SnapshotStore:
        """The raw snapshot store shared by all runs."""
        return SnapshotStore(self.spark, f"{self.root}/raw")

    @property
    def archive(self) -> ObservationArchive:
        """The observations from all runs, before missing values are imputed."""
        return ObservationArchive(self.spark, f"{self.root}/archive")

    @property
    def tables(self) -> WeatherTables:
        """The observation and score tables."""
        return WeatherTables(self.spark, f"{self.root}/tables")

    @property
    def warehouse(self) -> Warehouse:
        """The star schema of daily observations."""
        return Warehouse(self.spark, f"{self.root}/warehouse")

    def path(self, name: str) -> str:
        """Return the path of this run's output ``name``."""
        return f"{self.root}/runs/{self.run_date}/{name}"

    def run(self) -> DataFrame:
        """Run the stages that have not completed yet, and return the recommendations."""
        for stage in STAGES:
            marker = self.path(f"done/{stage}")
            if exists(self.spark, marker):
                log.info("Stage %s of %s is done already", stage, self.run_date)
                continue
            log.info("Starting stage %s of %s", stage, self.run_date)
            getattr(self, stage)()
            touch(self.spark, marker)
        return self.spark.read.parquet(self.path("recommendations"))

    def extract(self) -> None:
        """Write snapshots for both sources, and a health report for the weather service."""
        run_extract(self.landed, self.raw, days=self.days, reports=self.path("reports"))

    def validate(self) -> None:
        """Write all records with any validation error in ``fault``, and fail the run if too many are invalid."""
        validated = write_parquet(
            observations.with_validation_error(self.raw.records(self.days)),
            self.path("validated"),
        )
        n_total, n_rejected = validated.agg(count("*"), count("fault")).first()
        log.info("%d of %d records failed validation", n_rejected, n_total)
        if n_rejected > self.max_rejected_share * n_total:
            raise DataQualityError(
                f"{n_rejected} of {n_total} records failed; see {self.path('validated')}"
            )

    def transform(self) -> None:
        """Archive the valid records, and publish the cleaned rows for the affected months."""
        valid_df = self.spark.read.parquet(self.path("validated")).filter(
            col("fault").isNull()
        )
        publish_cleaned(
            self.archive.take_in(valid_df, self.cities), self.path("processed")
        )

    def _cleaned(self) -> DataFrame:
        return read_cleaned_parquet(self.spark, self.path("processed"))

    def build_star(self) -> None:
        """Upsert the facts for the cleaned rows, using the run date as the load number."""
        measures = star.build_observation_measures(self._cleaned())
        self.warehouse.load(
            measures,
            self.cities,
            load_number=int(f"{self.run_date:%Y%m%d}"),
            replace=True,
        )

    def load(self) -> None:
        """Upsert the cleaned rows into the observation table, and refresh the scores to cover all archived days."""
        self.archive.total_up(self._cleaned())
        self.tables.update(self._cleaned(), self.archive.monthly_scores())

    def recommend(self) -> None:
        """Write each city's top three months with the month name and score-based travel advice."""
        labels = {
            "month_name": month_name(col("obs_month")),
            "recommendation": travel_advice(col("avg_score")),
        }
        top_months = observations.best_months(self.tables.scores.read())
        write_parquet(top_months.withColumns(labels), self.path("recommendations"))

    def report(self) -> None:
        """Write the warehouse data quality report and the report of scores by country and season."""
        countries = self.warehouse.cities.read().select(
            col("city_name").alias("city"), "country"
        )
        monthly_totals = self.archive.scored_months.read()
        season_report = star.build_season_report_from_totals(
            monthly_totals.withColumnRenamed("month_start", "full_date").join(
                countries, "city"
            )
        )
        quality_report = quality.build_report_from_totals(monthly_totals, self.run_date)
        run_concurrently(
            self.spark,
            lambda: write_csv(season_report, self.path("reports/season_report.csv")),
            lambda: publish_quality_report(
                quality_report, self.path("reports"), self.run_date
            ),
        )

    def clean_up(self) -> None:
        """List the snapshots that are past their retention period. Deleting them is left to the storage owner."""
        snapshot_days = snapshots.with_expiry(self.raw.extracted_days(), self.run_date)
        write_csv(
            snapshot_days.filter("expired").drop("expired"),
            self.path("reports/expired_snapshots.csv"),
        )
