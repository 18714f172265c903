"""Load job: write published observations and scores to the tables that serve best-month queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from fairweather.days import ALL_DAYS, Days
from fairweather.operators import observations
from fairweather.operators.dedup import keep_last_per_key
from fairweather.plans.transform import (
    read_cleaned,
    read_cleaned_parquet,
    read_scores,
    run_transform,
)
from fairweather.schemas import MONTHLY_SCORE_SCHEMA, OBSERVATION_SCHEMA
from fairweather.session import cached, run_concurrently
from fairweather.sources.catalog import BUCKETS, CatalogTable
from fairweather.sources.paths import read_text, write_text
from fairweather.sources.snapshots import SnapshotStore
from fairweather.sources.tables import Table

OBSERVATION_TABLE = "weather_clean"
SCORE_TABLE = "weather_monthly_scores"


def get_score_table(
    spark: SparkSession, path: str, buckets: int = BUCKETS
) -> CatalogTable:
    """Return the table of monthly comfort scores, keyed on city and calendar month."""
    return CatalogTable(
        spark, path, MONTHLY_SCORE_SCHEMA, key=("city", "obs_month"), buckets=buckets
    )


def refresh_scores(
    records: DataFrame,
    cities: DataFrame,
    score_table: Table,
    aliases: DataFrame | None = None,
    arrival_columns: Sequence[str] = ("record_id",),
) -> None:
    """Create or overwrite the score table from typed ``records``. A failure leaves the table unchanged."""
    cleaned = observations.clean_observations(
        observations.select_scoring_columns(records), cities, aliases, arrival_columns
    )
    score_table.replace_all(observations.monthly_scores(cleaned))


def refresh_scores_from_snapshots(
    raw_store: SnapshotStore,
    cities: DataFrame,
    processed_dir: str,
    score_table: Table,
    days: Days = ALL_DAYS,
) -> None:
    """Transform the snapshots for ``days`` into ``processed_dir``, and overwrite ``score_table`` with their scores.

    Observations are not loaded. Existing scores are kept if the run fails or finds no rows for any tracked city.
    """
    score_table.create()
    if run_transform(raw_store, cities, processed_dir, days).cleaned:
        score_table.replace_all(
            observations.monthly_scores(
                read_cleaned_parquet(raw_store.spark, processed_dir)
            )
        )


class WeatherTables:
    """The observation and score tables under ``root``. New tables are bucketed by city into ``buckets`` buckets."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS) -> None:
        self.spark = spark
        self.observations = CatalogTable(
            spark,
            f"{root}/{OBSERVATION_TABLE}",
            OBSERVATION_SCHEMA,
            ("city", "obs_date"),
            "obs_date",
            buckets=buckets,
        )
        self.scores = get_score_table(spark, f"{root}/{SCORE_TABLE}", buckets)
        # In-progress marker file. Holds a batch's checksum from when its keys are validated until its scores are written.
        self._open_load = f"{root}/_open_load"

    def load(self, input_dir: str, skip_stored: bool = False) -> None:
        """Append the observations published in ``input_dir``, and overwrite the score table with its scores.

        Tables are created if they do not exist. A missing, empty or unreadable file fails the load before either
        table changes, as does any duplicate or already stored key, which raises ``DuplicateKeyError``. With
        ``skip_stored``, such observations are skipped instead. An interrupted load does not conflict with its own
        rows: loading the same batch again completes it.
        """
        self.observations.create()
        self.scores.create()
        cleaned = read_cleaned(self.spark, input_dir, OBSERVATION_SCHEMA)
        scores = read_scores(self.spark, input_dir)
        with cached(cleaned, fill=False), cached(scores):
            n_rows, checksum = cleaned.agg(
                count("*"), bit_xor(xxhash64(*cleaned.columns))
            ).first()
            if not n_rows or scores.isEmpty():
                raise ValueError(f"The files in {input_dir} have no rows.")
            self.scores.check_keys(scores, against_stored=False)
            batch_fingerprint = f"{n_rows} rows, checksum {checksum}"
            if skip_stored:
                self.observations.insert_new(
                    keep_last_per_key(
                        cleaned, self.observations.key, observations.MEASURES
                    )
                )
            elif read_text(self.spark, self._open_load) == batch_fingerprint:
                self.observations.insert_new(cleaned)
            else:
                self.observations.check_keys(cleaned)
                write_text(self.spark, self._open_load, batch_fingerprint)
                self.observations.append(cleaned)
            self.scores.replace_all(scores)
        write_text(self.spark, self._open_load, "")

    def update(self, cleaned: DataFrame, scores: DataFrame) -> None:
        """Upsert the ``cleaned`` observations by city and day, and overwrite the score table with ``scores``."""
        run_concurrently(
            self.spark,
            lambda: self.observations.upsert(cleaned),
            lambda: self.scores.replace_all(scores),
        )

    def register(self) -> None:
        """Create both tables if they do not exist, and register them in the catalog under their directory names."""
        self.observations.register(OBSERVATION_TABLE)
        self.scores.register(SCORE_TABLE)

    def best_months(self, city: str | None = None, limit: int = 3) -> DataFrame:
        """Return the top ``limit`` months for one city or for every city, with the number of stored days in each.

        For a single city, bucket pruning limits the scan to that city's bucket.
        """

        def read_filtered(table: CatalogTable) -> DataFrame:
            return (
                table.read()
                if city is None
                else table.as_catalogued().filter(col("city") == city)
            )

        scores = read_filtered(self.scores).drop("n_days")
        day_counts = (
            read_filtered(self.observations)
            .groupBy(*self.scores.key)
            .agg(count("*").alias("n_days"))
        )
        return observations.best_months(
            scores.join(day_counts, list(self.scores.key), "left").fillna(
                {"n_days": 0}
            ),
            limit,
        )
