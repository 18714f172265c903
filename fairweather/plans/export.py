"""Export typed observations for reporting tools, and read the files back for verification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fairweather.operators import observations
from fairweather.schemas import PUBLISHED_FIELDS
from fairweather.sources.files import (
    create_empty_df,
    publish,
    read_csv,
    rename_to_file_fields,
)
from fairweather.sources.paths import exists

_EXPORT_SCHEMA = (
    "record_id bigint, city string, country string, obs_date string, temperature double, humidity double, "
    "pressure double, wind_ms double, description string"
)


def export_observations(records: DataFrame, base_path: str) -> bool:
    """Publish typed records with a valid date to ``<base_path>.csv`` and ``.json``. Return False if there are none."""
    columns = (
        "record_id",
        "city",
        "country",
        "obs_date",
        *observations.MEASURES,
        "description",
    )
    return publish(observations.filter_valid_dates(records).select(*columns), base_path)


def read_export(spark: SparkSession, base_path: str) -> DataFrame:
    """Read both export files as a reporting tool would, with dates unparsed and empty CSV strings as null."""
    csv_df = json_df = create_empty_df(spark, _EXPORT_SCHEMA)
    if exists(spark, f"{base_path}.csv"):
        csv_df = read_csv(
            spark,
            f"{base_path}.csv",
            _EXPORT_SCHEMA,
            PUBLISHED_FIELDS,
            multiline=True,
            nullValue="",
        )
        json_df = (
            spark.read.schema(rename_to_file_fields(csv_df).schema)
            .json(f"{base_path}.json")
            .toDF(*csv_df.columns)
        )

    def with_file_format(df: DataFrame, file_format: str) -> DataFrame:
        return df.select(
            "record_id", lit(file_format).alias("file_format"), *df.columns[1:]
        )

    return (
        with_file_format(csv_df, "csv")
        .union(with_file_format(json_df, "json"))
        .withColumnRenamed("obs_date", "stored_date")
    )
