"""Input datasets, stored as ``<base_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from fairweather.schemas import DATASET_SCHEMAS


def dataset_path(base_dir: str, name: str) -> str:
    """Return the path of the named dataset."""
    return f"{base_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema to avoid a schema inference job."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        dataset_path(base_dir, name)
    )
