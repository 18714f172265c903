"""Materialize intermediate results to shared storage so that they survive executor loss."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fairweather.session import defaults, new_scratch_table_path
from fairweather.sources.paths import exists, list_dir, touch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COMPLETION_MARKER = "_COMPLETE"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table, or to the new directory ``path``, and read it back.

    Enables eager cleanup of the upstream shuffle files. Otherwise Spark keeps the shuffle files of every step
    until garbage collection happens to run. The setting applies to the whole session during the write, so a
    value already set on the session, whether true or false, is not overridden.
    """
    spark = df.sparkSession
    path = path or new_scratch_table_path(spark)
    with defaults(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def load_or_compute(
    spark: SparkSession, checkpoint_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed result from ``checkpoint_dir``, or call ``compute`` and store its result there.

    Each attempt writes to its own subdirectory, so partial output from a failed attempt is never read.
    """
    for attempt in list_dir(spark, checkpoint_dir):
        if exists(spark, f"{checkpoint_dir}/{attempt}/{_COMPLETION_MARKER}"):
            return spark.read.parquet(f"{checkpoint_dir}/{attempt}")
    path = f"{checkpoint_dir}/attempt-{uuid.uuid4().hex}"
    result_df = materialize(compute(), path)
    touch(spark, f"{path}/{_COMPLETION_MARKER}")
    return result_df


def ensure_deterministic(df: DataFrame) -> DataFrame:
    """Return ``df`` in a form that gives a retried task the same rows in the same order.

    A plain scan is returned unchanged. A plan with a shuffle or a nondeterministic expression is materialized.
    """
    query_execution = df._jdf.queryExecution()
    is_deterministic = (
        query_execution.analyzed().deterministic()
        and "Exchange" not in query_execution.executedPlan().toString()
    )
    return df if is_deterministic else materialize(df)
