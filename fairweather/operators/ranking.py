"""Ranks, running totals and top-k queries over groups of any size.

A window function sends a whole group to one task. This module range-partitions each group instead, and
combines only one subtotal per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from fairweather.session import checkpoint_to_shared_dir


class RangePartitionedRows:
    """Rows split into evenly sized range partitions, ordered by (``by``, ``order_by``).

    Spark picks the partition boundaries by sampling, so the result is checkpointed to keep them stable across passes.
    ``order_by`` must be unique within a group.
    """

    def __init__(
        self, df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
    ) -> None:
        self._columns = df.columns
        self._order_by = order_by
        partitioned = df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
        self._sliced = checkpoint_to_shared_dir(
            partitioned.withColumn("_group", struct(*by) if by else lit(0))
        )

    @property
    def rows(self) -> DataFrame:
        """The original rows, read from the checkpoint."""
        return self._sliced.select(*self._columns)

    def with_running_total(self, weight: Column) -> DataFrame:
        """Add ``running_total``, the inclusive cumulative sum of ``weight`` per group, and ``group_total``."""
        group_window = Window.partitionBy("_group")
        preceding_window = group_window.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        subtotals = self._sliced.groupBy("_group", "_slice").agg(
            F.sum(weight).alias("_subtotal")
        )
        offsets = subtotals.select(
            "_group",
            "_slice",
            coalesce(F.sum("_subtotal").over(preceding_window), lit(0)).alias(
                "_offset"
            ),
            F.sum("_subtotal").over(group_window).alias("group_total"),
        )
        partition_window = (
            Window.partitionBy("_group", "_slice")
            .orderBy(*self._order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return self._sliced.join(offsets, ["_group", "_slice"]).select(
            *self._columns,
            (col("_offset") + F.sum(weight).over(partition_window)).alias(
                "running_total"
            ),
            "group_total",
        )


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``, a consecutive row number starting at 1, either globally or per group."""
    numbered = RangePartitionedRows(df, by, order_by).with_running_total(lit(1))
    return numbered.select(*df.columns, col("running_total").cast("int").alias("rank"))


def get_global_top_k(
    df: DataFrame, ascending_keys: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows overall, with their ``rank``. Each task emits at most ``k``, which must be small."""
    sorted_entries = sort_array(
        collect_list(struct(*ascending_keys, struct(*df.columns).alias("row")))
    )
    return (
        df.orderBy(*ascending_keys)
        .limit(k)
        .agg(sorted_entries["row"].alias("rows"))
        .select(posexplode("rows").alias("place", "row"))
        .select("row.*", (col("place") + 1).alias("rank"))
    )


def get_top_k_per_group(
    df: DataFrame, order_by: Sequence[Column | str], k: int, by: Sequence[str]
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``rank``.

    Spark's window group limit trims each task's rows to ``k`` per group before the shuffle. It only applies to a
    small ``k``, so larger values fall back to range-partitioned ranking.
    """
    if k >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_rank(df, order_by, by)
    else:
        ranked = df.withColumn(
            "rank", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
    return ranked.filter(col("rank") <= k)


def get_best_and_worst_months(
    months: DataFrame, metric: Column, k: int, by: Sequence[str]
) -> DataFrame:
    """Return each group's top and bottom ``k`` months by ``metric``, with their ``side`` and ``rank``.

    Rank 1 is the most extreme, and on both sides ties go to the earlier ``obs_month``.
    """
    months_by_side = months.withColumn("side", explode(lit(["best", "worst"])))
    sort_key = when(col("side") == "best", metric).otherwise(-metric)
    return get_top_k_per_group(
        months_by_side, [sort_key.desc(), "obs_month"], k, [*by, "side"]
    )
