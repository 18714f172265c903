"""Bucketed text shuffles whose partition count scales with the corpus size."""

import math
from itertools import count

from pyspark.sql import Column, DataFrame, GroupedData

from fairweather.session import get_shuffle_partitions

TEXT_BYTES_PER_TASK = 128 << 20
# Maximum number of chunks an input batch is split into per shuffle stage.
FAN_OUT = 1024


def plan_shuffle_strides(n_buckets: int) -> list[int]:
    """Plan a multi-stage shuffle into ``n_buckets``. Returns how many adjacent buckets share a chunk at each stage.

    Shuffling directly into millions of buckets would split a batch into tiny chunks dominated by overhead. Instead,
    each stage splits it into at most ``FAN_OUT`` bucket ranges, which the next stage subdivides. The last stride is 1.
    """
    n_stages = next(n for n in count(1) if FAN_OUT**n >= n_buckets)
    fan_out = next(fan_out for fan_out in count(1) if fan_out**n_stages >= n_buckets)
    return [fan_out**stage for stage in reversed(range(n_stages))]


def group_by_bucket(
    df: DataFrame, bucket: str, text_bytes: int, lane: Column | None = None
) -> GroupedData:
    """Group ``df``, derived from ``text_bytes`` of text, by a column that splits it into equal-sized buckets.

    Spark coalesces small shuffle partitions but never splits those of a group-by. With a fixed partition count, each
    task's sort size and retry cost would grow with the corpus, so the session's setting is only used as a minimum.
    If the column identifies a range of buckets, ``lane`` is a secondary key that splits it into bucket-sized groups.
    """
    group_keys = [bucket]
    if lane is not None:
        df = df.withColumn("lane", lane)
        group_keys = [bucket, "lane"]
    n_partitions = math.ceil(text_bytes / TEXT_BYTES_PER_TASK)
    if n_partitions > get_shuffle_partitions(df.sparkSession):
        df = df.repartition(n_partitions, *group_keys)
    return df.groupBy(*group_keys)
