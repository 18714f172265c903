from itertools import pairwise

import pyarrow as pa
import pytest

from fairweather.llm.buckets import (
    FAN_OUT,
    TEXT_BYTES_PER_TASK,
    group_by_bucket,
    plan_shuffle_strides,
)
from fairweather.session import get_shuffle_partitions


@pytest.mark.parametrize("tasks", [0, 1, 1000])
def test_single_shuffle_scales_with_text_size_beyond_session_partition_count(
    spark, capsys, tasks
):
    def identity(bucket: pa.Table) -> pa.Table:
        return bucket

    df = spark.range(9).selectExpr("id % 3 AS bucket")
    group_by_bucket(df, "bucket", tasks * TEXT_BYTES_PER_TASK).applyInArrow(
        identity, "bucket bigint"
    ).explain()
    [shuffle] = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert f", {max(tasks, get_shuffle_partitions(spark))})" in shuffle


@pytest.mark.parametrize(
    ("n_buckets", "hops"), [(1, 1), (FAN_OUT, 1), (FAN_OUT + 1, 2), (25_000_000, 3)]
)
def test_shuffle_stages_respect_fan_out_limit(n_buckets, hops):
    strides = plan_shuffle_strides(n_buckets)
    assert (len(strides), strides[-1]) == (hops, 1)
    assert all(
        span <= FAN_OUT * stride for span, stride in pairwise([n_buckets, *strides])
    )
