import pytest

from fairweather.llm.scratch import ensure_deterministic, load_or_compute
from tests.support import assert_rows_equal, failing


def test_load_or_compute_recomputes_after_failure_and_reuses_successful_result(
    spark, tmp_path
):
    checkpoint_dir = f"{tmp_path}/step"
    with pytest.raises(Exception, match="planned failure"):
        load_or_compute(spark, checkpoint_dir, lambda: failing(spark.range(5)))
    assert_rows_equal(
        load_or_compute(spark, checkpoint_dir, lambda: spark.range(2)), [(0,), (1,)]
    )
    assert_rows_equal(
        load_or_compute(spark, checkpoint_dir, lambda: spark.range(9)), [(0,), (1,)]
    )


def test_ensure_deterministic_materializes_only_when_row_order_can_change(spark):
    df = spark.range(5)
    assert ensure_deterministic(df) is df
    assert ensure_deterministic(df.repartition(2)).inputFiles()
