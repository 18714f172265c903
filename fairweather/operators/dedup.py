"""Deduplication to one complete row per key.

Rows are selected with an aggregate rather than a window. With map-side partial aggregation, even a heavily
skewed key shuffles only one row per task. A single ``order_by`` column must not contain nulls; with
multiple columns, nulls sort first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    from_json,
    isnull,
    lit,
    map_from_entries,
    max_by,
    min_by,
    struct,
    to_json,
    unix_date,
    xxhash64,
)

# Maximum distinct string combinations that ``keep_last_per_key_hash_agg`` collects to the driver and encodes.
MAX_TEXT_COMBINATIONS = 2_000
_MAX_LONG = 2**63 - 1


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column | str, Column | str], Column],
    count_as: str | None,
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in key]
    count_exprs = [count("*").alias(count_as)] if count_as else []
    if len(order_by) == 1:
        # Per-column aggregates allow column pruning, and numeric columns use a hash aggregate with no sort.
        value_exprs = [agg_func(name, *order_by).alias(name) for name in value_columns]
    else:
        selected_row = agg_func(struct(*value_columns), struct(*order_by))
        value_exprs = [selected_row[name].alias(name) for name in value_columns]
    return df.groupBy(*key).agg(*value_exprs, *count_exprs)


def keep_first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key by ``order_by``. Null keys compare equal; ``count_as`` adds the key's row count."""
    return _deduplicate_by_key(df, key, order_by, min_by, count_as)


def keep_last_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the last row per key by ``order_by``. Null keys compare equal; ``count_as`` adds the key's row count."""
    return _deduplicate_by_key(df, key, order_by, max_by, count_as)


def _pack_sort_key(
    sort_columns: Sequence[Column], stats: Sequence[Row]
) -> Column | None:
    """Pack integer ``sort_columns`` into one order-preserving bigint, nulls first; None if they exceed 63 bits."""
    packed_key, capacity = lit(0).cast("bigint"), 1
    for index, column in enumerate(sort_columns):
        if bounds := [
            bound for row in stats for bound in row.ranges[index] if bound is not None
        ]:
            radix = max(bounds) - min(bounds) + 2
            if (capacity := capacity * radix) > _MAX_LONG:
                return None
            packed_key = packed_key * radix + coalesce(column - min(bounds) + 1, lit(0))
    return packed_key


def keep_last_per_key_hash_agg(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Run ``keep_last_per_key`` as a hash aggregate, for integer and date ``order_by`` columns.

    Spark uses a sort aggregate when the buffer holds a struct or a string. To avoid this, a first pass with minimal
    shuffle collects the range of each sort column and the distinct combinations of string values. The sort columns
    are then packed into one bigint, and the strings are dictionary-encoded and decoded after deduplication.
    Falls back to the sort aggregate if the ranges are too wide or there are too many string combinations.
    Both passes must see the same data, so ``df`` should be materialized or cached.
    """
    value_columns = [name for name in df.columns if name not in key]
    string_columns = [
        name
        for name, data_type in df.dtypes
        if name in value_columns and data_type == "string"
    ]
    order_exprs = [col(expr) if isinstance(expr, str) else expr for expr in order_by]
    typed_exprs = zip(order_exprs, df.select(*order_exprs).dtypes, strict=True)
    sort_columns = [
        (unix_date(expr) if data_type == "date" else expr).cast("bigint")
        for expr, (_, data_type) in typed_exprs
    ]
    strings_hash = xxhash64(
        lit(0), *(part for name in string_columns for part in (isnull(name), name))
    )
    binary_strings = struct(
        *(col(name).cast("binary").alias(name) for name in string_columns)
    )
    stats = (
        df.groupBy(*string_columns)
        .agg(
            array(
                *(array(F.min(column), F.max(column)) for column in sort_columns)
            ).alias("ranges")
        )
        .select(
            "ranges", strings_hash.alias("id"), to_json(binary_strings).alias("texts")
        )
        .take(MAX_TEXT_COMBINATIONS + 1)
    )
    sort_key = _pack_sort_key(sort_columns, stats)
    strings_by_id = {row.id: row.texts for row in stats}
    if (
        sort_key is None
        or not len(stats) == len(strings_by_id) <= MAX_TEXT_COMBINATIONS
    ):
        return keep_last_per_key(df, key, order_by, count_as)

    entries_json = ",".join(
        f'{{"id":{hash_id},"texts":{combination}}}'
        for hash_id, combination in strings_by_id.items()
    )
    entry_schema = f"struct<id: bigint, texts: struct<{', '.join(f'{name}: binary' for name in string_columns)}>>"
    decoded_strings = map_from_entries(
        from_json(lit(f"[{entries_json}]"), f"array<{entry_schema}>")
    )[col("_texts")]
    encoded_df = df.withColumns({"_precedence": sort_key, "_texts": strings_hash}).drop(
        *string_columns
    )
    return keep_last_per_key(encoded_df, key, ["_precedence"], count_as).select(
        *key,
        *(
            (
                decoded_strings[name].cast("string").alias(name)
                if name in string_columns
                else name
            )
            for name in value_columns
        ),
        *([count_as] if count_as else []),
    )
