"""Join strategies for skewed data, where one key holds a large share of the rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from fairweather.session import get_shuffle_partitions, materialize_to_parquet

# Target row count per salt. Each additional salt replicates the key's lookup table rows once more.
ROWS_PER_SALT = 1_000
# Caps the broadcast list of hot keys. Any key past the cap holds less than 0.01% of the rows.
MAX_SALTED_KEYS = 10_000
# Spark's broadcast threshold is meant for compressed files. Allow a table to be this many times larger in memory.
_UNPACKING = 8
# The Bloom filter has at most 2**20 64-bit words, and each key sets five bits in a single word.
_BLOOM_WORD_BITS, _BLOOM_PROBES = 20, 5


def _fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's figure for the size of ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= table.sparkSession._jconf.autoBroadcastJoinThreshold()


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of a value in a Spark row, in bytes."""
    payload_size = lit(0).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        payload_size += octet_length(value)
    elif isinstance(data_type, StructType):
        payload_size = sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            payload_size,
        )
    elif isinstance(data_type, ArrayType):
        payload_size = aggregate(
            value,
            payload_size,
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        payload_size += _estimate_size_bytes(
            map_keys(value), ArrayType(data_type.keyType)
        )
        payload_size += _estimate_size_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    return 8 + coalesce(payload_size, lit(0))


def _fits_memory(table: DataFrame) -> bool:
    """Check whether ``table`` is small enough in memory. Size on disk can mislead, as similar rows compress well."""
    size_bytes = (
        table.agg(F.sum(_estimate_size_bytes(struct("*"), table.schema))).collect()[0][
            0
        ]
        or 0
    )
    return (
        size_bytes
        <= _UNPACKING * table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _is_simple_scan(table: DataFrame) -> bool:
    """Check whether ``table`` only projects and filters stored data, so materializing it would save nothing."""
    plan = table._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join large, possibly skewed ``rows`` to a lookup ``table`` that has few rows per key.

    A table within Spark's broadcast threshold is broadcast, which avoids shuffling ``rows``. Spark estimates an
    aggregate to be as large as its input, so a derived table that appears too large is first materialized to get
    its size on disk. Falls back to ``salted_join`` if the table is too large on disk or in memory.
    """
    if not _fits_broadcast(table) and not _is_simple_scan(table):
        table = materialize_to_parquet(table)
    if _fits_broadcast(table) and _fits_memory(table):
        return rows.join(broadcast(table), list(on), how)
    return salted_join(rows, table, on, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``rows`` in proportion to its row count.

    Only the table rows of hot keys are replicated. Detecting those keys costs one extra pass over the join key
    columns of ``rows``. Salts are deterministic across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the table's copies more than once."
        )
    max_salts = 8 * get_shuffle_partitions(rows.sparkSession)
    hot_keys = broadcast(
        rows.dropna(subset=list(on))
        .groupBy(*on)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > rows_per_salt)
        .orderBy(desc("_rows"), *on)
        .limit(MAX_SALTED_KEYS)
        .select(
            *on,
            least(ceil(col("_rows") / rows_per_salt), lit(max_salts)).alias("_salts"),
        )
    )
    num_salts = coalesce("_salts", lit(1))
    # Include the partition ID to spread exact duplicates, which would otherwise all get the same hash.
    # Exclude nested columns: they may be wide, and maps cannot be hashed.
    atomic_columns = (
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    )
    salt = pmod(xxhash64(spark_partition_id(), *atomic_columns), num_salts)
    salted = (
        rows.join(hot_keys, list(on), "left").withColumn("_salt", salt).drop("_salts")
    )
    replicated = table.join(hot_keys, list(on), "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    # Force a sort-merge join, or Spark may still broadcast a table that is small only when compressed.
    return salted.join(
        replicated.drop("_salts").hint("merge"), [*on, "_salt"], how
    ).drop("_salt")


def without_keys_of(rows: DataFrame, known: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key is not in ``known``, using a null-safe anti join."""
    known_keys = known.select(*(col(name).alias(f"_known_{name}") for name in key))
    return rows.join(
        known_keys,
        [col(name).eqNullSafe(col(f"_known_{name}")) for name in key],
        "left_anti",
    )


def bloom_filter_by_key(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep the ``rows`` whose key is in ``keys_df``, plus some false positives, without shuffling ``rows``.

    Use this as a prefilter before an exact join. The Bloom filter built from ``keys_df`` has a bounded broadcast
    size regardless of the key count. The false positive rate is 1-2% at six million keys and near zero below
    one million. Key comparison is null-safe.
    """
    key_hash = xxhash64(*key)
    one = lit(1).cast("bigint")
    positions = (
        shiftrightunsigned(key_hash, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(_BLOOM_PROBES)
    )
    key_mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in positions),
    )
    word_index = shiftrightunsigned(key_hash, 64 - _BLOOM_WORD_BITS)
    keys = keys_df.select(
        *(col(name).try_cast(rows.schema[name].dataType) for name in key)
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def range_join(
    rows: DataFrame,
    value: str,
    ranges: DataFrame,
    low: str,
    high: str,
    bin_width: float,
) -> DataFrame:
    """Join each row to all ``ranges`` that contain its ``value``, from ``low`` to ``high`` inclusive.

    To avoid a nested loop join, each range is replicated to the bins it overlaps and rows are joined by bin.
    Ranges must be finite, and ``bin_width`` should be close to a typical range width. Null and NaN never match.
    """

    def get_bin(name: str) -> Column:
        return floor(col(name) / bin_width)

    valid_ranges = ranges.filter(col(low) <= col(high))
    binned_ranges = valid_ranges.withColumn(
        "_bin", explode(sequence(get_bin(low), get_bin(high)))
    )
    candidates = lookup(
        rows.withColumn("_bin", get_bin(value)), binned_ranges, ["_bin"]
    )
    return candidates.filter(col(value).between(col(low), col(high))).drop("_bin")
