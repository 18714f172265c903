"""Assign groups of rows to shards of near-equal size using Karmarkar-Karp differencing.

The largest groups are balanced first. The remaining groups are hash-partitioned into cells of bounded size.
Each cell is balanced in its own task, starting from its share of the imbalance left by the largest groups.
The per-cell assignments therefore combine into a balanced result, and no task processes more than one cell.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from fairweather.llm.differencing import partition_by_differencing
from fairweather.llm.documents import nest_document, text_or_empty, unnest_document
from fairweather.llm.scratch import materialize
from fairweather.operators.joins import lookup
from fairweather.operators.ranking import RangePartitionedRows

# Number of groups per shard in each cell. Higher values let differencing find a better balance.
GROUPS_PER_SHARD = 512


def stored_size() -> Column:
    """Return a document's size in a shard: the UTF-8 bytes of its text (0 if null) plus one separator byte."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def text_group_key() -> Column:
    """Return a group key that colocates identical texts. Null is treated as empty."""
    return unhex(sha2(text_or_empty(), 256))


def _relative_shard_loads(loads: Sequence[int], remaining_bytes: int) -> np.ndarray:
    """Return each shard's excess load over the least loaded shard, as a fraction of ``remaining_bytes``.

    Loads are capped at the water-filling level, which is the load the other shards can reach with the remaining bytes.
    """
    sorted_loads = np.sort(np.asarray(loads, float))
    fill_level = np.min(
        (np.cumsum(sorted_loads) + remaining_bytes) / np.arange(1, len(loads) + 1)
    )
    return (np.minimum(loads, fill_level) - sorted_loads[0]) / max(remaining_bytes, 1)


def _balance_cells(
    groups_df: DataFrame, n_cells: int, relative_loads: np.ndarray
) -> DataFrame:
    def balance_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("group")
        sizes = cell["bytes"].to_numpy()
        shard_ids = partition_by_differencing(
            sizes, len(relative_loads), np.rint(relative_loads * sizes.sum())
        )
        return cell.select(["group", "bytes"]).append_column(
            "shard", pa.array(shard_ids)
        )

    bucketed_df = groups_df.withColumn("cell", pmod(xxhash64("group"), lit(n_cells)))
    return bucketed_df.groupBy("cell").applyInArrow(
        balance_cell, "group binary, bytes bigint, shard int"
    )


def _assign_groups_to_shards(
    groups_df: DataFrame, n_shards: int, groups_per_cell: int
) -> DataFrame:
    largest_df = groups_df.orderBy(desc("bytes"), desc("group")).limit(groups_per_cell)
    assigned_df = materialize(_balance_cells(largest_df, 1, np.zeros(n_shards)))
    n_groups, total_bytes = groups_df.agg(count("*"), F.sum("bytes")).first()
    if n_groups <= groups_per_cell:
        return assigned_df
    loads = np.zeros(n_shards, np.int64)
    for shard, load in assigned_df.groupBy("shard").sum("bytes").collect():
        loads[shard] = load
    unassigned_df = groups_df.join(
        broadcast(assigned_df.select("group")), "group", "left_anti"
    )
    n_cells = math.ceil(n_groups / groups_per_cell) - 1
    return assigned_df.unionByName(
        _balance_cells(
            unassigned_df,
            n_cells,
            _relative_shard_loads(loads, total_bytes - loads.sum()),
        )
    )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    size: Column | None = None,
    group: Column | None = None,
    groups_per_shard: int = GROUPS_PER_SHARD,
) -> DataFrame:
    """Add ``size``, ``shard`` (0 to ``n_shards - 1``) and ``slot``, the 0-based position in the shard by ``doc_id``.

    Rows with the same ``group``, a string or binary key, go to the same shard. ``group`` defaults to
    ``text_group_key`` and ``size`` to ``stored_size``. Each group is aggregated to one total size regardless of
    its row count, and a group larger than the average shard gets a dedicated shard. The result does not depend
    on the input partitioning.

    All rows are preserved. Null and empty texts have size 1 and form one group. A null size is treated as 0 and
    a null group as the empty key. Null ids get the last slots, and duplicate rows get consecutive slots. Ties
    between groups are broken by key. Other columns pass through unless their names collide with the added
    columns. Empty input produces no rows.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed_df = docs.select(
        nest_document(),
        "doc_id",
        coalesce(
            (stored_size() if size is None else size).cast("bigint"), lit(0)
        ).alias("size"),
        coalesce(
            (text_group_key() if group is None else group).cast("binary"), lit(b"")
        ).alias("group"),
    )
    groups_df = materialize(keyed_df.groupBy("group").agg(F.sum("size").alias("bytes")))
    assignments_df = materialize(
        _assign_groups_to_shards(groups_df, n_shards, n_shards * groups_per_shard).drop(
            "bytes"
        )
    )
    partitioned_rows = RangePartitionedRows(
        lookup(keyed_df, assignments_df, ["group"]),
        ["shard"],
        [asc_nulls_last("doc_id"), "group"],
    )
    numbered_df = partitioned_rows.with_running_total(lit(1))
    return unnest_document(
        numbered_df, size=col("size"), shard=col("shard"), slot=col("running_total") - 1
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write ``assign_shards`` output to the new directory ``path`` as Parquet, partitioned by shard and sorted by slot.

    Nulls and duplicates are handled as in ``assign_shards``. An empty shard gets no partition directory, so empty
    input produces none.
    """
    sorted_df = (
        assign_shards(docs, n_shards)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    sorted_df.write.partitionBy("shard").parquet(path)
