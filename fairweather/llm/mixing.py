"""Mix the sources of a corpus to target proportions, using Efraimidis-Spirakis weighted sampling without replacement.

A source's budget is first allocated to full epochs. For the remainder, each document gets an exponential sampling key
divided by its quality, and documents are selected in ascending key order until the budget is exhausted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fairweather.llm.documents import (
    WORD_PATTERN,
    nest_document,
    document_key_columns,
    text_or_empty,
    unnest_document,
    deterministic_uniform,
    deduplicate_by_key,
)
from fairweather.llm.scratch import materialize
from fairweather.operators.joins import lookup
from fairweather.operators.ranking import RangePartitionedRows, with_rank

_MIN_QUALITY = 1e-6
_POOL_KEY_COLUMNS = ["pool", "id_key", "text_key"]
_SAMPLING_ORDER = ["draw", "id_key", "text_key"]


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    ranked_sources = with_rank(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight = lit([float(value) for value in cycle])[(col("rank") - 1) % len(cycle)]
    return ranked_sources.select("source", weight.alias("weight"))


def plain_text_quality() -> Column:
    """Return the default quality score: 1 for plain prose, decreasing with the density of digits and symbols."""
    n_symbol_runs = regexp_count(text_or_empty(), lit(r"[0-9#*$%&|<>!=_{}]+"))
    return 1 / (1 + 50 * n_symbol_runs / (octet_length(text_or_empty()) + 1.0))


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add ``target``, each source's weighted share of ``budget``, to a DataFrame of ``source_size`` and ``weight``.

    Targets are capped at ``max_epochs`` times the source's size, and the excess is redistributed among the others
    until none exceeds its cap. Each iteration is a single aggregation, so this scales to any number of sources.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    budget_per_weight = 0.0
    while True:
        is_capped = cap <= weight * budget_per_weight
        capped_total, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_per_weight := (budget - (capped_total or 0)) / uncapped_weight)
            <= budget_per_weight
        ):
            return sources.withColumn("target", least(cap, weight * budget_per_weight))
        budget_per_weight = next_per_weight


class Mixture:
    """Resamples a corpus so that its sources match ``weights``, a DataFrame of ``source`` and ``weight``.

    The mix totals ``share`` times the corpus ``size`` (word count by default), and no document appears more than
    ``max_epochs`` times. Documents are never split, so a source misses its target by at most half a document.
    A higher ``quality``, which must depend only on the row, makes a document more likely to be in the final partial
    epoch. The same ``seed`` gives the same mix regardless of input partitioning. Sources are range-partitioned for
    ranking, so they can be of any size.

    A null source is treated like any other, and sources without a positive weight are excluded. A null, empty or blank
    text has size 0. A null, NaN or non-positive quality is clamped to near zero. Null ids are included. Duplicate rows
    each count and are adjacent in the sampling order; other ties are broken by id. Texts are not truncated. Empty
    input gives an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        share: float = 1.0,
        max_epochs: int = 3,
        size: Column | None = None,
        quality: Column | None = None,
        seed: int = 0,
    ) -> None:
        if share < 0 or max_epochs < 1:
            raise ValueError(
                "The share must not be negative, and a source must be allowed one epoch."
            )
        self._docs, self._seed = docs, seed
        size = (
            regexp_count(text_or_empty(), lit(WORD_PATTERN)) if size is None else size
        )
        quality = plain_text_quality() if quality is None else quality
        self._quality = greatest(
            nanvl(quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY)
        )
        rows = materialize(
            self._with_draws(
                "doc_id", greatest(size.cast("bigint"), lit(0)).alias("size")
            )
        )
        source_weights = weights.groupBy(self._pool()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        source_sizes = rows.groupBy("pool").agg(F.sum("size").alias("source_size"))
        weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
        sources = materialize(
            source_sizes.join(source_weights, "pool", "left").withColumn(
                "weight", weight
            )
        )
        budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        self._drawn = self._with_copies(
            rows, compute_source_targets(sources, budget, max_epochs)
        )

    @staticmethod
    def _pool() -> Column:
        """Wrap ``source`` in an array to make it a null-safe join key."""
        return array(col("source").cast("string")).alias("pool")

    def _with_draws(self, *columns: Column | str) -> DataFrame:
        """Select ``columns``, the ``_POOL_KEY_COLUMNS`` and ``draw``, each document's exponential sampling key."""
        rows = self._docs.select(
            *columns,
            self._pool(),
            *document_key_columns(),
            self._quality.alias("quality"),
        )
        draw = -log(deterministic_uniform(lit(self._seed), "id_key", "text_key")) / col(
            "quality"
        )
        return rows.withColumn("draw", draw).drop("quality")

    @staticmethod
    def _with_copies(rows: DataFrame, sources: DataFrame) -> DataFrame:
        """Add ``epochs``, the source's number of full epochs, and ``copies``, which is one more for sampled rows."""
        running_totals = RangePartitionedRows(
            rows, ["pool"], _SAMPLING_ORDER
        ).with_running_total(col("size"))
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        remaining_budget = col("target") - epochs * col("source_size")
        is_sampled = col("running_total") - col("size") / 2 < remaining_budget
        count_columns = {"epochs": epochs, "copies": epochs + is_sampled.cast("bigint")}
        return lookup(running_totals, sources, ["pool"]).withColumns(count_columns)

    def _counted_documents(self) -> DataFrame:
        """Return each distinct ``document`` with its ``copies``, computed without shuffling the text.

        A source's sample is every row up to a cutoff key, so each document only needs comparing with that cutoff.
        Duplicate rows share a key and may straddle the budget, so only they are joined to their counts.
        """
        sort_key = struct(*_SAMPLING_ORDER)
        cutoff_key = F.max(when(col("copies") > col("epochs"), sort_key)).alias(
            "last_drawn"
        )
        cutoffs = materialize(self._drawn.groupBy("pool", "epochs").agg(cutoff_key))
        counts = self._drawn.groupBy(*_POOL_KEY_COLUMNS).agg(
            F.sum("copies").alias("copies"), count("*").alias("n_rows")
        )
        duplicates = materialize(counts.filter("n_rows > 1"))
        rows = lookup(self._with_draws(nest_document()), cutoffs, ["pool"])
        copies = col("epochs") + when(sort_key <= col("last_drawn"), 1).otherwise(0)
        if duplicates.isEmpty():
            return rows.withColumn("copies", copies)
        deduplicated = deduplicate_by_key(
            rows, duplicates.select(*_POOL_KEY_COLUMNS), _POOL_KEY_COLUMNS
        )
        return lookup(deduplicated, duplicates, _POOL_KEY_COLUMNS, "left").withColumn(
            "copies", coalesce("copies", copies)
        )

    def plan(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``size`` and ``copies``, plus ``source_size`` and ``target``."""
        return self._drawn.select(
            "doc_id",
            col("pool")[0].alias("source"),
            "size",
            "source_size",
            "target",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the mix in random order: one row per copy, with all its columns and a zero-based ``epoch``.

        An existing ``epoch`` column is overwritten. Rows with equal id, text and source become copies of one of them.
        """
        selected = self._counted_documents().filter("copies > 0")
        exploded = selected.withColumn(
            "epoch", explode(sequence(lit(0), col("copies") - 1))
        )
        with_shuffle_key = exploded.withColumn(
            "place", xxhash64(lit(self._seed), "epoch", *_POOL_KEY_COLUMNS)
        )
        return unnest_document(
            with_shuffle_key.repartition("place").sortWithinPartitions("place"),
            epoch=col("epoch"),
        )
