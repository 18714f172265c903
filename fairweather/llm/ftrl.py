"""Sparse multinomial logistic regression, trained with follow-the-regularized-leader (McMahan et al., 2013).

Examples are hash-partitioned into shards. In each epoch, every shard runs FTRL-Proximal in its own task, starting
from the shared state, and the resulting states are averaged. A class has weights only for the features in its own
examples, so the state size is bounded by the sample regardless of the number of classes.
"""

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from fairweather.llm.documents import deterministic_uniform
from fairweather.llm.features import BATCH_BYTES, FEATURE_BITS, N_FEATURES, SparseRows
from fairweather.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    flatten_column,
    lengths_to_row_ids,
    ranges,
    rebatch_by_bytes,
    slice_by_bytes,
)
from fairweather.session import cached

Featurizer = Callable[[pa.Array], SparseRows]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_examples`` rows are sampled from the full input.

    ``l1`` and ``l2`` are the elastic-net penalties; ``l1`` drives weights to exactly 0. The per-weight learning rate is
    ``alpha / (beta + sqrt(sum of its squared gradients))``.
    """

    max_examples: int = 16_000
    shards: int = 4
    epochs: int = 3
    batch_rows: int = 8
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def __post_init__(self) -> None:
        if (
            not 0 < self.shards <= self.max_examples
            or min(self.alpha, self.beta) <= 0
            or min(self.l1, self.l2) < 0
        ):
            raise ValueError(
                "Every shard needs an example, the rates must be positive and the penalties not negative."
            )

    def weights(
        self, linear_accum: np.ndarray, squared_accum: np.ndarray
    ) -> np.ndarray:
        """Return the weights that minimize the cumulative linearized loss plus the regularization penalties."""
        thresholded = np.sign(linear_accum) * np.maximum(
            np.abs(linear_accum) - self.l1, 0
        )
        return -thresholded / (
            (self.beta + np.sqrt(squared_accum)) / self.alpha + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Return the class probabilities for each row of ``logits``."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def sample_training_examples(df: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample up to ``max_examples`` distinct rows, adding a ``shard`` and a pseudorandom sort key ``draw``.

    Sampling is deterministic and depends only on row values. Duplicate rows count once, however many there are.
    """
    hashed_df = df.withColumn("draw", deterministic_uniform(*df.columns))
    n_distinct = hashed_df.agg(approx_count_distinct("draw")).first()[0]
    sampled_df = hashed_df.filter(
        col("draw") * n_distinct < 1.25 * config.max_examples
    ).dropDuplicates(["draw"])
    sharded_df = sampled_df.withColumn(
        "shard", pmod(xxhash64("draw"), lit(config.shards))
    )
    ranked_df = sharded_df.withColumn(
        "turn", row_number().over(Window.partitionBy("shard").orderBy("draw"))
    )
    return ranked_df.filter(col("turn") <= config.max_examples // config.shards).drop(
        "turn"
    )


def _featurize_examples(examples: DataFrame, featurize: Featurizer) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            matrix = featurize(batch["text"])
            offsets = lengths_to_offsets(
                np.bincount(matrix.row, minlength=matrix.n_rows)
            )
            features = to_binary_array(matrix.feature.astype(np.int32), offsets)
            values = to_binary_array(matrix.value.astype(np.float32), offsets)
            yield batch.drop_columns("text").append_column(
                "features", features
            ).append_column("values", values)

    schema = "shard bigint, draw double, target array<double>, features binary, values binary"
    return examples.select("shard", "draw", "target", "text").mapInArrow(
        encode_partition, schema
    )


def _unpack_examples(
    examples: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened feature indices, row offsets and target matrix of the encoded examples."""
    return *flatten_column(examples["features"], np.int32), pc.list_flatten(
        examples["target"]
    ).to_numpy().reshape(len(examples), -1)


def _emit_class_feature_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a packed key for each observed (class, feature) pair, with the class in the high bits."""
    for batch in rebatch_by_bytes(batches, "features", 16 * BATCH_BYTES):
        features, offsets, targets = _unpack_examples(batch)
        for label in np.flatnonzero(targets.any(axis=0)):
            feature_counts = np.bincount(
                features[np.repeat(targets[:, label] > 0, np.diff(offsets))]
            )
            yield pa.record_batch(
                {"cell": label << FEATURE_BITS | np.flatnonzero(feature_counts)}
            )


def _run_epoch(
    shard: pa.Table, broadcast_state: Broadcast, config: TrainingConfig
) -> pa.Table:
    """Train for one epoch on a shard and return the state deltas for each updated weight."""
    weight_labels, weight_features, initial_state = broadcast_state.value
    linear_accum, squared_accum = state = initial_state.copy()
    (features, offsets, targets), values = (
        _unpack_examples(shard),
        flatten_column(shard["values"], np.float32)[0],
    )
    order = np.argsort(shard["draw"].to_numpy())
    for start in range(0, len(order), config.batch_rows):
        batch = order[start : start + config.batch_rows]
        sizes = offsets[batch + 1] - offsets[batch]
        entry_indices = ranges(offsets[batch], sizes)
        active_features, local_features = np.unique(
            features[entry_indices], return_inverse=True
        )
        inputs = SparseRows(
            len(batch), lengths_to_row_ids(sizes), local_features, values[entry_indices]
        )
        feature_to_local = np.full(N_FEATURES, -1, np.int32)
        feature_to_local[active_features] = np.arange(len(active_features))
        weight_indices = np.flatnonzero(feature_to_local[weight_features] >= 0)
        old_squared = squared_accum[weight_indices]
        weight_values = config.weights(linear_accum[weight_indices], old_squared)
        weights = SparseRows(
            targets.shape[1],
            weight_labels[weight_indices],
            feature_to_local[weight_features[weight_indices]],
            weight_values,
        )
        errors = (
            softmax(inputs.times(weights.lines(len(active_features)))) - targets[batch]
        )
        class_grads = (
            np.bincount(
                local_features, inputs.value * error[inputs.row], len(active_features)
            )
            for error in errors.T
        )
        gradient = np.concatenate(
            [
                class_grad[weights.feature[span]]
                for class_grad, span in zip(class_grads, weights.spans())
            ]
        )
        squared_accum[weight_indices] = new_squared = old_squared + gradient**2
        linear_accum[weight_indices] += (
            gradient
            - (np.sqrt(new_squared) - np.sqrt(old_squared))
            / config.alpha
            * weight_values
        )
    deltas = state - initial_state
    updated_indices = np.flatnonzero(deltas.any(axis=0))
    return pa.table(
        {
            "weight": updated_indices,
            "pull": deltas[0, updated_indices],
            "square": deltas[1, updated_indices],
        }
    )


def fit(
    examples: DataFrame, featurize: Featurizer, n_classes: int, config: TrainingConfig
) -> SparseRows:
    """Fit the model and return its nonzero weights, one row per class.

    ``examples`` comes from ``sample_training_examples`` and must contain ``text`` and ``target`` class probabilities.
    """
    sc = examples.sparkSession.sparkContext
    with cached(
        _featurize_examples(examples, featurize).repartition(config.shards, "shard")
    ) as encoded_df:

        def compute_state_deltas(broadcast_state: Broadcast) -> pa.Table:
            schema = "weight bigint, pull float, square float"
            deltas_df = encoded_df.groupBy("shard").applyInArrow(
                lambda shard: _run_epoch(shard, broadcast_state, config), schema
            )
            return (
                deltas_df.groupBy("weight")
                .agg(F.sum("pull"), F.sum("square"))
                .toArrow()
            )

        cell_keys = np.sort(
            encoded_df.mapInArrow(_emit_class_feature_keys, "cell bigint")
            .distinct()
            .toArrow()["cell"]
            .to_numpy()
        )
        weight_labels, weight_features = (
            array.astype(np.int32) for array in np.divmod(cell_keys, N_FEATURES)
        )
        state = np.zeros((2, len(cell_keys)), np.float32)
        for _ in range(config.epochs):
            broadcast_state = sc.broadcast((weight_labels, weight_features, state))
            weight_indices, *delta_sums = (
                column.to_numpy()
                for column in compute_state_deltas(broadcast_state).columns
            )
            broadcast_state.unpersist()
            state[:, weight_indices] += np.array(delta_sums) / config.shards
    weights = config.weights(*state)
    return SparseRows(
        n_classes,
        *(array[weights != 0] for array in (weight_labels, weight_features, weights)),
    )


def predict_logits(
    spark: SparkSession, text: Column, featurize: Featurizer, weights: SparseRows
) -> Column:
    """Return an array column of class logits. ``text`` must be non-null, valid UTF-8."""
    broadcast_weights = spark.sparkContext.broadcast(astuple(weights))

    def compute_logits(texts: pa.Array) -> pa.Array:
        model = SparseRows(*broadcast_weights.value)
        chunk_logits = [
            featurize(texts[chunk]).times(model.lines()).ravel()
            for chunk in slice_by_bytes(texts, BATCH_BYTES)
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * model.n_rows,
            np.concatenate([[], *chunk_logits]),
        )

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on the result.
    return arrow_udf(compute_logits, "array<double>").asNondeterministic()(text)
