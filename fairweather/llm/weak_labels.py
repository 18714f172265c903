"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions each vote a document good or bad, or abstain. Expectation-maximisation (Dawid and
Skene, 1979) estimates their accuracies from their agreement across the corpus. The resulting soft labels
train a linear classifier on hashed features, which scores text without the labelling functions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, getbit, lit, when, xxhash64

from fairweather.llm.documents import (
    WORD_PATTERN,
    nest_document,
    valid_utf8_text,
    text_or_empty,
    unnest_document,
    split_words,
)
from fairweather.llm.features import (
    SparseRows,
    encode_cell_keys,
    to_code_points,
    count_cell_keys,
    count_ngrams,
    sum_sparse_rows,
)
from fairweather.llm.ftrl import (
    TrainingConfig,
    sample_training_examples,
    fit,
    predict_logits,
)
from fairweather.llm.hashing import mix64, hash_shingles, hash_words
from fairweather.llm.model_files import load_model, save_model
from fairweather.llm.ragged import lengths_to_row_ids, find_run_offsets
from fairweather.llm.scratch import materialize
from fairweather.llm.signals import TextSignals, compute_text_signals
from fairweather.session import frees_scratch

# Limits the size of the vote pattern table, which has one row per observed combination of votes.
MAX_LABELLING_FUNCTIONS = 20
_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that votes good or bad when the ``fires`` predicate holds for a document, and otherwise abstains."""

    name: str
    says_good: bool
    fires: Callable[[TextSignals], Column]


# The additive constants smooth the ratios, so a few symbols in a very short text do not trigger a rule.
STANDARD_LABELLING_FUNCTIONS = (
    LabellingFunction(
        "many_symbols",
        False,
        lambda signals: 10 * signals.n_symbols > signals.n_words + 20,
    ),
    LabellingFunction(
        "bare_marks",
        False,
        lambda signals: 8 * signals.n_bare_marks > signals.n_words + 16,
    ),
    LabellingFunction(
        "few_letters",
        False,
        lambda signals: 10 * signals.n_non_letters > signals.word_chars + 400,
    ),
    LabellingFunction(
        "shouting",
        False,
        lambda signals: 4 * signals.n_capitals > signals.word_chars + 40,
    ),
    LabellingFunction(
        "exclaiming",
        False,
        lambda signals: 4 * signals.n_exclamations > signals.n_words + 8,
    ),
    LabellingFunction(
        "stuttering",
        False,
        lambda signals: 5 * signals.n_stutters > signals.n_words + 5,
    ),
    LabellingFunction(
        "repeated_lines",
        False,
        lambda signals: 5 * signals.n_dup_lines > 2 * signals.n_lines,
    ),
    # Vocabulary size grows roughly as a power of text length (Heaps' law).
    LabellingFunction(
        "small_vocabulary",
        False,
        lambda signals: signals.n_distinct_words < 0.8 * F.pow(signals.n_words, 0.88),
    ),
    LabellingFunction(
        "varied_vocabulary",
        True,
        lambda signals: signals.n_distinct_words >= F.pow(signals.n_words, 0.88),
    ),
    LabellingFunction(
        "mostly_letters",
        True,
        lambda signals: 16 * signals.n_non_letters < signals.word_chars + 64,
    ),
    LabellingFunction(
        "finished_lines",
        True,
        lambda signals: 10 * signals.n_finished_lines > 8 * signals.n_lines,
    ),
)


def with_votes(
    docs: DataFrame, labelling_functions: Sequence[LabellingFunction]
) -> DataFrame:
    """Add ``votes``, a bitmask of the labelling functions that fire. Each signal is computed only once."""
    with_words = docs.select(
        nest_document(), "text", split_words(text_or_empty()).alias("words")
    )
    signal_exprs = vars(compute_text_signals(col("words")))
    with_signals = with_words.withColumns(signal_exprs)
    signal_cols = TextSignals(**{name: col(name) for name in signal_exprs})
    bits = (
        when(lf.fires(signal_cols), 1 << bit).otherwise(0)
        for bit, lf in enumerate(labelling_functions)
    )
    return unnest_document(with_signals, votes=sum(bits, lit(0)))


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each labelling function's firing rate on good and bad ones."""

    prior: float
    on_good: np.ndarray
    on_bad: np.ndarray

    @classmethod
    def estimate(
        cls, votes: np.ndarray, counts: np.ndarray, says_good: Sequence[bool]
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation over the distinct ``votes`` and their document ``counts``.

        Documents with any negative vote are initialised as bad. Each labelling function gets pseudo-counts of ten
        documents per class, biased towards its declared polarity, to resolve what the data leave undetermined.
        """
        says_good = np.array(says_good, bool)
        fired = votes[:, None] >> np.arange(len(says_good)) & 1
        p_good = np.where(fired[:, ~says_good].any(axis=1), 0.05, 0.95)
        good_pseudocounts = np.where(says_good, 9, 0.1)
        bad_pseudocounts = np.where(says_good, 5, 3)
        for _ in range(_MAX_ITERATIONS):
            good_counts = counts * p_good
            bad_counts = counts * (1 - p_good)
            model = cls(
                (good_counts.sum() + 1) / (counts.sum() + 2),
                (good_counts @ fired + good_pseudocounts) / (good_counts.sum() + 10),
                (bad_counts @ fired + bad_pseudocounts) / (bad_counts.sum() + 10),
            )
            bias, weights = model.log_odds()
            prev_p_good = p_good
            p_good = 1 / (1 + np.exp(-(bias + fired @ weights)))
            if np.abs(p_good - prev_p_good).max(initial=0) < _CONVERGENCE_TOLERANCE:
                break
        return model

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the log-odds of being good when all labelling functions abstain, and the weight each vote adds."""
        abstain_log_ratio = np.log((1 - self.on_good) / (1 - self.on_bad))
        return (
            np.log(self.prior / (1 - self.prior)) + abstain_log_ratio.sum(),
            np.log(self.on_good / self.on_bad) - abstain_log_ratio,
        )

    def good_when_fired(self) -> np.ndarray:
        """Return, for each labelling function, the probability that a document is good given that it fires."""
        return (
            self.prior
            * self.on_good
            / (self.prior * self.on_good + (1 - self.prior) * self.on_bad)
        )

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good given its ``votes``."""
        bias, weights = self.log_odds()
        terms = (
            getbit(votes, lit(bit)) * float(weight)
            for bit, weight in enumerate(weights)
        )
        return 1 / (1 + exp(-sum(terms, lit(float(bias)))))


def _build_char_shape_table() -> np.ndarray:
    """Map ASCII letters and digits to ``a``, ``A`` or ``0``, other ASCII to itself, and all non-ASCII to ``a``."""
    shapes = np.append(np.arange(128, dtype=np.uint32), np.uint32(ord("a")))
    for first, last in ("az", "AZ", "09"):
        shapes[ord(first) : ord(last) + 1] = ord(first)
    return shapes


def quality_features(texts: pa.Array) -> SparseRows:
    """Extract three groups of hashed features from each text: words, character shape 3-grams and repetition.

    Repetition is the fraction of word bigrams that occur once, twice, up to four times and so on. Within each
    group, a feature's value is the square root of its relative frequency, which normalises for text length.
    """
    n_rows = len(texts)

    def hash_to_cell_keys(row_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return encode_cell_keys(
            row_ids, mix64(values.astype(np.uint64, copy=False)).astype(np.uint32)
        )

    word_hashes, n_words = hash_words(texts)
    bigrams, n_bigrams = hash_shingles(word_hashes, n_words, 2)
    # Pack the row id into the top bits of each bigram hash, so one sort groups equal bigrams within each text.
    bigrams = np.sort(
        lengths_to_row_ids(n_bigrams).astype(np.uint64) << np.uint64(48)
        | bigrams >> np.uint64(16)
    )
    counts = np.diff(find_run_offsets(bigrams))
    repetition = count_cell_keys(
        n_rows,
        hash_to_cell_keys(
            lengths_to_row_ids(n_bigrams),
            np.repeat(np.ceil(np.log2(np.minimum(counts, 16))) + 1, counts),
        ),
    )
    code_points, offsets = to_code_points(texts)
    shape_ngrams = count_ngrams(
        _build_char_shape_table().take(code_points, mode="clip"), offsets, (3,)
    )
    feature_groups = (
        count_cell_keys(
            n_rows, hash_to_cell_keys(lengths_to_row_ids(n_words), word_hashes)
        ),
        shape_ngrams,
        repetition,
    )
    return sum_sparse_rows(
        [group.unit_length(np.sqrt(group.value)) for group in feature_groups]
    )


@dataclass(frozen=True)
class QualityModel:
    """Classifier ``weights`` for the bad and good classes, and the labelling functions' estimated ``accuracies``."""

    weights: np.ndarray
    accuracies: dict[str, float]

    @classmethod
    @frees_scratch
    def train(
        cls,
        docs: DataFrame,
        labelling_functions: Sequence[LabellingFunction] = STANDARD_LABELLING_FUNCTIONS,
        config: TrainingConfig = TrainingConfig(),
    ) -> "QualityModel":
        """Train on the rows whose ``text`` contains at least one word.

        The label model is estimated from the votes on all such rows, and the classifier is fitted on at most
        ``config.max_examples``. Texts are deduplicated in both steps, so heavily duplicated documents cannot
        dominate. With no such rows, the classifier is uninformative.
        """
        if not 0 < len(labelling_functions) <= MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"There must be between 1 and {MAX_LABELLING_FUNCTIONS} labellers."
            )
        texts = docs.filter(col("text").rlike(WORD_PATTERN)).select(
            valid_utf8_text().alias("text")
        )
        deduplicated = (
            with_votes(texts, labelling_functions)
            .select("votes", xxhash64("text"))
            .distinct()
        )
        votes, counts = (
            column.to_numpy()
            for column in deduplicated.groupBy("votes").count().toArrow().columns
        )
        label_model = LabelModel.estimate(
            votes, counts, [lf.says_good for lf in labelling_functions]
        )

        sample = materialize(
            with_votes(sample_training_examples(texts, config), labelling_functions)
        )
        p_good = label_model.posterior(col("votes"))
        weights = fit(
            sample.withColumn("target", array(1 - p_good, p_good)),
            quality_features,
            2,
            config,
        )
        lf_probabilities = zip(
            labelling_functions, label_model.good_when_fired().tolist(), strict=True
        )
        accuracies = {
            lf.name: prob if lf.says_good else 1 - prob for lf, prob in lf_probabilities
        }
        return cls(np.stack(list(weights.lines())), accuracies)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to the directory ``path``, which must not already exist."""
        save_model(spark, path, "quality", [self.weights], accuracies=self.accuracies)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        [weights], metadata = load_model(spark, path, "quality")
        return cls(weights, metadata["accuracies"])

    def predict(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is good, and ``kept``, true if ``score >= min_score``.

        Null, empty or blank text scores 0, and an uninformative classifier scores all other text 0.5. Rows are
        scored independently, so duplicates and nulls in other columns need no special handling. Other columns
        pass through unless their names collide with the added ones. Empty input returns no rows.
        """
        log_odds_weights = SparseRows.of(np.diff(self.weights, axis=0))
        logits = predict_logits(
            docs.sparkSession, valid_utf8_text(), quality_features, log_odds_weights
        )
        scored = docs.select(
            nest_document(),
            text_or_empty().rlike(WORD_PATTERN).alias("has_word"),
            logits.alias("logits"),
        )
        score = when(col("has_word"), 1 / (1 + exp(-col("logits")[0]))).otherwise(0.0)
        return unnest_document(scored, score=score, kept=score >= min_score)
