"""Language identification by logistic regression on the TF-IDF of character n-grams, with calibrated scores."""

import logging
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    exp,
    lit,
    regexp_count,
    when,
)

from fairweather.llm.documents import (
    nest_document,
    valid_utf8_text,
    unnest_document,
    deterministic_uniform,
)
from fairweather.llm.features import (
    BATCH_BYTES,
    N_FEATURES,
    SparseRows,
    to_code_points,
    count_ngrams,
)
from fairweather.llm.ftrl import (
    Featurizer,
    TrainingConfig,
    sample_training_examples,
    fit,
    predict_logits,
    softmax,
)
from fairweather.llm.model_files import load_model, save_model
from fairweather.llm.ragged import (
    lengths_to_row_ids,
    rebatch_by_bytes,
    find_run_offsets,
)
from fairweather.llm.scratch import materialize
from fairweather.session import frees_scratch

log = logging.getLogger(__name__)

UNDETERMINED = "und"
_NGRAM_ORDERS = (1, 2, 3)
_CALIBRATION_FRACTION = 0.2
_TEMPERATURE_BOUNDS = (0.05, 20.0)
# A language's script is defined as the 128-code-point pages that each hold at least this share of its characters.
_PAGE_BITS, _LEAST_PAGE_SHARE = 7, 0.001


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _is_ascii_non_letter(code_points: np.ndarray) -> np.ndarray:
    return (code_points < ord("a")) | ((code_points > ord("z")) & (code_points < 0x80))


def count_char_ngrams(texts: pa.Array) -> SparseRows:
    """Count lowercased character 1- to 3-grams. ASCII non-letters carry no language signal and become spaces."""
    code_points, offsets = to_code_points(pc.utf8_lower(texts))
    return count_ngrams(
        np.where(_is_ascii_non_letter(code_points), np.uint32(ord(" ")), code_points),
        offsets,
        _NGRAM_ORDERS,
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency in a partition. Index ``N_FEATURES`` holds the total document count."""
    counts = np.zeros(N_FEATURES + 1, np.int64)
    for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
        np.add.at(counts, count_char_ngrams(batch["text"]).feature, 1)
        counts[N_FEATURES] += len(batch)
    seen_features = np.flatnonzero(counts)
    yield pa.record_batch(
        {"feature": seen_features, "documents": counts[seen_features]}
    )


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every feature over all rows of ``texts``."""
    partial_counts = texts.select("text").mapInArrow(
        _count_document_frequencies, "feature bigint, documents bigint"
    )
    features, doc_frequencies = (
        partial_counts.groupBy("feature").sum("documents").toArrow().columns
    )
    counts = np.zeros(N_FEATURES + 1)
    counts[features.to_numpy()] = doc_frequencies.to_numpy()
    return (np.log((1 + counts[N_FEATURES]) / (1 + counts[:N_FEATURES])) + 1).astype(
        np.float32
    )


def _make_tfidf_featurizer(spark: SparkSession, idf: np.ndarray) -> Featurizer:
    idf_broadcast = spark.sparkContext.broadcast(idf)

    def featurize(texts: pa.Array) -> SparseRows:
        counts = count_char_ngrams(texts)
        return counts.unit_length(
            counts.value * idf_broadcast.value.take(counts.feature)
        )

    return featurize


def _count_unicode_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
        code_points, offsets = to_code_points(pc.ascii_lower(batch["text"]))
        row_page_keys = (
            lengths_to_row_ids(np.diff(offsets)) << 32 | code_points >> _PAGE_BITS
        )
        unique_keys, counts = np.unique(
            row_page_keys[~_is_ascii_non_letter(code_points)], return_counts=True
        )
        yield pa.record_batch(
            {
                "lang": batch["lang"].take(unique_keys >> 32),
                "page": unique_keys & 0xFFFFFFFF,
                "n": counts,
            }
        )


def _detect_script_ranges(sample: DataFrame) -> str:
    """Return regex character class ranges that cover the scripts of all languages in the sample."""
    grouped = sample.mapInArrow(
        _count_unicode_pages, "lang string, page bigint, n bigint"
    ).groupBy("lang", "page")
    shares = grouped.agg(
        (F.sum("n") / F.sum(F.sum("n")).over(Window.partitionBy("lang"))).alias("share")
    )
    frequent_pages = (
        shares.filter(col("share") >= _LEAST_PAGE_SHARE).select("page").distinct()
    )
    pages = np.sort(frequent_pages.toArrow()["page"].to_numpy())
    page_ranges = (
        (pages[start], pages[stop - 1] + 1)
        for start, stop in pairwise(find_run_offsets(pages - pages.argsort()))
    )
    return "".join(
        rf"\x{{{low << _PAGE_BITS:X}}}-\x{{{(high << _PAGE_BITS) - 1:X}}}"
        for low, high in page_ranges
    )


def calibrate_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that maximizes the likelihood of held-out ``labels``, or 1 if there are none.

    Labels are smoothed with one uniform pseudo-observation, or a perfectly classified sample would push scores to 1.
    The loss is convex in the inverse temperature, so the minimum is found by bisection on its gradient.
    """
    n_rows, n_classes = logits.shape
    if not n_rows:
        return 1.0
    targets = (n_rows * np.eye(n_classes)[labels] + 1 / n_classes) / (n_rows + 1)
    low, high = _TEMPERATURE_BOUNDS
    while high / low > 1.0001:
        mid = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return low


@dataclass(frozen=True)
class LanguageModel:
    """A linear TF-IDF classifier with one row of ``weights`` per language, and the ``scripts`` the languages use."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: SparseRows
    temperature: float
    scripts: str

    @classmethod
    @frees_scratch
    def train(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` of the rows that contain a letter and have a non-null language.

        Document frequencies are computed over all such rows. The weights are fitted on 80% of a sample of
        at most ``config.max_examples`` distinct rows, and the temperature on the remaining 20%. If no row
        qualifies, the model has no languages.
        """
        spark = docs.sparkSession
        labelled = docs.filter(col("lang").isNotNull() & _has_letter())
        labelled = labelled.select(
            valid_utf8_text().alias("text"), col("lang").cast("string")
        )
        idf = compute_idf(labelled)
        sample = materialize(sample_training_examples(labelled, config))
        # Keep each language's first example in the training split, so that every sampled language is learned.
        first_draws = dict(sample.groupBy("lang").min("draw").collect())
        languages = tuple(sorted(first_draws))
        if not languages:
            return cls(
                languages, idf, SparseRows.of(np.zeros((0, N_FEATURES))), 1.0, ""
            )
        is_held_out = (
            deterministic_uniform("draw", "lang") < _CALIBRATION_FRACTION
        ) & ~col("draw").isin(*first_draws.values())
        target = array(
            *((col("lang") == language).cast("double") for language in languages)
        )
        featurize = _make_tfidf_featurizer(spark, idf)
        weights = fit(
            sample.filter(~is_held_out).withColumn("target", target),
            featurize,
            len(languages),
            config,
        )

        held_out = sample.filter(is_held_out).select(
            "draw", "lang", predict_logits(spark, col("text"), featurize, weights)
        )
        rows = sorted(held_out.collect())
        logits = np.array([row[2] for row in rows]).reshape(len(rows), len(languages))
        labels = np.array([languages.index(row.lang) for row in rows], int)
        return cls(
            languages,
            idf,
            weights,
            calibrate_temperature(logits, labels),
            _detect_script_ranges(sample),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to ``path``, which must not exist yet."""
        metadata = {
            "languages": self.languages,
            "temperature": self.temperature,
            "scripts": self.scripts,
        }
        arrays = [self.idf, self.weights.row, self.weights.feature, self.weights.value]
        save_model(spark, path, "language", arrays, **metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        (idf, *weight_arrays), metadata = load_model(spark, path, "language")
        languages = tuple(metadata.pop("languages"))
        return cls(
            languages, idf, SparseRows(len(languages), *weight_arrays), **metadata
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its calibrated probability, ``score``, using only the full ``text``.

        A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no
        languages. Ties go to the first language in code point order. Rows are scored independently, so duplicates
        and nulls in other columns need no special handling. Other columns pass through, but existing ``lang_pred``
        and ``score`` columns are overwritten. Empty input gives no rows.
        """
        if not self.languages:
            return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
        spark = docs.sparkSession
        calibrated_weights = replace(
            self.weights, value=self.weights.value / self.temperature
        )
        logits = predict_logits(
            spark,
            valid_utf8_text(),
            _make_tfidf_featurizer(spark, self.idf),
            calibrated_weights,
        )
        scored = docs.select(
            nest_document(), _has_letter().alias("has_letter"), logits.alias("logits")
        )
        max_logit = array_max("logits")
        language = element_at(
            lit(list(self.languages)), array_position("logits", max_logit).cast("int")
        )
        score = 1 / aggregate(
            "logits", lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
        )
        return unnest_document(
            scored,
            lang_pred=when(col("has_letter"), language).otherwise(UNDETERMINED),
            score=when(col("has_letter"), score).otherwise(0.0),
        )

    def accepted(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Collection[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted to be in one of ``languages`` (default: all known), leaving them unchanged.

        Scores are relative to the known languages only, so a text is also rejected if most of its letters fall
        outside their scripts. An unknown language in a known script is rejected only if it scores below ``min_score``.

        A model with no languages cannot classify, so by default it accepts every text that contains a letter.
        """
        if languages is None and not self.languages:
            log.warning(
                "No document had a language to learn from, so only texts without letters are rejected."
            )
            return docs.filter(_has_letter())
        n_unknown_letters = regexp_count("text", lit(rf"[\p{{L}}&&[^ {self.scripts}]]"))
        is_known_script = (n_unknown_letters == 0) | (
            2 * n_unknown_letters <= regexp_count("text", lit(r"\p{L}"))
        )
        predictions = self.predict(
            docs.filter(is_known_script).select("text", nest_document())
        )
        allowed_languages = list(self.languages if languages is None else languages)
        return unnest_document(
            predictions.filter(
                col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
            )
        )
