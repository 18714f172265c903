"""Display labels and colours for scores."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit, when

from fairweather.functions.numeric import nan_to_null, round_half_even

MAX_SCORE = 100
EXCELLENT_THRESHOLD = 80
ACCEPTABLE_THRESHOLD = 50

# Labels keyed by their minimum score.
CATEGORIES = {0: "Mauvais", 35: "Moyen", 50: "Bon", 65: "Très bon", 80: "Excellent"}
ADVICE = {
    0: "Période à éviter",
    50: "Période acceptable",
    65: "Bonne période",
    80: "Excellente période",
}
COLORS = {0: "red", 60: "orange", 70: "lightgreen", 80: "darkgreen"}


def _score_to_label(score: Column, labels: Mapping[int, str]) -> Column:
    highest, *middle, lowest = sorted(labels, reverse=True)
    label = when(score >= highest, labels[highest])
    for threshold in middle:
        label = label.when(score >= threshold, labels[threshold])
    return label.otherwise(labels[lowest])


def score_category(score: Column) -> Column:
    """Map a score to one of five quality categories. Null and NaN map to the lowest."""
    return _score_to_label(nan_to_null(score), CATEGORIES)


def travel_advice(score: Column) -> Column:
    """Map a score to one of four travel advice labels. Null and NaN map to the most cautious."""
    return _score_to_label(nan_to_null(score), ADVICE)


def score_color(score: Column) -> Column:
    """Map a score to a bar chart colour. Null and NaN are treated as ``MAX_SCORE``, so they map to the darkest."""
    return _score_to_label(coalesce(nan_to_null(score), lit(MAX_SCORE)), COLORS)


def score_text(score: Column, decimals: int = 1) -> Column:
    """Format a score for display, e.g. ``81.0/100``."""
    return when(
        score.isNotNull(),
        format_string(f"%.{decimals}f/{MAX_SCORE}", round_half_even(score, decimals)),
    )
