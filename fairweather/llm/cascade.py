"""Quality filters applied as a short-circuit cascade, ordered by rejections per unit of cost.

The order affects the run time and which rule a rejection is attributed to, but never whether a document is kept.
All rules use built-in Spark functions and run in the JVM.
"""

import time
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from fairweather.llm.signals import TextSignals, compute_text_signals
from fairweather.session import cached

SAMPLE_ROWS = 2_000
# Lower bound on a rule's cost, as a fraction of the baseline scan time. Timings below this are noise.
_MIN_RULE_COST = 0.05


def base_rules(signals: TextSignals) -> dict[str, Column]:
    """Return the two rules every cascade should include. Like all rules, they are true for documents to reject."""
    return {
        "too_short": signals.n_words < 10,
        "repeated_phrases": 100 * signals.n_repeat_words > 20 * signals.n_words,
    }


def standard_rules(signals: TextSignals | None = None) -> dict[str, Column]:
    """Return the rules for prose in languages with space-separated words, keyed by name."""
    signals = signals or compute_text_signals()
    return base_rules(signals) | {
        "odd_word_length": ~try_divide(signals.word_chars, signals.n_words).between(
            2, 20
        ),
        "many_symbols": 4 * signals.n_symbols > signals.n_words,
        "repeated_lines": 2 * signals.n_dup_lines > signals.n_lines,
        "stuttering": 3 * signals.n_stutters > signals.n_words,
        "few_letters": 2 * signals.n_non_letters > signals.word_chars,
        "shouting": 3 * signals.n_capitals > signals.word_chars,
    }


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its cost in ``seconds`` on the sample and the fraction of its input it ``rejects``."""

    name: str
    seconds: float
    rejects: float


def order_rules(
    costs: Mapping[str, float], outcome_counts: Mapping[frozenset[str], int]
) -> list[CascadeStep]:
    """Order rules by rejections per unit of cost, given how many sample rows fail each combination of rules.

    Each rule is scored on the rows that pass all earlier rules, so a redundant rule goes last.
    Ties are broken by lower cost, then by name.
    """
    steps, remaining_costs, remaining_outcomes = [], dict(costs), dict(outcome_counts)
    while remaining_costs:
        reject_counts = Counter()
        for failed_rules, n_rows in remaining_outcomes.items():
            reject_counts.update(dict.fromkeys(failed_rules, n_rows))
        *_, best_rule = min(
            (-reject_counts[name] / cost, cost, name)
            for name, cost in remaining_costs.items()
        )
        steps.append(
            CascadeStep(
                best_rule,
                remaining_costs.pop(best_rule),
                reject_counts[best_rule] / max(1, sum(remaining_outcomes.values())),
            )
        )
        remaining_outcomes = {
            failed_rules: n_rows
            for failed_rules, n_rows in remaining_outcomes.items()
            if best_rule not in failed_rules
        }
    return steps


def sample_documents(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Return a uniform random sample of about ``sample_rows`` rows from ``docs``."""
    return docs.sample(min(1.0, sample_rows / max(1, docs.count())), seed=0)


def plan_cascade(sample: DataFrame, rules: Mapping[str, Column]) -> list[CascadeStep]:
    """Measure each rule's cost and selectivity on a bounded ``sample``, and order the rules accordingly.

    A rule's cost is the time to evaluate it on the cached sample, minus the time of a baseline scan. The sample
    is cached in a single partition so that scheduling overhead does not dominate the timing.
    """
    with cached(sample.repartition(1)) as sample_df:

        def time_condition(condition: Column) -> float:
            count_df = sample_df.agg(count_if(condition))
            start_time = time.perf_counter()
            count_df.collect()
            return time.perf_counter() - start_time

        # This pass also warms up every rule's code before timing starts.
        failed_rules = array_compact(
            array(*(when(condition, name) for name, condition in rules.items()))
        )
        outcome_counts = (
            sample_df.select(failed_rules.alias("failed"))
            .groupBy("failed")
            .count()
            .collect()
        )
        baseline = min(time_condition(col("text").isNull()) for _ in range(2))
        costs = {
            name: max(time_condition(condition) - baseline, _MIN_RULE_COST * baseline)
            for name, condition in rules.items()
        }
    return order_rules(
        costs, {frozenset(names): n_rows for names, n_rows in outcome_counts}
    )


def first_rejecting_rule(
    rules: Mapping[str, Column], steps: list[CascadeStep]
) -> Column:
    """Return the name of the first step whose rule is true, or null. Later rules are not evaluated."""
    return coalesce(
        *(when(rules[step.name], step.name) for step in steps), lit(None).cast("string")
    )


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add ``kept`` and ``rejected_by`` columns by applying a cascade of ``rules`` planned on ``sample``.

    The defaults are ``standard_rules()`` and ``sample_documents(docs)``. If a document fails several rules,
    ``rejected_by`` names the first in the cascade. The order depends on timings, so this may differ between runs.

    Each row is evaluated independently on its full text, so null ids and duplicate rows need no special handling.
    A rule that returns null does not reject, nor does a standard rule exactly at its threshold. Null, empty and
    blank texts count as too short. Other columns pass through, unless they share a name with an added column.
    Empty input returns no rows.
    """
    rules = standard_rules() if rules is None else rules
    steps = plan_cascade(sample_documents(docs) if sample is None else sample, rules)
    # The explode stops Spark from re-evaluating the cascade for a downstream filter on its result.
    labelled_df = docs.withColumn(
        "rejected_by", explode(array(first_rejecting_rule(rules, steps)))
    )
    return labelled_df.withColumn("kept", col("rejected_by").isNull())
