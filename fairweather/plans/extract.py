"""Extract job: convert landed weather API responses into dated snapshots."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fairweather.days import ALL_DAYS, Days
from fairweather.operators import responses
from fairweather.schemas import HISTORICAL, REALTIME, SOURCES
from fairweather.session import cached, run_concurrently
from fairweather.sources.files import write_csv
from fairweather.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)

_REQUEST_KINDS = {HISTORICAL: ("geocode", "historical"), REALTIME: ("current",)}


@dataclass(frozen=True)
class CallCounts:
    """Counts of the distinct API calls processed in a run, by outcome."""

    ok: int = 0
    subscription_required: int = 0
    error: int = 0


def run_extract(
    landed_df: DataFrame,
    raw_store: SnapshotStore,
    sources: Sequence[str] = SOURCES,
    days: Days = ALL_DAYS,
    days_back: int = responses.LOOKBACK_DAYS,
    reports: str | None = None,
) -> CallCounts:
    """Write one snapshot per source and fetch date in ``days``, and return the API call counts by outcome.

    A rerun overwrites the dates it owns (see ``Days.owned``), even those with no records, and leaves others unchanged.
    If a ``reports`` directory is given, the counts are also written there per day and request kind.
    """
    request_kinds = [kind for source in sources for kind in _REQUEST_KINDS[source]]
    filtered_df = landed_df.filter(
        col("request_kind").isin(request_kinds)
        & days.contains(col("fetched_at").cast("date"))
    )
    with cached(responses.parse_responses(filtered_df), fill=False) as parsed_df:
        calls = responses.calls(parsed_df)
        outcome_counts = Counter()
        fetch_days = {kind: set() for kind in request_kinds}
        for outcome, kind, day, n_calls in (
            calls.groupBy("outcome", "request_kind", "snapshot_date").count().collect()
        ):
            outcome_counts[outcome] += n_calls
            fetch_days[kind].add(day)

        def write_snapshots(source: str) -> None:
            if source == HISTORICAL:
                records = responses.extract_historical_records(parsed_df, days_back)
            else:
                records = responses.extract_realtime_records(parsed_df)
            input_days = set().union(
                *(fetch_days[kind] for kind in _REQUEST_KINDS[source])
            )
            raw_store.write(
                records,
                source,
                replacing=days.owned(raw_store.written_days(source), input_days),
            )

        run_concurrently(
            raw_store.spark,
            *(partial(write_snapshots, source) for source in set(sources)),
        )
        if reports:
            write_csv(responses.service_health(calls), f"{reports}/service_health.csv")
    call_counts = CallCounts(**outcome_counts)
    log.info(
        "Extracted %s snapshots to %s: %s",
        " and ".join(sources),
        raw_store.root,
        call_counts,
    )
    return call_counts
