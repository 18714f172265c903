"""Persistent cache of immutable weather service responses, so that backfills do not have to refetch them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, struct

from fairweather.operators import responses
from fairweather.operators.dedup import keep_first_per_key
from fairweather.operators.joins import lookup, bloom_filter_by_key
from fairweather.operators.responses import REQUEST_KEY
from fairweather.session import cached, run_concurrently
from fairweather.sources.tables import Table

REQUEST_SCHEMA = "request_kind string, query_city string, target_date date"
_CALL_SCHEMA = f"response_id bigint, {REQUEST_SCHEMA}"
_ENTRY_SCHEMA = f"{_CALL_SCHEMA}, fetched_at timestamp_ntz, body string"


def _build_request_key() -> Column:
    """Build a null-safe join key as a struct, so that location requests match despite their null dates."""
    return struct(*REQUEST_KEY).alias("request")


def _select_entry_ids(entries: DataFrame) -> DataFrame:
    return entries.select(_build_request_key(), col("response_id").alias("entry_id"))


class ResponseCache:
    """Cache ``entries`` and a log of all ``calls``, stored under ``root`` and partitioned by month of the target date.

    City locations and historical weather do not change, so entries never expire. Current weather and failed calls
    are never cached.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.entries = Table(
            spark,
            f"{root}/entries",
            _ENTRY_SCHEMA,
            REQUEST_KEY,
            "target_date",
            compression="zstd",
        )
        self.calls = Table(
            spark, f"{root}/calls", _CALL_SCHEMA, ["response_id"], "target_date"
        )

    def load(self, landed: DataFrame) -> None:
        """Cache the first successful response to each request, ordered by ``response_id``. Idempotent.

        A later call never replaces an entry, but an earlier call that arrives late does, so the result does not
        depend on batch boundaries.
        """
        with cached(responses.get_cacheable_calls(landed), fill=False) as calls:
            periods = self.calls.periods_of(calls)
            run_concurrently(
                landed.sparkSession,
                lambda: self.calls.insert_new(
                    self.calls.conformed(calls).distinct(), periods
                ),
                lambda: self._keep(
                    keep_first_per_key(
                        calls.filter("is_good"), REQUEST_KEY, ["response_id"]
                    ),
                    periods,
                ),
            )

    def _keep(self, candidates: DataFrame, periods: list[str]) -> None:
        existing_ids = _select_entry_ids(self.entries.read_to_write(periods))
        joined = (
            candidates.select("*", _build_request_key())
            .join(existing_ids, "request", "left")
            .drop("request")
        )
        self.entries.append(joined.filter("entry_id IS NULL"))
        if not (earlier_responses := joined.filter("response_id < entry_id")).isEmpty():
            self.entries.upsert(earlier_responses)

    def savings(self) -> DataFrame:
        """Return each entry with its request's total calls (``n_calls``) and the calls made after it (``n_saved``)."""
        entries = self.entries.read()
        calls = self.calls.read().select(_build_request_key(), "response_id")
        counts = (
            lookup(calls, _select_entry_ids(entries), ["request"])
            .groupBy("entry_id")
            .agg(
                count("*").alias("n_calls"),
                count_if(col("response_id") > col("entry_id")).alias("n_saved"),
            )
        )
        return entries.join(
            counts.withColumnRenamed("entry_id", "response_id"), "response_id"
        )

    def answer(self, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Look up the distinct ``requests``, and return the matching entries (hits) and the requests to fetch (misses).

        Only the requested month partitions are read, and a Bloom filter drops most unneeded response bodies before
        the shuffle.
        """
        request_keys = (
            responses.normalize_requests(requests).select(*REQUEST_KEY).distinct()
        )
        entries = bloom_filter_by_key(
            self.entries.read(self.entries.periods_of(request_keys)),
            request_keys,
            REQUEST_KEY,
        )
        request_keys = request_keys.select("*", _build_request_key())
        entries = entries.select("*", _build_request_key())
        hits = entries.join(request_keys, "request", "left_semi")
        misses = request_keys.join(entries, "request", "left_anti")
        return hits.drop("request"), misses.drop("request")
