"""Command-line interface with one subcommand per job."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fairweather.days import Days
from fairweather.functions.dates import FRENCH_MONTHS, month_name
from fairweather.functions.labels import EXCELLENT_THRESHOLD, score_text
from fairweather.functions.preference import (
    DEFAULT_PREFERENCES,
    PREFERENCE_FIELDS,
    Preferences,
)
from fairweather.operators import dashboard, snapshots, star
from fairweather.operators.cities import create_cities_df
from fairweather.operators.feed import convert_archive_to_history
from fairweather.operators.observations import parse_raw_records
from fairweather.operators.responses import LOOKBACK_DAYS
from fairweather.plans import (
    daily,
    etl,
    export,
    extract,
    load,
    morning,
    predictions,
    studies,
    transform,
    travellers,
    warehouse,
)
from fairweather.plans.history import (
    get_cold_storage_table,
    get_history_table,
    import_archive,
    archive_old_rows,
)
from fairweather.plans.response_cache import REQUEST_SCHEMA, ResponseCache
from fairweather.queries.catalog import QUERIES
from fairweather.schemas import SOURCES
from fairweather.session import build_session, cached
from fairweather.sources.catalog import BUCKETS, list_superseded_dirs
from fairweather.sources.datasets import read_dataset
from fairweather.sources.files import (
    deliver,
    read_csv,
    write_csv,
    write_json,
    write_parquet,
)
from fairweather.sources.snapshots import ARRIVAL_ORDER_COLUMNS, SnapshotStore
from fairweather.sources.tables import GRAIN_PREFIX_LENGTHS, ShardedTable, Table
from fairweather.streaming import feed, rollups
from fairweather.streaming.landing import LandingZone

Command = Callable[[SparkSession, Namespace], None]

WRITERS = {"parquet": write_parquet, "csv": write_csv, "json": write_json}


def _load_dataset(spark: SparkSession, args: Namespace, name: str) -> DataFrame:
    if args.data is None:
        raise SystemExit(f"The dataset {name} is needed: name its folder with --data.")
    return read_dataset(spark, args.data, name)


def _load_cities(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        create_cities_df(spark, args.cities)
        if args.cities
        else _load_dataset(spark, args, "cities")
    )


def _load_aliases(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return _load_dataset(spark, args, "city_aliases") if args.aliases else None


def _records(spark: SparkSession, args: Namespace) -> DataFrame:
    return parse_raw_records(_load_dataset(spark, args, "raw_observations"))


def _get_date_range(args: Namespace) -> Days:
    return Days.only(args.day) if args.day else Days(args.since, args.until)


def _show_tables(*dfs: DataFrame) -> None:
    """Print all rows of each DataFrame. Use only for results whose size is bounded by the command's arguments."""
    for df in dfs:
        df.show(df.count(), truncate=False)


def _show_preview(df: DataFrame, full_result_hint: str, n_rows: int = 20) -> None:
    """Print the first rows of a potentially large result, followed by a hint on where to find all of it."""
    df.show(n_rows, truncate=False)
    print(f"All rows: {full_result_hint}")


def run_extract(spark: SparkSession, args: Namespace) -> None:
    """Extract dated snapshots from landed API responses."""
    responses = _load_dataset(spark, args, "api_responses")
    raw_store = SnapshotStore(spark, args.raw)
    print(
        extract.run_extract(
            responses, raw_store, args.sources, _get_date_range(args), args.days_back
        )
    )


def run_cache(spark: SparkSession, args: Namespace) -> None:
    """Cache landed location and historical API responses, and report the number of calls saved."""
    cache = ResponseCache(spark, args.cache)
    cache.load(
        _load_dataset(spark, args, "api_responses").filter(
            _get_date_range(args).contains(col("fetched_at").cast("date"))
        )
    )
    totals = (F.sum(name).alias(name) for name in ("n_calls", "n_saved"))
    _show_tables(
        cache.savings()
        .groupBy("request_kind")
        .agg(count("*").alias("n_entries"), *totals)
    )


def run_ask_cache(spark: SparkSession, args: Namespace) -> None:
    """Look up requests in the cache, and write the hits and the misses that still need fetching."""
    cache_hits, cache_misses = ResponseCache(spark, args.cache).answer(
        read_csv(spark, args.requests, REQUEST_SCHEMA)
    )
    deliver({"answered": cache_hits, "to_fetch": cache_misses}, args.output)


def run_audit(spark: SparkSession, args: Namespace) -> None:
    """Check collector files for malformed JSON, and list the dates past their retention period."""
    files = SnapshotStore(spark, args.raw).files(
        days=_get_date_range(args), with_blank=True
    )
    tables = {
        "file_audit": snapshots.audit_json_files(files),
        "retention": snapshots.build_retention_report(files, args.run_date),
    }
    _show_tables(
        deliver(tables, args.output)["file_audit"]
        .groupBy("file_state", "has_csv")
        .count()
    )


def run_transform(spark: SparkSession, args: Namespace) -> None:
    """Clean and score snapshots, and publish cleaned rows and monthly scores."""
    raw_store = SnapshotStore(spark, args.raw)
    cities = _load_cities(spark, args)
    aliases = _load_aliases(spark, args)
    print(
        transform.run_transform(
            raw_store,
            cities,
            args.output,
            _get_date_range(args),
            aliases,
            args.strict,
            args.recover,
        )
    )


def run_create_tables(spark: SparkSession, args: Namespace) -> None:
    """Create the observation and score tables if they do not exist, and register them in the catalog."""
    load.WeatherTables(spark, args.tables, args.buckets).register()


def run_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the directories of an observation, score or guide table that were superseded by overwrites."""
    for path in list_superseded_dirs(spark, args.table):
        print(path)


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Load published rows and scores into the keyed tables."""
    load.WeatherTables(spark, args.tables).load(args.processed, args.skip_stored)


def run_best_months(spark: SparkSession, args: Namespace) -> None:
    """Look up a city's best months in the loaded tables."""
    _show_tables(
        load.WeatherTables(spark, args.tables)
        .best_months(args.city, args.limit)
        .orderBy("rank")
    )


def run_etl(spark: SparkSession, args: Namespace) -> None:
    """Run extract, transform and load end to end."""
    responses = _load_dataset(spark, args, "api_responses")
    tables = etl.run_etl(
        responses, _load_cities(spark, args), args.output, _get_date_range(args)
    )
    _show_preview(
        tables.best_months(), f"the command best-months on {args.output}/tables"
    )


def run_refresh_scores(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the score table directly from the raw observations, or from the snapshots in --raw."""
    scores_table = load.WeatherTables(spark, args.tables).scores
    date_range = _get_date_range(args)
    cities = _load_cities(spark, args)
    aliases = _load_aliases(spark, args)
    if args.raw:
        with cached(
            transform.read_snapshot_records(SnapshotStore(spark, args.raw), date_range),
            fill=False,
        ) as records:
            load.refresh_scores(
                records, cities, scores_table, aliases, ARRIVAL_ORDER_COLUMNS
            )
    else:
        load.refresh_scores(
            _records(spark, args).filter(date_range.contains(col("snapshot_date"))),
            cities,
            scores_table,
            aliases,
        )


def run_load_scores(spark: SparkSession, args: Namespace) -> None:
    """Transform snapshots and overwrite the score table with their scores, without loading observations."""
    raw_store = SnapshotStore(spark, args.raw)
    scores_table = load.WeatherTables(spark, args.tables).scores
    load.refresh_scores_from_snapshots(
        raw_store,
        _load_cities(spark, args),
        args.output,
        scores_table,
        _get_date_range(args),
    )


def run_replay(spark: SparkSession, args: Namespace) -> None:
    """Backfill the monthly scores that would have been published on each snapshot date."""
    daily_scores_table = transform.get_daily_scores_table(spark, args.output)
    transform.backfill_daily_scores(
        _records(spark, args),
        _load_cities(spark, args),
        daily_scores_table,
        _get_date_range(args),
    )


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Parse the raw observations into typed columns and export them as CSV and JSON."""
    export.export_observations(_records(spark, args), f"{args.output}/observations")


def run_import_history(spark: SparkSession, args: Namespace) -> None:
    """Seed the daily job's history table with previously stored readings."""
    import_archive(
        _load_dataset(spark, args, "feed_history"),
        get_history_table(spark, f"{args.output}/{daily.HISTORY}"),
    )


def run_archive_history(spark: SparkSession, args: Namespace) -> None:
    """Move rows dated before the cutoff from the daily job's history table to a compressed archive."""
    history_table = get_history_table(spark, args.history)
    archive_old_rows(
        history_table, get_cold_storage_table(history_table, args.output), args.cutoff
    )


def run_daily(spark: SparkSession, args: Namespace) -> None:
    """Merge the daily feed into the history table, and publish advice and a quality report."""
    result = daily.run_daily(
        spark,
        args.raw,
        args.output,
        _load_cities(spark, args),
        args.run_date,
        args.multiline,
    )
    _show_tables(result.cleaning_audit, result.quality_report)
    for path in result.expired_batches:
        print(f"expired: {path}")


def run_advise(spark: SparkSession, args: Namespace) -> None:
    """Archive rows before --cutoff, merge the feed, and publish advice and a report covering history and archive."""
    history_table = get_history_table(spark, args.history)
    batch = _load_dataset(spark, args, "daily_feed")
    archive_table = get_cold_storage_table(history_table, args.archive)
    cities = _load_cities(spark, args)
    _, report = daily.advise(
        batch,
        history_table,
        archive_table,
        cities,
        args.output,
        args.run_date,
        args.cutoff,
    )
    _show_tables(report)


def run_series(spark: SparkSession, args: Namespace) -> None:
    """Analyse hourly and daily station CSVs."""
    tables = studies.run_series_analysis(
        spark, args.hourly, args.daily, args.output, args.charts, args.multiline
    )
    _show_preview(tables["summary"].orderBy("city"), f"{args.output}/summary.csv")
    if "monthly_stats" in tables:
        monthly_stats = tables["monthly_stats"].orderBy("city", "obs_year", "obs_month")
        _show_preview(monthly_stats, f"{args.output}/monthly_stats.csv", n_rows=5)


def run_study(spark: SparkSession, args: Namespace) -> None:
    """Score and summarize monthly climate data, and recommend months."""
    tables = studies.run_climate_study(
        _load_dataset(spark, args, "monthly_climate"), args.output, args.charts
    )
    _show_tables(tables["overview"], tables["statistics"], tables["category_counts"])


def run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the dashboard metrics for one city and one traveller's preferences."""
    preferences = Preferences(*(getattr(args, name) for name in PREFERENCE_FIELDS))
    months = _load_dataset(spark, args, "dashboard_months")
    view = dashboard.build_traveller_view(
        months, args.city, preferences, args.compare, args.limit
    )
    month = month_name(col("obs_month"), FRENCH_MONTHS).alias("month")
    score = score_text(col("score"), decimals=0).alias("score")
    _show_tables(
        view.kpis,
        view.months.select(
            "side", "rank", month, score, *dashboard.WEATHER_COLUMNS
        ).orderBy("side", "rank"),
    )
    if args.compare:
        _show_tables(view.comparison)


def run_publish_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard's typical year from the stored readings and the feed."""
    archive = _load_dataset(spark, args, "feed_history")
    batch = _load_dataset(spark, args, "daily_feed")
    travellers.publish_typical_year(
        archive, batch, _load_cities(spark, args), args.output
    )


def run_publish_guides(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the city guide table, which downstream consumers query with SQL."""
    guide_table = travellers.get_guide_table(spark, args.table, args.buckets)
    guide_table.register(args.name)
    history = convert_archive_to_history(_load_dataset(spark, args, "feed_history"))
    travellers.publish_guides(
        _load_cities(spark, args),
        _load_dataset(spark, args, "monthly_climate"),
        history,
        guide_table,
    )


def run_guide(spark: SparkSession, args: Namespace) -> None:
    """Look up a city's guide."""
    _show_tables(
        travellers.find_guide(travellers.get_guide_table(spark, args.table), args.city)
    )


def run_notify(spark: SparkSession, args: Namespace) -> None:
    """Queue a notification whenever a profile's personal score for a followed city becomes excellent."""
    profiles = _load_dataset(spark, args, "traveler_profiles")
    batch = _load_dataset(spark, args, "daily_feed")
    travellers.queue_notifications(
        profiles, batch, travellers.get_outbox_table(spark, args.output), args.min_score
    )


def run_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Build the monthly climate star schema, and count fact rows per category."""
    climate = _load_dataset(spark, args, "monthly_climate")
    star_schema = warehouse.build_monthly_warehouse(
        climate, _load_cities(spark, args), args.output
    )
    _show_tables(
        star_schema.category_usage()
        .orderBy("category_key")
        .select("category_name", "score_range", "n_rows")
    )


def run_load_facts(spark: SparkSession, args: Namespace) -> None:
    """Load a date range from the daily job's history table into a star schema of daily facts."""
    history = (
        get_history_table(spark, args.history)
        .read()
        .filter(_get_date_range(args).contains(col("obs_date")))
    )
    target = warehouse.Warehouse(spark, args.output)
    print(
        target.load(
            star.build_daily_measures(history),
            _load_cities(spark, args),
            args.load_number,
        )
    )


def run_forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast daily mean temperatures 7 to 14 days after the run date."""
    result = predictions.run_forecast(
        _load_dataset(spark, args, "daily_series"), args.run_date, args.output
    )
    _show_tables(result.report.orderBy("horizon"))


def run_zones(spark: SparkSession, args: Namespace) -> None:
    """Predict the climate zones missing from the city list."""
    cities = _load_dataset(spark, args, "cities")
    climate = _load_dataset(spark, args, "monthly_climate")
    _show_tables(predictions.run_zone_prediction(cities, climate, args.output).report)


def run_morning(spark: SparkSession, args: Namespace) -> None:
    """Run or resume the morning pipeline for the run date; --since backfills earlier dates."""
    responses = _load_dataset(spark, args, "api_responses")
    cities = _load_cities(spark, args)
    pipeline = morning.MorningPipeline(
        responses, cities, args.output, args.run_date, args.since
    )
    _show_preview(pipeline.run(), pipeline.path("recommendations"))


def _grain_kwargs(args: Namespace) -> dict[str, str]:
    return {"grain": args.grain} if args.grain else {}


def _run_status_stream(
    keep: Callable[..., feed.CityStatus], landing: LandingZone, args: Namespace
) -> Table:
    return keep(
        landing, _load_cities(landing.spark, args), args.output, args.shards
    ).table


STREAMS: dict[str, Callable[[LandingZone, Namespace], Table]] = {
    "ingest": lambda landing, args: feed.ingest_feed(
        landing, get_history_table(landing.spark, args.output)
    ),
    "alerts": lambda landing, args: feed.raise_alerts(
        landing, args.output, **_grain_kwargs(args)
    ),
    "status": partial(_run_status_stream, feed.keep_city_status),
    "history-status": partial(_run_status_stream, feed.follow_history),
    "monthly-scores": lambda landing, args: rollups.keep_monthly_scores(
        landing, args.output
    ),
    "observations": lambda landing, args: rollups.upsert_best_observations(
        landing, args.output, **_grain_kwargs(args)
    ),
    "temperatures": lambda landing, args: rollups.keep_daily_temperatures(
        landing, args.output, **_grain_kwargs(args)
    ),
    "service-health": lambda landing, args: rollups.keep_service_health(
        landing, args.output, **_grain_kwargs(args)
    ),
}


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table as files arrive in the landing zone."""
    landing = LandingZone(
        spark,
        args.landing,
        args.checkpoint,
        args.format,
        args.files_per_batch,
        args.poll_every,
    )
    print(f"Up to date: {STREAMS[args.stream](landing, args).path}")


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, and preview or save the result."""
    result = QUERIES[args.query](spark, args.data)
    if args.save:
        WRITERS[args.format](result, f"{args.save}/{args.query}.{args.format}")
    else:
        _show_preview(result, "add --save FOLDER")


_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
ARGUMENTS = {
    "data": {"help": "folder of the input datasets"},
    "raw": {"help": "folder of raw files"},
    "processed": {"help": "folder that transform published in"},
    "tables": {"help": "folder of the observation and score tables"},
    "output": {"help": "folder to write to"},
    "hourly": {"help": "CSV file or folder of hourly readings"},
    "daily": {"help": "CSV file or folder of daily reports"},
    "landing": {"help": "folder in which files arrive"},
    "checkpoint": {"help": "folder in which this stream records its progress"},
    "history": {"help": "folder of the history table"},
    "archive": {"help": "folder of the history's archive"},
    "table": {"help": "folder of the table"},
    "cache": {"help": "folder of the cache of replies"},
    "requests": {
        "help": "CSV file or folder with request_kind, query_city and target_date"
    },
    "city": {"help": "exact name of a city"},
    "cutoff": {**_DATE_ARG_KWARGS, "help": "first day that stays in the history"},
    "stream": {"choices": STREAMS},
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of: %(choices)s"},
    "--data": {"help": "folder of the input datasets"},
    "--raw": {
        "help": "folder of raw snapshots to read instead of the dataset raw_observations"
    },
    "--cities": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "track these instead of the dataset cities",
    },
    "--aliases": {
        "action": "store_true",
        "help": "map other spellings by the dataset city_aliases",
    },
    "--strict": {
        "action": "store_true",
        "help": "give no score where a measure is still missing",
    },
    "--recover": {
        "action": "store_true",
        "help": "read the CSV twin where a JSON file gives no records",
    },
    "--charts": {
        "action": "store_true",
        "help": "also write the tables that charts are drawn from",
    },
    "--multiline": {
        "action": "store_true",
        "help": "allow line breaks inside CSV fields",
    },
    "--cutoff": {
        **_DATE_ARG_KWARGS,
        "help": "first day that stays in the history; by default nothing is archived",
    },
    "--name": {"default": "city_guides", "help": "name of the table in SQL"},
    "--buckets": {
        "type": int,
        "default": BUCKETS,
        "help": "buckets of a new table; a lookup reads one of them",
    },
    "--shards": {
        "type": int,
        "default": ShardedTable.shards,
        "help": "folders of a status table",
    },
    "--load-number": {
        "type": int,
        "default": 1,
        "help": "number stored with the new facts",
    },
    "--skip-stored": {
        "action": "store_true",
        "help": "pass over stored keys instead of failing",
    },
    "--sources": {"nargs": "+", "choices": SOURCES, "default": SOURCES},
    "--day": {**_DATE_ARG_KWARGS, "help": "only this day"},
    "--since": {**_DATE_ARG_KWARGS, "help": "first day to cover"},
    "--until": {**_DATE_ARG_KWARGS, "help": "last day to cover"},
    "--run-date": {
        **_DATE_ARG_KWARGS,
        "default": datetime.now(timezone.utc).date(),
        "help": "default: today in UTC",
    },
    "--days-back": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "past days in a historical snapshot",
    },
    "--limit": {"type": int, "default": 3, "help": "months to list"},
    "--min-score": {
        "type": float,
        "default": EXCELLENT_THRESHOLD,
        "help": "personal score from which a day is excellent",
    },
    "--compare": {
        "nargs": "+",
        "default": [],
        "metavar": "NAME",
        "help": "cities to compare it with",
    },
    "--format": {"choices": WRITERS, "default": "parquet"},
    "--save": {
        "metavar": "FOLDER",
        "help": "write the whole result to FOLDER/<query>.<format>",
    },
    "--files-per-batch": {
        "type": int,
        "help": "cut a backlog into batches of this many files",
    },
    "--grain": {
        "choices": GRAIN_PREFIX_LENGTHS,
        "help": "period per folder: by default a month for alerts, and a day for the streams with daily results",
    },
    "--poll-every": {
        "metavar": "INTERVAL",
        "help": 'keep running and look for files, e.g. "5 minutes"',
    },
}
_PREFERENCE_OPTIONS = {
    f"--{name.replace('_', '-')}": {
        "type": float,
        "default": getattr(DEFAULT_PREFERENCES, name),
    }
    for name in PREFERENCE_FIELDS
}
_DATE_OPTIONS = ("--day", "--since", "--until")
_STREAM_OPTIONS = (
    "--format",
    "--files-per-batch",
    "--poll-every",
    "--grain",
    "--shards",
)

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "extract": (
        run_extract,
        ("data", "raw", "--sources", "--days-back", *_DATE_OPTIONS),
    ),
    "cache": (run_cache, ("data", "cache", *_DATE_OPTIONS)),
    "ask-cache": (run_ask_cache, ("cache", "requests", "output")),
    "audit": (run_audit, ("raw", "output", "--run-date", *_DATE_OPTIONS)),
    "transform": (
        run_transform,
        (
            "raw",
            "output",
            "--data",
            "--cities",
            "--aliases",
            "--strict",
            "--recover",
            *_DATE_OPTIONS,
        ),
    ),
    "create-tables": (run_create_tables, ("tables", "--buckets")),
    "superseded": (run_superseded, ("table",)),
    "load": (run_load, ("processed", "tables", "--skip-stored")),
    "best-months": (run_best_months, ("tables", "city", "--limit")),
    "etl": (run_etl, ("data", "output", "--cities", *_DATE_OPTIONS)),
    "refresh-scores": (
        run_refresh_scores,
        ("data", "tables", "--raw", "--cities", "--aliases", *_DATE_OPTIONS),
    ),
    "load-scores": (
        run_load_scores,
        ("raw", "output", "tables", "--data", "--cities", *_DATE_OPTIONS),
    ),
    "replay": (run_replay, ("data", "output", "--cities", *_DATE_OPTIONS)),
    "export": (run_export, ("data", "output")),
    "import-history": (run_import_history, ("data", "output")),
    "archive-history": (run_archive_history, ("history", "output", "cutoff")),
    "daily": (
        run_daily,
        ("raw", "output", "--data", "--cities", "--run-date", "--multiline"),
    ),
    "advise": (
        run_advise,
        ("data", "history", "archive", "output", "--cities", "--run-date", "--cutoff"),
    ),
    "series": (run_series, ("hourly", "daily", "output", "--charts", "--multiline")),
    "study": (run_study, ("data", "output", "--charts")),
    "dashboard": (
        run_dashboard,
        ("data", "city", "--compare", "--limit", *_PREFERENCE_OPTIONS),
    ),
    "publish-dashboard": (run_publish_dashboard, ("data", "output", "--cities")),
    "publish-guides": (
        run_publish_guides,
        ("data", "table", "--cities", "--name", "--buckets"),
    ),
    "guide": (run_guide, ("table", "city")),
    "notify": (run_notify, ("data", "output", "--min-score")),
    "warehouse": (run_warehouse, ("data", "output", "--cities")),
    "load-facts": (
        run_load_facts,
        ("history", "output", "--data", "--cities", "--load-number", *_DATE_OPTIONS),
    ),
    "forecast": (run_forecast, ("data", "output", "--run-date")),
    "zones": (run_zones, ("data", "output")),
    "morning": (run_morning, ("data", "output", "--cities", "--run-date", "--since")),
    "stream": (
        run_stream,
        (
            "stream",
            "landing",
            "checkpoint",
            "output",
            "--data",
            "--cities",
            *_STREAM_OPTIONS,
        ),
    ),
    "query": (run_query, ("query", "data", "--save", "--format")),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="fairweather", description="When to visit a city, by its weather."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(
                argument, **(ARGUMENTS | _PREFERENCE_OPTIONS)[argument]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fairweather").setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or build_session(), args)
