"""Compare each query that has a SQL equivalent with its reference SQL on the sample and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fairweather.queries import (
    climate,
    climate_sql,
    dashboard,
    dashboard_sql,
    feed,
    feed_sql,
    observations,
    observations_sql,
    responses,
    responses_sql,
    series,
    series_sql,
    snapshots,
    snapshots_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, connect_duckdb

SQL_BY_QUERY = {
    responses.triage_responses: responses_sql.CALL_OUTCOMES,
    responses.geocode_cities: responses_sql.CITY_LOCATIONS,
    responses.backfill_plan: responses_sql.BACKFILL_PLAN,
    responses.cache_api_responses: responses_sql.CACHED_RESPONSES,
    responses.extract_realtime_snapshots: responses_sql.REALTIME_RECORDS,
    responses.extract_historical_snapshots: responses_sql.HISTORICAL_RECORDS,
    responses.responses_to_best_months: responses_sql.BEST_MONTHS,
    snapshots.snapshot_file_audit: snapshots_sql.FILE_AUDIT,
    snapshots.expire_raw_snapshots: snapshots_sql.RETENTION_REPORT,
    observations.best_months: observations_sql.BEST_MONTHS,
    observations.union_sources: observations_sql.DATED_RECORDS,
    observations.dedup_keep_last: observations_sql.LAST_VERSIONS,
    observations.impute_monthly_means: observations_sql.FILLED_DAYS,
    observations.comfort_scores: observations_sql.COMFORT_SCORES,
    observations.unlisted_cities: observations_sql.UNLISTED_CITIES,
    observations.propose_city_aliases: observations_sql.PROPOSED_ALIASES,
    observations.monthly_scores_with_aliases: observations_sql.SCORES_WITH_ALIASES,
    observations.refresh_monthly_scores: observations_sql.MONTHLY_SCORES,
    observations.load_weather_tables: observations_sql.BEST_MONTHS,
    observations.replay_daily_transforms: observations_sql.SCORES_PER_SNAPSHOT_DAY,
    observations.export_observation_records: observations_sql.EXPORTED_RECORDS,
    feed.clean_feed: feed_sql.CLEAN_FEED,
    feed.rejected_feed_rows: feed_sql.REJECTED_ROWS,
    feed.cleaning_audit: feed_sql.CLEANING_AUDIT,
    feed.merge_history: feed_sql.MERGED_HISTORY,
    feed.archive_old_history: feed_sql.ARCHIVED_AND_LIVE_ROWS,
    feed.advise_over_archived_history: feed_sql.ADVICE_OVER_BOTH_STORES,
    feed.append_key_clashes: feed_sql.KEY_CONFLICTS,
    feed.current_conditions_map: feed_sql.CONDITIONS_MAP,
    feed.quality_report: feed_sql.QUALITY_REPORT,
    feed.city_quality_report: feed_sql.CITY_QUALITY_REPORT,
    feed.period_comparison: feed_sql.PERIOD_COMPARISON,
    feed.weather_alert_spells: feed_sql.ALERT_SPELLS,
    feed.best_travel_weeks: feed_sql.BEST_WEEKS,
    feed.current_against_normal: feed_sql.DEPARTURES_FROM_NORMAL,
    series.hourly_calendar_features: series_sql.HOURLY_FEATURES,
    series.daily_series_features: series_sql.DAILY_FEATURES,
    series.monthly_temperature_stats: series_sql.MONTHLY_TEMPERATURE_STATS,
    series.diurnal_profile: series_sql.DIURNAL_PROFILE,
    series.seasonal_stats: series_sql.SEASONAL_MEANS,
    series.seasonal_box_stats: series_sql.SEASONAL_BOXES,
    series.temperature_outliers: series_sql.TEMPERATURE_OUTLIERS,
    series.station_outages: series_sql.STATION_OUTAGES,
    series.first_week: series_sql.FIRST_WEEK,
    series.day_length_against_amplitude: series_sql.AMPLITUDE_BY_DAYLIGHT,
    climate.climate_study: climate_sql.RECOMMENDED_MONTHS,
    climate.climate_scores: climate_sql.SCORE_BREAKDOWN,
    climate.dataset_overview: climate_sql.OVERVIEW,
    climate.describe_measures: climate_sql.MEASURE_STATISTICS,
    climate.category_counts: climate_sql.CATEGORY_COUNTS,
    climate.month_climatology: climate_sql.MONTH_CLIMATOLOGY,
    climate.climate_preview: climate_sql.PREVIEW,
    climate.clamp_climate_measures: climate_sql.CLAMPED_MEASURES,
    climate.ideal_conditions: climate_sql.IDEAL_CONDITIONS,
    climate.temperature_against_score: climate_sql.SCORE_BY_DEGREE,
    climate.city_box_stats: climate_sql.CITY_BOX_PLOTS,
    climate.score_pivot: climate_sql.SCORE_MATRIX,
    climate.city_score_ranking: climate_sql.SCORE_RANKING,
    climate.city_rain_ranking: climate_sql.RAIN_RANKING,
    climate.best_destinations_by_month: climate_sql.BEST_DESTINATIONS,
    climate.criteria_radar: climate_sql.CRITERIA_PROFILE,
    climate.seasonal_trend: climate_sql.SEASONAL_TREND,
    climate.backtest_best_months: climate_sql.ADVICE_BACKTEST,
    climate.recommendation_text: climate_sql.PRINTABLE_ADVICE,
    dashboard.dashboard_month_scores: dashboard_sql.MONTH_SCORES,
    dashboard.chart_series: dashboard_sql.CHART_SERIES,
    dashboard.distinct_cities: dashboard_sql.OFFERED_CITIES,
    dashboard.dashboard_kpis: dashboard_sql.KPIS,
    dashboard.preference_scores: dashboard_sql.PERSONAL_SCORES,
    dashboard.personal_best_worst_months: dashboard_sql.PERSONAL_EXTREMES,
    dashboard.personal_trip_shortlist: dashboard_sql.TRIP_SHORTLIST,
    dashboard.city_comparison: dashboard_sql.COMPARISON_TABLE,
    dashboard.city_comparison_chart: dashboard_sql.COMPARISON_CHART,
    dashboard.publish_dashboard_table: dashboard_sql.TYPICAL_YEAR,
    dashboard.publish_city_guides: dashboard_sql.CITY_GUIDES,
    dashboard.notify_travel_opportunities: dashboard_sql.OPPORTUNITIES,
    warehouse.dim_city: warehouse_sql.CITY_DIMENSION,
    warehouse.dim_date: warehouse_sql.DATE_DIMENSION,
    warehouse.dim_weather_category: warehouse_sql.CATEGORY_DIMENSION,
    warehouse.build_star_schema: warehouse_sql.MONTHLY_FACTS,
    warehouse.star_incremental_load: warehouse_sql.DAILY_FACTS,
    warehouse.star_season_report: warehouse_sql.SEASON_REPORT,
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def comparisons(request, spark):
    """Yield a comparison future per selected query. The edge-case dataset runs with large-input query plans."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    duckdb_conn = connect_duckdb(data_dir)
    if request.param == "awkward":
        for name, value in LARGE_DATA_SETTINGS.items():
            session.conf.set(name, value)

    def compare_with_sql(query):
        assert_matches_sql(
            query(session, data_dir), duckdb_conn.cursor(), SQL_BY_QUERY[query]
        )

    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    # Queries on inputs this small spend most of their time waiting, so run them concurrently.
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            query: pool.submit(compare_with_sql, query)
            for query in dict.fromkeys(queries)
        }


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
