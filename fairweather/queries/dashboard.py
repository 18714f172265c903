"""Dashboard queries over each city's typical year and the saved traveler profiles."""

from pyspark.sql import DataFrame, SparkSession

from fairweather.operators import dashboard, feed
from fairweather.plans import travellers
from fairweather.session import new_work_dir
from fairweather.sources.datasets import read_dataset


def _read_dashboard_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "dashboard_months")


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "traveler_profiles")


def dashboard_month_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base table with clamped measures, French month names and the default score."""
    return dashboard.compute_month_scores(_read_dashboard_months(spark, data_dir))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the base table to long format, with one series per city and measure."""
    return dashboard.build_chart_series(_read_dashboard_months(spark, data_dir))


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable cities, ranked by name."""
    return dashboard.get_city_options(_read_dashboard_months(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's KPIs: the mean weather measures and personalized score for its selected city."""
    return dashboard.kpis(
        _read_profiles(spark, data_dir), _read_dashboard_months(spark, data_dir)
    )


def preference_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each month of a profile's selected city using that profile's weights and ideal temperature range."""
    return dashboard.compute_personalized_scores(
        _read_profiles(spark, data_dir), _read_dashboard_months(spark, data_dir)
    )


def personal_best_worst_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's three best and three worst months for its selected city."""
    return dashboard.get_profile_best_and_worst_months(
        _read_profiles(spark, data_dir), _read_dashboard_months(spark, data_dir)
    )


def personal_trip_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's top three city-months across its selected and compared cities."""
    return dashboard.build_trip_shortlist(
        _read_profiles(spark, data_dir), _read_dashboard_months(spark, data_dir)
    )


def city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's city comparison table, using the default score."""
    return dashboard.build_comparison_table(
        _read_profiles(spark, data_dir), _read_dashboard_months(spark, data_dir)
    )


def city_comparison_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's comparison chart data: the monthly default scores of its compared cities."""
    return dashboard.build_comparison_chart(
        _read_profiles(spark, data_dir), _read_dashboard_months(spark, data_dir)
    )


def publish_dashboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's typical year from the history and the feed, and return the stored table."""
    inputs = (
        read_dataset(spark, data_dir, name)
        for name in ("feed_history", "daily_feed", "cities")
    )
    return travellers.publish_typical_year(*inputs, new_work_dir(spark, "dashboard"))


def publish_city_guides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a travel guide for each tracked city to a catalog table, and read it back by table name."""
    guides = travellers.get_guide_table(spark, new_work_dir(spark, "guides"))
    cities = read_dataset(spark, data_dir, "cities")
    climate = read_dataset(spark, data_dir, "monthly_climate")
    history = feed.convert_archive_to_history(
        read_dataset(spark, data_dir, "feed_history")
    )
    travellers.publish_guides(cities, climate, history, guides)
    return spark.table(guides.names()[0])


def notify_travel_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a notification whenever a profile's score for a followed city becomes excellent; return the outbox."""
    outbox = travellers.get_outbox_table(spark, new_work_dir(spark, "outbox"))
    travellers.queue_notifications(
        _read_profiles(spark, data_dir),
        read_dataset(spark, data_dir, "daily_feed"),
        outbox,
    )
    return outbox.read()
