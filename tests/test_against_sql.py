"""Each job against an independent DuckDB statement of its result, on small and odd tables."""

import os

import pytest

from stratus.plans import conditions, orders, orders_sql, sales, sales_sql, weather, weather_checks, weather_sql
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

CASES = {
    "region_revenue_parquet": (sales.run_region_revenue_parquet, sales_sql.REGION_REVENUE),
    "clean_sales": (sales.run_clean_sales, sales_sql.CLEAN_SALES),
    "region_daily_revenue": (sales.run_region_daily_revenue, sales_sql.REGION_DAILY_REVENUE),
    "region_monthly_rollup": (sales.run_region_monthly_rollup, sales_sql.REGION_MONTHLY_ROLLUP),
    "region_running_revenue": (sales.run_region_running_revenue, sales_sql.REGION_RUNNING_REVENUE),
    "region_revenue_share": (sales.run_region_revenue_share, sales_sql.REGION_REVENUE_SHARE),
    "customer_revenue": (sales.run_customer_revenue, sales_sql.CUSTOMER_REVENUE),
    "top_customers_per_region": (sales.run_top_customers_per_region, sales_sql.TOP_CUSTOMERS_PER_REGION),
    "distinct_customers_per_region": (sales.run_distinct_customers_per_region,
                                      sales_sql.DISTINCT_CUSTOMERS_PER_REGION),
    "customer_name_variants": (sales.run_customer_name_variants, sales_sql.CUSTOMER_NAME_VARIANTS),
    "sales_dedup": (sales.run_sales_dedup, sales_sql.SALES_DEDUP),
    "sales_quality_report": (sales.run_sales_quality_report, sales_sql.SALES_QUALITY_REPORT),
    "late_sales": (sales.run_late_sales, sales_sql.LATE_SALES),
    "sales_report": (orders.run_sales_report, orders_sql.SALES_REPORT),
    "order_totals": (orders.run_order_totals, orders_sql.ORDER_TOTALS),
    "customer_order_summary": (orders.run_customer_order_summary, orders_sql.CUSTOMER_ORDER_SUMMARY),
    "product_discount_impact": (orders.run_product_discount_impact, orders_sql.PRODUCT_DISCOUNT_IMPACT),
    "top_products": (orders.run_top_products, orders_sql.TOP_PRODUCTS),
    "daily_order_value": (orders.run_daily_order_value, orders_sql.DAILY_ORDER_VALUE),
    "order_lines_dedup": (orders.run_order_lines_dedup, orders_sql.ORDER_LINES_DEDUP),
    "order_lines_quarantine": (orders.run_order_lines_quarantine, orders_sql.ORDER_LINES_QUARANTINE),
    "weather_snapshot": (weather.run_weather_snapshot, weather_sql.WEATHER_SNAPSHOT),
    "weather_rejects": (weather.run_weather_rejects, weather_sql.WEATHER_REJECTS),
    "flat_observation_archive": (weather.run_flat_observation_archive, weather_sql.WEATHER_SNAPSHOT),
    "observation_dedup": (weather.run_observation_dedup, weather_sql.OBSERVATION_DEDUP),
    "daily_city_temperature": (weather.run_daily_city_temperature, weather_sql.DAILY_CITY_TEMPERATURE),
    "hourly_city_temperature": (weather.run_hourly_city_temperature, weather_sql.HOURLY_CITY_TEMPERATURE),
    "condition_frequency": (weather.run_condition_frequency, weather_sql.CONDITION_FREQUENCY),
    "country_daily_summary": (weather.run_country_daily_summary, weather_sql.COUNTRY_DAILY_SUMMARY),
    "temperature_change": (weather.run_temperature_change, weather_sql.TEMPERATURE_CHANGE),
    "observation_gaps": (weather.run_observation_gaps, weather_sql.OBSERVATION_GAPS),
    "timezone_changes": (weather.run_timezone_changes, weather_sql.TIMEZONE_CHANGES),
    "weather_episodes": (weather.run_weather_episodes, weather_sql.WEATHER_EPISODES),
    "day_length": (weather.run_day_length, weather_sql.DAY_LENGTH),
    "temperature_anomalies": (weather.run_temperature_anomalies, weather_sql.TEMPERATURE_ANOMALIES),
    "fetch_status_summary": (weather.run_fetch_status_summary, weather_sql.FETCH_STATUS_SUMMARY),
    "late_arrivals": (weather.run_late_arrivals, weather_sql.LATE_ARRIVALS),
    "stale_observations": (weather.run_stale_observations, weather_sql.STALE_OBSERVATIONS),
    "error_streaks": (weather.run_error_streaks, weather_sql.ERROR_STREAKS),
    "duplicate_location_configs": (weather.run_duplicate_location_configs,
                                   weather_sql.DUPLICATE_LOCATION_CONFIGS),
    "location_coverage": (weather.run_location_coverage, weather_sql.LOCATION_COVERAGE),
    "silent_locations": (weather.run_silent_locations, weather_sql.SILENT_LOCATIONS),
    "archive_compaction": (weather.run_archive_compaction, weather_sql.ARCHIVE_COMPACTION),
    "observation_history_table": (weather.run_observation_history_table,
                                  weather_sql.OBSERVATION_HISTORY_TABLE),
    "weather_archive": (weather.run_weather_archive, weather_sql.WEATHER_ARCHIVE),
    "catchup_slices": (weather.run_catchup_slices, weather_sql.CATCHUP_SLICES),
    "snapshot_backfill": (weather.run_snapshot_backfill, weather_sql.SNAPSHOT_BACKFILL),
    "fetch_retry_summary": (weather_checks.run_fetch_retry_summary, weather_sql.FETCH_RETRY_SUMMARY),
    "missed_runs": (weather_checks.run_missed_runs, weather_sql.MISSED_RUNS),
    "document_store_append": (weather.run_document_store_append, weather_sql.WEATHER_SNAPSHOT),
    "run_conditions": (conditions.run_run_conditions, weather_sql.RUN_CONDITIONS),
    "strict_snapshot": (weather_checks.run_strict_snapshot, weather_sql.STRICT_SNAPSHOT),
    "document_archive": (weather_checks.run_document_archive, weather_sql.DOCUMENT_ARCHIVE),
    "neighbour_temperature_check": (weather_checks.run_neighbour_temperature_check,
                                    weather_sql.NEIGHBOUR_TEMPERATURE_CHECK),
    "revenue_restatements": (sales.run_revenue_restatements, sales_sql.REVENUE_RESTATEMENTS),
    "product_pairs": (orders.run_product_pairs, orders_sql.PRODUCT_PAIRS),
    "sales_order_reconciliation": (orders.run_sales_order_reconciliation, orders_sql.SALES_ORDER_RECONCILIATION),
}

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name, dataset):
    tables = os.path.join(data_root, dataset)
    if not os.path.isdir(tables):
        pytest.skip(f"no {dataset} tables")
    job, sql = CASES[name]
    df = job(spark, tables)
    got = spark_rows(df)
    want = duck_rows(duck(tables), sql, df.columns)
    assert_same_rows(got, want, f"{name}@{dataset}")
