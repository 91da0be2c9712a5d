"""Every query that SQL can state is compared value by value with its reference SQL."""

from __future__ import annotations

import pytest

from basketry.plans import cleaning, cleaning_sql, customers, diagnostics, forecast, marts, outlook, quality, repair, warehouse

from reference import assert_same_rows, run_duckdb

CASES = [
    (cleaning.cleaned_departments, cleaning_sql.CLEAN_DEPARTMENTS_SQL),
    (cleaning.cleaned_aisles, cleaning_sql.CLEAN_AISLES_SQL),
    (cleaning.cleaned_products, cleaning_sql.CLEAN_PRODUCTS_SQL),
    (cleaning.cleaned_orders, cleaning_sql.CLEAN_ORDERS_SQL),
    (cleaning.estimated_order_dates, cleaning_sql.ESTIMATED_ORDER_DATES_SQL),
    (cleaning.random_anchor_order_dates, cleaning_sql.RANDOM_ANCHOR_ORDER_DATES_SQL),
    (cleaning.cleaned_order_lines, cleaning_sql.CLEAN_ORDER_LINES_SQL),
    (cleaning.order_lines_union, cleaning_sql.ORDER_LINES_UNION_SQL),
    (marts.department_daily_demand, marts.DEPARTMENT_DAILY_DEMAND_SQL),
    (marts.aisle_daily_demand, marts.AISLE_DAILY_DEMAND_SQL),
    (marts.product_daily_demand, marts.PRODUCT_DAILY_DEMAND_SQL),
    (marts.department_kpis, marts.DEPARTMENT_KPIS_SQL),
    (marts.aisle_kpis, marts.AISLE_KPIS_SQL),
    (marts.department_volume_share, marts.DEPARTMENT_VOLUME_SHARE_SQL),
    (marts.reorder_rate_by_department, marts.REORDER_RATE_BY_DEPARTMENT_SQL),
    (marts.reorder_interval_by_department, marts.REORDER_INTERVAL_BY_DEPARTMENT_SQL),
    (marts.peak_order_hours, marts.PEAK_ORDER_HOURS_SQL),
    (marts.basket_size_by_dow, marts.BASKET_SIZE_BY_DOW_SQL),
    (marts.department_demand_by_hour, marts.DEPARTMENT_DEMAND_BY_HOUR_SQL),
    (marts.department_demand_by_dow, marts.DEPARTMENT_DEMAND_BY_DOW_SQL),
    (marts.dow_demand_pivot, marts.DOW_DEMAND_PIVOT_SQL),
    (marts.headline_counts, marts.HEADLINE_COUNTS_SQL),
    (marts.top_products_by_department, marts.TOP_PRODUCTS_BY_DEPARTMENT_SQL),
    (marts.series_profile, marts.SERIES_PROFILE_SQL),
    (marts.forecast_series_keys, marts.FORECAST_SERIES_KEYS_SQL),
    (marts.approx_top_products, marts.APPROX_TOP_PRODUCTS_SQL),
    (forecast.complete_daily_series, forecast.COMPLETE_DAILY_SERIES_SQL),
    (forecast.steady_state_window, forecast.STEADY_STATE_WINDOW_SQL),
    (forecast.trim_to_steady_state, forecast.TRIM_TO_STEADY_STATE_SQL),
    (forecast.demand_features, forecast.DEMAND_FEATURES_SQL),
    (forecast.chronological_split, forecast.CHRONOLOGICAL_SPLIT_SQL),
    (forecast.holdout_split, forecast.HOLDOUT_SPLIT_SQL),
    (forecast.seasonal_naive_forecast, forecast.SEASONAL_NAIVE_FORECAST_SQL),
    (forecast.trailing_mean_forecast, forecast.TRAILING_MEAN_FORECAST_SQL),
    (forecast.future_naive_forecast, forecast.FUTURE_NAIVE_FORECAST_SQL),
    (forecast.forecast_error_metrics, forecast.FORECAST_ERROR_METRICS_SQL),
    (forecast.model_tournament, forecast.MODEL_TOURNAMENT_SQL),
    (forecast.champion_holdout_rows, forecast.CHAMPION_HOLDOUT_ROWS_SQL),
    (forecast.champion_frequency, forecast.CHAMPION_FREQUENCY_SQL),
    (forecast.pooled_model_metrics, forecast.POOLED_MODEL_METRICS_SQL),
    (forecast.global_champion, forecast.GLOBAL_CHAMPION_SQL),
    (forecast.forecast_data_window, forecast.FORECAST_DATA_WINDOW_SQL),
    (forecast.anomaly_scan, forecast.ANOMALY_SCAN_SQL),
    (forecast.deviation_severity, forecast.DEVIATION_SEVERITY_SQL),
    (forecast.severity_frequency, forecast.SEVERITY_FREQUENCY_SQL),
    (forecast.latest_status_per_department, forecast.LATEST_STATUS_PER_DEPARTMENT_SQL),
    (forecast.department_forecast_delta, forecast.DEPARTMENT_FORECAST_DELTA_SQL),
    (forecast.actual_forecast_long, forecast.ACTUAL_FORECAST_LONG_SQL),
    (diagnostics.noise_adjusted_anomalies, diagnostics.NOISE_ADJUSTED_ANOMALIES_SQL),
    (diagnostics.horizon_backtest, diagnostics.HORIZON_BACKTEST_SQL),
    (diagnostics.anomaly_root_causes, diagnostics.ANOMALY_ROOT_CAUSES_SQL),
    (outlook.forecast_ranges, outlook.FORECAST_RANGES_SQL),
    (outlook.hourly_demand_plan, outlook.HOURLY_DEMAND_PLAN_SQL),
    (customers.reorder_waiting_times, customers.REORDER_WAITING_TIMES_SQL),
    (repair.rejection_patterns, repair.REJECTION_PATTERNS_SQL),
    (quality.constraint_violations, quality.CONSTRAINT_VIOLATIONS_SQL),
    (warehouse.table_row_counts, warehouse.TABLE_ROW_COUNTS_SQL),
    (warehouse.orphan_line_count, warehouse.ORPHAN_LINE_COUNT_SQL),
    (warehouse.unknown_product_dimensions, warehouse.UNKNOWN_PRODUCT_DIMENSIONS_SQL),
    (warehouse.warehouse_validation, warehouse.WAREHOUSE_VALIDATION_SQL),
    (warehouse.late_line_arrivals, warehouse.LATE_LINE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}" for q, _ in CASES])
def test_query_matches_reference_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), run_duckdb(small_dir, sql))


@pytest.mark.parametrize(
    "query,sql",
    [
        (cleaning.cleaned_orders, cleaning_sql.CLEAN_ORDERS_SQL),
        (cleaning.cleaned_order_lines, cleaning_sql.CLEAN_ORDER_LINES_SQL),
        (marts.department_kpis, marts.DEPARTMENT_KPIS_SQL),
        (warehouse.warehouse_validation, warehouse.WAREHOUSE_VALIDATION_SQL),
    ],
    ids=["orders", "order_lines", "department_kpis", "warehouse_validation"],
)
def test_odd_tables_match_reference_sql(spark, odd_dir, query, sql):
    """The copy with nulls, repeated rows and repeated keys gives the same answers."""
    assert_same_rows(query(spark, odd_dir), run_duckdb(odd_dir, sql))
