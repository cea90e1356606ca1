"""Check every query expressible in plain SQL against its SQL definition on clean, edge-case and empty tables."""

import pytest

from orderlens.plans.catalog import all_queries, sql_definition
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SAME_SQL_NAME = """
    timestamp_parse_audit payment_totals rejected_order_rows cleaning_row_audit key_integrity_audit
    repeated_line_report untranslated_categories payment_reconciliation price_thresholds iqr_price_anomalies
    iqr_anomalies_by_category freight_anomalies_by_state order_value_anomalies fence_multiplier_sweep
    monthly_fence_history iterated_price_fences unusual_seller_months monthly_revenue monthly_features
    series_readiness_by_product monthly_features_by_product kpi_cube seller_scorecard review_scores_by_category
    delivery_times_by_state freight_by_distance payment_mix_by_month restate_monthly_revenue joined_order_rows
""".split()

DEFINITIONS = {
    **{name: name for name in QUERIES_WITH_SAME_SQL_NAME},
    "build_fact_orders": "fact_orders",
    "export_fact_csv": "exported_facts",
    "upsert_order_updates": "merged_orders",
    "refresh_fact_orders": "refreshed_facts",
    "stream_fact_rows": "live_facts",
    "stream_monthly_revenue": "revenue_by_month_and_state",
    "stream_price_alerts": "price_alerts",
    "stream_order_status": "order_statuses",
    "stream_payment_matching": "open_balances",
}


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(spark, any_shop, name):
    result = all_queries()[name](spark, any_shop)
    expected_columns, expected_rows = run_sql(
        any_shop, sql_definition(DEFINITIONS[name])
    )
    assert result.columns == expected_columns
    assert_same_rows(result, expected_rows)


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError):
        sql_definition("no_such_result")
