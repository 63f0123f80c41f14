"""Each job against its independent DuckDB formulation, on the sf0.01 tables and the odd tables."""

import pytest

from atelier import jobs
from tests.compare import assert_same
from tests.conftest import data_dir, duck_over

CASES = {
    "source_wide": jobs.SOURCE_WIDE_SQL,
    "source_split": jobs.SOURCE_SPLIT_SQL,
    "source_normalized": jobs.SOURCE_NORMALIZED_SQL,
    "source_external": jobs.SOURCE_EXTERNAL_SQL,
    "staging_union": jobs.STAGING_UNION_SQL,
    "fact_staging": jobs.FACT_STAGING_SQL,
    "customer_members": jobs.CUSTOMER_MEMBERS_SQL,
    "craftsman_members": jobs.CRAFTSMAN_MEMBERS_SQL,
    "product_members": jobs.PRODUCT_MEMBERS_SQL,
    "staging_rejects": jobs.STAGING_REJECTS_SQL,
    "source_repeated_rows": jobs.SOURCE_REPEATED_ROWS_SQL,
    "order_date_anomalies": jobs.ORDER_DATE_ANOMALIES_SQL,
    "source_month_summary": jobs.SOURCE_MONTH_SUMMARY_SQL,
    "check_unique": jobs.CHECK_UNIQUE_SQL,
    "surrogate_keys": jobs.SURROGATE_KEYS_SQL,
    "orders_enriched": jobs.ORDERS_ENRICHED_SQL,
    "order_measures": jobs.ORDER_MEASURES_SQL,
    "median_completion_days": jobs.MEDIAN_COMPLETION_DAYS_SQL,
    "status_counts": jobs.STATUS_COUNTS_SQL,
    "category_counts": jobs.CATEGORY_COUNTS_SQL,
    "craftsman_counts": jobs.CRAFTSMAN_COUNTS_SQL,
    "top_category": jobs.TOP_CATEGORY_SQL,
    "top_craftsman": jobs.TOP_CRAFTSMAN_SQL,
    "customer_report": jobs.CUSTOMER_REPORT_SQL,
    "customer_report_as_written": jobs.CUSTOMER_REPORT_AS_WRITTEN_SQL,
    "report_quarantine": jobs.REPORT_QUARANTINE_SQL,
    "monthly_platform_revenue": jobs.MONTHLY_PLATFORM_REVENUE_SQL,
    "craftsman_report": jobs.CRAFTSMAN_REPORT_SQL,
    "mart_reconciliation": jobs.MART_RECONCILIATION_SQL,
    "check_not_null": jobs.CHECK_NOT_NULL_SQL,
    "audited_load": jobs.AUDITED_LOAD_SQL,
    "customer_lifetime": jobs.CUSTOMER_LIFETIME_SQL,
    "customer_retention": jobs.CUSTOMER_RETENTION_SQL,
}

# Jobs over the star need a conflict-free feed; the odd tables have conflicting members.
NEEDS_CLEAN_KEYS = {"orders_enriched", "order_measures", "median_completion_days", "status_counts",
                    "category_counts", "craftsman_counts", "top_category", "top_craftsman", "customer_report",
                    "customer_report_as_written", "report_quarantine", "monthly_platform_revenue",
                    "craftsman_report", "mart_reconciliation", "check_not_null", "customer_lifetime", "customer_retention"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, name):
    root = data_dir("sf0.01")
    assert_same(getattr(jobs, name)(spark, root), duck_over(root), CASES[name])


@pytest.mark.parametrize("name", sorted(set(CASES) - NEEDS_CLEAN_KEYS))
def test_matches_duckdb_sql_on_odd_rows(spark, name):
    root = data_dir("odd")
    assert_same(getattr(jobs, name)(spark, root), duck_over(root), CASES[name])
