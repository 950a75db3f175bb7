"""Plan checks: no Python UDFs, filters reach the scan, no single-task windows over lines."""

import os

import pytest

from tests.rows import line, lines_df
from tillroll.plans import jobs
from tillroll.plans.runs import validate_sale_lines

JOBS = ["b2c_monthly_totals", "order_ids", "store_totals", "rfm_line_grain", "box_stats",
        "staff_q1_commission", "describe_columns", "monthly_cohort_retention"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_null_filters_reach_the_line_scan(spark, data_root):
    text = plan_text(jobs.clean_sales(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(" in text or "IsNotNull(transaction_id)" in text


WINDOW_JOBS = ["rfm_scored", "order_ids", "box_stats", "staff_q1_commission", "describe_columns"]


@pytest.mark.parametrize("name", WINDOW_JOBS)
def test_no_unpartitioned_window_over_rows(spark, data_root, name):
    """Only the per-partition statistics table (ordered by partition index) may use
    a window without partition keys; sales and customer rows never do."""
    import json

    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    windows = [n for n in nodes if n["class"].endswith("WindowExec")]
    for node in windows:
        if not node["partitionSpec"]:
            assert '"name": "_part"' in json.dumps(node["orderSpec"]), node["orderSpec"]


ALL_JOBS = [
    "clean_customer", "clean_sales", "channels", "order_ids", "order_totals", "daily_totals",
    "monthly_totals", "product_totals", "customer_totals", "store_totals", "customers_per_store",
    "heavy_account_orders", "list_price_gap", "products_not_sold", "customers_never_bought",
    "rfm_scored", "rfm_scored_approx", "rfm_segmented", "segment_share", "segment_box_stats",
    "store_share", "store_centroid", "store_markers", "sales_trend", "customer_histogram",
    "product_histogram", "box_stats", "gender_share", "age_density_by_gender", "product_mix",
    "sales_by_cost_bin", "six_month_store_margin", "monthly_cohort_retention",
    "monthly_new_returning", "store_basket_stats", "staff_q1_commission", "approx_store_buyers",
    "approx_box_stats", "channel_reconciliation", "describe_columns", "distinct_counts",
    "orphan_key_counts", "price_before_sale", "sales_cube", "store_busy_hours", "till_formats",
]


@pytest.mark.parametrize("name", ALL_JOBS)
def test_no_cross_or_nested_loop_join(spark, data_root, name):
    import json

    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    assert not [n["class"] for n in nodes if "NestedLoop" in n["class"] or "Cartesian" in n["class"]]


def test_validation_shuffles_the_lines_twice(spark):
    plan = plan_text(validate_sale_lines(lines_df(spark, [line()])))
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


def test_cube_multiplies_rows_only_where_each_buyer_is_in_one_task(spark, data_root):
    plan = plan_text(jobs.sales_cube(spark, os.path.join(data_root, "sf0.001")))
    assert "Expand" not in plan
    # Above the rows of all selections only their totals are exchanged, and no buyer's id.
    above = plan[: plan.index("Generate inline")]
    assert above.count("Exchange") == 1 and "customer_id" not in above[above.index("Exchange"):].splitlines()[0]


def test_numbering_orders_has_no_window_over_lines(spark, data_root):
    plan = plan_text(jobs.order_ids(spark, os.path.join(data_root, "sf0.001")))
    # The one window adds up the orders of each slice.
    assert plan.count("Window [") == 1
