"""Test each built-in query against its equivalent SQL and check its physical plan."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, connect_duckdb
from tests.settings import LARGE_DATA_CONF, explain_plan
from waitwatch.queries import get_all_queries, load_equivalent_sql
from waitwatch.session import changed_settings

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if load_equivalent_sql(name)]

# These have no SQL equivalent, so the listed module tests them against a brute-force reference or held-out data.
TESTED_ELSEWHERE = {
    "series_json_export": "test_exports",
    "tracker_full_cycle": "test_cycle",
    "live_order_reads": "test_live_orders",
    "schemaless_flatten": "test_flatten",
    "series_thinning": "test_approximations",
    "series_coverage_counts": "test_approximations",
    "duration_forecast": "test_models",
    "reject_risk_scores": "test_models",
    "series_shape_clusters": "test_models",
    "missing_time_estimates": "test_models",
    "office_slowdown_factors": "test_models",
    "reject_message_causes": "test_models",
}

SORT_COLUMNS = {
    "form_history": ["rundate"],
    "collected_form_history": ["rundate"],
    "daily_grouped": ["form_key", "rundate", "category_key", "office_key"],
    "sort_by_date": ["id"],
    "sort_multi_key": ["id"],
    "sort_by_month": ["request_id", "month_rank"],
    "sql_query": ["row_position"],
    "actor_filter_all": ["request_id", "month_rank"],
}


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``check`` on the query of each selected test that uses the fixture.

    Checks run concurrently because a small query uses only one core.
    """
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(check, name) for name in names}


@pytest.fixture(scope="module")
def ordinary_runs(spark, small_dir, request):
    def check(name):
        assert_matches_sql(
            QUERIES[name](spark, small_dir), load_equivalent_sql(name), small_dir
        )

    return run_checks_concurrently(request, check)


@pytest.fixture(scope="module")
def odd_runs(spark, odd_dir, request):
    """Return a future per query with its final plan, intermediate checkpoint and write plans, and row count."""
    df_class = type(spark.range(0))
    thread_state = threading.local()

    def with_plan_capture(action):
        def wrapper(df, *args):
            getattr(thread_state, "plans", []).append(
                df._jdf.queryExecution().sparkPlan().toString()
            )
            return action(df, *args)

        return wrapper

    def check(name):
        thread_state.plans = []
        result = QUERIES[name](spark, odd_dir)
        return (
            explain_plan(result),
            "".join(thread_state.plans),
            assert_matches_sql(result, load_equivalent_sql(name), odd_dir),
        )

    with changed_settings(
        spark, LARGE_DATA_CONF
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
        patch.setattr(
            df_class, "write", property(with_plan_capture(df_class.write.fget))
        )
        return run_checks_concurrently(request, check)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_typical_data(ordinary_runs, name):
    ordinary_runs[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data_with_scalable_plan(odd_runs, name):
    plan, intermediate_plans, row_count = odd_runs[name].result()
    assert row_count > 0
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", plan + intermediate_plans
    )
    # The only forced broadcast is the carry-over for running aggregates, which has one row per partition.
    assert all(
        "[_part#" in columns
        for columns in re.findall(r"\) BroadcastExchange\nInput (.*)", plan)
    )


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("form_history", "EqualTo(form_key,", "form_result_msg"),
        ("partition_filter", "EqualTo(partition_key,acct-1)", "ttl"),
        ("top_movers", "GreaterThanOrEqual(rundate,2024-03-24)", "written_at"),
        ("missing_payloads", "LessThanOrEqual(rundate,2024-05-21)", "body"),
        ("point_lookup", "EqualTo(request_kind,read)", "order_items"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, small_dir, name, pushed, unread):
    plan = explain_plan(QUERIES[name](spark, small_dir))
    assert pushed in plan
    assert not any(unread in schema for schema in re.findall("ReadSchema: .*", plan))


@pytest.mark.parametrize("name", ["form_history", "sql_query"])
def test_form_label_is_safe_from_sql_injection(spark, odd_dir, name):
    assert QUERIES[name](spark, odd_dir, form="x' OR '1'='1' -- \\").isEmpty()
