"""End-to-end tests of the full cycle: parity with its jobs' SQL run in sequence, and recovery from failures."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, connect_duckdb
from tests.rows import MAY_1
from waitwatch.jobs import cycle
from waitwatch.plans.capture import get_replay_responses
from waitwatch.queries import load_equivalent_sql
from waitwatch.queries.collection import tracker_full_cycle
from waitwatch.schemas import METADATA_COLUMNS
from waitwatch.sources.datasets import read_dataset, dataset_locations
from waitwatch.sources.service import ServiceConfig
from waitwatch.sources.stores import catalog_table, history_table

OBSERVATION_COLUMNS = "id, rundate, form_key, category_key, office_key, time_val"


def test_cycle_matches_job_sql_run_in_sequence(spark, small_dir):
    conn = connect_duckdb(small_dir)

    def replace_view(view_name, step, sql):
        conn.execute(f"CREATE TABLE {step} AS {sql}")
        conn.execute(f"CREATE OR REPLACE VIEW {view_name} AS FROM {step}")

    for step in ("catalog_refresh_stable_ids", "option_url_enrich"):
        full_schema_sql = f"FROM ({load_equivalent_sql(step)}) UNION ALL BY NAME (FROM form_options LIMIT 0)"
        replace_view("form_options", step, full_schema_sql)
    for step in ("collect_both_sources", "daily_run"):
        conn.execute(f"CREATE OR REPLACE TABLE written AS {load_equivalent_sql(step)}")
        unchanged_sql = f"SELECT {OBSERVATION_COLUMNS} FROM observations ANTI JOIN written USING (id)"
        replace_view(
            "observations",
            step,
            f"SELECT {OBSERVATION_COLUMNS} FROM written UNION ALL {unchanged_sql}",
        )
    expected = conn.sql(load_equivalent_sql("series_by_key")).fetchall()
    assert_same_rows(tracker_full_cycle(spark, small_dir).collect(), expected)


def test_rerun_after_failure_between_jobs_matches_uninterrupted_run(
    spark, odd_dir, tmp_path, monkeypatch
):
    landing = cycle.LandingLocations(
        *dataset_locations(
            odd_dir, "option_pages", "request_log", "api_payloads", "result_pages"
        )
    )
    service = ServiceConfig.recorded(
        "https://times.example/",
        get_replay_responses(read_dataset(spark, odd_dir, "request_log")),
    )

    def run(folder):
        tracker = cycle.TrackerLocations(
            *(
                str(folder / name)
                for name in ("catalog", "responses", "history", "charts")
            )
        )
        lines_df = cycle.run_cycle(spark, MAY_1, service, landing, tracker).lines
        history_df = (
            history_table(spark, tracker.history).read().drop(*METADATA_COLUMNS)
        )
        return [
            df.collect()
            for df in (
                catalog_table(spark, tracker.catalog).read(),
                history_df,
                lines_df,
            )
        ]

    def simulate_failure(*args, **kwargs):
        raise RuntimeError("power cut")

    for job in ("enrich_urls", "collect_landed", "daily_run", "refresh_history_charts"):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="power cut"
        ):
            patch.setattr(cycle, job, simulate_failure)
            run(tmp_path / "stopped")
    for actual, expected in zip(run(tmp_path / "stopped"), run(tmp_path / "straight")):
        assert_same_rows(actual, expected)
