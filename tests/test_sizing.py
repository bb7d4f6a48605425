"""Tests that task count, not task size, scales with the history, and that plans avoid needless sorts and shuffles."""

from __future__ import annotations

import datetime
import json
import re
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest

from tests.rows import MAY_1, files, labels, observation, option, write
from waitwatch import schemas
from waitwatch.jobs.imports import ImportCounts, import_history_dump
from waitwatch.operators import sizing
from waitwatch.plans.dumps import check_series_continuity
from waitwatch.queries import get_all_queries
from waitwatch.sources.datasets import read_dataset
from waitwatch.sources.stores import history_table
from waitwatch.storage import stage
from waitwatch.streaming.alerts import watch_changes

DAYS = [MAY_1 - datetime.timedelta(days_ago) for days_ago in range(3, 150, 7)]
NUM_OFFICES = 30
ROWS = len(DAYS) * NUM_OFFICES
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("history")
    rows = (
        observation(
            day, number, float(day.month + number), **labels(office=f"Office {number}")
        )
        for day in DAYS
        for number in range(NUM_OFFICES)
    )
    write(directory / "observations.parquet", schemas.OBSERVATIONS_SCHEMA, rows)
    write(
        directory / "form_options.parquet",
        schemas.OPTIONS_SCHEMA,
        map(option, range(NUM_OFFICES)),
    )
    return str(directory)


@pytest.fixture(scope="module")
def daily_dir(tmp_path_factory) -> str:
    """Write ``ROWS`` rows, two per day for each of three offices. The retained reading spikes on each month's 10th."""
    directory = tmp_path_factory.mktemp("daily")
    rows = (
        observation(
            day,
            2 * office + reading_index,
            time_val,
            **labels(office=f"Office {office}"),
        )
        for day in (
            MAY_1 - datetime.timedelta(days_ago) for days_ago in range(ROWS // 6)
        )
        for office in range(3)
        for reading_index, time_val in enumerate(
            (0.5, 90.0 if day.day == 10 else float(day.month + office))
        )
    )
    write(directory / "observations.parquet", schemas.OBSERVATIONS_SCHEMA, rows)
    write(
        directory / "form_options.parquet",
        schemas.OPTIONS_SCHEMA,
        map(option, range(NUM_OFFICES)),
    )
    return str(directory)


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 80)


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is checkpointed or written during the test."""
    df_class, captured = type(spark.range(0)), []

    def spy_on(action):
        def wrapper(df):
            captured.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", spy_on(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(spy_on(df_class.write.fget)))
    return captured


@pytest.fixture
def scans(spark, monkeypatch) -> list[tuple[int, str]]:
    """Capture the max fixed partition count and split size of each checkpoint or write that scans labelled history."""
    df_class, captured = type(spark.range(0)), []

    def spy_on(action):
        def wrapper(df):
            plan = [df._jdf.queryExecution().executedPlan().toString()]
            if any(scan_stage_operators(plan)):
                captured.append(
                    (
                        max(fixed_shuffle_partition_counts(plan)),
                        spark.conf.get(MAX_PARTITION_BYTES_KEY),
                    )
                )
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", spy_on(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(spy_on(df_class.write.fget)))
    return captured


def run(df) -> None:
    df.write.save(format="noop", mode="overwrite")


def scan_stage_operators(plans: list[str]) -> Iterator[str]:
    """Yield the operators that follow each scan of labelled history rows, up to and including the first exchange."""
    nodes = [
        (len(indent), text)
        for indent, text in re.findall(
            r"^([ :+-]*)(.+)$", "\n".join(plans), re.MULTILINE
        )
    ]
    for index, (depth, text) in enumerate(nodes):
        if re.match(r"FileScan parquet \[(?=[^]]*office_key)(?=[^]]*rundate)", text):
            for indent, parent in reversed(nodes[:index]):
                if indent < depth:
                    depth = indent
                    yield re.match(r"\w+", parent)[0]
                    if "Exchange" in parent:
                        break


def fixed_shuffle_partition_counts(plans: list[str]) -> list[int]:
    """Return the partition count of each shuffle that AQE cannot coalesce based on compressed size."""
    return [
        int(count)
        for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", "".join(plans))
    ]


def rows_per_file(location: str) -> list[int]:
    return [pq.read_metadata(file).num_rows for file in files(location)]


def test_large_clustered_batch_is_written_without_shuffle(
    spark, data_dir, tmp_path, monkeypatch, plans
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS // 2)
    history = history_table(spark, str(tmp_path))
    assert history.upsert(read_dataset(spark, data_dir, "observations")) == ROWS
    assert rows_per_file(history.location) == [NUM_OFFICES] * len(DAYS)
    assert "Exchange" not in "".join(plans)


def test_large_unclustered_batch_writes_few_files(
    spark, data_dir, tmp_path, small_tasks
):
    history = history_table(spark, str(tmp_path))
    history.upsert(read_dataset(spark, data_dir, "observations").repartition(10))
    row_counts = rows_per_file(history.location)
    assert sum(row_counts) == ROWS
    assert len(row_counts) < len(DAYS) + sizing.num_tasks_for_count(spark, ROWS)


def test_series_continuity_counts_kept_rows_without_sorting(
    spark, data_dir, tmp_path, plans
):
    history = history_table(spark, str(tmp_path))
    history.append(read_dataset(spark, data_dir, "observations"))
    series_df = check_series_continuity(
        history.read(), read_dataset(spark, data_dir, "form_options"), MAY_1
    )
    run(series_df)
    operators = list(scan_stage_operators(plans[-1:]))
    assert "Sort" not in operators[: operators.index("Exchange")]
    assert (
        series_df.select("kept_rows", "last_kept_date", "status").collect()
        == [(len(DAYS), DAYS[0], "ended")] * NUM_OFFICES
    )


@pytest.mark.parametrize("repeats", [[], [("1", 9.0), ("1", 0.5), ("2", 1.0)]])
def test_import_compares_only_documents_with_duplicate_ids(
    spark, tmp_path, monkeypatch, plans, repeats
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    records = [(str(number), 1.0) for number in range(20)] + repeats
    base_doc = {
        "rundate": "2024-05-01",
        "formKey": "Form",
        "categoryKey": "Category",
        "officeKey": "Office",
    }
    (tmp_path / "dump").write_text(
        "\n".join(
            json.dumps(base_doc | {"id": key, "time_val": value})
            for key, value in records
        )
    )
    dump_path, history_path, unreadable_path = (
        str(tmp_path / name) for name in ("dump", "history", "unreadable")
    )

    assert import_history_dump(
        spark, dump_path, history_path, unreadable_path
    ) == ImportCounts(len(records), 20, 0)
    stored_df = history_table(spark, history_path).read().select("id", "time_val")
    assert sorted(stored_df.collect()) == sorted(dict(sorted(records)).items())
    assert all("LeftSemi" in plan for plan in plans if "max_by" in plan)
    assert any("max_by" in plan for plan in plans) == bool(repeats)


def imported(spark, directory, keys: list[tuple[datetime.date, int]]) -> str:
    """Import a synthetic dump with one document per ``(day, option id)`` key and return the history table's path."""
    base_doc = {"formKey": "Form", "categoryKey": "Category", "officeKey": "Office"}
    documents = (
        base_doc | {"id": f"{day:%Y%m%d}{option_id:04d}", "rundate": str(day)}
        for day, option_id in keys
    )
    (directory / "dump").write_text("\n".join(map(json.dumps, documents)))
    dump_path, history_path, unreadable_path = (
        str(directory / name) for name in ("dump", "history", "unreadable")
    )
    assert import_history_dump(
        spark, dump_path, history_path, unreadable_path
    ) == ImportCounts(len(keys), len(keys), 0)
    return history_path


def test_import_stages_documents_only_once(spark, tmp_path, plans):
    history_path = imported(
        spark,
        tmp_path,
        [(day, option_id) for day in DAYS for option_id in range(NUM_OFFICES)],
    )
    assert sum(rows_per_file(history_path)) == ROWS
    assert sum("FileScan text" in plan for plan in plans) == 1
    scanned_columns = re.findall(r"FileScan parquet \[([^]]*)", "".join(plans))
    assert ["office_key" in columns for columns in scanned_columns] == [False, True]


def test_large_import_runs_no_more_jobs_than_small_import(
    spark, tmp_path_factory, monkeypatch
):
    sc, job_counts = spark.sparkContext, []
    for rows_per_task in (ROWS, ROWS // 2):
        monkeypatch.setattr(sizing, "ROWS_PER_TASK", rows_per_task)
        directory = tmp_path_factory.mktemp("import")
        sc.setLocalProperty("spark.jobGroup.id", directory.name)
        try:
            history_path = imported(
                spark,
                directory,
                [(day, option_id) for day in DAYS for option_id in range(NUM_OFFICES)],
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert rows_per_file(history_path) == [NUM_OFFICES] * len(DAYS)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(directory.name)))
    assert 0 < job_counts[1] <= job_counts[0]


@pytest.mark.parametrize(
    ("split", "days"),
    [("8k", DAYS), ("16m", DAYS[:1])],
    ids=["scattered", "in one task"],
)
def test_large_unclustered_or_skewed_dump_is_repartitioned(
    spark, tmp_path, monkeypatch, small_tasks, split, days
):
    monkeypatch.setitem(sizing._SMALL_SPLIT_CONF, MAX_PARTITION_BYTES_KEY, split)
    keys = [(day, option_id) for option_id in range(ROWS // len(days)) for day in days]
    row_counts = rows_per_file(imported(spark, tmp_path, keys))
    assert sum(row_counts) == ROWS
    assert len(row_counts) < len(days) + sizing.num_tasks_for_count(spark, ROWS)
    assert max(row_counts) <= 3 * sizing.ROWS_PER_TASK


def test_option_id_history_scans_once_and_aggregates_before_shuffle(
    spark, daily_dir, plans
):
    versions_df = stage(get_all_queries()["option_id_history"](spark, daily_dir))
    assert (
        versions_df.select("version_no", "last_date", "row_count").collect()
        == [(1, MAY_1, ROWS // 6)] * 6
    )
    assert [op for op in scan_stage_operators(plans) if op != "Project"] == [
        "HashAggregate",
        "Exchange",
    ]


def test_large_initial_alert_batch_is_processed_and_written_in_small_tasks(
    spark, data_dir, tmp_path, monkeypatch, plans
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 40)
    watch_changes(spark, f"{data_dir}/observations.parquet", str(tmp_path), buckets=1)
    row_counts = rows_per_file(f"{tmp_path}/points")
    assert sum(row_counts) == ROWS
    assert max(row_counts) <= 3 * sizing.ROWS_PER_TASK
    assert min(fixed_shuffle_partition_counts(plans[:1])) >= ROWS / sizing.ROWS_PER_TASK


def test_slowdown_fit_iterations_do_not_broadcast(spark, data_dir, plans):
    assert (
        get_all_queries()["office_slowdown_factors"](spark, data_dir).count()
        == NUM_OFFICES
    )
    iteration_plans = [plan for plan in plans if "residual" in plan]
    assert iteration_plans
    assert "Broadcast" not in "".join(iteration_plans)


def test_clustered_stored_rows_are_loaded_without_shuffle(
    spark, data_dir, tmp_path, plans
):
    history = history_table(spark, str(tmp_path))
    observations_df = read_dataset(spark, data_dir, "observations")
    history.load(observations_df.filter("id IS NULL"))
    history.load(observations_df)
    assert sorted(history.read().select(*observations_df.columns).collect()) == sorted(
        observations_df.collect()
    )
    assert "Exchange" not in "".join(plans)


WHOLE_HISTORY_QUERIES = [
    "duration_forecast",
    "series_by_key",
    "reject_message_causes",
    "reject_risk_scores",
    "duration_verdicts",
    "daily_grouped",
    "duration_spikes",
    "office_ranking",
    "filled_daily_series",
    "latest_times",
    "missing_time_estimates",
    "monthly_rollup",
    "value_periods",
    "rolling_average",
    "series_linear_trend",
    "series_shape_clusters",
]


@pytest.mark.parametrize("name", WHOLE_HISTORY_QUERIES)
def test_history_is_repartitioned_by_row_count_before_sort_or_aggregation(
    spark, data_dir, small_tasks, plans, name
):
    run(get_all_queries()[name](spark, data_dir))
    operators = set(scan_stage_operators(plans))
    assert "Exchange" in operators
    assert not operators & {"Sort", "HashAggregate", "ObjectHashAggregate"}
    assert max(fixed_shuffle_partition_counts(plans)) >= ROWS / sizing.ROWS_PER_TASK
    assert not re.search(
        r"hashpartitioning\(form_key.*REPARTITION_BY_COL", "".join(plans)
    )


SERIES_QUERIES = [
    "latest_times",
    "missing_time_estimates",
    "duration_verdicts",
    "duration_spikes",
    "filled_daily_series",
    "monthly_rollup",
    "value_periods",
    "rolling_average",
    "series_linear_trend",
]


@pytest.mark.parametrize("name", SERIES_QUERIES)
def test_history_needing_hundreds_of_tasks_is_read_in_small_splits(
    spark, daily_dir, monkeypatch, scans, name
):
    query = get_all_queries()[name]
    expected = sorted(query(spark, daily_dir).collect(), key=str)
    assert expected
    scans.clear()
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 3)
    actual = sorted(stage(query(spark, daily_dir)).collect(), key=str)
    assert scans == [(sizing.num_tasks_for_count(spark, ROWS), "16m")]
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None
    for row, expected_row in zip(actual, expected, strict=True):
        assert list(row) == [
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in expected_row
        ]
