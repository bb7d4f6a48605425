"""Jobs that export files for downstream consumers."""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from waitwatch.functions.dates import timestamp_ntz_literal
from waitwatch.operators.keyed import latest_per_key
from waitwatch.plans import dashboard, impact, orders, quality
from waitwatch.sources import charts
from waitwatch.sources.datasets import read_parquet
from waitwatch.sources.json_documents import read_documents, write_documents
from waitwatch.sources.sql import QueryResult
from waitwatch.sources.stores import rejects_table
from waitwatch.sources.table import Table
from waitwatch.storage import pin, stage

log = logging.getLogger(__name__)


def export_history_charts(
    observations_df: DataFrame, location: str, shards: int = charts.DEFAULT_NUM_SHARDS
) -> DataFrame:
    """Export a chart for every form, and return the traces with their JSON in ``trace_json``.

    Each trace is written as a separate JSON line, so a form with many series is never collected into a single row.
    """
    traces_df = pin(dashboard.build_history_traces(observations_df))
    trace = charts.trace("name")
    charts.write_charts(
        traces_df.withColumn("data", array(trace)),
        "form_key",
        charts.HISTORY_LAYOUT,
        location,
        shards,
    )
    return traces_df.withColumn("trace_json", to_json(trace))


def refresh_history_charts(
    history: Table, location: str, shards: int = charts.DEFAULT_NUM_SHARDS
) -> set[str]:
    """Incrementally refresh an export to match ``export_history_charts``. Only changed dates are read and returned.

    A manifest records the source files exported for each date, so it does not matter which jobs wrote the history or
    whether they failed. Points from changed dates are merged into the exported traces, and only affected shards are
    rewritten. The manifest is written last and the merge is idempotent, so a failed refresh can simply be rerun.
    """
    spark = history.spark
    layout = charts.HISTORY_LAYOUT
    history.require()
    fingerprints = history.stamps()
    manifest = charts.read_source_manifest(spark, location, shards)
    if fingerprints and fingerprints == manifest:
        return set()
    unchanged_days = {
        day
        for day, fingerprint in fingerprints.items()
        if manifest.get(day) == fingerprint
    }
    changed_days = (fingerprints.keys() | manifest.keys()) - unchanged_days
    if unchanged_days:
        updates_df = dashboard.build_history_traces(history.read(changed_days))
        traces_df = dashboard.merge_history_traces(
            charts.read_history_traces(spark, location), unchanged_days, updates_df
        )
        chart_data_df = traces_df.withColumn(
            "data", when(size("x") > 0, array(charts.trace("name")))
        )
        charts.rewrite_changed_shards(
            chart_data_df, "form_key", layout, location, shards
        )
    else:
        export_history_charts(history.read(), location, shards)
    charts.note_sources(spark, location, fingerprints, shards)
    log.info(
        "refreshed the charts from %d of %d days",
        len(changed_days),
        len(changed_days | unchanged_days),
    )
    return changed_days


def _rebuild_charts(
    requests_df: DataFrame, observations_df: DataFrame, location: str, shards: int
) -> DataFrame:
    traces_df = pin(dashboard.build_requested_traces(requests_df, observations_df))
    chart_data_df = traces_df.withColumn("data", array(charts.trace("name")))
    charts.replace_charts(
        requests_df, chart_data_df, "form_key", charts.HISTORY_LAYOUT, location, shards
    )
    return traces_df


def export_form_chart(
    observations_df: DataFrame,
    form: str,
    location: str,
    shards: int = charts.DEFAULT_NUM_SHARDS,
) -> DataFrame:
    """Rebuild one form's chart in an export, and return its traces. Other forms' charts are left unchanged."""
    request_id_df = observations_df.sparkSession.range(1, numPartitions=1).toDF(
        "request_id"
    )
    request_df = request_id_df.withColumns(
        {"form_key": lit(form), "moment": timestamp_ntz_literal(datetime.datetime.max)}
    )
    return _rebuild_charts(
        request_df, dashboard.filter_by_form(observations_df, form), location, shards
    ).drop("request_id")


def export_requested_charts(
    requests_df: DataFrame,
    observations_df: DataFrame,
    location: str,
    shards: int = charts.DEFAULT_NUM_SHARDS,
) -> DataFrame:
    """Rebuild the chart of each form in a dashboard log as of its latest request, and return the traces."""
    latest_df = latest_per_key(
        dashboard.get_history_requests(requests_df).dropna(subset="form_key"),
        ["form_key"],
        "request_id",
    )
    return _rebuild_charts(stage(latest_df), observations_df, location, shards)


def export_impact_charts(
    requests_df: DataFrame,
    monthly_df: DataFrame,
    location: str,
    shards: int = charts.DEFAULT_NUM_SHARDS,
) -> DataFrame:
    """Export one chart per impact request, with traces in the requested actor order, and return the report."""
    report_df = pin(impact.report(requests_df, monthly_df))
    sorted_traces = sort_array(
        collect_list(
            struct("actor_position", charts.trace("actor_type").alias("trace"))
        )
    )
    chart_data_df = report_df.groupBy("request_id").agg(
        sorted_traces["trace"].alias("data")
    )
    charts.write_charts(
        chart_data_df, "request_id", charts.IMPACT_LAYOUT, location, shards
    )
    return report_df


def export_rejects(observations_df: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at ``location`` with the rejects in ``observations_df``, and return its contents."""
    table = rejects_table(observations_df.sparkSession, location)
    table.replace_partitions(table.partitions(), quality.rejects(observations_df))
    return table.read()


def export_nested_orders(
    headers_df: DataFrame, lines_df: DataFrame, products_df: DataFrame, location: str
) -> DataFrame:
    """Build nested orders from flat tables, write them as Parquet to a new directory, and read them back."""
    documents_df = orders.build_nested_orders(headers_df, lines_df, products_df)
    documents_df.write.parquet(location)
    return read_parquet(headers_df.sparkSession, location, documents_df.schema)


def export_documents(collection_df: DataFrame, location: str) -> QueryResult:
    """Export a collection as JSON documents to a new directory, then read them back and count them."""
    write_documents(collection_df, location)
    documents_df = read_documents(
        collection_df.sparkSession, location, collection_df.schema
    )
    result = QueryResult(documents_df, documents_df.count())
    log.info("found %d documents in %s", result.found, location)
    return result
