"""Queries on the catalog, its source pages and captured traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from waitwatch.functions import dates, html, labels
from waitwatch.jobs import catalog as jobs
from waitwatch.plans import capture
from waitwatch.plans import catalog as plans
from waitwatch.schemas import SERIES_KEY
from waitwatch.sources.datasets import read_dataset, dataset_location, read_datasets
from waitwatch.sources.stores import catalog_table
from waitwatch.sources.table import Table
from waitwatch.storage import create_workspace


def _copy_catalog_table(spark: SparkSession, data_dir: str) -> Table:
    catalog = catalog_table(spark, create_workspace(spark, "catalog"))
    catalog.append(read_dataset(spark, data_dir, "form_options"))
    return catalog


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after rebuilding it from the stored pages."""
    catalog = _copy_catalog_table(spark, data_dir)
    jobs.build_catalog(
        spark, dataset_location(data_dir, "option_pages"), catalog.location
    )
    return catalog.read()


def catalog_refresh_stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after merging in the pages by label, preserving existing option ids and URLs."""
    catalog = _copy_catalog_table(spark, data_dir)
    result = jobs.refresh_catalog(
        spark, dataset_location(data_dir, "option_pages"), catalog.location
    )
    return result.options.drop("gather_date")


def option_url_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog after enriching each option with the URL of its latest captured request."""
    catalog = _copy_catalog_table(spark, data_dir)
    jobs.enrich_urls(spark, dataset_location(data_dir, "request_log"), catalog.location)
    return catalog.read()


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options that a rebuild would add, remove or renumber."""
    return plans.diff_rebuilt_catalog(
        read_dataset(spark, data_dir, "form_options"), option_ids(spark, data_dir)
    )


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return options with a missing or duplicate URL, duplicate labels or no observed processing time."""
    return plans.audit(*read_datasets(spark, data_dir, "form_options", "observations"))


def hierarchy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the forms, categories, offices and options at each level of the catalog."""
    return plans.count_hierarchy_levels(read_dataset(spark, data_dir, "form_options"))


def prefix_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's offices keyed by their first word, showing key collisions."""
    return plans.build_office_lookup(read_dataset(spark, data_dir, "form_options"))


def label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the form code in each dashboard request to its full catalog label."""
    return plans.resolve_form_codes(
        *read_datasets(spark, data_dir, "dashboard_requests", "form_options")
    )


def label_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each option's form code and the first word of its office label."""
    return read_dataset(spark, data_dir, "form_options").select(
        "option_id",
        labels.form_code("form_key").alias("form_code"),
        labels.first_word("office_key").alias("office_prefix"),
    )


def option_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns that the collectors need: each option's id, labels and URL."""
    return plans.select_collector_options(read_dataset(spark, data_dir, "form_options"))


def date_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each option's ``gather_date`` as ISO date and timestamp strings, as used in JSON documents."""
    gather_date = col("gather_date")
    return read_dataset(spark, data_dir, "form_options").select(
        "option_id",
        dates.format_iso_date(gather_date.cast("date")).alias("gather_day"),
        dates.format_iso_timestamp(gather_date).alias("gather_time"),
    )


def html_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the entries of the three dropdowns on every stored page, in page order."""
    return plans.extract_dropdown_entries(read_dataset(spark, data_dir, "option_pages"))


def drop_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each page's dropdowns into the placeholder (the first option, always skipped) and the remaining entries."""
    dropdowns = plans.extract_dropdown_lists(
        read_dataset(spark, data_dir, "option_pages")
    )
    options = col("options")
    return dropdowns.select(
        "seq",
        "dropdown",
        get(options, 0).alias("placeholder"),
        html.drop_placeholder(options).alias("entries"),
    )


def hierarchy_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every form, category and office combination on the pages, with its position on each page."""
    return plans.extract_crawled_options(read_dataset(spark, data_dir, "option_pages"))


def option_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id that a rebuild would assign to each option on the pages."""
    return plans.assign_option_ids(hierarchy_flatten(spark, data_dir)).select(
        "option_id", *SERIES_KEY
    )


def request_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captured processing time requests, deduplicated."""
    return (
        capture.filter_time_requests(read_dataset(spark, data_dir, "request_log"))
        .drop("response_body")
        .distinct()
    )


def latest_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each option's latest captured processing time request, with its decoded response."""
    return capture.get_latest_responses(read_dataset(spark, data_dir, "request_log"))
