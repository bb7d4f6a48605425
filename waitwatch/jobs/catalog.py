"""Idempotent jobs that maintain the catalog table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waitwatch import schemas
from waitwatch.plans import catalog as plans
from waitwatch.sources.datasets import read_parquet
from waitwatch.sources.stores import catalog_table
from waitwatch.storage import pin

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The number of options ``added``, and all ``options`` flagged by whether the crawled pages still list them."""

    added: int
    options: DataFrame


def _read_crawled_options(spark: SparkSession, pages_location: str) -> DataFrame:
    return plans.extract_crawled_options(
        read_parquet(spark, pages_location, schemas.OPTION_PAGES_SCHEMA)
    )


def build_catalog(
    spark: SparkSession,
    pages_location: str,
    catalog_location: str,
    buckets: int | None = None,
) -> int:
    """Assign sequential ids from 1 to the crawled options, upsert them by id, and return the option count.

    Ids are positional, so a changed page shifts all subsequent ids. An overwritten row also loses its URL, so
    run ``enrich_urls`` afterwards. ``refresh_catalog`` avoids both problems.
    """
    catalog = catalog_table(spark, catalog_location, buckets)
    catalog.ensure()
    option_count = catalog.upsert(
        plans.assign_option_ids(_read_crawled_options(spark, pages_location))
    )
    log.info("found %d options", option_count)
    return option_count


def refresh_catalog(
    spark: SparkSession,
    pages_location: str,
    catalog_location: str,
    buckets: int | None = None,
) -> RefreshResult:
    """Append newly crawled options. Existing options keep their ids and URLs, even if they are no longer listed."""
    catalog = catalog_table(spark, catalog_location, buckets)
    catalog.ensure()
    crawled_df = pin(
        plans.deduplicate_options(_read_crawled_options(spark, pages_location))
    )
    new_options_df = plans.find_new_options(catalog.read(), crawled_df)
    catalog.append(new_options_df)
    result = RefreshResult(
        new_options_df.count(), plans.mark_listed(catalog.read(), crawled_df)
    )
    log.info("added %d options", result.added)
    return result


def enrich_urls(
    spark: SparkSession, capture_location: str, catalog_location: str
) -> int:
    """Set each option's URL from its latest captured request, and return the number of options matched."""
    catalog = catalog_table(spark, catalog_location)
    catalog.require()
    catalog.recover()
    captured_df = read_parquet(
        spark, capture_location, schemas.CAPTURED_REQUESTS_SCHEMA
    )
    updated_count = catalog.upsert(
        plans.join_latest_captured_urls(catalog.read(), captured_df)
    )
    log.info("set the URL of %d options", updated_count)
    return updated_count
