"""Reports on the order store, and dry runs of the jobs that modify it."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from waitwatch.jobs import orders as jobs
from waitwatch.jobs.exports import export_documents, export_nested_orders
from waitwatch.jobs.flatten import flatten_collection
from waitwatch.jobs.journal import Journal, compact_journal
from waitwatch.operators.keyed import union_by_name
from waitwatch.operators.leaves import cells
from waitwatch.plans import order_requests
from waitwatch.plans import orders as plans
from waitwatch.schemas import ORDER_KEY
from waitwatch.sources.datasets import read_dataset, read_datasets
from waitwatch.sources.stores import order_table
from waitwatch.sources.table import Table
from waitwatch.storage import create_workspace

ACCOUNT = "acct-1"
AS_OF_TIME = datetime.datetime(2024, 5, 15)


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "order_store")


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "order_requests")


def _copy_orders_table(spark: SparkSession, data_dir: str) -> Table:
    orders = order_table(spark, create_workspace(spark, "orders"))
    orders.append(_load_orders(spark, data_dir))
    return orders


def order_requests_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store after applying the full log of create, put, read, replace, upsert and delete requests."""
    orders = _copy_orders_table(spark, data_dir)
    jobs.apply_requests(
        orders, _load_requests(spark, data_dir), create_workspace(spark, "journal")
    )
    return plans.summarize_orders(orders.read())


def live_order_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each read request's point-in-time result, reflecting the other requests and TTL expiry."""
    journal_location = create_workspace(spark, "journal")
    jobs.apply_requests(
        _copy_orders_table(spark, data_dir),
        _load_requests(spark, data_dir),
        journal_location,
        expiring=True,
    )
    return jobs.get_journaled_reads(spark, journal_location)


def journal_compaction(
    spark: SparkSession, data_dir: str, cutoff: datetime.datetime = AS_OF_TIME
) -> DataFrame:
    """Return the request journal after compacting each order's requests before the cutoff into a snapshot."""
    journal_location = create_workspace(spark, "journal")
    jobs.apply_requests(
        _copy_orders_table(spark, data_dir),
        _load_requests(spark, data_dir),
        journal_location,
    )
    compact_journal(spark, journal_location, cutoff)
    return Journal.at(spark, journal_location).entries()


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store after applying the put requests, with last-write-wins semantics per key."""
    orders = _copy_orders_table(spark, data_dir)
    jobs.put_orders(
        orders, _load_requests(spark, data_dir), create_workspace(spark, "quarantine")
    )
    return plans.summarize_orders(orders.read())


def insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every create request: created, conflict or invalid."""
    return jobs.create_orders(
        _copy_orders_table(spark, data_dir), _load_requests(spark, data_dir)
    )


def replace_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store after applying the replace and upsert requests, with a change count per document."""
    orders = _copy_orders_table(spark, data_dir)
    change_counts = jobs.modify_orders(
        orders, _load_requests(spark, data_dir)
    ).changes.select(*ORDER_KEY, "changes")
    orders_with_counts = (
        orders.read().join(change_counts, ORDER_KEY, "left").fillna(0, "changes")
    )
    return orders_with_counts.select(
        *ORDER_KEY, "changes", "subtotal", "total_due", "written_at"
    )


def modify_then_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store after applying only the upsert requests. They are read-modify-write, so they never insert."""
    orders = _copy_orders_table(spark, data_dir)
    jobs.modify_orders(
        orders,
        order_requests.filter_by_kind(
            _load_requests(spark, data_dir), order_requests.UPSERT
        ),
    )
    return plans.summarize_orders(orders.read())


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store after applying the delete requests."""
    orders = _copy_orders_table(spark, data_dir)
    jobs.delete_orders(orders, _load_requests(spark, data_dir))
    return plans.summarize_orders(orders.read())


def ttl_retention(
    spark: SparkSession, data_dir: str, as_of: datetime.datetime = AS_OF_TIME
) -> DataFrame:
    """Remove the documents whose TTL has expired by ``as_of`` and return the rest."""
    orders = _copy_orders_table(spark, data_dir)
    jobs.expire_orders(orders, as_of)
    return orders.read().select(*ORDER_KEY, "ttl", "written_at")


def point_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the key of every read request in the current store."""
    read_requests = (
        order_requests.filter_by_kind(
            _load_requests(spark, data_dir), order_requests.READ
        )
        .select("seq", *ORDER_KEY)
        .distinct()
    )
    return jobs.look_up_orders(
        _copy_orders_table(spark, data_dir), read_requests
    ).select("seq", *ORDER_KEY, "found", "subtotal")


def partition_filter(
    spark: SparkSession, data_dir: str, account: str = ACCOUNT
) -> DataFrame:
    """Return all order documents for one account."""
    orders = plans.filter_by_account(_load_orders(spark, data_dir), account)
    return orders.select(
        *ORDER_KEY,
        "purchase_order_number",
        "order_date",
        "subtotal",
        "total_due",
        "order_items",
    )


def first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first document and the document count for each account."""
    return plans.get_first_order_per_account(_load_orders(spark, data_dir))


def order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every order's date strings and flag late shipments."""
    return plans.parse_shipping_dates(_load_orders(spark, data_dir))


def document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as JSON documents and read them back."""
    documents = export_documents(
        _load_orders(spark, data_dir), f"{create_workspace(spark, 'export')}/orders"
    ).rows
    return documents.select(
        *ORDER_KEY,
        "order_date",
        "due_date",
        "subtotal",
        "discount_amt",
        "order_items",
        "ttl",
        "written_at",
    )


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON orders in the requests into typed columns, quarantining malformed documents."""
    return jobs.flatten_documents(
        _load_requests(spark, data_dir), create_workspace(spark, "quarantine")
    )


def schemaless_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON orders and landed responses using inferred schemas, and return one row per cell."""
    base_dir = create_workspace(spark, "flat")

    def flatten_to_cells(collection: str, dataset: str, json_column: str) -> DataFrame:
        documents = (
            read_dataset(spark, data_dir, dataset).select("seq", json_column).distinct()
        )
        location = f"{base_dir}/{collection}"
        flat_df = flatten_collection(
            documents, json_column, location, f"{location}_quarantine"
        ).table
        return cells(flat_df, "seq").select(lit(collection).alias("collection"), "*")

    return union_by_name(
        flatten_to_cells("orders", "order_requests", "doc"),
        flatten_to_cells("responses", "api_payloads", "body"),
    )


def nest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build order documents with nested items from the flat header, line item and product tables."""
    tables = read_datasets(spark, data_dir, "orders", "lineitem", "part")
    return export_nested_orders(*tables, f"{create_workspace(spark, 'export')}/orders")


def union_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the items of stored and incoming orders, merging the old and new item schemas."""
    return plans.union_order_items(
        _load_orders(spark, data_dir), _load_requests(spark, data_dir)
    ).drop("currency_symbol", "unit_price")
