"""Parse, build and query order documents. Old and new document formats share one schema."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    datediff,
    lit,
    map_filter,
    nullif,
    posexplode,
    struct,
    to_json,
    when,
)

from waitwatch.functions import dates
from waitwatch.functions.json_values import as_type, as_array, as_map
from waitwatch.operators.documents import flatten, nest_children, with_json_object
from waitwatch.operators.joins import lookup_join
from waitwatch.operators.keyed import union_by_name
from waitwatch.schemas import (
    ORDER_HEADER_SCHEMA,
    ORDER_ITEM_SCHEMA,
    ORDER_JSON_SCHEMA,
    ORDER_KEY,
)

# JSON keys whose names differ from the corresponding table columns.
JSON_KEY_TO_COLUMN = {"partitionKey": "partition_key", "items": "order_items"}

_EPOCH = datetime.datetime(1970, 1, 1)
# Document expiry in epoch seconds. A null `ttl` gives the maximum bigint; 64-bit overflow saturates by sign of `ttl`.
EXPIRY_SECOND_SQL = f"""coalesce(
    try_add(bigint(floor(cast(written_at - TIMESTAMP_NTZ '{_EPOCH}' AS decimal(20, 6)))), ttl),
    if(ttl < 0, -1, 1) * {2**63 - 1})"""


def with_parsed_doc(requests: DataFrame) -> DataFrame:
    """Add ``parsed``: the request's ``doc`` if it is a well-formed JSON object, otherwise null."""
    return with_json_object(requests, col("doc"), "parsed")


def parse_documents(requests: DataFrame) -> DataFrame:
    """Deduplicate and parse the requests that have a ``doc``, keeping the raw text only if it is malformed."""
    parsed = with_parsed_doc(requests.filter(col("doc").isNotNull()).distinct())
    return parsed.withColumn("doc", when(col("parsed").isNull(), col("doc")))


def flatten_parsed_documents(parsed: DataFrame) -> DataFrame:
    """Flatten well-formed ``parse_documents`` output into typed columns, keeping the items as an array."""
    valid_docs = parsed.filter(col("parsed").isNotNull())
    typed = valid_docs.select(
        "seq", as_type(col("parsed"), ORDER_JSON_SCHEMA).alias("order")
    ).select("seq", "order.*")
    return flatten(typed.withColumnsRenamed(JSON_KEY_TO_COLUMN))


def build_order_rows(requests: DataFrame) -> DataFrame:
    """Convert each request's document to an order table row, using the request's key."""
    extra_fields = map_filter(
        as_map("parsed"), lambda name, _: ~name.isin(ORDER_JSON_SCHEMA.names)
    )
    return (
        with_parsed_doc(requests)
        .withColumn("order", as_type(col("parsed"), ORDER_JSON_SCHEMA))
        .select(
            *ORDER_KEY,
            *(
                f"order.{name}"
                for name in (*ORDER_HEADER_SCHEMA.names, "ttl", "delivery")
            ),
            col("order.items").alias("order_items"),
            nullif(to_json(extra_fields), lit("{}")).alias("other_fields"),
            col("requested_at").alias("written_at"),
            col("seq").alias("applied_seq"),
        )
    )


def union_order_items(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Explode and union the items of stored and incoming orders. ``seq`` is null for stored items."""
    stored = orders.select(*ORDER_KEY, posexplode("order_items").alias("index", "item"))
    incoming = (
        parse_documents(requests)
        .select(
            *ORDER_KEY,
            "seq",
            posexplode(as_array("parsed", "$.items")).alias("index", "item"),
        )
        .withColumn("item", as_type(col("item"), ORDER_ITEM_SCHEMA))
    )
    position = (col("index") + 1).alias("item_position")
    return union_by_name(stored, incoming).select(*ORDER_KEY, "seq", position, "item.*")


def build_nested_orders(
    headers: DataFrame, line_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one document per order header, with nested line items and denormalized product details."""
    items = line_items.join(
        products, col("l_partkey") == col("p_partkey"), "left"
    ).select(
        col("l_orderkey").alias("o_orderkey"),
        col("l_linenumber").alias("line_number"),
        col("l_partkey").alias("product_id"),
        col("l_quantity").alias("order_qty"),
        col("l_extendedprice").alias("line_price"),
        col("p_name").alias("product_name"),
        col("p_retailprice").alias("unit_price"),
    )
    return nest_children(headers, items, ["o_orderkey"], "order_items").select(
        col("o_orderkey").cast("string").alias("id"),
        col("o_custkey").cast("string").alias("partition_key"),
        col("o_totalprice").alias("total_due"),
        "order_items",
    )


def summarize_orders(orders: DataFrame) -> DataFrame:
    """Return a summary row per order. ``item_count`` is null when ``order_items`` is null."""
    item_count = array_size("order_items").alias("item_count")
    return orders.select(
        *ORDER_KEY, "purchase_order_number", "subtotal", item_count, "written_at"
    )


def filter_by_account(orders: DataFrame, account: str) -> DataFrame:
    """Return all orders for the given account."""
    return orders.filter(col("partition_key") == account)


def look_up(keys: DataFrame, orders: DataFrame) -> DataFrame:
    """Left-join ``keys`` to ``orders`` on the order key and add a ``found`` flag."""
    return lookup_join(
        keys, orders.withColumn("found", lit(True)), ORDER_KEY, "left"
    ).fillna(False, "found")


def get_first_order_per_account(orders: DataFrame) -> DataFrame:
    """Return each account's document count and the order whose id sorts first."""
    first_order = F.min(struct("id", "purchase_order_number", "subtotal"))
    per_account = orders.groupBy("partition_key").agg(
        count("*").alias("documents"), first_order.alias("first")
    )
    return per_account.select("partition_key", "documents", "first.*")


def is_expired(as_of: datetime.datetime) -> Column:
    """Return whether a document's TTL has expired at ``as_of``. Compares the TTL with the age to avoid overflow."""
    age = dates.seconds_between(col("written_at"), dates.timestamp_ntz_literal(as_of))
    return col("ttl").isNotNull() & (col("ttl") <= age)


def may_have_expired(as_of: datetime.datetime) -> Column:
    """Return a prefilter on ``expiry_second`` that matches all expired documents and can be pushed down to Parquet."""
    epoch_second = (as_of.replace(tzinfo=None) - _EPOCH) // datetime.timedelta(
        seconds=1
    )
    return (col("expiry_second") <= epoch_second) | col("expiry_second").isNull()


def parse_shipping_dates(orders: DataFrame) -> DataFrame:
    """Parse each order's date columns and derive ``days_to_ship`` and ``shipped_late``."""
    parsed = orders.select(
        *ORDER_KEY,
        *(
            dates.order_date(col(name)).alias(name)
            for name in ("order_date", "due_date", "shipped_date")
        ),
    )
    return parsed.withColumns(
        {
            "days_to_ship": datediff("shipped_date", "order_date"),
            "shipped_late": col("shipped_date") > col("due_date"),
        }
    )
