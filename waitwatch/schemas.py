"""Explicit schemas for the inputs and stored tables. Schema inference is only used to flatten schemaless documents."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema with the fields of ``bases`` followed by ``fields``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# A series is keyed by its three labels. Option ids are page positions, so they change when the page does.
LABELS_SCHEMA = build_schema(form_key=STRING, category_key=STRING, office_key=STRING)
SERIES_KEY = ["form_key", "category_key", "office_key"]
CATEGORY_KEY = ["form_key", "category_key"]
ORDER_KEY = ["partition_key", "id"]

OPTIONS_SCHEMA = build_schema(
    build_schema(option_id=LONG),
    LABELS_SCHEMA,
    gather_date=TIMESTAMP_NTZ,
    api_url=STRING,
)
OBSERVATIONS_SCHEMA = build_schema(
    build_schema(id=STRING, rundate=DATE),
    LABELS_SCHEMA,
    publication_date=STRING,
    service_request_date=STRING,
    time_val=DOUBLE,
    time_units=STRING,
    form_result_msg=STRING,
    written_at=TIMESTAMP_NTZ,
)
# `source` and `seq` identify the landed row that an observation came from; both are null for imported rows.
COLLECTED_SCHEMA = build_schema(OBSERVATIONS_SCHEMA, source=STRING, seq=LONG)
# `log` identifies the log that `seq` is scoped to.
LOGGED_SCHEMA = build_schema(COLLECTED_SCHEMA, log=STRING)
# When both collectors have a row for an id, `runner_up` holds the lower-ranked one, which may be promoted later.
# `versions` maps each log to the highest `seq` seen from it for the id.
HISTORY_SCHEMA = build_schema(
    LOGGED_SCHEMA, runner_up=LOGGED_SCHEMA, versions=MapType(STRING, LONG)
)
# History columns that record lineage rather than published data.
METADATA_COLUMNS = ["written_at", "source", "seq", "log", "runner_up", "versions"]

# Log schemas. Rows can arrive late or more than once; the first column is the deduplication key.
OPTION_PAGES_SCHEMA = build_schema(
    seq=LONG,
    crawl_id=LONG,
    form_key=STRING,
    category_key=STRING,
    fetched_at=TIMESTAMP_NTZ,
    html=STRING,
)
LANDED_SCHEMA = build_schema(
    seq=LONG, option_id=LONG, rundate=DATE, fetched_at=TIMESTAMP_NTZ
)
PAYLOADS_SCHEMA = build_schema(LANDED_SCHEMA, body=STRING)
RESULT_PAGES_SCHEMA = build_schema(LANDED_SCHEMA, html=STRING)
CAPTURED_REQUESTS_SCHEMA = build_schema(
    seq=LONG,
    option_id=LONG,
    requested_at=TIMESTAMP_NTZ,
    url=STRING,
    response_body=BinaryType(),
)
DASHBOARD_REQUESTS_SCHEMA = build_schema(
    request_id=LONG,
    requested_at=TIMESTAMP_NTZ,
    route=STRING,
    form_names=STRING,
    state_name=STRING,
    check_list=ArrayType(STRING),
)
REQUEST_HEADER_SCHEMA = build_schema(
    seq=LONG,
    request_kind=STRING,
    partition_key=STRING,
    id=STRING,
    requested_at=TIMESTAMP_NTZ,
)
ORDER_REQUESTS_SCHEMA = build_schema(REQUEST_HEADER_SCHEMA, doc=STRING)
REQUEST_OUTCOMES_SCHEMA = build_schema(
    ORDER_REQUESTS_SCHEMA, valid=BOOLEAN, outcome=STRING
)

# Payload log extended with the outcome of each fetch and its run number within the day.
FETCHES_SCHEMA = build_schema(
    PAYLOADS_SCHEMA, status=STRING, error=STRING, attempts=LONG
)
RESPONSES_SCHEMA = build_schema(FETCHES_SCHEMA, run=LONG)

MONTHLY_EVENTS_SCHEMA = build_schema(
    action_state=STRING,
    actor_type=STRING,
    event_year=STRING,
    month_year=STRING,
    events_count=LONG,
    norm_scale=DOUBLE,
)

# Old orders reference a product by `product_id`; new ones inline its details. This struct covers both versions.
ORDER_ITEM_SCHEMA = build_schema(
    order_qty=LONG,
    product_id=LONG,
    product_code=STRING,
    product_name=STRING,
    currency_symbol=STRING,
    currency_code=STRING,
    unit_price=DOUBLE,
    line_price=DOUBLE,
)
ORDER_HEADER_SCHEMA = build_schema(
    purchase_order_number=STRING,
    order_date=STRING,
    due_date=STRING,
    shipped_date=STRING,
    subtotal=DOUBLE,
    tax_amount=DOUBLE,
    freight=DOUBLE,
    discount_amt=DOUBLE,
    total_due=DOUBLE,
)
DELIVERY_SCHEMA = build_schema(
    town=STRING, slot=build_schema(**{"from": LONG, "to": LONG})
)
ORDER_JSON_SCHEMA = build_schema(
    build_schema(partitionKey=STRING, id=STRING),
    ORDER_HEADER_SCHEMA,
    ttl=LONG,
    delivery=DELIVERY_SCHEMA,
    items=ArrayType(ORDER_ITEM_SCHEMA),
)
ORDERS_SCHEMA = build_schema(
    build_schema(id=STRING, partition_key=STRING),
    ORDER_HEADER_SCHEMA,
    order_items=ArrayType(ORDER_ITEM_SCHEMA),
    ttl=LONG,
    written_at=TIMESTAMP_NTZ,
)
# `other_fields` stores undeclared top-level keys as JSON; `applied_seq` is the last request that wrote the row.
STORED_ORDERS_SCHEMA = build_schema(
    ORDERS_SCHEMA, delivery=DELIVERY_SCHEMA, other_fields=STRING, applied_seq=LONG
)
# State of a key after `answered` requests were processed, ending at `after_seq`; `found` is whether it existed.
# The document is stored only if it `overrides` the state produced by those requests.
SNAPSHOTS_SCHEMA = build_schema(
    STORED_ORDERS_SCHEMA,
    found=BOOLEAN,
    answered=LONG,
    after_seq=LONG,
    overrides=BOOLEAN,
)
# State of a key after the `request_count` requests up to `after_seq`. This row replaces them in the journal.
COMPACTED_SNAPSHOTS_SCHEMA = build_schema(
    STORED_ORDERS_SCHEMA, found=BOOLEAN, after_seq=LONG, request_count=LONG
)

FLAT_ORDERS_SCHEMA = build_schema(o_orderkey=LONG, o_custkey=LONG, o_totalprice=DOUBLE)
FLAT_LINES_SCHEMA = build_schema(
    l_orderkey=LONG,
    l_partkey=LONG,
    l_linenumber=IntegerType(),
    l_quantity=DOUBLE,
    l_extendedprice=DOUBLE,
)
PRODUCTS_SCHEMA = build_schema(p_partkey=LONG, p_name=STRING, p_retailprice=DOUBLE)
