"""Streaming processing of order requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from waitwatch.operators.keyed import latest_per_key, anti_join
from waitwatch.plans import order_requests as plans
from waitwatch.schemas import ORDER_KEY, ORDER_REQUESTS_SCHEMA, ORDERS_SCHEMA
from waitwatch.sources.datasets import read_parquet, stream_parquet
from waitwatch.sources.stores import outcomes_table, snapshots_table
from waitwatch.storage import Location, interim_tables
from waitwatch.streaming.batches import process_available_batches


def recompute_outcomes(
    new_headers: DataFrame, existing_outcomes: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return outcomes for ``new_headers``, plus updates to any ``existing_outcomes`` that change as a result.

    Only later requests for the same keys can change. Of the earlier requests, only the latest create, put
    or delete per key is needed.
    """
    (min_seq,) = new_headers.agg(F.min("seq")).first()
    needs_recompute = col("seq") >= lit(min_seq)
    history = plans.union_request_history(new_headers, existing_outcomes)
    prior_requests = history.filter(~needs_recompute & col("valid"))
    latest_prior_writes = latest_per_key(
        plans.filter_by_kind(prior_requests, *plans.STORE_KINDS, plans.DELETE),
        ORDER_KEY,
    )
    initial_state = snapshots.join(
        new_headers.select(*ORDER_KEY).distinct(), ORDER_KEY, "left_semi"
    )
    recomputed = plans.outcomes(
        latest_prior_writes.unionByName(history.filter(needs_recompute)), initial_state
    )
    return recomputed.filter(needs_recompute).filter("NOT outcome <=> earlier_outcome")


def watch_order_requests(
    spark: SparkSession,
    orders_location: str,
    requests_location: str,
    state_location: str,
    files_per_batch: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert each request's outcome into the table ``<state_location>/outcomes`` and return it.

    ``orders_location`` holds a snapshot of the store before the first request; its keys are read once. Requests
    are applied in ``seq`` order, so a late-arriving request can change existing outcomes. State is partitioned
    by key into ``buckets`` buckets, and each micro-batch reads only the buckets containing its keys.
    """
    outcomes = outcomes_table(spark, state_location, buckets)
    snapshots = snapshots_table(spark, state_location, buckets)
    outcomes.ensure()
    seed_marker = Location(spark, f"{state_location}/seeded")
    if not seed_marker.exists():
        order_keys = read_parquet(spark, orders_location, ORDERS_SCHEMA).select(
            *ORDER_KEY
        )
        snapshots.replace_partitions(
            (),
            order_keys.selectExpr(
                "*", "true AS found", "0 AS answered", "true AS overrides"
            ),
        )
        seed_marker.create_folder()

    def process_batch(batch: DataFrame) -> None:
        affected_partitions = outcomes.partitions_of(batch)
        existing_outcomes = outcomes.read(affected_partitions)
        with interim_tables(spark) as materialize:
            # Materializing gives Spark size statistics, so a small batch can filter the buckets without a shuffle.
            new_headers = materialize(
                anti_join(plans.headers(batch), existing_outcomes, ["seq"])
            )
            outcomes.upsert(
                materialize(
                    recompute_outcomes(
                        new_headers,
                        existing_outcomes,
                        snapshots.read(affected_partitions),
                    )
                )
            )

    process_available_batches(
        stream_parquet(
            spark, requests_location, ORDER_REQUESTS_SCHEMA, files_per_batch
        ),
        state_location,
        process_batch,
    )
    return outcomes.read().drop("doc", "valid")
