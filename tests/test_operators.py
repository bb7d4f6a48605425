"""Test the generic operators against plain Python references, using inputs skewed by one hot key."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, nullif, spark_partition_id

from waitwatch.operators import documents, graph, joins, keyed, ordered
from waitwatch.operators.observed import ObservedCounter
from waitwatch.operators.search import find_first_at_least

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_df(spark, num_rows):
    """Return a DataFrame with ``id`` and ``key`` columns, where half of the rows have key 0."""
    return spark.range(num_rows, numPartitions=8).withColumn(
        "key", expr("if(id % 2 = 0, 0, id % 101)")
    )


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 2, None), ("a", 2, None), (None, 3, "y")],
        "key string, seq long, value string",
    )
    assert {tuple(row) for row in keyed.latest_per_key(df, ["key"]).collect()} == {
        ("a", 2, None),
        (None, 3, "y"),
    }


def test_top_per_key_limits_before_the_shuffle(spark, capsys):
    keyed.top_per_key(make_skewed_df(spark, 100), ["key"], ["id"], 2, "place").explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]


def test_upsert_replaces_entire_rows_across_schemas(spark):
    existing = spark.createDataFrame(
        [(1, [(5,)], "old"), (2, [(6,)], "old")],
        "id long, items array<struct<a:long>>, note string",
    )
    incoming = spark.createDataFrame(
        [(2, [("x",)])], "id long, items array<struct<b:string>>"
    )
    upserted = keyed.upsert(existing, incoming, ["id"])
    assert sorted(upserted.collect()) == [
        (1, [(5, None)], "old"),
        (2, [(None, "x")], None),
    ]
    assert sorted(keyed.upsert(upserted, incoming, ["id"]).collect()) == sorted(
        upserted.collect()
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    numbered = ordered.with_row_numbers(
        make_skewed_df(spark, 2000), ["key", "id"], "number", first=7
    )
    rows = numbered.collect()
    assert [row.number for row in rows] == list(range(7, 2007))
    assert [(row.key, row.id) for row in rows] == sorted(
        (row.key, row.id) for row in rows
    )
    assert largest_partition_share(numbered) < 0.4


def test_running_aggregates_carry_across_partitions_of_a_hot_key(spark):
    df = make_skewed_df(spark, 1000).withColumn(
        "value", expr("if(id % 7 < 5, null, id * 37 % 1009)")
    )
    value = col("value")
    result = ordered.with_running_aggregates(
        df, ["key"], ["id"], {"total": value}, {"peak": value}
    ).collect()
    assert len(result) == 1000
    for row in result:
        preceding = [
            other.value
            for other in result
            if other.key == row.key and other.id < row.id and other.value is not None
        ]
        assert (row.total, row.peak) == (sum(preceding), max(preceding, default=None))


def test_lookup_join_allows_aqe_skew_join_between_two_aggregations(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = make_skewed_df(spark, 50_000)
    key_counts = df.groupBy("key").count()
    result = (
        joins.lookup_join(df, key_counts, ["key"])
        .groupBy("key")
        .agg(F.max("count"), count("*"), F.sum("id"))
    )
    assert all(
        key_count == row_count for _, key_count, row_count, _ in result.collect()
    )
    result.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fan_out_join_matches_plain_join_and_reduces_skew(spark, how):
    left = make_skewed_df(spark, 6000).withColumn("key", nullif("key", lit(3)))
    right = make_skewed_df(spark, 40).withColumnRenamed("id", "partner")
    joined = joins.fan_out_join(left, right, ["key"], "id", how)
    plain_join = left.join(right, "key", how).select(*joined.columns)
    assert sorted(joined.collect(), key=repr) == sorted(plain_join.collect(), key=repr)
    assert largest_partition_share(joined) < 0.5 < largest_partition_share(plain_join)


def reference_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


@pytest.mark.parametrize("capacity", [1, graph.NODES_PER_MERGE])
def test_connected_components_on_chain_star_self_loops_and_random_edges(
    spark, configure, capacity
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rng = random.Random(capacity)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (1000, 1000),
        (1000, 1000),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(110)
    ]
    actual = graph.connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b", capacity
    ).collect()
    assert sorted(actual) == sorted(reference_components(edges).items())


def test_resolve_chain_ends_handles_long_and_merging_chains_per_scope(spark):
    edges = [("long", node, node + 1) for node in range(20)] + [
        ("long", -1, 10),
        ("short", 0, 1),
    ]
    ends = graph.resolve_chain_ends(
        spark.createDataFrame(edges, "scope string, node long, next long"),
        ["scope"],
        "node",
        "next",
    )
    expected = [("long", node, 20, 20 - node) for node in range(20)] + [
        ("long", -1, 20, 11),
        ("short", 0, 1, 1),
    ]
    assert sorted(ends.collect()) == sorted(expected)


def test_flatten_names_columns_by_path_and_preserves_arrays(spark):
    nested = spark.sql(
        "SELECT named_struct('b.c', 1, 'd', named_struct('e', array(named_struct('f', 2)))) AS a"
    )
    assert documents.flatten(nested, "/").first().asDict(recursive=True) == {
        "a/b.c": 1,
        "a/d/e": [{"f": 2}],
    }


def test_observed_counter_counts_thousands_of_groups_exactly_during_a_write(spark):
    counter = ObservedCounter(
        spark.range(30_000, numPartitions=5),
        expr("id % 7000"),
        expr("nullif(id % 2, 0)"),
    )
    counter.rows.write.format("noop").mode("append").save()
    assert counter.counts() == Counter(
        (str(i % 7000), "1" if i % 2 else None) for i in range(30_000)
    )


def test_find_first_at_least_returns_first_later_point_at_or_above_probe_value(
    spark, as_if_large
):
    rng = random.Random(0)
    schema = "scope long, place long, value long, number long"
    points, probes = (
        [
            (
                rng.choice([0, 0, 0, 1, 2]),
                i // 3 - 9,
                rng.randrange(-50, upper_bound),
                i,
            )
            for i in range(600)
        ]
        for upper_bound in (50, 55)
    )
    result = find_first_at_least(
        spark.createDataFrame(points, schema),
        spark.createDataFrame(probes, schema),
        ["scope"],
    )
    matches = {
        probe_id: [
            point[3]
            for point in points
            if point[0] == scope and point[1] > position and point[2] >= value
        ]
        for scope, position, value, probe_id in probes
    }
    assert {row.number: row.found for row in result.collect()} == {
        probe_id: min(ids) for probe_id, ids in matches.items() if ids
    }
