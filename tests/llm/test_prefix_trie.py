"""Test the prefix trie against a brute-force enumeration of all prefixes. All turns are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.llm import brute
from waitwatch.llm.parentheses import BalancedParentheses
from waitwatch.llm.prefix_trie import ShardingConfig, build_trie, get_distinct_turns
from waitwatch.llm.queries import build_trie_report

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def table(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["depth", "tokens", "path", "at", "turn_digest", "_slice"], lit("mine")
    )
    return spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(conflicting_columns)


@pytest.mark.parametrize(
    ("nodes", "urge_to_open"),
    [(1, 0.5), (32, 1.0), (700, 0.2), (5000, 0.5), (5000, 0.6)],
)
def test_find_close_matches_stack_based_reference(nodes, urge_to_open):
    rng = random.Random(nodes)
    bits = []
    stack = []
    close_by_open = {}
    while len(close_by_open) < nodes:
        bits.append(
            len(close_by_open) + len(stack) < nodes
            and (not stack or rng.random() < urge_to_open)
        )
        if bits[-1]:
            stack.append(len(bits) - 1)
        else:
            close_by_open[stack.pop()] = len(bits) - 1
    tree = BalancedParentheses(np.array(bits))
    assert tree.find_close(np.array(list(close_by_open))).tolist() == list(
        close_by_open.values()
    )
    assert tree.leaves.rank(np.array([len(bits)])) == sum(
        close == start + 1 for start, close in close_by_open.items()
    )


@pytest.mark.parametrize(
    "sharding", [ShardingConfig(), ShardingConfig(piece_turns=3, shard_turns=20)]
)
def test_nodes_match_brute_force_regardless_of_sharding(spark, as_if_large, sharding):
    rng = random.Random(0)
    messages = [("user", "hé"), ("user", "hello"), ("bot", "hello"), ("userh", "é")]
    ids = rng.sample(range(-50, 1000), 300)
    conversations = {
        conv_id: rng.choices(messages, [9, 3, 1, 1], k=rng.randrange(11))
        for conv_id in ids[:200]
    }
    conversations |= dict.fromkeys(ids[200:297], messages[:3])
    conversations |= {
        conv_id: [messages[1]] * length
        for conv_id, length in zip(ids[297:], (60, 61, 90))
    }
    rows = [
        (conv_id, 7 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    conv_ids_df = spark.createDataFrame([(conv_id,) for conv_id in ids], "conv_id long")
    trie = build_trie(
        table(spark, rng.sample(rows, len(rows))), conv_ids_df, sharding=sharding
    )
    assert_same_rows(
        build_trie_report(trie).toArrow().to_pylist(), brute.trie_nodes(conversations)
    )
    assert max(len(row.ends) for row in trie.endings.collect()) <= sharding.shard_turns
    for node in trie.nodes.filter("depth > 0").collect():
        assert node.tokens == len(
            conversations[node.conv_id][node.depth - 1][1].encode()
        )


def test_edge_case_conversations_round_trip_through_distinct_turns(spark):
    long_text = "ü" * 500_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        *[(2, 1, "user", long_text)] * 2,
    ]
    rows += [
        (3, 0, "a", "x"),
        (3, 0, "b", "y"),
        (4, 9, "b", "y"),
        (4, 9, "a", "x"),
        (None, 0, "user", "nobody's"),
    ]
    turns_df = table(spark, rows)
    trie = build_trie(turns_df, tokens=F.length("text"))
    distinct_turns = {
        (row.conv_id, row.depth): row
        for row in get_distinct_turns(trie, turns_df).collect()
    }

    def reconstruct(conv_id, depth):
        node = distinct_turns.get((conv_id, depth))
        return (
            [*reconstruct(node.parent_conv_id, depth - 1), (node.role, node.text)]
            if depth
            else []
        )

    actual = {
        conv_id: reconstruct(row.conv_id, row.depth)
        for row in trie.endings.collect()
        for conv_id in row.ends
    }
    assert actual == {
        1: [("", ""), ("user", long_text)],
        2: [("", ""), *[("user", long_text)] * 2],
        3: actual[4],
        4: actual[3],
    }
    assert (Counter(actual[3]), len(distinct_turns)) == (
        {("a", "x"): 1, ("b", "y"): 1},
        5,
    )
    assert trie.nodes.filter("depth = 0").select(
        "n_convs", "n_leaves", "saved_tokens"
    ).collect() == [(4, 2, 500_002)]
