"""A prefix trie over conversations, used to find shared prefixes and the tokens saved by deduplicating them.

Turns are hashed map-side, so no text is shuffled. Conversations are then sorted, which puts the trie in depth-first
order, and split into shards of bounded size regardless of subtree boundaries. Each shard is encoded independently
(see ``trie_shards``). Only nodes on a shard's boundary paths, its *spines*, can also appear in other shards, and their
partial aggregates are summed. This avoids skew: a prefix or conversation that dominates the table spans many tasks.

Very long conversations are distributed too: they are split into chunks, each attached to the previous chunk's last node.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lag,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
)

from waitwatch.llm.corpus import DIGEST_BYTES, digest
from waitwatch.llm.trie_shards import (
    ROOT_PREFIX_DIGEST,
    PARTIAL_NODE_SCHEMA,
    encode_shards,
    node_key,
)
from waitwatch.operators.joins import lookup_join
from waitwatch.operators.keyed import union_by_name
from waitwatch.operators.ordered import with_running_aggregates
from waitwatch.storage import interim_tables, pin, stage

NODE_KEY = ["conv_id", "depth"]
_SUBTREE_SUMS = ("n_convs", "n_leaves", "saved_tokens")


@dataclass(frozen=True)
class ShardingConfig:
    """Maximum number of turns per conversation chunk and per shard. Neither affects the result."""

    piece_turns: int = 1024
    shard_turns: int = 1 << 18


@dataclass(frozen=True)
class Trie:
    """A prefix trie whose nodes are keyed by their smallest member ``conv_id`` and their ``depth``.

    ``nodes`` holds each node's ``parent_conv_id``, the ``turn_digest`` and ``tokens`` of its last turn, its member
    count ``n_convs``, its ``n_children``, and the ``n_leaves`` and ``saved_tokens`` of its subtree.

    ``endings`` lists the conversations that end at each node in ``ends``, in ascending order. Long lists are split
    across several rows with non-overlapping ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def _string_or_empty(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def _turn_key() -> list[Column]:
    return [
        col("conv_id").cast("long"),
        digest(_string_or_empty("text"), _string_or_empty("role")).alias("turn_digest"),
    ]


def _pieces(
    turns: DataFrame, members: DataFrame | None, tokens: Column, chunk_size: int
) -> DataFrame:
    """Split conversations into chunks of ``digests`` and ``tokens``, one per ``depth`` that is a multiple of ``chunk_size``."""
    projected = turns.select(
        *_turn_key(), "turn", zeroifnull(tokens).cast("long").alias("tokens")
    )
    indexed = with_running_aggregates(
        projected.dropna(subset="conv_id"),
        ["conv_id"],
        ["turn", "turn_digest"],
        {"at": lit(1)},
    )
    entries = indexed.selectExpr(
        "conv_id",
        f"at - at % {chunk_size} AS depth",
        "struct(at, turn_digest, tokens) AS entry",
    )
    if members is not None:
        entries = union_by_name(
            entries,
            members.selectExpr("bigint(conv_id) AS conv_id", "0L AS depth").dropna(),
        )
    grouped = entries.groupBy(*NODE_KEY).agg(
        sort_array(collect_list("entry")).alias("turns")
    )
    digests = unhex(
        array_join(
            transform("turns.turn_digest", lambda turn_digest: F.hex(turn_digest)), ""
        )
    )
    return grouped.select(*NODE_KEY, digests.alias("digests"), "turns.tokens")


def _compute_chunk_prefixes(chunks: DataFrame, chunk_size: int) -> DataFrame:
    """Return the prefix digest (``stem``) of each chunk of a long conversation, and whether another follows (``goes_on``).

    Each chunk is reduced to a 32-byte hash before grouping by conversation.
    """

    def chain_digests(table):
        table = table.sort_by("depth")
        prefixes = list(
            accumulate(
                table["sha256"].to_pylist()[:-1], node_key, initial=ROOT_PREFIX_DIGEST
            )
        )
        has_next = [True] * (len(table) - 1) + [False]
        return (
            table.select(NODE_KEY)
            .append_column("stem", pa.array(prefixes))
            .append_column("goes_on", pa.array(has_next))
        )

    long_conv_chunks = chunks.filter(
        (col("depth") > 0) | (size("tokens") == chunk_size)
    )
    hashed = long_conv_chunks.select(
        *NODE_KEY, unhex(sha2("digests", 256)).alias("sha256")
    )
    return hashed.groupBy("conv_id").applyInArrow(
        chain_digests, "conv_id long, depth long, stem binary, goes_on boolean"
    )


def _encode_shards(
    chunks: DataFrame, boundaries: DataFrame, sharding: ShardingConfig
) -> DataFrame:
    """Sort and encode ``chunks``. For long conversations, ``boundaries`` supplies each chunk's prefix and descendant totals."""
    paths = chunks.join(boundaries, NODE_KEY, "left").select(
        *NODE_KEY,
        concat(coalesce("stem", lit(ROOT_PREFIX_DIGEST)), "digests").alias("path"),
        array_prepend("tokens", lit(0).cast("long")).alias("tokens"),
        col("goes_on").eqNullSafe(True).alias("goes_on"),
        *(
            zeroifnull(name).cast("long").alias(name)
            for name in ("leaves_below", "saved_below")
        ),
    )
    ordered = paths.orderBy(desc("path"), desc("goes_on"), "conv_id")
    partitioned = pin(ordered.withColumn("slice", spark_partition_id()))

    # One row per partition: the common prefix length of its first path and the previous partition's last path.
    bounds = partitioned.groupBy("slice").agg(
        F.max("path").alias("first"), F.min("path").alias("last")
    )
    bounds_with_prev = bounds.withColumn(
        "before", lag("last").over(Window.orderBy("slice"))
    )
    digest_matches = transform(
        sequence(lit(1), length("first"), lit(DIGEST_BYTES)),
        lambda pos: substring("first", pos, DIGEST_BYTES).eqNullSafe(
            substring("before", pos, DIGEST_BYTES)
        ),
    )
    prefix_lengths = dict(
        bounds_with_prev.select(
            "slice", array_position(array_append(digest_matches, False), False) - 1
        ).collect()
    )
    return partitioned.mapInArrow(
        partial(
            encode_shards, inherited=prefix_lengths, shard_turns=sharding.shard_turns
        ),
        PARTIAL_NODE_SCHEMA,
    )


def _compute_chunk_boundaries(
    chunks: DataFrame, prefixes: DataFrame, sharding: ShardingConfig
) -> DataFrame:
    """Add to ``prefixes`` the leaf counts and token savings that each chunk propagates up from deeper chunks.

    Non-root chunks are encoded separately first. The subtree totals under a prefix are attributed to just one of its
    members, so they propagate only to that prefix's ancestors.
    """
    zero_filled = prefixes.withColumns(
        dict.fromkeys(("leaves_below", "saved_below"), lit(0))
    )
    if prefixes.filter("goes_on").isEmpty():
        return zero_filled
    subtree_totals = _encode_shards(
        chunks.filter("depth > 0"), zero_filled, sharding
    ).filter("is_stem")
    deeper_window = (
        Window.partitionBy("conv_id")
        .orderBy(desc("depth"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    descendant_totals = {
        "leaves_below": F.sum("n_leaves").over(deeper_window),
        "saved_below": F.sum("saved_tokens").over(deeper_window),
    }
    return (
        prefixes.join(subtree_totals, NODE_KEY, "left")
        .withColumns(descendant_totals)
        .select(zero_filled.columns)
    )


def _merged(partial_nodes: DataFrame) -> Trie:
    """Merge the partial aggregates of spine nodes into a trie.

    A non-root prefix node duplicates a node of the previous chunk, so it contributes only its child count.
    """
    is_complete = col("spine").isNull()
    is_counted = ~col("is_stem") | (col("depth") == 0)
    min_columns = (*NODE_KEY, "parent_conv_id", "turn_digest", "parent_spine")
    spines = stage(
        partial_nodes.filter(~is_complete)
        .groupBy("spine")
        .agg(
            *(F.min(name).alias(name) for name in min_columns),
            *(F.sum(when(is_counted, col(name))).alias(name) for name in _SUBTREE_SUMS),
            F.sum("n_children").alias("n_children"),
            F.max("tokens").alias("tokens"),
        )
    )

    def resolve_conv_ids(df: DataFrame, join_key: str, id_column: str) -> DataFrame:
        min_conv_ids = spines.select(
            col("spine").alias(join_key), col("conv_id").alias(id_column)
        )
        return df.filter(col(join_key).isNull()).unionByName(
            lookup_join(df.drop(id_column), min_conv_ids, [join_key])
        )

    nodes = (
        partial_nodes.filter(is_complete).drop("ends", "is_stem").unionByName(spines)
    )
    endings = partial_nodes.filter(size("ends") > 0).select(*NODE_KEY, "ends", "spine")
    return Trie(
        resolve_conv_ids(nodes, "parent_spine", "parent_conv_id").drop(
            "spine", "parent_spine"
        ),
        resolve_conv_ids(endings, "spine", "conv_id").drop("spine"),
    )


def build_trie(
    turns: DataFrame,
    members: DataFrame | None = None,
    tokens: Column | None = None,
    sharding: ShardingConfig = ShardingConfig(),
) -> Trie:
    """Build the prefix trie from ``turns``, which has the columns ``conv_id``, ``turn`` (a number), ``role`` and ``text``.

    Each distinct prefix of turns is a node, with the root at depth 0, and its members are the conversations that start
    with that prefix. A node saves its ``tokens`` for every member but one. ``tokens`` must depend only on role and
    text, and defaults to the text's length in UTF-8 bytes. ``members`` may list the ``conv_id`` of additional
    conversations that have no turns and therefore end at the root.

    A null role or text is treated as empty, and null turn numbers sort first. Ties on turn number are broken by digest
    for determinism, and duplicate rows count as repeated turns. Rows with a null ``conv_id`` are dropped. Texts are
    hashed in full, regardless of length. If there are no conversations, the trie has no nodes, not even a root.
    Extra columns are ignored.
    """
    tokens = octet_length(_string_or_empty("text")) if tokens is None else tokens
    with interim_tables(turns.sparkSession) as materialize:
        chunks = materialize(_pieces(turns, members, tokens, sharding.piece_turns))
        boundaries = _compute_chunk_boundaries(
            chunks,
            materialize(_compute_chunk_prefixes(chunks, sharding.piece_turns)),
            sharding,
        )
        return _merged(stage(_encode_shards(chunks, boundaries, sharding)))


def get_distinct_turns(trie: Trie, turns: DataFrame) -> DataFrame:
    """Return the deduplicated turns: each non-root node with its parent and the ``role`` and ``text`` of its last turn."""
    join_keys = ["conv_id", "turn_digest"]
    texts = turns.select(
        *_turn_key(),
        _string_or_empty("role").alias("role"),
        _string_or_empty("text").alias("text"),
    ).dropDuplicates(join_keys)
    return lookup_join(trie.nodes, texts, join_keys).select(
        *NODE_KEY, "parent_conv_id", "role", "text"
    )
