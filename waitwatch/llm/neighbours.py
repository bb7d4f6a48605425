"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

Every vector is indexed in one bucket per table (see ``probing``), and a query is routed only to the buckets it probes
(see ``bucket_search``). The bucket width is calibrated from measured neighbour distances. For clustered vectors, a
query's cost therefore depends on its cluster and very little on the total number of vectors.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    lit,
    size,
    sqrt,
    xxhash64,
    zeroifnull,
)

from waitwatch.llm.arrays import mix64, to_binary
from waitwatch.llm.bucket_search import (
    MATCHES_SCHEMA,
    BucketRouting,
    VectorSpace,
    search_buckets,
)
from waitwatch.llm.probing import LshTables, lifted_distance
from waitwatch.operators.keyed import top_per_key, union_by_name
from waitwatch.operators.observed import materialize_with_metrics
from waitwatch.storage import Stager, interim_tables, stage

# Bucket width is tuned to this quantile of the sampled distances. Below the minimum, neighbours are effectively duplicates.
_TYPICAL_QUERY_QUANTILE = 0.9
_MIN_DISTANCE = 0.02


@dataclass(frozen=True)
class LshConfig:
    """LSH settings: ``tables`` of ``projections`` each, with buckets ``width`` times the k-th neighbour distance wide.

    That distance is estimated by running a brute-force search for ``sample_queries`` of the queries.

    A query probes at most ``probes`` buckets per table. It stops once a vector as close as its k-th best match would
    have been found with probability ``recall``. Queries that cannot reach that recall are retried with a recalibrated
    bucket width, and the last few fall back to brute force. Each task holds about ``cell_values`` vector components.
    """

    tables: int = 8
    projections: int = 12
    width: float = 3.0
    probes: int = 512
    recall: float = 0.96
    sample_queries: int = 32
    cell_values: int = 1 << 22
    seed: int = 0


@dataclass(frozen=True)
class _BucketProber:
    """Maps rows to bucket keys in ``tables``. A query visits its probe sequence from ``done`` up to ``goal``."""

    tables: LshTables
    space: VectorSpace

    def filed(self, vectors: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys = self.tables.keys(self.space.matrix(vectors["values"]))
        return keys.ravel(), np.full(len(keys), keys.shape[1])

    def visited(self, queries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        probe_ranges = zip(
            self.space.matrix(queries["values"]),
            queries["done"].to_numpy(),
            queries["goal"].to_numpy(),
        )
        keys = [
            self.tables.sequence(query).keys(start, stop)
            for query, start, stop in probe_ranges
        ]
        return np.concatenate(keys), np.array([len(query_keys) for query_keys in keys])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep vectors whose squared norm is a positive, finite double, and deduplicate them by id."""
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x)
    valid = typed.filter(
        col("vec_id").isNotNull()
        & squared_norm.between(sys.float_info.min, sys.float_info.max)
    )
    deduplicated = valid.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    return deduplicated.withColumns(
        {"dimensions": size("embedding"), "length": sqrt(squared_norm)}
    )


def _pack_embeddings(vectors: DataFrame, dtype: str) -> DataFrame:
    def pack(embeddings: pa.Array) -> pa.Array:
        return to_binary(
            embeddings.flatten().to_numpy().astype(dtype),
            embeddings.value_lengths().to_numpy(),
        )

    return vectors.withColumn("values", arrow_udf(pack, "binary")("embedding")).drop(
        "embedding"
    )


def _merge_top_k(k: int, *matches: DataFrame) -> DataFrame:
    """Merge and deduplicate the candidates from all tables and cells, and keep the top ``k`` per query."""
    candidates = (
        union_by_name(*matches)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    return top_per_key(candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank")


def _with_kth_score(queries: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """Add the ``score`` of each query's k-th best match so far, or null if it has fewer than ``k`` matches."""
    return queries.join(
        ranked.filter(col("rank") == k).selectExpr("query_id AS vec_id", "score"),
        "vec_id",
        "left",
    )


def _brute_force_search(
    vectors: DataFrame, queries: DataFrame, num_blocks: int, space: VectorSpace, k: int
) -> DataFrame:
    """Run an exact search: hash-partition the vectors by id into ``num_blocks`` blocks and send every query to each."""

    def get_index_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return mix64(batch["vec_id"].to_numpy()).view(np.int64) % num_blocks, np.ones(
            len(batch), np.int64
        )

    def get_probe_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return np.tile(np.arange(num_blocks), len(batch)), np.full(
            len(batch), num_blocks
        )

    return search_buckets(
        vectors,
        get_index_keys,
        queries,
        get_probe_keys,
        BucketRouting(num_blocks, *np.zeros((2, 0), np.int64)),
        space,
        k,
    )


def _lsh_search(
    vectors: DataFrame,
    queries: DataFrame,
    space: VectorSpace,
    k: int,
    config: LshConfig,
    stager: Stager,
) -> DataFrame:
    """Search one vector space in two passes: probe to the depth a typical query needs, then to each query's own depth."""
    num_vectors, max_norm = vectors.agg(count("*"), F.max("length")).first()
    entries_per_cell = max(config.cell_values // space.dimensions, 1)
    num_blocks = 2 * num_vectors // entries_per_cell + 1

    sample = stager(queries.orderBy(xxhash64("vec_id")).limit(config.sample_queries))
    scored_sample = _with_kth_score(
        sample,
        _merge_top_k(k, _brute_force_search(vectors, sample, num_blocks, space, k)),
        k,
    ).toArrow()
    if scored_sample["score"].null_count:
        return _brute_force_search(vectors, queries, num_blocks, space, k)
    pairs = zip(
        scored_sample["score"].to_numpy(),
        space.matrix(scored_sample["values"].combine_chunks()),
    )
    median_distance, upper_distance = np.quantile(
        [lifted_distance(*pair, max_norm) for pair in pairs],
        [0.5, _TYPICAL_QUERY_QUANTILE],
    )
    width = config.width * max(upper_distance, _MIN_DISTANCE)
    shape = (config.tables, config.projections, space.dimensions)
    prober = _BucketProber(
        LshTables(shape, config.probes, max_norm, width, config.seed), space
    )
    routing = BucketRouting.over(
        vectors, prober.filed, num_vectors * config.tables, entries_per_cell
    )

    def required_probes(default_distance: float) -> Column:
        """Return the probe count each query needs, or null if over the limit. Unscored queries use ``default_distance``."""

        def count_probes(values: pa.Array, scores: pa.Array) -> pa.Array:
            probe_counts = []
            for query, score in zip(space.matrix(values), scores.to_pylist()):
                distance = (
                    default_distance
                    if score is None
                    else lifted_distance(score, query, max_norm)
                )
                sequence = prober.tables.sequence(query)
                num_probes = sequence.needed(distance / width, config.recall)
                probe_counts.append(num_probes if num_probes <= len(sequence) else None)
            return pa.array(probe_counts, pa.int64())

        return arrow_udf(count_probes, "long")("values", "score")

    def probe_buckets(active_queries: DataFrame) -> DataFrame:
        return search_buckets(
            vectors, prober.filed, active_queries, prober.visited, routing, space, k
        )

    unscored = queries.withColumns({"score": lit(None).cast("double"), "done": lit(0)})
    first_pass = stager(
        unscored.withColumn("goal", zeroifnull(required_probes(median_distance))).drop(
            "score"
        )
    )
    matches = [stager(_merge_top_k(k, probe_buckets(first_pass)))]
    second_pass = _with_kth_score(first_pass, matches[0], k).withColumns(
        {"done": col("goal"), "goal": required_probes(math.inf)}
    )
    needs_probes = col("goal") > col("done")
    needs_retry = col("goal").isNull()
    second_pass, metrics = materialize_with_metrics(
        stager,
        second_pass,
        all=count("*"),
        going=count_if(needs_probes),
        unsuited=count_if(needs_retry),
    )
    if metrics["going"]:
        matches.append(stager(probe_buckets(second_pass.filter(needs_probes))))
    retry_queries = second_pass.filter(needs_retry).select(queries.columns)
    if config.sample_queries < metrics["unsuited"] <= metrics["all"] // 2:
        matches.append(_lsh_search(vectors, retry_queries, space, k, config, stager))
    elif metrics["unsuited"]:
        matches.append(
            _brute_force_search(vectors, retry_queries, num_blocks, space, k)
        )
    return union_by_name(*matches)


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Candidates are scored exactly, in double precision. Among
    identical vectors only the ``k + 1`` with the smallest ids are indexed, since the rest can never be in a top ``k``.

    A query never matches its own id, ties go to the smaller id, and all candidates are returned if there are fewer
    than ``k``. Only vectors of the same dimension are compared, and any dimension is supported. A row is skipped if its
    id or vector is null, or if the vector is zero or contains a null or non-finite value. Rows with the same id are
    deduplicated to the greatest vector. Empty input gives empty output. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    embedding_types = {dict(df.dtypes)["embedding"] for df in (vectors, queries)}
    dtype = "<f4" if embedding_types == {"array<float>"} else "<f8"
    with interim_tables(spark) as stager:
        vectors = stager(
            _pack_embeddings(
                top_per_key(
                    _filter_valid_vectors(vectors),
                    ["embedding"],
                    ["vec_id"],
                    k + 1,
                    "copy",
                ),
                dtype,
            )
        )
        queries = stager(_pack_embeddings(_filter_valid_vectors(queries), dtype))
        matches = [spark.createDataFrame([], MATCHES_SCHEMA).limit(0)]
        vector_dims, query_dims = (
            df.select("dimensions").distinct() for df in (vectors, queries)
        )
        for (dimensions,) in vector_dims.intersect(query_dims).collect():
            same_dim_inputs = (
                df.filter(col("dimensions") == dimensions) for df in (vectors, queries)
            )
            matches.append(
                _lsh_search(
                    *same_dim_inputs, VectorSpace(dimensions, dtype), k, config, stager
                )
            )
        return stage(
            _merge_top_k(k, *matches).select("query_id", "rank", "vec_id", "score")
        )
