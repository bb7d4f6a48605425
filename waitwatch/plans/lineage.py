"""Track the lineage of labels and ids across renumberings, renames and shared categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    explode,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    unix_date,
    zeroifnull,
)

from waitwatch.functions.dates import month_start
from waitwatch.functions.labels import option_number
from waitwatch.operators.graph import resolve_chain_ends, connected_components
from waitwatch.operators.joins import lookup_join
from waitwatch.operators.keyed import union_by_name
from waitwatch.operators.observed import materialize_with_metrics
from waitwatch.operators.ordered import with_running_aggregates
from waitwatch.operators.sizing import use_small_splits
from waitwatch.schemas import CATEGORY_KEY, SERIES_KEY
from waitwatch.storage import stage

_OPTION_MONTH_KEY = ["option_number", "month"]


def _find_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Return the option numbers and months with overlapping spans. Each window partition has at most one row per day."""
    span_starts = spans.groupBy(*_OPTION_MONTH_KEY, "first_date").agg(
        count("*").alias("spans"), F.max("last_date").alias("last_date")
    )
    next_date = lead("first_date").over(
        Window.partitionBy(*_OPTION_MONTH_KEY).orderBy("first_date")
    )
    overlaps = span_starts.withColumn("next_date", next_date).filter(
        "spans > 1 OR next_date <= last_date"
    )
    return overlaps.select(*_OPTION_MONTH_KEY).distinct()


def _build_contiguous_spans(df: DataFrame) -> DataFrame:
    """Collapse ``df`` into spans of consecutive rows with the same option number and labels.

    Rows are aggregated to one span per option number, labels and month. Row order only matters where those spans
    overlap, so only the affected rows are rescanned, and each becomes a single-row span that keeps its ``id``.
    """
    with_month = df.withColumn("month", unix_date(month_start("rundate")))
    monthly_spans = with_month.groupBy(*_OPTION_MONTH_KEY, *SERIES_KEY).agg(
        F.min("rundate").alias("first_date"),
        F.max("rundate").alias("last_date"),
        count("*").alias("row_count"),
    )
    with use_small_splits(df.sparkSession):
        spans = stage(monthly_spans)
    # Wrap the join key in a struct to make the joins null-safe.
    join_key = struct(*_OPTION_MONTH_KEY).alias("key")
    overlap_keys, metrics = materialize_with_metrics(
        stage,
        _find_overlapping_spans(spans).select(join_key),
        count=count("*"),
        months=collect_set("key.month"),
    )
    if not metrics["count"]:
        return spans.withColumn("id", lit(None).cast("string"))
    candidates = with_month.filter(
        col("month").isin(metrics["months"]) | col("month").isNull()
    )
    single_row_spans = lookup_join(
        candidates.select("*", join_key), overlap_keys, ["key"], "left_semi"
    ).withColumns(
        {"first_date": col("rundate"), "last_date": col("rundate"), "row_count": lit(1)}
    )
    disjoint_spans = lookup_join(
        spans.select("*", join_key), overlap_keys, ["key"], "left_anti"
    )
    return stage(union_by_name(disjoint_spans, single_row_spans).drop("key", "rundate"))


def option_id_history(observations: DataFrame) -> DataFrame:
    """Return each option number's version history, with one version per run of consecutive rows with the same labels.

    Both passes work on slices of the sorted spans, so a skewed option number is spread across tasks.
    """
    partition_cols = ["option_number"]
    df = observations.select(
        option_number("id").alias("option_number"), "rundate", "id", *SERIES_KEY
    )
    spans = _build_contiguous_spans(df).select(
        *partition_cols,
        "first_date",
        "last_date",
        "id",
        "row_count",
        struct(*SERIES_KEY).alias("labels"),
    )
    # Append a sentinel span with null labels to close each option number's last version.
    with_sentinels = union_by_name(
        spans, spans.select(*partition_cols).distinct().withColumn("is_end", lit(True))
    )
    with_previous = with_running_aggregates(
        with_sentinels,
        partition_cols,
        ["is_end", "first_date", "id"],
        sums={"position": col("row_count")},
        maxima={"previous": struct("last_date", "id", "labels")},
    )
    changes = with_previous.filter("NOT labels <=> previous.labels").select(
        *partition_cols, "position", "first_date", "previous"
    )
    version_start = struct("position", "first_date")
    versions = with_running_aggregates(
        changes,
        partition_cols,
        ["position"],
        sums={"version_no": lit(1)},
        maxima={"start": version_start},
    )
    return versions.filter("version_no > 0").select(
        *partition_cols,
        col("version_no").cast("int"),
        "previous.labels.*",
        "start.first_date",
        "previous.last_date",
        (col("position") - col("start.position")).alias("row_count"),
    )


def _get_series_date_ranges(observations: DataFrame) -> DataFrame:
    """Return each series' first and last date, with the option number of the smallest id on each of those dates."""
    first_row = F.min(struct("rundate", "id"))
    last_row = F.min(struct(-unix_date("rundate"), "rundate", "id"))
    return observations.groupBy(*SERIES_KEY).agg(
        first_row["rundate"].alias("first_date"),
        option_number(first_row["id"]).alias("first_number"),
        last_row["rundate"].alias("last_date"),
        option_number(last_row["id"]).alias("last_number"),
    )


def resolve_rename_chains(observations: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Resolve each series to its latest office label by following the chain of office renames.

    A series' successor is the earliest series in the same category that starts within ``max_gap_days`` days
    after it ends, under the option number it ended with. Ties are broken by the smallest label.
    """
    date_ranges = stage(_get_series_date_ranges(observations))
    join_key = [*CATEGORY_KEY, "first_number", "first_date"]
    series_starts = date_ranges.groupBy(*join_key).agg(
        F.min("office_key").alias("successor")
    )
    candidate_starts = date_ranges.select(
        *SERIES_KEY,
        col("last_number").alias("first_number"),
        explode(
            sequence(date_add("last_date", 1), date_add("last_date", max_gap_days))
        ).alias("first_date"),
    )
    successors = (
        lookup_join(candidate_starts, series_starts, join_key)
        .groupBy(*SERIES_KEY)
        .agg(min_by("successor", "first_date").alias("successor"))
    )
    chain_ends = resolve_chain_ends(successors, CATEGORY_KEY, "office_key", "successor")
    return date_ranges.join(chain_ends, SERIES_KEY, "left").select(
        *SERIES_KEY,
        coalesce("successor", "office_key").alias("current_office_key"),
        zeroifnull("hops").alias("hops"),
    )


def find_office_peer_groups(options: DataFrame) -> DataFrame:
    """Group offices that share categories, directly or transitively, into connected components.

    Linking each office to the smallest office key in its category gives the same components as linking all pairs.
    """
    hubs = options.groupBy(*CATEGORY_KEY).agg(F.min("office_key").alias("hub"))
    edges = lookup_join(options.select(*SERIES_KEY), hubs, CATEGORY_KEY)
    groups = connected_components(edges, "office_key", "hub").toDF(
        "office_key", "group_key"
    )
    group_sizes = groups.groupBy("group_key").agg(count("*").alias("group_size"))
    return lookup_join(groups, group_sizes, ["group_key"]).select(
        "office_key", "group_key", "group_size"
    )
