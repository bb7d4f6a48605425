"""Conflict resolution for rows that share an observation id in the history table.

Responses are landed in *logs*: a daily run's table, an external copy or a folder of saved files. Each log numbers
its rows independently, so ``seq`` is only comparable within a log. For each id, the history therefore tracks
``versions``, the highest ``seq`` seen from each log, and a row never overwrites a higher ``seq`` from the same log.
Between two logs of the same collector, the one collected last wins.

Between the two collectors, the later fetch wins and ties go to the JSON collector. The losing row is kept as
``runner_up``, so the result does not depend on the order in which the collectors run. An imported row belongs to
neither collector and has the lowest precedence.
"""

from __future__ import annotations

import enum
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    expr,
    lit,
    map_concat,
    map_filter,
    struct,
    try_element_at,
    when,
)

from waitwatch.plans.collect import API, PAGE
from waitwatch.schemas import LOGGED_SCHEMA


class WriteMode(enum.Enum):
    """Controls which existing rows the collected rows may overwrite.

    ``REPLAY`` overwrites what other logs have written since. ``CATCH_UP`` does so only for rows that are new in their
    log, so rereading a whole log does not undo a repair. ``REPAIR`` also overwrites the other collector's rows.
    """

    CATCH_UP = enum.auto()
    REPLAY = enum.auto()
    REPAIR = enum.auto()


def _version_key(row: Column) -> Column:
    return concat(row["source"], lit(" "), row["log"])


def _with_version(versions: Column, row: Column) -> Column:
    others = map_filter(versions, lambda key, _: key != _version_key(row))
    return when(row.isNull(), versions).otherwise(
        map_concat(others, create_map(_version_key(row), row["seq"]))
    )


def _existing_row(source: str) -> Column:
    """Return a collector's existing history row, whether it is the winner or the runner-up."""
    return coalesce(
        *(
            when(col(f"{name}.source") == source, col(name))
            for name in ("held", "runner_up")
        )
    )


def _eligible_new_row(source: str, mode: WriteMode) -> Column:
    """Return a collector's incoming row, or null if it is superseded or ``mode`` does not allow reapplying it."""
    new = col(source)
    max_seq = try_element_at("versions", _version_key(new))
    can_reapply = (
        _existing_row(source)["log"] == new["log"]
        if mode is WriteMode.CATCH_UP
        else lit(True)
    )
    return when(
        max_seq.isNull()
        | (new["seq"] > max_seq)
        | ((new["seq"] == max_seq) & can_reapply),
        new,
    )


def settled(
    incoming: Mapping[str, DataFrame],
    stored: DataFrame,
    mode: WriteMode = WriteMode.REPLAY,
) -> DataFrame:
    """Resolve the history row for each id in ``incoming``, which maps one or both collectors to rows unique by id.

    ``is_fresh`` is true if an incoming row won, and ``is_changed`` if the result differs from the ``stored`` row.
    """
    row = struct(*LOGGED_SCHEMA.names)
    source_dfs = (df.select("id", row.alias(source)) for source, df in incoming.items())
    combined = reduce(lambda left, right: left.join(right, "id", "full"), source_dfs)
    joined = combined.join(
        stored.select("id", row.alias("held"), "runner_up", "versions"), "id", "left"
    )
    joined = joined.withColumns(
        {source: _eligible_new_row(source, mode) for source in incoming}
    )

    def candidate_row(source: str) -> Column:
        existing = when(lit(mode is not WriteMode.REPAIR), _existing_row(source))
        return coalesce(source, existing) if source in incoming else existing

    api, page = col("by_api"), col("by_page")
    page_wins = api.isNull() | (page["written_at"] > api["written_at"])
    resolved = joined.withColumns(
        {"by_api": candidate_row(API), "by_page": candidate_row(PAGE)}
    ).withColumns(
        {
            "winner": when(page_wins, page).otherwise(api),
            "loser": when(page_wins, api).otherwise(page),
        }
    )
    is_fresh = col("winner.source").isin(
        [col(f"{source}.source") for source in incoming]
    )
    is_changed = coalesce(*incoming).isNotNull() & expr(
        "NOT (winner <=> held AND loser <=> runner_up)"
    )
    return resolved.select(
        "winner.*",
        col("loser").alias("runner_up"),
        reduce(
            _with_version, map(col, incoming), coalesce("versions", create_map())
        ).alias("versions"),
        is_fresh.eqNullSafe(True).alias("is_fresh"),
        is_changed.alias("is_changed"),
    )
