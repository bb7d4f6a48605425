"""Collect observed metrics during a write to avoid a second scan.

Observe rows in the final stage of the job, after any shuffle. Spark counts each task of that stage only once, even
when it is retried, so the metrics stay exact if an executor is lost.
"""

from __future__ import annotations

import json
from collections import Counter
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, coalesce, expr, to_json

from waitwatch.storage import Stager

# Observed metrics do not support grouping, but a frequent-items sketch is exact while all groups fit in it.
MAX_GROUPS = 100_000


def materialize_with_metrics(
    keep: Stager, df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` with ``keep`` and return it with the aggregate ``metrics``, computed in the same job."""
    observation = Observation()
    materialized_df = keep(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


class ObservedCounter:
    """Count rows grouped by ``labels`` during the first action on ``self.rows``."""

    def __init__(self, df: DataFrame, *labels: Column | str):
        self._observation = Observation()
        group_key = to_json(
            array(*(coalesce(label).cast("string") for label in labels))
        )
        group_counts = expr(
            f"approx_top_k(_group, {MAX_GROUPS}, {MAX_GROUPS}) AS sizes"
        )
        self.rows = (
            df.withColumn("_group", group_key)
            .observe(self._observation, group_counts)
            .drop("_group")
        )

    def counts(self) -> Counter[tuple[str | None, ...]]:
        """Return the row count for each combination of labels, cast to strings. Blocks until the action completes."""
        group_counts = self._observation.get["sizes"]
        if len(group_counts) >= MAX_GROUPS:
            raise ValueError(f"a tally cannot count {MAX_GROUPS} groups or more")
        return Counter(
            {tuple(json.loads(group_key)): count for group_key, count in group_counts}
        )
