"""Flatten a collection of JSON documents with an unknown schema into a table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from waitwatch.operators.leaves import (
    LEAVES_COLUMN,
    MAX_COLUMNS,
    LeafField,
    flatten_documents,
    infer_leaf_fields,
    with_leaves,
)
from waitwatch.operators.observed import materialize_with_metrics
from waitwatch.sources.datasets import read_parquet
from waitwatch.storage import interim_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FlattenResult:
    """The output ``table``, its leaf fields (``leaves``), and the counts of flattened and quarantined documents."""

    table: DataFrame
    leaves: list[LeafField]
    documents: int
    quarantined: int


def flatten_collection(
    collection: DataFrame,
    text: str,
    flat_location: str,
    quarantine_location: str,
    most_columns: int = MAX_COLUMNS,
) -> FlattenResult:
    """Flatten the JSON objects in the ``text`` column of ``collection`` to one column per leaf, and write the result.

    The schema is inferred from all documents, each of which is parsed only once. Rows whose text is not a JSON
    object are quarantined unchanged, and rows with null text are skipped. Neither output location may already
    exist.
    """
    is_object = col(LEAVES_COLUMN).isNotNull()
    parsed_df = with_leaves(collection.dropna(subset=text), text).withColumn(
        text, when(~is_object, col(text))
    )
    with interim_tables(collection.sparkSession) as stager:
        parsed_df, metrics = materialize_with_metrics(
            stager, parsed_df, documents=count_if(is_object), quarantined=count(text)
        )
        documents_df = parsed_df.filter(is_object).drop(text)
        leaf_fields = infer_leaf_fields(documents_df, most_columns)
        flat_df = flatten_documents(documents_df, leaf_fields)
        flat_df.write.parquet(flat_location)
        parsed_df.drop(LEAVES_COLUMN).dropna(subset=text).write.parquet(
            quarantine_location
        )
    result = FlattenResult(
        read_parquet(collection.sparkSession, flat_location, flat_df.schema),
        leaf_fields,
        **metrics,
    )
    log.info(
        "flattened %d documents to %d columns and set %d aside",
        result.documents,
        len(leaf_fields),
        result.quarantined,
    )
    return result
