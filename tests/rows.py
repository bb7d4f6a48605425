"""Builders for synthetic test rows, API responses and HTML pages."""

from __future__ import annotations

import datetime
import json
from collections.abc import Iterable, Sequence
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

MAY_1 = datetime.date(2024, 5, 1)
NOON = datetime.datetime(2024, 5, 1, 12)


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dicts; missing keys become null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write(location: Path, schema: StructType, rows: Iterable[dict]) -> str:
    location.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), location)
    return str(location)


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def files(location: Path | str) -> set[Path]:
    return set(Path(location).rglob("part-*"))


def labels(
    form: str = "F-1 | Form", category: str = "Category", office: str = "Office"
) -> dict:
    return {"form_key": form, "category_key": category, "office_key": office}


def option(option_id: int, api_url: str | None = None, **fields) -> dict:
    return {
        "option_id": option_id,
        **labels(office=f"Office {option_id}"),
        "gather_date": NOON,
        "api_url": api_url,
    } | fields


def observation(day: datetime.date, number: int, value: float | None, **fields) -> dict:
    """Build an observation with a processing time in months, or a rejected one if ``value`` is None."""
    outcome = (
        {"form_result_msg": "Something happened"}
        if value is None
        else {
            "time_val": value,
            "time_units": "Months",
        }
    )
    written_at = datetime.datetime.combine(day, datetime.time(5))
    return (
        {"id": f"{day:%Y%m%d}{number:04d}", "rundate": day, "written_at": written_at}
        | labels(office=f"Office {number}")
        | outcome
        | fields
    )


def body_with_subtypes(*subtypes: object) -> str:
    return json.dumps({"data": {"processing_time": {"subtypes": list(subtypes)}}})


def subtype(value: object, unit: object = "Months", **fields) -> dict:
    entries = [{"value": 99, "unit": "Months"}, {"value": value, "unit": unit}]
    return {
        "publication_date": "2024-04-15",
        "service_request_date": "June 1, 2023",
        "range": entries,
    } | fields


def body(value: object, unit: object = "Months") -> str:
    return body_with_subtypes(subtype(value, unit))


def landed(
    seq: int,
    option_id: int,
    rundate: datetime.date = MAY_1,
    fetched_at: datetime.datetime = NOON,
    **content,
) -> dict:
    return {
        "seq": seq,
        "option_id": option_id,
        "rundate": rundate,
        "fetched_at": fetched_at,
    } | content


def result_page(markup: str) -> str:
    return f'<html><body><p class="range-note">About</p><div class="range">{markup}</div></body></html>'


def dropdown_page(
    seq: int, selected: Sequence[str | None], entries: Sequence[str], crawl_id: int = 1
) -> dict:
    """Build a page row whose dropdown lists ``entries`` for the form and category in ``selected``."""
    element_id = ("selectForm", "selectFormCategory", "selectOfficeOrCenter")[
        len(selected)
    ]
    options = "".join(
        f"<option>{escape(entry)}</option>" for entry in ("Choose", *entries)
    )
    page = {
        "seq": seq,
        "crawl_id": crawl_id,
        "fetched_at": NOON + datetime.timedelta(seconds=seq),
    }
    return (
        page
        | dict(zip(("form_key", "category_key"), selected))
        | {"html": f'<select id="{element_id}">{options}</select>'}
    )


def order(account: str, order_id: str, subtotal: float | None = 10.0, **fields) -> dict:
    return {
        "partition_key": account,
        "id": order_id,
        "subtotal": subtotal,
        "written_at": datetime.datetime(2024, 4, 15),
    } | fields


def request(
    seq: int,
    kind: str | None,
    account: str | None,
    order_id: str | None,
    doc: dict | str | None = None,
) -> dict:
    return {
        "seq": seq,
        "request_kind": kind,
        "partition_key": account,
        "id": order_id,
        "requested_at": NOON + datetime.timedelta(minutes=seq * 37 % 2000),
        "doc": json.dumps(doc) if isinstance(doc, dict) else doc,
    }
