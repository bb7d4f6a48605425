from __future__ import annotations

import pytest

from tests.rows import NOON, collect_dicts, dropdown_page, write
from waitwatch import schemas
from waitwatch.jobs import catalog as jobs
from waitwatch.sources.stores import catalog_table

URL = "https://times.example/api/processingtime/B"
PAGES = [
    dropdown_page(1, [], ["B", "A"]),
    dropdown_page(2, ["B"], ["x", "y"]),
    dropdown_page(3, ["B", "x"], ["q", "p"]),
    dropdown_page(4, ["B", "y"], []),
    dropdown_page(5, ["A"], ["z"]),
    dropdown_page(6, ["A", "z"], ["r"]),
]
NEWER_PAGES = [*PAGES, dropdown_page(7, ["B", "x"], ["new"])]


@pytest.fixture
def catalog(spark, tmp_path):
    """Return a catalog table built from ``PAGES`` in which the first option has a URL."""
    table = catalog_table(spark, str(tmp_path / "catalog"))
    assert (
        jobs.build_catalog(
            spark,
            write(tmp_path / "pages", schemas.OPTION_PAGES_SCHEMA, PAGES),
            table.location,
        )
        == 3
    )
    requests = [
        {"seq": seq, "option_id": option_id, "requested_at": NOON, "url": URL}
        for seq, option_id in enumerate((1, 99))
    ]
    assert (
        jobs.enrich_urls(
            spark,
            write(tmp_path / "capture", schemas.CAPTURED_REQUESTS_SCHEMA, requests),
            table.location,
        )
        == 1
    )
    return table


def content(options_df):
    return sorted(
        (row["option_id"], row["office_key"], row["api_url"])
        for row in collect_dicts(options_df)
    )


def test_rebuild_reassigns_ids_in_page_order_and_is_idempotent(
    spark, catalog, tmp_path
):
    assert content(catalog.read()) == [(1, "q", URL), (2, "p", None), (3, "r", None)]
    pages_location = write(tmp_path / "newer", schemas.OPTION_PAGES_SCHEMA, NEWER_PAGES)
    for _ in range(2):
        assert jobs.build_catalog(spark, pages_location, catalog.location) == 2
        assert content(catalog.read()) == [
            (1, "new", None),
            (2, "r", None),
            (3, "r", None),
        ]


def test_refresh_preserves_ids_and_urls_and_is_idempotent(spark, catalog, tmp_path):
    pages_location = write(tmp_path / "newer", schemas.OPTION_PAGES_SCHEMA, NEWER_PAGES)
    for expected_added in (1, 0):
        result = jobs.refresh_catalog(spark, pages_location, catalog.location)
        assert result.added == expected_added
        assert content(catalog.read()) == [
            (1, "q", URL),
            (2, "p", None),
            (3, "r", None),
            (4, "new", None),
        ]
        assert content(result.options.filter("listed")) == [
            (3, "r", None),
            (4, "new", None),
        ]
