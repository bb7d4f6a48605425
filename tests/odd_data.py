"""A small set of test datasets covering edge cases.

All data is synthetic, including the deliberately corrupted JSON, HTML and bytes.
"""

from __future__ import annotations

import datetime
import json
import math
import random
from itertools import count
from pathlib import Path

from tests import rows
from tests.rows import (
    MAY_1,
    NOON,
    body,
    body_with_subtypes,
    labels,
    result_page,
    subtype,
)
from waitwatch.queries.collection import REPLAY_DATE
from waitwatch.queries.dashboard import FORM
from waitwatch.sources.datasets import DATASET_SCHEMAS

DAY = datetime.timedelta(days=1)
FIRST_DAY = datetime.date(2023, 12, 1)
DST_GAP_TIME = datetime.datetime(2024, 3, 10, 2, 30)
URL = "https://times.example/api/processingtime/"

# The last two offices sort in opposite orders in UTF-8 and UTF-16.
OFFICES = [
    "San Jose",
    "San Juan",
    "san jose",
    " Padded",
    "b - c",
    "c",
    "",
    "～ Wide",
    "\U0001f3e2 Tower",
]
SERIES = [
    *(labels(FORM, "a", office) for office in OFFICES),
    labels(FORM, "a - b", "c"),
    labels(FORM.upper(), "a", "San Jose"),
    labels("Q-100 | Other title", "R&D <1>", "Zoë"),
    labels("No bar", "a", "Alone"),
]

BODIES = [
    *(
        body(value, unit)
        for unit in ("Months", "Weeks", "Days", "weeks", None)
        for value in (
            6,
            2.9,
            -2.9,
            0.5,
            "6",
            "-6",
            "2.5",
            ".5",
            "1e3",
            " 6",
            "6\n",
            "",
            "n/a",
            None,
            True,
            [6],
            1e30,
        )
    ),
    body_with_subtypes(subtype(3), subtype(4, "Days")),
    body_with_subtypes(subtype(3, publication_date=None)),
    body_with_subtypes(subtype(3, range=[{"value": 1, "unit": "Days"}])),
    body_with_subtypes(subtype(3, range=[None, {"value": 1}])),
    body_with_subtypes(subtype(3, range=[7, {"unit": "Months"}])),
    body_with_subtypes(subtype(3, range={"1": {"value": 1, "unit": "Days"}})),
    body_with_subtypes({"publication_date": "kept", "range": subtype(3)["range"]}),
    body_with_subtypes(None, subtype(3)),
    body_with_subtypes(),
    json.dumps(json.loads(body(8)), indent=2),
    json.dumps(
        {
            "a.b": 1,
            "a": {"b": "x", "": [[], [{}]]},
            'q"-1:': -1.5e-7,
            "A": '\\": 5',
            "é": False,
        }
    ),
    body(8) + " trailing",
    body(8) + "}",
    body(8) + "," + body(9),
    body(8)[:-1],
    body(8).replace('"', "'"),
    "[" * 40 + "]" * 40,
    '{"data": null}',
    "null",
    "12",
    '"text"',
    "",
    " ",
    "<html>Paused</html>",
    None,
    None,
]

PAGES = [
    *map(
        result_page,
        (
            "13.5<br>Months",
            "6 Weeks",
            "15&nbsp;Days",
            ".5 Months",
            "5. Years",
            "2.5 Weeks",
            "5",
            "",
            " ",
            "-1 Days",
            "1.2.3 Months",
            "٣ Months",
            "5 Months or so",
            "<div>4</div><div><div>Months</div></div>",
            "<b>7</b><i>Days</i>",
            "a &amp;lt; b &#x1F600;&#233;",
            "9 <!-- </div> -->Months",
        ),
    ),
    "<P ID='x' CLASS='wide range'>3<BR/>Weeks</P><p class='range'>9 Days</p>",
    '<script>"<div class="range">1 Days</div>"</script><span class="range"><span>2</span> Days</span> more',
    '<div data-class="range">1 Days</div><div class="Range date-range">2 Days</div>',
    None,
]

DOCS = [
    {
        "id": "other",
        "partitionKey": "other",
        "purchase_order_number": 'PN-é"\\',
        "subtotal": 5,
        "items": [],
        "ttl": 60,
    },
    {
        "purchase_order_number": 7,
        "subtotal": "12.5",
        "items": {"order_qty": 1},
        "ttl": "60",
        "Freight": 1.5,
    },
    {
        "subtotal": 1.25,
        "items": [
            {"order_qty": "2", "product_id": 3},
            None,
            5,
            {"product_code": 4, "line_price": 2},
        ],
    },
    {
        "subtotal": None,
        "items": None,
        "ttl": 1.5,
        "delivery": {"town": "Ély", "slot": {"from": 8, "to": "noon"}},
    },
    {"subtotal": True, "delivery": "soon", "ttl": 2**63, "gift": {"wrap": True}},
    {},
    ' \n{"subtotal": 3e2} ',
    '{"subtotal": 3} {}',
    '{"subtotal": 3',
    "[1, 2]",
    "null",
    "",
    None,
]

ORDER_DATES = [
    "Sun Apr  7 00:00:00 2024",
    "Mon   Apr 07  23:59:59  2024",
    "Thu Feb 29 00:00:00 2024",
    "Fri Feb 30 00:00:00 2024",
    "Wed Apr 17 00:00:00 2024",
    "Sun Apr 7 24:00:00 2024",
    "sun Apr 7 00:00:00 2024",
    "Sun APR 7 00:00:00 2024",
    "Sun April 7 00:00:00 2024",
    "Sun Apr 0 00:00:00 2024",
    "Sun Apr 7 00:00:00 2024\n",
    "Sun Oct 10 00:00:00 1582",
    "2024-04-07",
    "",
    None,
]
PUBLICATION_DATES = [
    "2024-03-05",
    "March 5, 2024",
    "May 05, 2025",
    "2024-02-30",
    "2024-3-5",
    "Mar 5, 2024",
    "march 5, 2024",
    "February 30, 2024",
    "2024-03-05\n",
    " 2024-03-05",
    "pending",
    "",
    None,
]


def _with_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    duplicated = records + rng.sample(records, len(records) // 5)
    rng.shuffle(duplicated)
    return duplicated


def _options() -> list[dict]:
    options = [
        rows.option(
            option_id, f"{URL}{option_id % 9}" if option_id % 5 else None, **series
        )
        for option_id, series in enumerate(SERIES, 1)
    ]
    options += [
        rows.option(option_id, f"{URL}1", **SERIES[0]) for option_id in (0, 12345)
    ]
    options += [
        rows.option(option_id, f"{URL}twins", **labels("Twins"))
        for option_id in (-5, 30)
    ]
    chain = [f"Link {index * 7 % 13}" for index in range(13)]
    pairs = [
        labels("Chain", str(index), office)
        for index in range(12)
        for office in chain[index : index + 2]
    ]
    return options + [
        rows.option(option_id, gather_date=DST_GAP_TIME, **series)
        for option_id, series in enumerate(pairs, 40)
    ]


def _option_pages() -> list[dict]:
    pages = [
        ([], ["Superseded"]),
        ([], [FORM, "Childless", "Q-100 | Other title", FORM, ""]),
        ([FORM], ["a", "Unsaved", "Lost", "a"]),
        ([FORM, "a"], ["San Jose", " San\n\tJuan ", "New\xa0", "San Jose", ""]),
        ([FORM, "Lost"], ["Gone"]),
        (["Childless"], []),
        (["Q-100 | Other title"], ["R&D <1>"]),
        (["Q-100 | Other title", "R&D <1>"], ["Zoë", "&amp;"]),
        ([""], [""]),
        (["", ""], ["Nameless"]),
        (["Superseded"], ["a"]),
        (["Superseded", "a"], ["Orphan"]),
        ([None, "a"], ["No form"]),
    ]
    first_crawl = [
        rows.dropdown_page(seq, *page, crawl_id=7) for seq, page in enumerate(pages, 1)
    ]
    second_crawl = [
        rows.dropdown_page(seq, *page, crawl_id=2)
        for seq, page in enumerate([pages[1], *pages[6:8]], 50)
    ]
    return [
        *first_crawl,
        *second_crawl,
        rows.dropdown_page(99, [FORM, "Lost"], [], crawl_id=7) | {"html": None},
    ]


def _observations(rng: random.Random) -> list[dict]:
    days = [
        FIRST_DAY + DAY * offset
        for offset in range(152)
        if offset % 31 < 2 or offset in range(117, 122) or 137 < offset != 145
    ]
    values = [4.0] * 12 + [
        5.0,
        3.0,
        5.0,
        40.0,
        0.4,
        0.0,
        -0.0,
        -2.0,
        math.nan,
        math.inf,
        None,
        None,
    ]
    observations = []
    for index, series in enumerate(SERIES):
        for day in rng.sample(days, len(days) - index):
            option_id = (
                index + 1
                if day < datetime.date(2024, 2, 1) or index > 5
                else (index + 1) % 6 + 1
            )
            for offset in (0, 9990, 10000)[: rng.choice([1, 1, 1, 2, 3])]:
                row = rows.observation(
                    day,
                    option_id + offset * (index + 1),
                    (
                        None
                        if index % 4 == 3 and rng.random() < 0.8
                        else rng.choice(values)
                    ),
                    **series,
                )
                row["publication_date"] = rng.choice(PUBLICATION_DATES)
                row["written_at"] += datetime.timedelta(
                    minutes=rng.choice([0, 0, 10, 30, 59, 60, 5000])
                )
                overrides = [
                    {"time_units": "Years"},
                    {"time_val": None},
                    {"form_result_msg": ""},
                    {"form_result_msg": f"Back in {day.day} days"},
                ]
                observations.append(row | rng.choice(overrides + [{}] * 25))
    office_days = [
        ("First", 138),
        ("Second", 139),
        ("Third", 140),
        ("Fourth", 141),
        ("Fifth", 148),
        ("Too early", 121),
    ]
    observations += [
        rows.observation(
            FIRST_DAY + DAY * offset, 700, 2.0, **labels("Renamed", "a", office)
        )
        for office, offset in office_days
    ]
    # IDs that are not prefixed with their run date.
    malformed_ids = [
        (f"{REPLAY_DATE:%Y%m%d}0030", "Misfiled"),
        ("short", "Short"),
        ("", "Short"),
        ("000000000700", "A twin of second"),
    ]
    return observations + [
        rows.observation(
            FIRST_DAY + DAY * 139,
            0,
            2.0,
            id=malformed_id,
            **labels("Renamed", "a", office),
        )
        for malformed_id, office in malformed_ids
    ]


def _landing_log(
    rng: random.Random, column: str, contents: list[str | None]
) -> list[dict]:
    seq = count(10, 3)
    keys = [
        (option_id, day)
        for option_id in (*range(14), -5, 30, 12345, *range(40, 55))
        for day in (REPLAY_DATE, MAY_1, MAY_1 + DAY, MAY_1 + 20 * DAY)
    ]
    hour_offsets = (0, 0, 6, -6, 6.0001, 30)
    log = [
        rows.landed(
            next(seq),
            *key,
            NOON + datetime.timedelta(hours=rng.choice(hour_offsets)),
            **{column: content},
        )
        for key, content in [
            *(
                (rng.choice(keys[:6]), rng.choice([None, contents[0]]))
                for _ in range(40)
            ),
            *zip(keys, contents),
        ]
    ]
    log += [rows.landed(next(seq), 30, REPLAY_DATE, **{column: contents[0]})]
    for start in (datetime.datetime(2024, 5, 1, 23, 50), DST_GAP_TIME):
        for seconds in (0, 300, 599, 899, 899, 1199.000001, 1200, 1201, 5000, 5001):
            log.append(
                rows.landed(
                    next(seq),
                    777,
                    MAY_1,
                    start + datetime.timedelta(seconds=seconds),
                    **{column: rng.choice([None, ""])},
                )
            )
    return log


def _request_log(rng: random.Random) -> list[dict]:
    responses = [
        body(6, "Weeks").encode(),
        body("é").encode(),
        b"",
        b"\xff\xfe",
        b"\xed\xa0\x80",
        b"\xef\xbb\xbf{}",
        None,
        body(2).encode(),
    ]
    urls = [f"{URL}{index}" for index in range(8)]
    other_urls = [
        URL.upper(),
        "https://times.example/api/processingtimes",
        f"https://ads.example/?from={URL}1",
    ]
    requests = [
        (rng.choice(urls + other_urls), rng.choice(responses)) for _ in range(50)
    ] + list(zip(urls, responses))
    return [
        {
            "seq": seq,
            "option_id": rng.choice([None, 777, *range(10)]),
            "requested_at": NOON - DAY * (seq % 3),
            "url": url,
            "response_body": response,
        }
        for seq, (url, response) in enumerate(requests)
    ]


def _central_results(rng: random.Random) -> list[dict]:
    return [
        {
            "action_state": rng.choice(
                ["ÉLAN", "ÉLAN", "STRASSE", "élan", "ÉLAN ", None]
            ),
            "actor_type": rng.choice(["COP", "COP", "GOV", "cop", None]),
            "event_year": rng.choice(
                [
                    "2009",
                    "2010",
                    "2012",
                    *["2013", "2014"] * 4,
                    "2013\n",
                    "02013",
                    "２０１３",
                    "",
                    None,
                ]
            ),
            "month_year": rng.choice(
                [
                    *["201301", "201302", "201412"] * 3,
                    "000012",
                    "2013-01",
                    "20131",
                    "",
                    None,
                ]
            ),
            "events_count": rng.choice([1, 2, 4, 4, 0, -2, None]),
            "norm_scale": rng.choice(
                [1.0, 2.0, 2.0, -3.5, 0.0, 1e308, math.nan, -math.inf, None]
            ),
        }
        for _ in range(150)
    ]


def _dashboard_requests(rng: random.Random, observations: list[dict]) -> list[dict]:
    check_lists = [
        None,
        [],
        ["COP"],
        ["COP", "GOV"],
        ["COP", "COP"],
        [None, "GOV"],
        [None],
        ["cop", "XXX"],
    ]
    return [
        {
            "request_id": request_id,
            "requested_at": rng.choice(observations)["written_at"]
            + datetime.timedelta(microseconds=rng.choice([0, -1, 1, 4e9])),
            "route": rng.choice(
                [
                    "/results",
                    "/results",
                    "/homeresults",
                    "/homeresults",
                    "/output",
                    "/Results",
                ]
            ),
            "form_names": rng.choice(
                [
                    FORM,
                    FORM,
                    FORM,
                    "Q-100",
                    "No bar",
                    f" {FORM}",
                    "x' OR '1'='1",
                    "",
                    None,
                ]
            ),
            "state_name": rng.choice(
                ["élan", "Élan", "élan ", "Straße", "nowhere", None]
            ),
            "check_list": rng.choice(check_lists),
        }
        for request_id in range(150)
    ]


def _order_store(rng: random.Random) -> list[dict]:
    item = {"order_qty": 1, "product_name": "Tür\n ", "unit_price": math.inf}
    thirty_days = 30 * 24 * 3600
    ttls = [None, 0, -1, thirty_days, thirty_days + 1, 2**63 - 1, -(2**63)]
    return [
        rows.order(
            account,
            f"ord-{number}",
            rng.choice([1.5, 2.25, None, math.nan]),
            order_items=rng.choice(
                [None, [], [item, item], [{}, None, {"product_id": 3}]]
            ),
            ttl=ttls[number % len(ttls)],
            written_at=rng.choice(
                [
                    datetime.datetime(2024, 4, 15),
                    datetime.datetime(2024, 4, 15, 0, 0, 0, 1),
                    DST_GAP_TIME,
                ]
            ),
            **{
                name: rng.choice(ORDER_DATES[:5] + ORDER_DATES)
                for name in ("order_date", "due_date", "shipped_date")
            },
        )
        for account in ("acct-1", "acct-10", "ACCT-1", "a/b=c %", "")
        for number in range(4, 12)
    ]


def _order_requests(rng: random.Random) -> list[dict]:
    kinds = [
        *["create", "put", "read", "replace", "upsert"] * 3,
        "delete",
        "delete",
        "DELETE",
        None,
    ]
    return [
        rows.request(
            seq,
            rng.choice(kinds),
            rng.choice(["acct-1"] * 6 + ["acct-2", "a/b=c %", "", None]),
            rng.choice(
                [
                    "ord-1",
                    "ord-1",
                    "ord-4",
                    "ord-4",
                    None,
                    f"ord-{seq % 14}",
                    f"ord-{seq % 14}",
                ]
            ),
            rng.choice(DOCS),
        )
        for seq in range(-20, 500, 2)
    ]


def _flat_tables(rng: random.Random) -> dict[str, list[dict]]:
    line_items = [
        {
            "l_orderkey": rng.choice([1, 1, 2, 9]),
            "l_partkey": rng.choice([1, 2, 9, None]),
            "l_linenumber": rng.choice([1, 2, None]),
            "l_quantity": rng.choice([1.0, math.nan, math.inf, None]),
            "l_extendedprice": rng.choice([1.0, math.nan, None]),
        }
        for _ in range(60)
    ]
    return {
        "orders": [
            {"o_orderkey": 1, "o_custkey": 5, "o_totalprice": 9.5},
            {"o_orderkey": 2},
            {"o_orderkey": 3},
        ],
        "lineitem": _with_duplicates(rng, line_items),
        "part": [
            {"p_partkey": 1, "p_name": "bolt", "p_retailprice": 0.5},
            {"p_partkey": 2},
        ],
    }


def generate_datasets(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    observations = _observations(rng)
    logs = {
        "option_pages": _option_pages(),
        "api_payloads": _landing_log(rng, "body", BODIES),
        "result_pages": _landing_log(rng, "html", PAGES),
        "request_log": _request_log(rng),
        "central_results": _central_results(rng),
        "dashboard_requests": _dashboard_requests(rng, observations),
        "order_requests": _order_requests(rng),
    }
    tables = {
        "form_options": _options(),
        "observations": observations,
        "order_store": _order_store(rng),
    }
    return (
        tables
        | {name: _with_duplicates(rng, log) for name, log in logs.items()}
        | _flat_tables(rng)
    )


def write_data_folder(folder: Path, datasets: dict[str, list[dict]]) -> str:
    """Write each dataset to ``folder`` as Parquet; any missing from ``datasets`` is written empty."""
    for name, schema in DATASET_SCHEMAS.items():
        rows.write(folder / f"{name}.parquet", schema, datasets.get(name, []))
    return str(folder)
