"""A small market dataset covering the edge cases and bad data that the table schemas allow.

All names, headlines, URLs and malformed downloads are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta

from tests.support import bar, day, history, make_timestamp, make_price_body

VALID_BAR = {
    "1. open": "1.5",
    "2. high": "2",
    "3. low": "-1",
    "4. close": "1.75",
    "5. volume": "3000000000",
}
VALID_FACT = {
    "start": "2020-01-01",
    "end": "2020-12-31",
    "val": 5,
    "form": "10-K",
    "filed": "2021-02-01",
}
VALID_ARTICLE = {
    "title": "Acme wins",
    "publishedAt": "2021-04-02T23:59:59Z",
    "url": "https://a.example/1",
}


def series(bar_fields, trade_date: str = "2021-04-01", **top_level) -> str:
    return json.dumps(
        {
            "Time Series (Daily)": {"2021-03-31": VALID_BAR, trade_date: bar_fields},
            **top_level,
        }
    )


def make_filing_body(*facts, concept: str = "Revenues") -> str:
    return json.dumps(
        {"facts": {"us-gaap": {concept: {"units": {"USD": [VALID_FACT, *facts]}}}}}
    )


def observations(*entries) -> str:
    return json.dumps(
        {"observations": [{"date": "2020-01-01", "value": "1.5"}, *entries]}
    )


def articles(*entries) -> str:
    return json.dumps({"articles": [VALID_ARTICLE, *entries]})


MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[{}]",
    '"{}"',
    "<html>busy</html>",
    '{"a": {"b": 1}',
    "{} x",
    "{}{}",
    "{'a': 1}",
]
MALFORMED_BODIES += [
    '{},"x":1',
    '{},"Note":"limit"',
    '{},"complete":true}<html>',
    "{},{}",
    "{}]} x",
    '{},{}],"more":[{}',
]

# Response bodies for each file type, keyed by expected status.
PRICE_BODIES = {
    "ok": [
        series(VALID_BAR),
        series(
            {**VALID_BAR, "6. dividend": 0},
            Note=None,
            note="x",
            meta={"Information": "x"},
            Symbol=5,
        ),
        series(
            {**VALID_BAR, "4. close": "001.750", "5. volume": "-9223372036854775808"},
            "2020-02-29",
        ),
        "\n "
        + json.dumps(json.loads(series({**VALID_BAR, "4. close": "9"})), indent=2)
        + "\r\n",
    ],
    "empty": [
        "{}",
        '{"Time Series (Daily)": {}}',
        '{"Time Series (Daily)": null}',
        '{"time series (daily)": 1}',
    ],
    "quota": [
        '{"Note": "x", "Information": ""}',
        series(VALID_BAR, Information={"a": 1}),
        series(7, Information=0),
    ],
    "rate_limit": ['{"Error Message": "x", "Note": false}'],
    "invalid_request": ['{"Error Message": "x", "Note": null}'],
    "malformed": [
        *(
            json.dumps({"Time Series (Daily)": invalid})
            for invalid in ([], "", 3, [VALID_BAR])
        ),
        *(series(invalid) for invalid in (None, {}, [], "1", {"1. open": "1"})),
        *(
            series(VALID_BAR, invalid)
            for invalid in (
                "2021-02-30",
                "2021-4-1",
                "2021-04-01 ",
                "2021-04-01\n",
                "0000-01-01",
            )
        ),
        *(
            series({**VALID_BAR, "1. open": invalid})
            for invalid in (
                "n/a",
                1.5,
                -2,
                None,
                True,
                "",
                " 1",
                "1 2",
                "+1",
                "1.",
                ".5",
                "1e3",
                "NaN",
                "١",
                "9" * 20,
            )
        ),
        *(
            series({**VALID_BAR, "5. volume": invalid})
            for invalid in ("1.0", 100, "9223372036854775808", "1\n")
        ),
    ],
    "unreadable": MALFORMED_BODIES,
}
COMPANY_BODIES = {
    "ok": [
        '{"Symbol": "NEW"}',
        '{"Symbol": "S1", "Name": "Acme, \\"Inc.\\"", "Sector": null, "Time Series (Daily)": 1}',
        '{"Symbol": " ", "Name": "", "Sector": "oil&gas"}',
    ],
    "missing_symbol": [
        "{}",
        '{"Symbol": ""}',
        '{"Symbol": null, "Name": 5}',
        '{"symbol": "A"}',
    ],
    "malformed": [
        '{"Symbol": 5}',
        '{"Symbol": "A", "Name": 5}',
        '{"Symbol": "A", "Sector": ["x"]}',
    ],
    "rate_limit": ['{"Symbol": "A", "Note": "x"}'],
    "unreadable": MALFORMED_BODIES,
}
FILING_BODIES = {
    "ok": [
        make_filing_body(
            {
                "end": "2020-03-31",
                "val": -1.25e3,
                "form": "10-Q",
                "filed": None,
                "start": None,
            }
        ),
        make_filing_body(
            {"form": "8-K", "val": "x"},
            {"end": 3},
            None,
            7,
            "10-K",
            ["10-K"],
            {"form": ["10-K"]},
        ),
        make_filing_body(
            {**VALID_FACT, "val": 6, "filed": "2021-03-01"},
            {**VALID_FACT, "val": 7.5, "filed": "2021-03-01"},
        ),
        make_filing_body(
            {**VALID_FACT, "val": 9, "form": "10-Q"},
            {"end": "2020-12-31", "val": 10**19, "form": "10-K"},
        ),
        make_filing_body(concept="Assets").replace(
            '{"Assets"', '{"Goodwill": 1, "Revenues": null, "Assets"'
        ),
    ],
    "empty": [
        "{}",
        '{"facts": {"ifrs-full": 1}}',
        '{"Note": "x"}',
        make_filing_body({"form": "10-K"}, concept="revenues"),
    ],
    "malformed": [
        '{"facts": []}',
        '{"facts": {"us-gaap": {"Assets": {"units": {"USD": 1}}}}}',
        '{"facts": {"us-gaap": {"Assets": {"units": {"USD": {"form": "8-K"}}}}}}',
        *(
            make_filing_body({**VALID_FACT, "val": invalid})
            for invalid in ("5", None, True, [5])
        ),
        *(
            make_filing_body({**VALID_FACT, field: invalid})
            for field in ("end", "filed")
            for invalid in ("2021-13-01", 20210101, "")
        ),
        make_filing_body({**VALID_FACT, "start": 2020}),
    ],
    "unreadable": MALFORMED_BODIES,
}
MACRO_BODIES = {
    "ok": [
        observations(
            {"date": "2020-01-01", "value": "2"},
            {"date": "2021-01-15", "value": "-0.25"},
        ),
        observations(
            {"date": "2020-02-01", "value": "."}, {"date": "2020-02-01", "value": "0"}
        ),
        observations(
            {"date": "2020-02-01", "value": "-0.0"},
            {"date": "2021-02-01", "value": "3"},
        ),
        '{"observations": [{"date": "2020-01-01", "value": "."}], "Note": "x"}',
    ],
    "no_observations": ['{"error_code": 429}', '{"observations": []}'],
    "malformed": [
        '{"observations": {"date": "2020-01-01", "value": "1"}}',
        *(
            observations(invalid)
            for invalid in (
                None,
                1,
                {"value": "1"},
                {"date": "2021-02-29", "value": "."},
            )
        ),
        *(
            observations({"date": "2020-02-01", "value": invalid})
            for invalid in (1, None, "", "..", "1,5")
        ),
    ],
    "unreadable": MALFORMED_BODIES,
}
NEWS_BODIES = {
    "ok": [
        articles(
            {}, {**VALID_ARTICLE, "url": None}, {**VALID_ARTICLE, "title": "Acme loses"}
        ),
        articles(
            *(
                {**VALID_ARTICLE, "title": title, "url": f"t{title}"}
                for title in (None, "", " ", "[Removed]")
            )
        ),
        articles(
            {
                **VALID_ARTICLE,
                "url": "",
                "title": "WINS, winsé; Kwins 📈",
                "source": {"name": "Wire", "id": 1},
            }
        ),
        articles(
            *(
                {
                    **VALID_ARTICLE,
                    "publishedAt": timestamp,
                    "url": timestamp,
                    "source": None,
                }
                for timestamp in (
                    "2021-04-03T00:00:00.1234567891Z",
                    "2021-04-31T00:00:00Z",
                    "2021-04-03T24:00:00Z",
                )
            ),
            *(
                {**VALID_ARTICLE, "publishedAt": timestamp, "url": timestamp}
                for timestamp in ("2021-04-03T10:00:00+02:00", "today")
            ),
        ),
    ],
    "empty": ['{"status": "error"}', '{"articles": []}'],
    "malformed": [
        '{"articles": "none"}',
        *(articles(invalid) for invalid in (None, "x", {"title": 5}, {"url": {}})),
        *(articles({"source": invalid}) for invalid in ("x", {"name": 1})),
    ],
    "unreadable": MALFORMED_BODIES,
}

SYMBOLS = [f"S{i}" for i in range(8)] + [
    "s1",
    "S1 ",
    'Q,"\n',
    "É",
    "￮",
    "😀",
    "LONGER-THAN-TEN",
]
SECTORS = [
    "TECHNOLOGY",
    "technology",
    "Technology",
    "Real  Estate",
    None,
    "",
    "oil&gas 3d ÉNERGIE",
    "TECHNOLOGY",
]
TRADING_DAYS = [
    day_offset
    for day_offset in range(-400, 87)
    if day_offset % 7 < 5 and day_offset not in (-11, -10, 14)
]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "stock_prices": _generate_prices(rng),
        "staging_stock_prices": _generate_staged_lines(rng),
        "dim_metadata": [
            (symbol, rng.choice([None, "", 'Acme, "Inc."']), SECTORS[i % len(SECTORS)])
            for i, symbol in enumerate(["FLAT", *SYMBOLS[1:], "NO-PRICES"])
        ],
        "fundamentals": _generate_fundamentals(rng),
        "macros": [
            (
                name,
                day(day_offset),
                2.0 if name == "UNRATE" else round(rng.uniform(-1, 3), 2),
            )
            for name, step in [
                ("FEDFUNDS", 30),
                ("UNRATE", 31),
                ("T10Y2Y", 2),
                ("unrate", 50),
            ]
            for day_offset in [*range(-369, 60, step), -369]
        ],
        "news_sentiment": _generate_news(rng),
        "ticker_registry": [
            (i, ticker, cik, None)
            for i, (ticker, cik) in enumerate(
                [
                    ("S1", None),
                    ("S1", -4),
                    ("s1", 7),
                    ("S1", 8),
                    (" S2", 9),
                    (None, 1),
                    ("é", 12345678901),
                    ("S3", 0),
                ]
            )
        ],
        "sentiment_lexicon": [
            ("wins", 1.6),
            ("loses", -2.1),
            ("routine", 0.0),
            ("sell-off", -1.4),
            (":-)", 1.6),
        ],
        **_generate_landing_files(rng),
    }


def _generate_prices(rng: random.Random) -> list[tuple]:
    rows = [bar("FLAT", day_offset, 12.3, 0) for day_offset in TRADING_DAYS]
    rows += (
        history("ONE", [5.0])
        + history("NULL-FIRST", [None, 2.0, 3.0])
        + history("ZERO-FIRST", [0.0, 2.0, None])
    )
    rows += history("NEVER-GOOD", [-1.0, 0.0, None]) + history(
        "TWO-PEAKS", [4.0, 4.0, 2.0, 4.0, 2.0]
    )
    for symbol in SYMBOLS:
        price = rng.uniform(5, 500)
        for day_offset in TRADING_DAYS[
            rng.choice([0, 0, 90]) : rng.choice([None, None, -40])
        ]:
            price *= rng.lognormvariate(0, 0.02)
            ohlcv = [round(price * rng.uniform(0.99, 1.01), 4) for _ in range(4)] + [
                rng.randrange(5 * 10**9)
            ]
            if rng.random() < 0.1:
                corrupt_index = rng.randrange(5)
                ohlcv[corrupt_index] = rng.choice(
                    [None, 0, -ohlcv[corrupt_index], 10 * ohlcv[corrupt_index]]
                )
            if rng.random() < 0.93:
                rows.append((symbol, day(day_offset), *ohlcv))
    return rows


def _generate_staged_lines(rng: random.Random) -> list[tuple]:
    symbols = ["S1", "S1", "S1", "S2", "s1", "ONE", "NULL-FIRST", "UNSEEN", "😀"]
    lines = [
        (
            line_id,
            make_timestamp(line_id // 25 + rng.choice([0, 0, 0, -2, 1e-7])),
            *bar(
                rng.choice(symbols),
                rng.choice(
                    [84 + line_id // 25 + rng.randrange(3)] * 3
                    + [rng.randrange(-420, 87), 0]
                ),
                rng.choice(
                    [
                        None,
                        0.0,
                        round(rng.uniform(5, 500), 4),
                        round(rng.uniform(5, 500), 4),
                    ]
                ),
                rng.choice([None, -5, 70]),
            ),
        )
        for line_id in range(250)
    ]
    return lines + rng.sample(lines, 30)


def _generate_fundamentals(rng: random.Random) -> list[tuple]:
    return [
        (
            symbol,
            period_end,
            rng.choice(["10-K" if quarter % 4 == 0 else "10-Q"] * 9 + [None]),
            metric,
            rng.choice([None, 0.0, -3.0, 3.0, 3.0, 6.0, round(rng.uniform(1, 9), 4)]),
            rng.choice(
                ["USD/shares" if metric == "eps_diluted" else "USD"] * 9 + ["EUR", None]
            ),
            rng.choice(
                [
                    None,
                    period_end + timedelta(days=500),
                    *[period_end + timedelta(days=rng.randrange(30, 37))] * 6,
                ]
            ),
        )
        for symbol in [*SYMBOLS, "NO-PRICES"]
        for quarter in range(13)
        for period_end in [date(2017, 12, 30) + timedelta(days=91 * quarter)]
        for metric in (
            "revenue",
            "net_income",
            "eps_diluted",
            "long_term_debt",
            "total_assets",
            "Revenue",
        )
        if rng.random() < 0.9
    ]


def _generate_news(rng: random.Random) -> list[tuple]:
    headlines = [
        "Acme wins",
        "Acme LOSES, loses",
        "",
        ' routine\t\\"\n ',
        "📈" * 501,
        "not a sell-off :-)",
    ]
    rows = [
        (
            rng.choice(["S1"] * 8 + SYMBOLS + ["FLAT", "NO-COMPANY"]),
            day(rng.randrange(-150, 95)),
            rng.choice(headlines),
            rng.choice([0.0, 1.0, -1.0, round(rng.uniform(-1, 1), 4)]),
            rng.choice([None, "", "Wire", "é" * 500]),
            f"https://a.example/{rng.randrange(2500)}"
            + rng.choice([""] * 9 + ["x" * 500]),
        )
        for _ in range(1500)
    ]
    return rows + rng.sample(rows, 100)


def _generate_landing_files(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate one file per body under a unique subject, and reuse the valid bodies as versions of shared subjects."""

    def generate_files(
        bodies_by_status: dict[str, list], subjects: list[str], suffixes: list[str]
    ) -> list[tuple]:
        bodies = [
            body
            for status_bodies in bodies_by_status.values()
            for body in status_bodies
        ]
        standalone_files = [(f"F{i}", body) for i, body in enumerate(bodies)]
        versions = bodies_by_status["ok"] * 6 + rng.choices(bodies, k=5)
        versioned_files = [(rng.choice(subjects), body) for body in versions]
        return [
            (
                subject,
                f"{subject}/{subject}_{rng.choice(suffixes)}",
                make_timestamp(rng.choice([0, 0.5, 61, 999])),
                body,
            )
            for subject, body in standalone_files + versioned_files
        ]

    date_suffixes = ["2021-04-01.json", "2021-04-02.json", "2021-99-99.json"]
    symbols = ["S1", "S2", "S3", "UNSEEN"]
    quote_files = generate_files(PRICE_BODIES, symbols, date_suffixes) + generate_files(
        COMPANY_BODIES, symbols, ["metadata.json"]
    )
    unexpected_suffixes = ["2021-05-01.json.tmp", "2021-05-01.JSON", "copy.json"]
    quote_files += generate_files(
        {"ok": PRICE_BODIES["ok"][:1]}, symbols, unexpected_suffixes
    )
    quote_files += [
        (
            "S4",
            "S4/S4_2021-04-09.json",
            make_timestamp(0),
            make_price_body(
                {day_offset: 7.0 + day_offset for day_offset in range(60, 96)}
            ),
        ),
        (
            "S4",
            "S4/S4_metadata.json",
            make_timestamp(0),
            '{"Symbol": "S4", "Name": "Renamed", "Sector": "ENERGY"}',
        ),
    ]
    feeds = {
        "quote_files": quote_files,
        "filing_files": generate_files(FILING_BODIES, symbols, date_suffixes),
        "macro_files": generate_files(
            MACRO_BODIES, ["FEDFUNDS", "UNRATE", "OTHER"], date_suffixes
        ),
        "news_files": generate_files(NEWS_BODIES, symbols, date_suffixes),
    }
    return {
        name: [(file_id, *file) for file_id, file in enumerate(files)]
        for name, files in feeds.items()
    }
