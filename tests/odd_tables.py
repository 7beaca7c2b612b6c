"""Small synthetic input tables that cover edge cases for the tests."""

import math
import random
from datetime import date, timedelta

import pyarrow.parquet as pq

from riskvane.rules import (
    CATEGORIES,
    HIGHER_IS_RISKIER,
    INTERPRETATIONS,
    LOWER_IS_RISKIER,
)
from riskvane.schemas import INPUT_TABLES
from tests.support import (
    INF,
    NAN,
    make_arrow_table,
    listing,
    month,
    make_response,
    make_response_body,
    utc,
)

HEADLINE_SERIES = ["JOBLESS_RATE", "PRICE_LEVEL", "RISK_SPREAD"]
SERIES = [
    *HEADLINE_SERIES,
    *(f"S{number:02d}" for number in range(16)),
    "ÉCLAIR",
    "TAB\t",
    "\xa0NBSP",
    "",
]
TICKERS = ["AAA", "BBB", "CCC", "DDD", "FLAT", ""]
MONTHS = [month(2019, i) for i in range(1, 80)]
SOURCES = ["FRED_API", "FRED_API", "BULK_FILE", "desk", "Écran", "", None]
BAD_NUMBERS = [None, NAN, INF, -INF]


def _randomly_misspell(rng, name):
    return rng.choice([name] * 6 + [name.lower(), f"  {name} "])


def _random_load_time(rng, day):
    """Return a load time, usually soon after the month starts, else on a run's cutoff, years late, early or null."""
    start = utc(day.year, day.month, 1)
    on_time = [
        start + timedelta(days=rng.randrange(5, 50), hours=rng.randrange(24))
    ] * 8
    return rng.choice(
        [
            *on_time,
            start.replace(day=15),
            start + timedelta(days=700),
            start - timedelta(days=40),
            None,
        ]
    )


def _make_series_values(rng):
    level = rng.choice([0.4, 5, 120, 3e7])
    amplitude = rng.choice([-0.2, 0.2])
    return [
        round(level * (1 + amplitude * math.sin(i / 4) + rng.gauss(0, 0.02)), 3)
        for i in range(len(MONTHS))
    ]


def _make_observations(rng):
    rows = []
    for name in [*SERIES, None]:
        has_gaps = name in SERIES[10:14]
        for month_start, value in zip(MONTHS, _make_series_values(rng)):
            if has_gaps and rng.random() < 0.2:
                continue
            row = (
                name and _randomly_misspell(rng, name),
                month_start,
                value,
                _random_load_time(rng, month_start),
                rng.choice(SOURCES),
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
            if rng.random() < 0.3:
                day = month_start + timedelta(days=rng.choice([0, 0, 9, 27]))
                loaded_at = _random_load_time(rng, month_start)
                extra_value = rng.choice([value, round(value * 1.01, 3), *BAD_NUMBERS])
                rows.append(
                    (
                        row[0],
                        day,
                        extra_value,
                        rng.choice([row[3], loaded_at]),
                        rng.choice(SOURCES),
                    )
                )

    chain_c_values = _make_series_values(rng)
    chain_b_values = _make_series_values(rng)
    values_by_series = {
        "FLAT": [0.1] * len(MONTHS),
        "ZEROS": [rng.choice([0.0, -0.0, 0.0, 1.0]) for _ in MONTHS],
        "SIGNED": [round(math.sin(i / 3), 3) for i in range(len(MONTHS))],
        "QUARTERLY": [
            None if i % 3 else value for i, value in enumerate(_make_series_values(rng))
        ],
        "REBASED": [100 + i % 3 if i < 40 else 10 + i % 2 for i in range(len(MONTHS))],
        "SLIPPED": [500.0 if i == 50 else 5 + i % 4 / 10 for i in range(len(MONTHS))],
        "CHAIN_C": chain_c_values,
        "CHAIN_A": chain_c_values[:24] + chain_b_values[24:],
        "CHAIN_B": chain_b_values,
        "LONE": [7.0],
    }
    for name, values in values_by_series.items():
        rows += [
            (
                name,
                month_start,
                float(value),
                _random_load_time(rng, month_start),
                "FRED_API",
            )
            for month_start, value in zip(MONTHS, values)
            if value is not None
        ]
    rows += [
        ("S00", date(1850, 3, 9), 2.0),
        ("S01", date(2031, 1, 31), 2.0, utc(2025, 1, 1)),
        ("S02", None, 1.0),
        (None, None, None),
        ("ONLY_NAN", MONTHS[-1], NAN),
        ("   ", MONTHS[-1], 1.0),
    ]
    return rows


def _make_prices(rng):
    rows = [(None, None, None), ("AAA", None, 5.0), ("AAA", date(1990, 1, 2), 5.0)]
    for ticker in [*TICKERS, None]:
        for month_start in MONTHS:
            if ticker == "BBB" and rng.random() < 0.3:
                continue
            for day in rng.choices([1, 15, 28], k=rng.choice([1, 2, 4])):
                close = 10.0 if ticker == "FLAT" else round(rng.uniform(50, 60), 2)
                close = rng.choice([close] * 30 + [0.0, -3.0, *BAD_NUMBERS])
                rows.append(
                    (
                        ticker and _randomly_misspell(rng, ticker),
                        month_start.replace(day=day),
                        close,
                        _random_load_time(rng, month_start),
                    )
                )
    return rows + rows[::7]


def _make_indicators(rng):
    scored_ids = [
        *SERIES[:-4],
        "ÉCLAIR",
        "",
        "FLAT",
        "ZEROS",
        "SIGNED",
        "QUARTERLY",
        "NO_DATA",
    ]
    return [
        *(
            listing(name, rng.choice(CATEGORIES), rng.choice(INTERPRETATIONS))
            for name in scored_ids
        ),
        *[listing("S03", "CREDIT", HIGHER_IS_RISKIER)] * 3,
        listing("S03", "CREDIT", LOWER_IS_RISKIER, provider_id="S04"),
        listing("S05", None, None),
        listing("REBASED", "HOUSING", "higher_is_riskier"),
        listing(" s06 ", "growth", provider_id="S07"),
        listing(None, provider_id="S08"),
        listing("SLIPPED", active=False),
        listing("LONE", active=None),
        ("CHAIN_A", None, "", None, LOWER_IS_RISKIER, True),
    ]


def _make_tickers():
    return [
        *(
            (ticker, "A fund", "STOCKS", True)
            for ticker in ["AAA", "AAA", "BBB", "", None, "ddd", "NO_PRICES"]
        ),
        ("AAA", "A fund", "BONDS", True),
        ("BBB", "A fund", "METALS", False),
        ("CCC", "A fund", None, True),
        ("FLAT", "A fund", "CURRENCY", True),
    ]


def _make_config_lines(rng):
    indicators = [
        "indicator_id,indicator_name,category,fred_series_id,interpretation,is_active,notes",
        *(
            f'{name},"Name, with ""quotes""",{rng.choice(CATEGORIES)},{name},{rng.choice(INTERPRETATIONS)},True,'
            for name in [*SERIES[:14], "S03", "SLIPPED"]
        ),
        *[
            "",
            None,
            " ",
            ",,,,,,",
            '"","","","","","",""',
            "A,b,c,d,e,yes,",
            "A,b,c,d,e, true,",
            "A,b",
        ],
        *[
            'A,"open,c,d,e,true,',
            "A,b,c,d,e,true,,",
            "é" * 50 + ",,,,,FALSE,",
            "é" * 51 + ",,,,,false,",
        ],
    ]
    tickers = [
        "ticker,asset_name,asset_class,is_active",
        "AAA,x,y,TRUE",
        "AAA,x,y,TRUE",
        "B" * 21 + ",x,y,",
        "C,x,y",
    ]
    files = {"indicators": indicators, "tickers": tickers}
    return [
        (f"{kind}.csv", kind, line_no, text)
        for kind in files
        for line_no, text in enumerate(files[kind], 1)
    ]


def _make_responses(rng):
    boundary_entries = [
        ("2020-07-15", "1"),
        ("2020-07-16", "2"),
        ("2025-07-15", "-3.5"),
        ("2025-07-16", "4"),
    ]
    invalid_entries = [
        ("2023-02-30", "1"),
        (None, "1"),
        ("2023-1-1", "1"),
        *(("2023-01-02", v) for v in [".", "NaN", "", None]),
    ]
    malformed_bodies = [
        None,
        "",
        "<html></html>",
        '{"error_code":400}',
        '{"observations":{}}',
        '{"observations":[{"date":"2',
    ]
    responses = []
    for name in [*SERIES[:15], "UNLISTED", "SLIPPED"]:
        for _ in range(rng.choice([1, 1, 2])):
            entries = [
                (month_start.isoformat(), str(value))
                for month_start, value in zip(MONTHS, _make_series_values(rng))
            ]
            responses.append(
                (
                    name,
                    make_response_body(
                        *entries, entries[-1], *boundary_entries, *invalid_entries
                    ),
                    200,
                )
            )
        responses.append(
            (name, rng.choice(malformed_bodies), rng.choice([200, 500, None]))
        )
    responses += [
        ("FLAT", make_response_body(), 200),
        ("ZEROS", make_response_body(*invalid_entries), 200),
        ("SIGNED", make_response_body(*boundary_entries), 503),
    ]
    responses += [("QUARTERLY", body, 200) for body in malformed_bodies]
    return [
        make_response(response_id, *response)
        for response_id, response in enumerate(responses)
    ]


def _make_revisions(rng):
    rows = []
    for revision_id in range(600):
        name = rng.choice([*SERIES[:5], "QUARTERLY", "BRAND_NEW", "", None])
        released_at = utc(2023, 6, 1) + timedelta(
            days=rng.randrange(0, 800, 80), minutes=rng.choice([0, 0, 1, 1439])
        )
        received_at = released_at + timedelta(
            seconds=rng.choice([-1.5, 60, 3600, 3600.000001, 3e6])
        )
        value = rng.choice([0.0, 5.0, 5.0, 5.5, 5.6, -2.0, 100.0, 110.0, *BAD_NUMBERS])
        day = rng.choice([*MONTHS[-30::4], date(2025, 9, 9), None])
        rows += [
            (
                revision_id,
                name and _randomly_misspell(rng, name),
                day,
                value,
                released_at,
                received_at,
            )
        ] * rng.choice([1, 1, 2])
    return [*rows, (600, "LONE", MONTHS[0], None, utc(2025, 6, 15), utc(2025, 6, 15))]


def _make_members(rng):
    names = [*SERIES, "FLAT", "QUARTERLY", "REBASED", "SLIPPED", "s01", None]
    members = [
        (watchlist_id, name)
        for watchlist_id in range(12)
        for name in rng.choices(names, k=rng.choice([1, 2, 3, 20]))
    ]
    return [
        *members,
        (20, "QUARTERLY"),
        (21, None),
        (22, "FLAT"),
        (23, "S03"),
        (23, "S10"),
    ]


def write_tables(output_dir, tables):
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir, seed=1):
    rng = random.Random(seed)
    tables = {
        "observations": _make_observations(rng),
        "market_prices": _make_prices(rng),
        "config_indicators": _make_indicators(rng),
        "config_tickers": _make_tickers(),
        "config_lines": _make_config_lines(rng),
        "provider_responses": _make_responses(rng),
        "revisions": _make_revisions(rng),
        "watchlist_members": _make_members(rng),
        "downturn_labels": [
            (month_start, int(math.sin(i / 4) > 0.5))
            for i, month_start in enumerate(MONTHS[:72])
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(output_dir, tables)


def write_empty_tables(output_dir):
    return write_tables(output_dir, {})
