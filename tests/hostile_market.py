"""Adversarial market test data in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed JSON and timestamps.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from capstrata.sources.inputs import INPUT_TABLES
from tests.builders import (
    make_arrow_table,
    asset,
    make_snapshot_row,
    make_quote_rows,
    make_record_rows,
    make_response_row,
    week,
)

NAN = float("nan")

# IDs that differ only in case, padding or Unicode normalization, or that sort differently by code point and in UTF-16.
IDS = ["", "a", "A", "a ", "b'c", "café", "café", "～", "\U0001f600", "x" * 100]
IDS += [f"coin-{n}" for n in range(60)]

SYMBOLS = [
    "zip",
    "ZIP",
    " zip ",
    "zip\t",
    "Äx",
    "äx",
    "",
    " ",
    "s" * 20,
    "\U0001f600" * 20,
]
NAMES = ["Plain", 'Quo"te\n', "Plain ", "\U0001f680" * 200]
PRICES = [4e-9, 5e-9, 1.005, 0.123456785, 2.5, 2.5, 40.0, 999999999999.9999]
VOLUMES = [None, 0.0, -0.0, 7.0, 7.0, 7.0, 1.005, 2e23, 2.82879384806159e17]
CAPS = [0.0, -1.0, 999_999_999.0, 1e9, 1e9, 3e10, 12345.675, 8.41e21]
CHANGES = [0.0, -3.5, 3.5, 0.00005, -999.99995, 1000.0, 999999.99994]
TIMES = [
    None,
    "2026-01-02T17:59:00Z",
    "2026-01-02T19:59:00.000999+02:00",
    "2026-01-02T12:29:00.5-05:30",
    "2025-03-09T02:30:00.123456Z",
    "2025-11-02T05:30:00Z",
    "2025-11-02T06:30:00Z",
    "1969-12-31T23:59:59.9999Z",
    "2031-01-01T00:00:00-00:00",
]
BAD_TIMES = [
    "",
    "2026-01-02",
    "2026-02-30T00:00:00Z",
    "2026-01-02T24:00:00Z",
    "2026-01-02T17:59:00Z\n",
]
BAD_RECORDS = [
    None,
    7,
    [asset("wrapped")],
    json.dumps(asset("encoded-twice")),
    {},
    {"venue": asset("nested"), "ID": "shouting"},
    asset(
        "quoted", price="12.5", volume=True, cap=[1], name=777, last_updated=20260102
    ),
    {**asset("numbered"), "id": 777, "_unparsed": "x", "": None},
]


def write_adversarial_market(folder: Path, seed: int = 7) -> None:
    """Write all input tables to ``folder``."""
    rng = random.Random(seed)
    deliveries = _generate_deliveries(rng)
    reruns = _generate_reruns(rng)
    highcap_rows, lowcap_rows = _generate_staged_rows(rng)
    tables = {
        "market_runs": [
            {
                "ds": week(n),
                "run_type": "scheduled",
                "started_at": datetime(2026, 1, 2, 18, 59, tzinfo=UTC),
            }
            for n in range(1, 13)
        ],
        "api_pages": _generate_responses(rng),
        "raw_records": make_record_rows(_generate_landed_runs(rng)),
        "market_quotes": make_quote_rows(deliveries),
        "rerun_quotes": make_quote_rows(reruns),
        "stage_highcap": highcap_rows,
        "stage_lowcap": lowcap_rows,
        "published_snapshots": _generate_history(rng),
        "asset_state": _generate_state_rows(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(rows, INPUT_TABLES[name]), folder / f"{name}.parquet"
        )


def _generate_valid_run(
    rng: random.Random, size: int, missing_values: tuple = (None,)
) -> list[dict]:
    """Generate assets with edge-case values that pass every validation rule and limit."""

    def sample_nullable(values: list):
        return rng.choice(missing_values) if rng.random() < 0.1 else rng.choice(values)

    return [
        asset(
            id,
            sample_nullable(PRICES),
            sample_nullable(VOLUMES),
            sample_nullable(CAPS),
            sample_nullable(CHANGES),
            last_updated=rng.choice(TIMES),
        )
        | {"symbol": rng.choice(SYMBOLS), "name": rng.choice(NAMES)}
        for id in rng.sample(IDS, size)
    ]


def _generate_faulty_runs(
    rng: random.Random, missing_values: tuple
) -> dict[date, list]:
    duplicates = [
        asset("a", volume=rng.choice(VOLUMES), last_updated=rng.choice(TIMES))
        for _ in range(120)
    ]
    return {
        week(0): _generate_valid_run(rng, 70, missing_values),
        week(1): _generate_valid_run(rng, 30, missing_values)
        + duplicates
        + [asset("a", cap=5.0), asset(None), asset(None)],
        week(2): _generate_valid_run(rng, 9, missing_values)
        + [asset("free", price=0.0), asset("owing", price=-1.0)],
        week(3): _generate_valid_run(rng, 9, missing_values) + [asset(None)],
        week(4): _generate_valid_run(rng, 9, missing_values)
        + [asset("huge", change=-999999.99995)],
        week(5): [
            asset("no-price", price=None),
            asset("no-price", change=None),
            asset("no-cap", cap=None),
        ],
        week(6): _generate_valid_run(rng, 40, missing_values)
        + [asset("long", name="n" * 201, price=None)],
    }


def _generate_deliveries(rng: random.Random) -> dict[date, list]:
    runs = _generate_faulty_runs(rng, (None, NAN))
    runs[week(7)] = _generate_valid_run(rng, 9) + [
        asset("late", price=None, last_updated=BAD_TIMES[0])
    ]
    runs[week(8)] = [
        asset("twin", cap=5.0, last_updated=timestamp)
        for timestamp in [*BAD_TIMES, None]
    ]
    runs[week(9)] = [
        asset(f"tenth-{n}", cap=None if n == 0 else 5.0) for n in range(10)
    ]
    runs[date(2024, 12, 27)] = _generate_valid_run(rng, 5)
    return runs


def _generate_reruns(rng: random.Random) -> dict[date, list]:
    return {
        week(0): _generate_valid_run(rng, 60, (None, NAN))
        + [asset("spoiled", price=0.0)],
        week(1): _generate_valid_run(rng, 40, (None, NAN)),
        week(2): [asset("a"), asset("a", price=3.0)],
        week(6): [asset("gone", cap=NAN)],
        week(20): _generate_valid_run(rng, 5) + [asset("newcomer")],
    }


def _generate_landed_runs(rng: random.Random) -> dict[date, list]:
    runs = _generate_faulty_runs(rng, (None,))
    runs[week(7)] = _generate_valid_run(rng, 3) + BAD_RECORDS
    runs[week(8)] = [
        asset(f"time-{n}", last_updated=timestamp)
        for n, timestamp in enumerate(BAD_TIMES)
    ]
    runs[week(9)] = [
        {
            key: value
            for key, value in asset("bare").items()
            if key not in ("name", "last_updated")
        }
    ]
    runs[week(10)] = [
        asset(
            "extras",
            price=3,
            volume=10**25,
            roi={"id": 1},
            tags=[None],
            note="\\" * 5000,
        )
    ]
    return runs


def _generate_responses(rng: random.Random) -> list[dict]:
    valid_assets = _generate_valid_run(rng, 30)
    pages = [
        (week(0), 10, valid_assets[:10], 200, 0),
        (week(0), 10, valid_assets[10:15], 200, 5),
        (week(0), 10, "[]", 503, 9),
        (week(0), 2, json.dumps(valid_assets[15:], indent=2), 200, 0),
        (week(0), 7, " [ ] ", 200, 0),
        (week(1), 1, valid_assets[:3], 200, 0),
        (week(1), 2, None, None, 0),
        (week(1), 2, None, 200, 1),
        (week(1), 2, json.dumps(valid_assets)[:-1], 200, 2),
        (week(1), 2, "[] trailing", 200, 3),
        (week(1), 2, "[]]", 200, 3),
        (week(1), 2, "[],[]", 200, 3),
        (week(1), 2, "['single']", 200, 3),
        (week(1), 2, '"[]"', 200, 3),
        (week(1), 2, '{"error": "try again"}', 200, 4),
        (week(1), 2, "", 200, 4),
        (week(2), 1, [], 200, 0),
        (week(3), 1, valid_assets[:2] + BAD_RECORDS, 200, 0),
        (week(4), 1, [asset("a")], 200, 0),
        (week(4), 2, [asset("b")], 200, 1),
        (week(4), 2, [asset("a")], 200, 1),
        (week(5), 1, [asset("a", symbol=None)], 200, 0),
        (week(6), 1, [asset("a", cap=None)], 200, 0),
    ]
    responses = [make_response_row(n, *page) for n, page in enumerate(pages)]
    return responses + responses[1:2] * 12 + responses[6:7]


def _generate_staged_rows(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def make_rows(ds: date, ids: list, n_null_caps: int = 0) -> list[dict]:
        labels = {"subset": "highcap", "volume_rank": 1}
        return [
            make_snapshot_row(
                ds,
                id,
                volume=rng.choice(VOLUMES),
                cap=None if n < n_null_caps else 3e9,
                **labels,
            )
            for n, id in enumerate(ids)
        ]

    highcap_rows = (
        make_rows(week(0), IDS[:10], 1)
        + make_rows(week(1), IDS[:16], 5)
        + make_rows(week(2), [None, "a"]) * 3
    )
    lowcap_rows = (
        make_rows(week(2), [None], 1)
        + make_rows(week(3), IDS[:16], 3)
        + make_rows(week(4), ["a", "a "])
    )
    return (
        highcap_rows
        + [
            make_snapshot_row(week(5), "a", price=None, subset="highcap", volume_rank=1)
        ],
        lowcap_rows,
    )


def _generate_history(rng: random.Random) -> list[dict]:
    """Generate snapshots for on- and off-schedule runs, with one empty quarter and one containing only a null ID."""
    dates = [date(2023, 3, 31) + timedelta(weeks=n) for n in range(14) if n != 3]
    dates += [date(2023, 4, 4), date(2024, 1, 5), date(2024, 1, 12), date(2024, 1, 19)]
    rows = [make_snapshot_row(date(2023, 12, 31), None, cap=0.0)]
    for run, ds in enumerate(dates):
        for n, id in enumerate(IDS):
            if rng.random() < 0.2 or (run == 4 and n > 2):
                continue
            cap = rng.choice(CAPS[:-1]) if n % 2 else rng.lognormvariate(21, 3)
            change = (
                2.5
                if n == 12
                else (
                    rng.choice(CHANGES)
                    if n % 7 == 0
                    else round(rng.gauss(run % 3, 2), 3)
                )
            )
            is_highcap = cap >= 1e9 or n == 13
            rows.append(
                make_snapshot_row(
                    ds, id, rng.choice(PRICES), rng.choice(VOLUMES), cap, change
                )
                | {
                    "symbol": rng.choice(SYMBOLS) if n < 10 else "link",
                    "name": f"Link {(n + run % 2 * (n < 50))}",
                }
                | {
                    "subset": "highcap" if is_highcap else None,
                    "volume_rank": rng.choice([1, 2, None]),
                }
                | {
                    "etl_extracted_at": f"{ds}T23:30:00{rng.choice(['Z', '-01:00', '+01:00'])}"
                }
                | {"api_last_updated": datetime(2023, 3, 12, 2, 30, 0, 123000)}
            )
    return rows + [
        make_snapshot_row(
            dates[2], "nameless", name=None, symbol=None, subset="s" * 11
        ),
        make_snapshot_row(
            dates[-1], "y" * 101, 1e12, 1e28, -1e28, 999999.99995, name="n" * 201
        ),
    ]


def _generate_state_rows(rng: random.Random) -> list[dict]:
    old_inserted_at = datetime(2022, 11, 6, 6, 30, tzinfo=UTC)
    return [
        {
            "id": id,
            "symbol": "old",
            "name": "Old",
            "current_price": rng.choice([None, Decimal("2.5")]),
            "market_cap": Decimal("1000000000.00"),
            "etl_run_id": rng.choice([None, week(1).isoformat()]),
            "etl_extracted_at": datetime(2030, 1, 1, tzinfo=UTC),
            "inserted_at": rng.choice([None, old_inserted_at]),
        }
        for id in [*IDS[::2], "never-listed"]
    ]
