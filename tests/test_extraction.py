"""Test API fetching, raw zone landing and file scanning, using Python's JSON parser as the reference."""

import json
from collections import Counter
from decimal import Decimal
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from capstrata import schemas
from capstrata.operators.runs import dates_to_runs
from capstrata.plans.extraction import fetch_runs, land_array_files, land_responses
from capstrata.queries.landing import extract_land_raw
from capstrata.sources import market_api
from capstrata.sources.array_files import read_array_files, scan_array_files
from capstrata.sources.market_api import MarketService, http_get
from tests.builders import asset, make_df, make_response_row, week
from tests.compare import rows_of


def parse_response_elements(response: dict) -> list | None:
    try:
        value = (
            json.loads(response["body"], parse_int=float)
            if response["http_status"] == 200
            else None
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, list) else None


def expected_landed_records(responses: list[dict]) -> dict:
    pages_by_date = {}
    for response in sorted(
        responses,
        key=lambda response: (response["fetched_at"], response["response_id"]),
    ):
        run_pages = pages_by_date.setdefault(response["ds"], {})
        elements = parse_response_elements(response)
        run_pages[response["page"]] = (
            run_pages.get(response["page"]) if elements is None else elements
        )
    landed = {}
    for ds, run_pages in pages_by_date.items():
        if None not in run_pages.values():
            ordered_elements = [
                (page, element)
                for page in sorted(run_pages)
                for element in run_pages[page]
            ]
            landed |= {(ds, pos): entry for pos, entry in enumerate(ordered_elements)}
    return landed


def read_raw_zone(warehouse) -> dict:
    return {
        (ds, pos): json.loads(record)
        for ds, pos, record, _ in rows_of(warehouse.raw.read())
    }


@pytest.mark.parametrize("tables", ["hostile_dir", "sample_dir"])
def test_landing_preserves_all_elements_and_keys(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = expected_landed_records(
        pq.read_table(f"{data_dir}/api_pages.parquet").to_pylist()
    )
    landed = rows_of(extract_land_raw(spark, data_dir))
    assert len(landed) == len(expected) > 0
    for ds, pos, page, id, key_count, record in landed:
        element = json.loads(record, parse_int=float)
        assert (page, element) == expected[ds, pos]
        fields = element if isinstance(element, dict) else {}
        assert id == (fields["id"] if isinstance(fields.get("id"), str) else None)
        assert key_count == (len(element) if isinstance(element, dict) else None)


@pytest.mark.parametrize(
    "beside",
    [[], ['"text"', "7", "null", "[1.10]"]],
    ids=["only objects", "with non-objects"],
)
def test_landing_preserves_numeric_precision(spark, warehouse, beside):
    numbers = [
        "120708029.123456789012345678",
        "9007199254740993.0",
        "1" * 20 + "." + "3" * 25,
        "7" * 45,
    ]
    numbers += [
        "1.00000000000000000001e-7",
        "-12345678901234567890123E+300",
        "1e-400",
        "-0.0",
    ]
    elements = [
        *(f'{{"n": {number},\n "deep": [{{"n": {number}}}]}}' for number in numbers),
        *beside,
    ]
    land_responses(
        make_df(
            spark,
            [make_response_row(1, week(0), 1, f"[ {' , '.join(elements)} ]")],
            schemas.RESPONSE,
        ),
        warehouse,
    )

    def parse_lossless(text):
        return json.loads(text, parse_float=Decimal, parse_int=Decimal)

    landed = [row.record for row in warehouse.raw.read().orderBy("src_pos").collect()]
    assert list(map(parse_lossless, landed)) == list(map(parse_lossless, elements))


def test_pagination_fetches_all_pages_or_reports_page_limit(spark, warehouse, caplog):
    record_counts = {"/2026-01-02": 23, "/2026-01-09": 4, "/2026-01-16": 3}

    def paginated_transport(url, timeout):
        parsed_url = urlsplit(url)
        page = int(parse_qs(parsed_url.query)["page"][0])
        return 200, json.dumps(
            list(range(record_counts[parsed_url.path]))[2 * page - 2 : 2 * page]
        )

    service = MarketService(
        "https://market.invalid/{ds}",
        per_page=2,
        connections=3,
        transport=paginated_transport,
    )
    runs_df = dates_to_runs(spark, map(week, range(3)))

    fetch_runs(runs_df, service, warehouse, pages=2)
    assert rows_of(warehouse.fetch_cutoffs.read()) == [(week(0), 2), (week(1), 2)]
    assert "run 2026-01-02 stopped at the limit of 2 pages" in caplog.text

    land_responses(fetch_runs(runs_df, service, warehouse, pages=None), warehouse)
    expected = {
        (week(n), pos): pos
        for n, size in enumerate(record_counts.values())
        for pos in range(size)
    }
    assert read_raw_zone(warehouse) == expected
    assert warehouse.fetch_cutoffs.read().isEmpty()


def test_outage_is_reported_and_does_not_overwrite_landed_run(spark, warehouse):
    def land(*responses):
        return land_responses(make_df(spark, responses, schemas.RESPONSE), warehouse)

    land(*(make_response_row(n, week(n), 1, [n]) for n in range(3)))
    result = land(
        make_response_row(4, week(0), 1, [9]),
        make_response_row(5, week(0), 2, None, None),
        make_response_row(6, week(1), 1, []),
    )

    assert result == ([week(1)], [week(0)])
    assert read_raw_zone(warehouse) == {(week(0), 0): 0, (week(2), 0): 2}
    assert rows_of(warehouse.fetch_refusals.read()) == [
        (week(0), "pages never arrived", 1)
    ]
    land(make_response_row(7, week(0), 1, [9]))
    assert warehouse.fetch_refusals.read().isEmpty()


def test_pages_are_retried_twice_and_every_attempt_is_logged(spark, warehouse):
    attempts = Counter()

    def flaky_transport(url, timeout):
        parsed_url = urlsplit(url)
        page = int(parse_qs(parsed_url.query)["page"][0])
        attempts[url] += 1
        if page == 2 and (attempts[url] == 1 or parsed_url.path == "/2026-01-09"):
            raise TimeoutError
        if page == 2 and attempts[url] == 2:
            return 200, '[{"cut off'
        if page == 3 and attempts[url] == 1:
            return 429, "[]"
        return 200, json.dumps([{"page": page, "timeout": timeout}])

    service = MarketService(
        "https://market.invalid/{ds}", retry_delay=0, transport=flaky_transport
    )
    responses_df = fetch_runs(
        dates_to_runs(spark, [week(0), week(1)]), service, warehouse, pages=3
    )

    assert set(
        rows_of(
            responses_df.filter(responses_df.ds == week(0)).select(
                "page", "attempt", "http_status"
            )
        )
    ) == {(1, 1, 200), (2, 1, None), (2, 2, 200), (2, 3, 200), (3, 1, 429), (3, 2, 200)}
    assert responses_df.select("response_id").distinct().count() == 12
    assert land_responses(responses_df, warehouse) == ([week(0)], [week(1)])
    assert read_raw_zone(warehouse) == {
        (week(0), n): {"page": n + 1, "timeout": 30} for n in range(3)
    }


def test_page_url_requests_top_50_assets_by_volume():
    assert parse_qs(
        urlsplit(
            MarketService("https://market.invalid/list?key=k").page_url(week(0), 1)
        ).query
    ) == {
        "key": ["k"],
        "vs_currency": ["usd"],
        "order": ["volume_desc"],
        "per_page": ["50"],
        "page": ["1"],
        "price_change_percentage": ["24h"],
    }


def test_retries_use_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(market_api.time, "sleep", delays.append)
    service = MarketService(
        "https://market.invalid", transport=lambda url, timeout: (503, "")
    )
    assert len(list(service.attempts(week(0), 1))) == 3
    assert delays == [5, 10]


@pytest.mark.parametrize(
    ("answer", "expected"),
    [
        ((401, ""), []),
        ((404, ""), []),
        ((429, "", 7), [7, 10]),
        ((503, "", 9999), [300, 300]),
    ],
)
def test_permanent_errors_are_not_retried_and_retry_after_is_respected(
    monkeypatch, answer, expected
):
    delays = []
    monkeypatch.setattr(market_api.time, "sleep", delays.append)
    service = MarketService(
        "https://market.invalid", transport=lambda url, timeout: answer
    )
    assert len(list(service.attempts(week(0), 1))) == len(expected) + 1
    assert delays == expected


def test_http_get_returns_error_status_instead_of_raising(tmp_path, monkeypatch):
    page_file = tmp_path / "page.json"
    page_file.write_text('["é"]', encoding="utf-8")
    assert http_get(page_file.as_uri(), 1) == (200, '["é"]', 0)

    def raise_rate_limit_error(request, timeout):
        raise HTTPError(
            request.full_url,
            429,
            "Too Many Requests",
            {"Retry-After": "12"},
            page_file.open("rb"),
        )

    monkeypatch.setattr(market_api, "urlopen", raise_rate_limit_error)
    assert http_get("https://market.invalid", 1) == (429, '["é"]', 12)


@pytest.fixture
def archive(tmp_path):
    """Create a synthetic archive with both directory layouts and some intentionally corrupt files."""
    files = {
        "2026-01-02/a.json": json.dumps(
            [asset("first"), 7, asset("quoted", price="1"), asset("last")], indent=2
        ),
        "2026-01-02/b.json": json.dumps([{"id": "bare"}]),
        "2026-01-02/c.json": "[]",
        "ds=2026-01-09/cut off.json": json.dumps([asset("leading"), asset("lost")])[
            :-9
        ],
        "ds=2026-01-16/hollow.json": "",
    }
    for name, text in files.items():
        path = tmp_path / "archive" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    return tmp_path / "archive"


def test_scan_rejects_invalid_elements_individually_and_corrupt_files_entirely(
    spark, archive
):
    scan_result = scan_array_files(spark, str(archive))
    assert set(
        rows_of(scan_result.records.select("ds", "pos", "id", "current_price"))
    ) == {
        (week(0), 0, "first", 10.0),
        (week(0), 3, "last", 10.0),
        (week(0), 0, "bare", None),
    }
    assert set(rows_of(scan_result.rejects.drop("file"))) == {
        (week(0), 1, "not_an_object", None),
        (week(0), 2, "bad_fields", ("current_price",)),
        (week(1), None, "unreadable_file", None),
        (week(2), None, "unreadable_file", None),
    }


def test_finds_empty_files_without_embedding_file_list_in_query_plan(spark, archive):
    (archive / "ds=2026-01-16" / "deep er").mkdir()
    (archive / "ds=2026-01-16" / "deep er" / "100%.json").touch()
    (archive / "ds=2026-01-16" / "_SUCCESS").touch()
    files_df = read_array_files(spark, str(archive)).files
    unreadable_files = [
        row.file.rpartition("/")[2]
        for row in files_df.filter("n_elements IS NULL").collect()
    ]
    assert sorted(unreadable_files) == ["100%.json", "cut off.json", "hollow.json"]
    assert (
        files_df.count() == 6
        and "LocalRelation" not in files_df._jdf.queryExecution().analyzed().toString()
    )


def test_archive_lands_in_file_order(warehouse, archive):
    assert land_array_files(str(archive), warehouse) == ([week(0)], [week(1), week(2)])
    landed = read_raw_zone(warehouse)
    assert (len(landed), landed[week(0), 1], landed[week(0), 4]) == (
        5,
        7,
        {"id": "bare"},
    )

    (archive / "undated.json").write_text("[]")
    with pytest.raises(PySparkException, match="no run date"):
        land_array_files(str(archive), warehouse)
