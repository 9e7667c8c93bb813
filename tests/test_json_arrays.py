"""Test bracket-based JSON array splitting and byte-range reads against Python's JSON parser."""

import json
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import regexp_extract, struct, substring_index

from capstrata import cli, schemas
from capstrata.filesystem import list_files
from capstrata.functions.brackets import count_array_elements
from capstrata.functions.json_text import extract_array_elements, array_length
from capstrata.operators.records import with_id_and_key_count
from capstrata.plans.extraction import land_responses
from capstrata.plans.raw_archive import import_archive
from capstrata.sources import json_arrays
from capstrata.sources.array_files import read_array_files
from capstrata.sources.json_arrays import read_json_arrays
from tests.builders import (
    asset,
    collect_by_key,
    make_df,
    records,
    make_response_row,
    settings,
    week,
)
from tests.compare import rows_of
from tests.json_cases import mutate_text, nest_value, parsed, random_array
from tests.test_functions import evaluate

LONG_NUMBER = "1." + "123456789" * 5
# Synthetic inputs that are deliberately malformed.
INVALID_ARRAYS = [
    "[1],[2]",
    "[1],",
    ",[1]",
    "[1,2],[3,4]",
    "[[1],2",
    "[1,,2]",
    "[,]",
    "[1,2]]",
    '{"a":[1,2]}',
    "1,2",
]
INVALID_ARRAYS += [
    '[{"a":1,2}]',
    '[1,"a":2]',
    "[1,2}",
    "[[1,2}]",
    '["a,b]',
    '[1]"a,b"',
    "[01]",
    "[1 2]",
    '[{"a"}]',
    "[1,2] 3",
]
INVALID_ARRAYS += [" ", "]["]


def read_in_small_ranges(
    monkeypatch, max_partition_bytes, max_partitions, fields_per_batch=10_000
) -> list[list[int]]:
    """Force the reader's file scan to use small splits. Return a list that collects each step's per-task row counts."""
    row_counts = []
    materialize = json_arrays.materialize
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": max_partition_bytes,
        "spark.sql.files.maxPartitionNum": max_partitions,
        "spark.sql.execution.arrow.maxRecordsPerBatch": fields_per_batch,
    }

    def materialize_and_record_counts(df):
        with settings(df.sparkSession, {} if row_counts else small_split_conf):
            materialized_df = materialize(df)
        row_counts.append(
            [
                pq.read_metadata(file.removeprefix("file://")).num_rows
                for file in materialized_df.inputFiles()
            ]
        )
        return materialized_df

    monkeypatch.setattr(json_arrays, "materialize", materialize_and_record_counts)
    return row_counts


def write_archive(root, texts_by_week):
    for n, text in texts_by_week.items():
        (root / str(week(n))).mkdir(parents=True)
        if text is not None:
            (root / str(week(n)) / "raw.json").write_bytes(
                text if isinstance(text, bytes) else text.encode()
            )


def test_bracket_counting_validates_and_splits_like_json_parser(spark):
    rng = random.Random(1)
    valid_arrays = [random_array(rng, rng.randrange(4)) for _ in range(400)]
    texts = [
        *valid_arrays,
        *(mutate_text(rng, text) for text in valid_arrays * 8),
        *INVALID_ARRAYS,
    ]

    def parse_array(text):
        return struct(
            count_array_elements(text).alias("n"),
            extract_array_elements(text, array_length(text)).alias("elements"),
        )

    for text, actual in zip(
        texts, evaluate(spark, parse_array, texts, "string"), strict=True
    ):
        expected = parsed(text)
        assert actual["n"] == (None if expected is None else len(expected)), text
        assert (
            actual["elements"] and list(map(json.loads, actual["elements"]))
        ) == expected, text


@pytest.mark.parametrize("depth", [500, 20_000])
def test_landing_preserves_numeric_precision_with_deeply_nested_elements(
    spark, warehouse, depth
):
    nested_record = f'{{"x":{nest_value(depth, LONG_NUMBER)},"\\u0069d":"de\\"ep","n":{"7" * 3000}}}'
    input_records = [
        f'{{"id": 7, "n": {LONG_NUMBER}}}',
        nested_record,
        "[" * depth + "]" * depth,
        LONG_NUMBER,
    ]
    malformed_response = make_response_row(2, week(1), 1, f"[{nested_record[:-1]}]]")
    responses_df = make_df(
        spark,
        [
            make_response_row(1, week(0), 1, f"[{' , '.join(input_records)}]"),
            malformed_response,
        ],
        schemas.RESPONSE,
    )

    assert land_responses(responses_df, warehouse) == ([week(0)], [week(1)])

    landed = with_id_and_key_count(warehouse.raw.read()).orderBy("src_pos").collect()
    assert [row.record for row in landed] == input_records
    assert [(row.id, row.key_count) for row in landed] == [
        (None, 2),
        ('de"ep', 3),
        (None, None),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("range_bytes", "batch_fields"), [(5, 10_000), (61, 10_000), (1 << 20, 7)]
)
def test_reads_are_independent_of_range_and_batch_boundaries(
    spark, tmp_path, monkeypatch, range_bytes, batch_fields
):
    rng = random.Random(range_bytes)
    valid_arrays = [
        random_array(rng, length)
        for length in (0, 1, 1, 2, 3, 3, 5, 8, 12)
        if length < range_bytes
    ]
    ambiguous_arrays = [
        json.dumps(["1,2", ",", "[", "]"] * 12),
        json.dumps(list(range(60))),
        json.dumps(["," * 200]),
    ]
    texts = [
        *valid_arrays,
        *ambiguous_arrays,
        *(mutate_text(rng, text) for text in valid_arrays[:6] * 2),
        *INVALID_ARRAYS,
        " [ \n ] ",
    ]
    for n, text in enumerate(texts):
        (tmp_path / f"{n}.json").write_text(text, encoding="utf-8")

    read_in_small_ranges(monkeypatch, range_bytes, 6, batch_fields)
    file_number = regexp_extract("file", r"(\d+)\.json", 1).cast("int")
    files_df, elements_df = read_json_arrays(spark, [str(tmp_path)], n=file_number)

    actual = defaultdict(dict)
    for _, n, pos, record in elements_df.collect():
        actual[n][pos] = json.loads(record)
    expected = dict(enumerate(map(parsed, texts)))
    assert actual == {
        n: dict(enumerate(values)) for n, values in expected.items() if values
    }
    expected_lengths = {
        n: None if values is None else len(values) for n, values in expected.items()
    }
    assert dict(files_df.select("n", "n_elements").collect()) == expected_lengths


def test_whole_file_and_byte_range_reads_match(spark, tmp_path):
    rng = random.Random(2)
    valid_arrays = [random_array(rng, rng.randrange(5)) for _ in range(60)]
    # Synthetic edge cases, some deliberately malformed.
    edge_cases = [
        "",
        "null",
        "{}",
        "[null]",
        " [ \n ] ",
        "\ufeff",
        "\ufeff[1, 2]",
        "\ufeff\ufeff[1]",
        " \ufeff[1]",
        "[1]\f",
    ]
    texts = [
        *valid_arrays,
        *(mutate_text(rng, text) for text in valid_arrays * 3),
        *INVALID_ARRAYS,
        *edge_cases,
        f"[{nest_value(2000, LONG_NUMBER)}]",
    ]
    for n, content in enumerate(
        [*(text.encode() for text in texts), b'[{"a": "\xff"}]']
    ):
        (tmp_path / f"page {n}%.json").write_bytes(content)

    def read_with_threshold(max_whole_file_bytes):
        dfs = read_json_arrays(
            spark,
            [str(tmp_path)],
            max_whole_file_bytes,
            name=substring_index("file", "/", -1),
        )
        return [(df.dtypes, sorted(rows_of(df))) for df in dfs]

    assert (
        read_with_threshold(0)
        == read_with_threshold(40)
        == read_with_threshold(1 << 20)
    )


def test_small_files_are_packed_into_few_tasks(spark, tmp_path):
    sc = spark.sparkContext
    n_files = 50 * sc.defaultParallelism
    for n in range(n_files):
        (tmp_path / f"{n}.json").write_text(f"[{n}]")

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
        try:
            elements = read_array_files(spark, str(tmp_path)).elements.collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)

    assert sorted(int(row.record) for row in elements) == list(range(n_files))
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(tmp_path)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) <= n_files // 10
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_list_files_returns_all_visible_files_and_no_directories(spark, tmp_path):
    visible = ["top.json", "a/b/c/deep +%20.json", "a/page.json._COPYING_"]
    for name in [
        *visible,
        "_SUCCESS",
        "a/.hidden",
        "_temporary/page.json",
        "nothing visible/_SUCCESS",
    ]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    listed = [row.file for row in list_files(spark, str(tmp_path)).collect()]
    assert sorted(listed) == sorted(f"file:{tmp_path}/{name}" for name in visible)


def test_large_file_is_read_in_parallel_with_minimal_shuffle(
    spark, warehouse, tmp_path, monkeypatch
):
    input_records = [
        json.dumps(
            asset(f"coin-{n}", description='a "list": [1, 2], and {more'), indent=2
        )
        for n in range(6000)
    ]
    input_records[3000] = nest_value(20_000, LONG_NUMBER)
    write_archive(tmp_path / "archive", {0: "[\n" + ",\n".join(input_records) + "\n]"})
    row_counts = read_in_small_ranges(monkeypatch, 100_000, 100)

    import_archive(str(tmp_path / "archive"), warehouse)

    assert sorted(rows_of(warehouse.raw.read().select("src_pos", "record"))) == list(
        enumerate(input_records)
    )
    scan_counts, _, reassembled_counts, *_ = row_counts
    assert len(scan_counts) >= 15 and sum(reassembled_counts) <= 2 * len(scan_counts)


def test_archive_import_overwrites_valid_dates_and_reports_invalid_ones(
    spark, warehouse, tmp_path, caplog
):
    root = tmp_path / "archive"
    run_json = json.dumps([asset("a"), asset("b")], indent=2)
    root.mkdir()
    assert import_archive(str(root), warehouse) == ([], [])
    # Simulated corruption: a truncated file, a missing file, an empty file, and one with invalid UTF-8.
    write_archive(
        root,
        {
            0: "\ufeff" + run_json,
            1: "[]",
            2: run_json[:-1],
            3: None,
            4: "",
            5: b'[1, "\xff", 2]',
        },
    )
    warehouse.raw.replace(records(spark, {week(n): ["earlier"] for n in (0, 1, 2, 6)}))
    source_bytes = {
        file: file.read_bytes() for file in root.rglob("*") if file.is_file()
    }

    assert (
        cli.main(["import-archive", str(root), "--warehouse", warehouse.root], spark)
        == 0
    )

    landed = [
        (ds, pos, json.loads(record))
        for ds, pos, record, _ in sorted(rows_of(warehouse.raw.read()))
    ]
    assert landed == [
        (week(0), 0, asset("a")),
        (week(0), 1, asset("b")),
        *((week(n), 0, "earlier") for n in (2, 6)),
    ]
    assert dict(rows_of(warehouse.archive_imports.read())) == {week(0): 2, week(1): 0}
    assert dict(rows_of(warehouse.archive_refusals.read().select("ds", "reason"))) == {
        week(3): "raw file absent",
        **{week(n): "raw file is not one complete array" for n in (2, 4, 5)},
    }
    assert f"run {week(1)} was archived as an empty array" in caplog.text
    assert {
        file: file.read_bytes() for file in root.rglob("*") if file.is_file()
    } == source_bytes
    assert (
        cli.main(["load", "--date", str(week(0)), "--warehouse", warehouse.root], spark)
        == 0
    )
    assert collect_by_key(warehouse.state.read()).keys() == {"a", "b"}
