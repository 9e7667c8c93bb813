"""Test license detection by diagonal voting against a brute-force search."""

import random
import re

from capstrata.llm import licenses
from capstrata.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from capstrata.llm.licenses import scan_licenses
from tests.builders import settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    collect_by_id,
    make_documents_df,
    sort_rows,
    random_text,
)
from tests.test_plans import explain_plan

MIT_NOTICE = next(template.text for template in NOTICES if template.label == "mit")


def license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def test_exact_templates_match_every_occurrence(spark):
    templates = (
        *BASE_PHRASES,
        LicenseTemplate("echo", "by by by by", exact=True),
        LicenseTemplate("single", "mit", exact=True),
    )
    rng = random.Random(0)
    fragments = [
        "CC ",
        "by-",
        "by by ",
        "MIT\n",
        "License, ",
        "apache_",
        "gnu general ",
        "public license ",
        "é",
        "ＣＣ ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    for doc_id, row in collect_by_id(
        scan_licenses(make_documents_df(spark, texts), templates)
    ).items():
        words = license_words(texts[doc_id])
        expected = [
            (n, template.label, start, start + len(template_words) - 1, 1.0)
            for n, template in enumerate(templates)
            for template_words in [license_words(template.text)]
            for start in range(len(words))
            if words[start : start + len(template_words)] == template_words
        ]
        assert sorted(map(tuple, row.matches)) == expected
        assert (row.n_words, row.labels) == (
            len(words),
            sorted({match[1] for match in expected}),
        )


def test_edited_notices_are_merged_across_diagonals_and_verified(spark):
    words = license_words(MIT_NOTICE)
    assert len(words) == 49
    edited_words = [
        *words[:12],
        "an",
        "aside",
        *words[12:25],
        *words[28:38],
        "changed",
        *words[39:],
    ]
    texts = [
        f"{random_text(1, 30)} {MIT_NOTICE} {random_text(2, 100)} {MIT_NOTICE}",
        f"{random_text(3, 5)} {' '.join(edited_words)} {random_text(4, 5)}",
        " ".join(words[:25]),
        " ".join(words[25:] + words[:25]),
    ]
    rows = collect_by_id(scan_licenses(make_documents_df(spark, texts)))
    assert [match[1:] for match in rows[0].matches] == [
        ("mit", 30, 78, 1.0),
        ("mit", 179, 227, 1.0),
    ]
    assert [match[1:] for match in rows[1].matches] == [("mit", 5, 52, 45 / 49)]
    assert [(rows[n].labels, rows[n].score) for n in (2, 3)] == [([], 0.0)] * 2


def test_best_overlapping_match_determines_label(spark):
    notice = (
        "You can redistribute it under the terms of the GNU {}General Public License as published by the Free "
        "Software Foundation; either version 2.1 of the License, or (at your option) any later version."
    )
    expected = {
        notice.format("Lesser "): ["lgpl"],
        notice.format("Affero "): ["agpl"],
        notice.format(""): ["gpl"],
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
        "Creative Commons Attribution-Share Alike 3.0, or Creative Commons Attribution 4.0": [
            "cc-by",
            "cc-by-sa",
        ],
        "CC BY-NC-SA 4.0": ["cc-by", "cc-by-nc-sa"],
    }
    actual = sorted(scan_licenses(make_documents_df(spark, expected)).collect())
    assert [row.labels for row in actual] == list(expected.values())


def test_no_text_is_shuffled_even_without_automatic_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(licenses, "result_only", lambda spark, compute: compute())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = explain_plan(scan_licenses(make_documents_df(spark, [MIT_NOTICE])))
    exchange_inputs = re.findall(r"^\(\d+\) \w*Exchange\nInput .*", plan, re.MULTILINE)
    assert len(exchange_inputs) > 3 and not [
        columns for columns in exchange_inputs if re.search(r"\b(text|words)#", columns)
    ]


def test_duplicate_rows_and_null_ids_are_matched_independently(spark):
    docs = spark.createDataFrame(
        [(1, "cc by"), (1, "cc by"), (1, "none"), (None, "cc by")],
        "doc_id long, text string",
    )
    match_counts = scan_licenses(docs).selectExpr("doc_id", "size(matches)").collect()
    assert sort_rows(match_counts) == sort_rows([(1, 1), (1, 1), (1, 0), (None, 1)])


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    expected = [
        (row[0], len(license_words(row[1])), [], [], 0.0) for row in EDGE_CASE_ROWS
    ]
    assert sort_rows(scan_licenses(odd_docs).collect()) == sort_rows(expected)
    assert scan_licenses(no_docs).collect() == []
