"""Tests for license scanning and template matching, using regular expressions as the reference."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapehouse.llm import queries, statements
from tapehouse.llm.licenses import scan_licenses
from tapehouse.llm.templates import Template
from tapehouse.llm.words import ALPHANUMERIC, Words
from tests.builders import make_df, rows
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import make_documents_df, generate_text

# The ISC license with a fictional copyright holder.
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND EXAMPLE WIDGETS LTD DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""


def concat_regions(regions: list[tuple[str, str]]) -> tuple[str, str]:
    return " ".join(markup for markup, _ in regions), "".join(
        pattern for _, pattern in regions
    )


def optional(regions: list[tuple[str, str]]) -> tuple[str, str]:
    markup, pattern = concat_regions(regions)
    return f"<<beginOptional>>{markup}<<endOptional>>", f"(?:{pattern})?"


# Pairs of template markup and its equivalent regex, using single-letter words.
GAPS = [('<<var;words="0,2">>', ".{0,2}"), ('<<var;words="1,3">>', ".{1,3}")]
CHOICES = [
    ('<<var;match="a|b c">>', "(?:a|bc)"),
    ('<<var;name="x";match="(c|)">>', "c?"),
]
PLAIN = st.sampled_from([("a", "a"), ("b", "b"), *GAPS, *CHOICES])
REGION = st.recursive(
    PLAIN, lambda inner: st.lists(inner, max_size=3).map(optional), max_leaves=5
)
REGIONS = st.lists(REGION, max_size=3)


@settings(deadline=None, max_examples=300)
@given(REGIONS, REGIONS, st.lists(st.text("abc", max_size=9), max_size=3))
def test_template_matches_equivalent_regex(prefix, suffix, texts):
    markup, pattern = concat_regions([*prefix, ("a", "a"), *suffix])
    words = Words(
        pa.array([" ".join(text) for text in texts], pa.string()), ALPHANUMERIC
    )
    expected = {
        offset + start: end - start
        for offset, text in zip(words.offsets, texts)
        for start in range(len(text))
        for end in range(start, len(text) + 1)
        if re.fullmatch(pattern, text[start:end])
    }
    assert list(
        zip(*Template("t", "t", markup).find(words.hashes(), words.offsets))
    ) == list(expected.items())


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<var>>",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "a <<bold>>",
        'a <<var;words="3,1">>',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Template("t", "t", markup)


def test_only_optional_and_replaceable_text_may_differ(spark):
    texts = [
        ISC,
        "/* " + ISC.lower().replace("and/or", "and").replace("\n", "\n * "),
        ISC.replace("with or without fee", "without fee"),
        ISC.replace("any purpose", "any lawful purpose"),
        ISC[: len(ISC) // 2],
        ISC[len(ISC) // 2 :],
        "Licensed under CC BY-NC 4.0. Released under the GNU General Public License, version 3.",
    ]
    scanned_df = scan_licenses(make_documents_df(spark, texts).coalesce(1))
    labels = [labels for _, labels in rows(scanned_df, "doc_id", "licenses.labels")]
    assert labels == [
        ["isc"],
        ["isc"],
        [],
        [],
        [],
        [],
        ["cc-by-nc-4.0", "gpl", "gpl-3.0"],
    ]


def test_replaceable_region_word_limit_fits_original_text():
    original = generate_text("original", 50)
    template = Template(
        "t", "t", f'first <<var;name="x";original="{original}";match=".+">> last'
    )
    words = Words(
        pa.array([f"first {original} last", f"first {original} {original} last"]),
        ALPHANUMERIC,
    )
    assert list(zip(*template.find(words.hashes(), words.offsets))) == [(0, 52)]


def test_distinguishes_license_variants_and_versions(spark):
    notice = """This is free software; you can redistribute it and/or modify it under the terms of the GNU {} General
    Public License as published by the Free Software Foundation; either version {} of the License."""
    texts = [
        notice.format(*variant)
        for variant in [("", "3"), ("Lesser", "3"), ("Lesser", "2.1"), ("Affero", "3")]
    ]
    texts += [
        f"They are made available under the terms of the Eclipse Public License v{major}.0"
        for major in (2, 1)
    ]
    labels = [
        labels
        for _, labels in rows(
            scan_licenses(make_documents_df(spark, texts)), "doc_id", "licenses.labels"
        )
    ]
    assert labels[:4] == [
        ["gpl", "gpl-3.0"],
        ["gpl", "lgpl-3.0"],
        ["gpl", "lgpl-2.1"],
        ["agpl-3.0", "gpl"],
    ]
    assert labels[4:] == [["epl-2.0"], []]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    mit_record = (1, "MIT-License, mit\nLICENSE; mit licenses émit license", "x")
    records = [
        mit_record,
        mit_record,
        (2, None, None),
        (None, "", "y"),
        (3, generate_text(0, 300_000) + " Apache License", "z"),
    ]
    scanned_df = scan_licenses(
        make_df(spark, "doc_id long, text string, licenses string", records)
    )
    assert rows(
        scanned_df,
        "doc_id",
        "licenses.n_words",
        "licenses.matches.first_word",
        "licenses.coverage",
    ) == [
        *[(1, 8, [0, 2], 0.5)] * 2,
        (2, 0, [], 0),
        (3, 300_002, [300_000], 2 / 300_002),
        (None, 0, [], 0),
    ]
    assert rows(scan_licenses(make_documents_df(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.document_licenses(spark, sample_dir)
    expected = run_sql(sample_dir, statements.NAMED_LICENSE_FAMILIES)
    assert_same_rows(result_df.select(expected.column_names), expected)
    for base_labels, labels, score in rows(result_df, "base_labels", "labels", "score"):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(",")) and (
            0 < score <= 1
        ) == bool(labels)
