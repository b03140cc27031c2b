"""Test license detection against a brute-force search and SPDX expressions against known values."""

import pytest

from layerlake.llm import queries
from layerlake.llm.license_expressions import to_postfix
from layerlake.llm.licenses import BASE_PHRASES, PHRASES, scan_licenses
from tests.comparing import create_df
from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    to_multiset,
    collect_by_id,
    documents,
    folded_words,
)


def places(doc_text, phrases):
    words = folded_words(doc_text)
    return sorted(
        (start, phrase)
        for phrase in phrases
        for start, ngram in enumerate(corpus.make_ngrams(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    )


@pytest.mark.parametrize(
    ("line", "postfix"),
    [
        ("A OR B AND C", "A B C AND OR"),
        ("A and B or C", "A B AND C OR"),
        ("(A OR B) AND C", "A B OR C AND"),
        ("A AND B WITH X OR ((C+))", "A B X WITH AND C+ OR"),
        (" MIT. See the file for more", "MIT"),
        ("A OR B) */", "A B OR"),
        ("(" * 3000 + "A" + ")" * 3000, "A"),
    ],
    ids=lambda value: value[:30],
)
def test_to_postfix_respects_precedence_and_parentheses(line, postfix):
    assert to_postfix(line) == postfix.split()


@pytest.mark.parametrize(
    "line", ["", "OR", "A AND", "A AND OR B", "(A", "()", "(A B)", "é"]
)
def test_to_postfix_rejects_malformed_expressions(line):
    with pytest.raises(ValueError):
        to_postfix(line)


def test_evaluates_spdx_tags(spark):
    cases = {
        "MIT OR GPL-3.0-only": (["gpl", "mit"], 0.9),
        "MIT AND GPL-3.0-only": (["gpl", "mit"], 0.4),
        "CC0-1.0 OR MIT AND AGPL-3.0": (["agpl", "cc0", "mit"], 1.0),
        "(CC0-1.0 OR MIT) AND AGPL-3.0": (["agpl", "cc0", "mit"], 0.3),
        "GPL-2.0+ WITH Classpath-exception-2.0 */": (["gpl"], 0.6),
        "GPL-2.0 WITH Other-exception": (["gpl"], 0.4),
        "CC-BY-NC-SA-4.0 WITH GCC-exception-3.1": (["cc-by", "cc-by-nc"], 0.1),
        "Apache-2.0\nAND GPL-2.0": (["apache"], 0.9),
        "MIT SPDX-License-Identifier: MPL-2.0": (["mit", "mpl"], 0.6),
        "LicenseRef-ours": (["unknown"], 0.5),
        "MIT WITH (A OR B)": (["unknown"], 0.5),
        "": (["unknown"], 0.5),
    }
    docs = documents(spark, [f"é // SPDX-License-Identifier: {line}" for line in cases])
    assert [
        (row.labels, row.score) for row in collect_by_id(scan_licenses(docs))
    ] == list(cases.values())


def test_phrases_match_whole_words_within_a_document(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "the MIT",
        "License",
        "permit license",
        "mit licenses",
        "é mit licenseé",
    ]
    texts += [
        "MIT\n\n--License",
        "cc cc BY-NC cc by",
        "x " * 40_000 + "Apache_License",
        *PHRASES,
    ]
    for row, doc_text in zip(
        collect_by_id(scan_licenses(create_df(spark, enumerate(texts), DOCS_SCHEMA))),
        texts,
    ):
        expected = places(doc_text, PHRASES)
        assert [(notice.word, notice.phrase) for notice in row.notices] == expected
        assert row.labels == sorted({PHRASES[phrase] for _, phrase in expected})
        assert row.n_words == len(folded_words(doc_text)) and 0 <= row.score <= 1


def test_custom_phrases_and_scores_with_null_and_duplicate_rows(spark):
    rows = [(None, "For Staff only; MIT license"), (1, None), (1, None)]
    docs = corpus.with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA), "labels", "Score", "notices"
    )
    result_df = scan_licenses(
        docs, {"for staff, only": "staff"}, {"staff": 0.2, "unknown": 0.7}
    )
    assert to_multiset(result_df.select("doc_id", "score")) == {
        (None, 0.2): 1,
        (1, 0.7): 2,
    }
    assert scan_licenses(docs.limit(0)).count() == 0


def test_job_reports_base_phrases(spark, small):
    rows = collect_by_id(queries.license_notices(spark, small.folder))
    for row, document in zip(
        rows, corpus.read_sample_table(small, "documents"), strict=True
    ):
        matches = places(document["text"], BASE_PHRASES)
        starts = [start for start, _ in matches]
        labels = {BASE_PHRASES[phrase] for _, phrase in matches}
        first_and_last = min(starts, default=None), max(starts, default=None)
        assert row[2:6] == (len(matches), *first_and_last, ",".join(sorted(labels)))
        assert labels <= set(row.labels.split(","))
    assert any(row.n_base for row in rows)
