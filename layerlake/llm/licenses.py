"""Detect licence notices and SPDX tags in documents in a single Aho-Corasick pass, without a shuffle."""

import re
from collections.abc import Callable, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    flatten,
    lit,
    sort_array,
)

from layerlake.llm import arrays
from layerlake.llm.batches import sliced_udf
from layerlake.llm.columns import sanitize_text, with_struct_fields
from layerlake.llm.license_expressions import LicenseTerms, evaluate
from layerlake.llm.words import CASE_FOLDED_ALPHABET, SPACE, TokenizedTexts

# The most common notice phrases, mapped to their licence labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
PHRASES = BASE_PHRASES | {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc0": "cc0",
    "released into the public domain": "unlicense",
    "all rights reserved": "proprietary",
}

# Permissiveness score per label. SPDX identifiers map to labels by longest prefix match.
# The "unknown" score also applies to texts without any notice.
UNKNOWN = "unknown"
SCORES = {
    **dict.fromkeys(("cc0", "unlicense", "0bsd"), 1.0),
    **dict.fromkeys(("mit", "bsd", "isc", "zlib", "apache", "cc-by"), 0.9),
    **dict.fromkeys(("mpl", "epl", "lgpl"), 0.6),
    UNKNOWN: 0.5,
    **dict.fromkeys(("gpl", "gfdl", "cc-by-sa"), 0.4),
    "agpl": 0.3,
    **dict.fromkeys(("cc-by-nd", "cc-by-nc"), 0.1),
    "proprietary": 0.0,
}
# These exceptions permit linking, so they raise a strong copyleft licence to the weak copyleft score.
_LINKING_EXCEPTIONS = (
    "classpath-",
    "gcc-",
    "llvm-",
    "bison-",
    "autoconf-",
    "linux-syscall-",
)
_STRONG_COPYLEFT = frozenset({"gpl", "agpl"})
_WEAK_COPYLEFT = "lgpl"

_SPDX_TAG = "spdx license identifier"
_SPDX_VALUE_PATTERN = re.compile(
    rb"(?i)[ \t]*:((?:(?!spdx.license.identifier)[^\r\n])*)"
)
_NOTICE_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "phrase": pa.string(),
        "expression": pa.string(),
        "labels": pa.list_(pa.string()),
        "score": pa.float64(),
    }
)
_RESULT_TYPE = """n_words long, notices array<struct<
    word: long, phrase: string, expression: string, labels: array<string>, score: double>>"""


class _LicenseScanner:
    """Match all phrases and the SPDX tag with one automaton over words joined by single spaces."""

    def __init__(self, phrases: Mapping[str, str], scores: Mapping[str, float]):
        self._phrases, self._scores = phrases, scores
        self._automaton = ahocorasick.Automaton()
        for phrase in [*phrases, _SPDX_TAG]:
            words = phrase.encode().translate(CASE_FOLDED_ALPHABET).split()
            pattern = b" ".join([b"", *words, b""]).decode("latin-1")
            self._automaton.add_word(pattern, (phrase, len(words)))
        self._automaton.make_automaton()

    def _of_label(self, label: str) -> LicenseTerms:
        return LicenseTerms(
            frozenset({label}), self._scores.get(label, self._scores[UNKNOWN])
        )

    def _of_identifier(self, identifier: str) -> LicenseTerms:
        normalized_id = identifier.lower().rstrip("+") + "-"
        matching_labels = (
            label for label in self._scores if normalized_id.startswith(label + "-")
        )
        return self._of_label(max(matching_labels, key=len, default=UNKNOWN))

    def _with_exception(self, terms: LicenseTerms, exception: str) -> LicenseTerms:
        if terms.labels <= _STRONG_COPYLEFT and exception.lower().startswith(
            _LINKING_EXCEPTIONS
        ):
            return LicenseTerms(
                terms.labels, max(terms.score, self._scores[_WEAK_COPYLEFT])
            )
        return terms

    def _of_expression(self, expression: str) -> LicenseTerms:
        try:
            return evaluate(expression, self._of_identifier, self._with_exception)
        except ValueError:
            return self._of_label(UNKNOWN)

    def scan(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, CASE_FOLDED_ALPHABET)
        keep_mask = words.data != SPACE
        keep_mask[words.ends] = keep_mask[0] = True
        space_positions = np.cumsum(words.ends - words.starts + 1)
        matches = []
        for end, (phrase, num_words) in self._automaton.iter(
            str(words.data[keep_mask], "latin-1")
        ):
            last_word = int(np.searchsorted(space_positions, end))
            row = int(arrays.positions_to_rows(words.offsets, last_word))
            first_word = last_word - num_words + 1 - int(words.offsets[row])
            if first_word < 0:
                continue
            if phrase != _SPDX_TAG:
                expression = None
                terms = self._of_label(self._phrases[phrase])
            elif spdx_match := _SPDX_VALUE_PATTERN.match(
                words.raw, words.ends[last_word], words.text_ends[row]
            ):
                expression = spdx_match[1].decode(errors="replace").strip()
                terms = self._of_expression(expression)
            else:
                continue
            matches.append(
                (row, first_word, phrase, expression, sorted(terms.labels), terms.score)
            )
        matches.sort(key=lambda notice: notice[:3])
        notices = pa.array([notice[1:] for notice in matches], _NOTICE_TYPE)
        rows = np.array([notice[0] for notice in matches])
        return arrays.to_struct_array(
            n_words=words.counts,
            notices=arrays.to_list_array(notices, rows, len(texts)),
        )


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    scores: Mapping[str, float] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``notices``, their sorted distinct ``labels``, and ``score``.

    A notice is either a phrase match, ignoring case and ASCII punctuation between words, or an
    ``SPDX-License-Identifier:`` tag. Each notice holds the index of its first ``word``, the
    ``phrase``, the SPDX ``expression`` (tags only), and its own ``labels`` and ``score``.
    Malformed expressions and unrecognised identifiers are labelled ``unknown``.

    ``score`` ranges from 0 (no reuse) to 1 (unrestricted reuse) and comes from the most restrictive
    notice. Texts without a notice, including null and empty texts, get no labels and the ``unknown``
    score. ``scores`` overrides entries of ``SCORES``. Each row's result depends only on its text.
    """
    if not all(
        phrase.encode().translate(CASE_FOLDED_ALPHABET).split() for phrase in phrases
    ):
        raise ValueError("A phrase needs at least one word.")
    scores = SCORES | dict(scores or {})

    def create_scan_fn() -> Callable[[pa.Array], pa.Array]:
        return _LicenseScanner(phrases, scores).scan

    scanned_df = with_struct_fields(
        docs, sliced_udf(create_scan_fn, _RESULT_TYPE)(sanitize_text(text_col))
    )
    return scanned_df.withColumns(
        {
            "labels": sort_array(array_distinct(flatten("notices.labels"))),
            "score": coalesce(array_min("notices.score"), lit(scores[UNKNOWN])),
        }
    )
