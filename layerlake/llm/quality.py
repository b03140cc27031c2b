"""Quality filtering with text statistics and a learned decision list, using only built-in expressions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr

from layerlake.functions.expressions import column, quoted, with_once
from layerlake.llm.columns import unique_column_name, with_struct_fields
from layerlake.llm.decision_list import DecisionList, learn_decision_list

# Features available to rules, mapped to the step size between candidate thresholds.
FEATURE_STEPS = {
    "symbol_share": 0.005,
    "punctuation_share": 0.005,
    "digit_share": 0.005,
    "capital_share": 0.005,
    "dup_line_share": 0.01,
    "repeat_word_share": 0.01,
    "distinct_word_share": 0.01,
    "mean_word_chars": 0.25,
    "words_per_line": 1.0,
}
_BASE_FAILED_SQL = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_WORD_CHAR_PATTERN = r"[^\\x20\\x09-\\x0D]"


def _let_sql(name: str, value: str, body: str) -> str:
    """Build a SQL let-binding that evaluates ``value`` once, even if ``body`` uses it in nested lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _filter_duplicates_sql(items: str, match_template: str) -> str:
    """Build SQL that sorts ``items`` and keeps those that match an adjacent element.

    ``match_template`` is a SQL predicate on ``item``, with ``{}`` as a placeholder for the neighbour.
    """
    matches_prev, matches_next = (
        match_template.format(f"get(sorted, place {sign} 1)") for sign in "-+"
    )
    duplicates = f"filter(sorted, (item, place) -> {matches_prev} OR {matches_next})"
    return _let_sql("sorted", f"sort_array({items})", duplicates)


def _count_repeated_words_sql(words: str) -> str:
    """Build SQL that counts the words covered by trigrams that occur more than once.

    Sorting longs that pack a hash and a position leaves few candidates to compare as strings.
    """
    trigram = f"{words}[{{0}}], {words}[{{0}} + 1], {words}[{{0}} + 2]"
    packed_hashes = f"""transform(sequence(0, size({words}) - 3),
        start -> shiftleft(bigint(hash({trigram.format("start")})), 32) + start)"""
    candidates = _filter_duplicates_sql(packed_hashes, "shiftright(item ^ {}, 32) = 0")
    candidate_trigrams = f"""transform(transform({candidates}, found -> int(found & 2147483647)),
        start -> struct(concat_ws(' ', {trigram.format("start")}) AS spelling, start AS start))"""
    repeated_trigrams = _filter_duplicates_sql(
        candidate_trigrams, "item.spelling = {}.spelling"
    )
    covered_positions = f"flatten(transform({repeated_trigrams}, found -> sequence(found.start, found.start + 2)))"
    return f"if(size({words}) < 4, 0, size(array_distinct({covered_positions})))"


def _text_counts_sql(text: str) -> str:
    """Build SQL for a struct of text counts. Strips a-z first, as no character class count needs them."""

    def count_chars_sql(char_class: str) -> str:
        return f"length(regexp_replace(marks, '[^{char_class}]+', ''))"

    counts = {
        "n_words": "size(words)",
        "word_chars": "length(joined)",
        "n_symbols": count_chars_sql("#*$%&|<>"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words_sql("words"),
        "n_lines": "size(lines)",
        "n_distinct_words": "size(array_distinct(transform(words, word -> xxhash64(word))))",
        "n_punctuation": count_chars_sql("!-/:-@\\\\[-`{-~"),
        "n_digits": count_chars_sql("0-9"),
        "n_capitals": count_chars_sql("\\\\p{Lu}"),
    }
    body = f"struct({', '.join(f'bigint({value}) AS {name}' for name, value in counts.items())})"
    bindings = {
        "whole": f"coalesce(string({text}), '')",
        "words": f"regexp_extract_all(whole, '{_WORD_CHAR_PATTERN}+', 0)",
        "lines": f"filter(split(whole, '\\n'), line -> line RLIKE '{_WORD_CHAR_PATTERN}')",
        "joined": "array_join(words, '')",
        "marks": "regexp_replace(joined, '[a-z]+', '')",
    }
    for name, value in reversed(bindings.items()):
        body = _let_sql(name, value, body)
    return body


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts over each full text, the ratio features in ``FEATURE_STEPS``, and ``base_failed``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words covered by trigrams that occur more than once.
    ``base_failed`` flags texts with fewer than 50 words or more than half of their words repeated.
    All counts and ratios are 0 for null or empty texts.
    """
    counts_col = unique_column_name(docs, "counts")
    counts_df = with_struct_fields(
        with_once(docs, counts_col, _text_counts_sql(quoted(text_col))), col(counts_col)
    ).drop(counts_col)
    ratios = {
        "symbol_share": ("n_symbols", "word_chars"),
        "punctuation_share": ("n_punctuation", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "capital_share": ("n_capitals", "word_chars"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "distinct_word_share": ("n_distinct_words", "n_words"),
        "mean_word_chars": ("word_chars", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
    }
    derived_exprs = {
        name: f"{numerator} / greatest({denominator}, 1)"
        for name, (numerator, denominator) in ratios.items()
    }
    derived_exprs["base_failed"] = _BASE_FAILED_SQL
    return counts_df.withColumns(
        {name: expr(value) for name, value in derived_exprs.items()}
    )


def learn_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    label_col: str = "quality",
) -> DecisionList:
    """Learn rules that reject documents labelled 0, training on all labelled ones that pass the base rules.

    Multiple labels for a document are resolved by majority vote. Documents with a tied vote, only
    null labels or a null id are excluded from training.
    """
    votes_df = labels.groupBy(column(id_col).alias("id")).agg(
        avg((column(label_col).cast("int") == 0).cast("int")).alias("poor")
    )
    features_df = statistics.filter("NOT base_failed").select(
        column(id_col).alias("id"), *FEATURE_STEPS
    )
    training_df = features_df.join(votes_df.filter("poor != 0.5"), "id")
    return learn_decision_list(training_df, col("poor") > 0.5, FEATURE_STEPS)


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``rule`` (the number of the first rule that rejects the document, or null) and ``kept``.

    A document is kept if neither a rule nor ``base_failed`` rejects it. Rows are evaluated independently.
    """
    evaluated_df = statistics.withColumn("rule", expr(rules.sql()))
    return evaluated_df.withColumn("kept", expr("NOT base_failed AND rule IS NULL"))
