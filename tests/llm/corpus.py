"""Small test corpora and related helpers. All text is synthetic."""

import random
import re
import string
from collections import Counter
from itertools import product

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.comparing import create_df

DOCS_SCHEMA = "doc_id long, text string"
VOCABULARY = [
    "".join(word) for word in product(*[["ka", "lo", "mé", "su", "t", "dra", "ön"]] * 4)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "x",
    "a\x00b \x00",
    "one word only",
    "ΣΑΣ İstanbul ẞ é 😀 𝔘 中文",
    "la " * 3000,
    "z" * 70_000,
]

# Column names that the operators use internally, plus some that need quoting in SQL.
_CONFLICTING_COLUMNS = """id version row document fields counts cuts candidates surplus salt _salt _salts
    _key_hash digest node size group ids words word item marks spans count leads target a.b"""
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed, count):
    """Return a reproducible list of random words for the given seed."""
    return random.Random(str(seed)).choices(VOCABULARY, k=count)


def text(*parts):
    return " ".join(word for part in parts for word in part)


def documents(spark, texts):
    """Create a three-partition DataFrame of the texts, with sequential ids starting at 0."""
    return create_df(spark, enumerate(texts), DOCS_SCHEMA).repartition(3)


def with_conflicting_columns(df, *extra_columns):
    return df.select(
        "*",
        *(
            lit("other").alias(name)
            for name in [*_CONFLICTING_COLUMNS.split(), *extra_columns]
        ),
    )


def folded_words(value):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").translate(_ASCII_LOWER)
    )


def spaced_words(value):
    return re.findall(r"[^\x20\x09-\x0D]+", value or "")


def make_ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def collect_by_id(df):
    """Collect rows sorted by doc_id, asserting that the ids are unique."""
    rows = sorted(df.collect(), key=lambda row: row.doc_id)
    assert len({row.doc_id for row in rows}) == len(rows)
    return rows


def to_multiset(rows):
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def read_sample_table(tables, name):
    """Read a sample table as a list of dicts, sorted by its first column."""
    table = pq.read_table(f"{tables.folder}/{name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def run_sql(statement, folder, *table_names):
    with duckdb.connect() as connection:
        for name in table_names:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(statement).fetchall()
