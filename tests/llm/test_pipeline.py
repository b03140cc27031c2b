"""Test the five pipeline stages on synthetic, edge-case and empty input, and check job schemas."""

from threading import Timer

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from layerlake.llm import queries
from layerlake.llm.tokenizer import tokenizer_path
from layerlake.operators.execution import scratch_table
from tests.comparing import create_df
from tests.llm import corpus
from tests.llm.corpus import to_multiset, generate_words, text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, doc_rows, benchmark_rows):
    docs = corpus.with_conflicting_columns(
        create_df(spark, doc_rows, DOCUMENTS_SCHEMA), "score", "n_removed_words"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    create_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return queries.read_table(spark, folder, "documents")


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    prefix = generate_words(0, 200)
    passage = generate_words(1, 80)
    benchmark_item = generate_words(2, 20)
    texts = {doc_id: text(generate_words(doc_id, 100)) for doc_id in range(20, 30)} | {
        0: text(prefix, passage),
        1: None,
        2: "1234 ...",
        3: text(prefix, passage, ["more"]),
        4: text(generate_words(3, 90), passage, generate_words(4, 90)),
        5: text(generate_words(5, 50), benchmark_item[4:15]),
        6: text(generate_words(6, 20_000)),
        None: text(generate_words(7, 3)),
    }
    rows = [
        (doc_id, body, None if doc_id == 4 else "xx", None, len(body or ""))
        for doc_id, body in texts.items()
    ]
    docs = write_tables(spark, tmp_path, [*rows, rows[0]], [(0, text(benchmark_item))])
    ids, dropped_ids_by_stage = to_multiset(docs.select("doc_id")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = scratch_table(stage(spark, docs, str(tmp_path)))
        assert output_df.dtypes == docs.dtypes
        docs, previous_ids, ids = (
            output_df,
            ids,
            to_multiset(output_df.select("doc_id")),
        )
        dropped_ids_by_stage.append(
            sorted(doc_id for (doc_id,) in (previous_ids - ids).elements())
        )
    assert dropped_ids_by_stage == [[1, 2], [3, 20], [], [5]]

    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert [
        doc_id for doc_id, row in rows_by_id.items() if row.text != texts[doc_id]
    ] == [4]
    assert text(passage[15:65]) not in rows_by_id[4].text and rows_by_id[
        4
    ].n_chars == len(rows_by_id[4].text)
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {row.doc_id: row.ids for row in encoded_rows} == {
        doc_id: tokenizer.encode(row.text).ids for doc_id, row in rows_by_id.items()
    }


def test_empty_input_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_result_is_unchanged_after_shuffle_output_loss(spark, tiny):
    def run_and_hash():
        return to_multiset(
            corpus_pipeline.run(spark, tiny.folder).selectExpr("doc_id", "hash(ids)")
        )

    expected = run_and_hash()
    spark_env = spark.sparkContext._jsc.sc().env()
    remove_shuffle_outputs = spark_env.mapOutputTracker().removeOutputsOnExecutor
    timers = [
        Timer(seconds, remove_shuffle_outputs, [spark_env.executorId()])
        for seconds in (1, 2.5, 4, 5.5, 7)
    ]
    for timer in timers:
        timer.start()
    try:
        assert run_and_hash() == expected and 150 < len(expected) < 200
    finally:
        for timer in timers:
            timer.cancel()


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (
            queries.benchmark_overlap,
            "doc_id n_words n_hit n_items items_sha256:string contaminated:boolean",
        ),
        (
            queries.bpe_round_trip,
            "doc_id n_tokens ids_sha256:string decoded_sha256:string",
        ),
        (
            queries.license_notices,
            """doc_id n_words n_base first_word last_word base_labels:string labels:string
            score:double""",
        ),
        (
            queries.quality_verdicts,
            """doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed:boolean
            kept:boolean rule:int""",
        ),
        (
            queries.warc_round_trip,
            "page_id payload_bytes payload_digest:string record_type:string refers_to",
        ),
        (
            queries.language_predictions,
            "doc_id held_out:boolean lang_pred:string score:double",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_output_schema(spark, tiny, job, columns):
    expected = [
        (*column_spec.split(":"), "bigint")[:2] for column_spec in columns.split()
    ]
    assert job(spark, tiny.folder).dtypes == expected
