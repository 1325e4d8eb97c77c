import json
import re
import runpy
import zlib
from itertools import product
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from featurecast.llm import jobs, jobs_sql
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_text,
    replace_words,
)
from tests.support import assert_same_rows, get_executed_plan, run_cases_concurrently

EXPECTED_SCHEMAS = {
    jobs.score_document_toxicity: "held_out:boolean,score:double,predicted:int",
    jobs.score_document_quality: "held_out:boolean,score:double,predicted:int",
    jobs.identify_document_languages: "held_out:boolean,lang_pred:string,score:double",
    jobs.apply_quality_rules: "n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    jobs.count_word_pieces: "n_words:bigint,n_tokens:bigint",
    jobs.flag_benchmark_leaks: "contaminated:boolean",
    jobs.group_near_duplicates: "class_id:bigint,is_duplicate:boolean",
    jobs.scan_document_licenses: "n_words:bigint,n_base:bigint,first_word:bigint,"
    "last_word:bigint,base_labels:string,labels:string,score:double",
    jobs.collapse_periodic_runs: "runs:array<struct<start:bigint,length:bigint,period:bigint>>",
    jobs.pack_documents: "piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
    "sequence_id:bigint,offset:bigint",
}
PASSAGE = generate_text("passage", 30)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    def run_job(job):
        result_df = job(spark, data_dir)
        return result_df.schema.simpleString(), result_df.toArrow().to_pandas()

    return run_cases_concurrently(run_job, EXPECTED_SCHEMAS)


@pytest.fixture
def corpus_dir(tmp_path):
    """Return a directory with labels and benchmark tables; tests supply their own documents."""
    labels = {"doc_id": range(40, 103), "quality": [1] * 60 + [0] * 3}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [PASSAGE]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS, ids=lambda job: job.__name__)
def test_output_has_expected_schema_and_covers_every_document(results, data_dir, job):
    schema, rows = results[job].result()
    assert schema.startswith(f"struct<doc_id:bigint,{EXPECTED_SCHEMAS[job]}")
    doc_rows = rows[rows.piece == 0] if job is jobs.pack_documents else rows
    assert sorted(doc_rows.doc_id) == sorted(
        pd.read_parquet(f"{data_dir}/documents.parquet").doc_id
    )


@pytest.mark.parametrize(
    ("job", "table", "truth", "guess"),
    [
        (jobs.score_document_toxicity, "labels", "toxic", "predicted"),
        (jobs.score_document_quality, "labels", "quality", "predicted"),
        (jobs.identify_document_languages, "documents", "lang", "lang_pred"),
    ],
)
def test_holdout_accuracy_is_high_without_label_leakage(
    spark, results, data_dir, tmp_path, job, table, truth, guess
):
    predictions = results[job].result()[1].set_index("doc_id").sort_index()
    tables = {
        t: pd.read_parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels")
    }
    labelled = tables[table].join(predictions, on="doc_id")
    assert (labelled[truth] == labelled[guess])[labelled.held_out].mean() > 0.93

    tables[table].loc[labelled.held_out, truth] = labelled[truth].iloc[0]
    for name, rows in tables.items():
        rows[::-1].to_parquet(tmp_path / f"{name}.parquet", index=False)
    rerun_predictions = (
        job(spark, str(tmp_path)).toArrow().to_pandas().set_index("doc_id").sort_index()
    )
    assert rerun_predictions.score.tolist() == pytest.approx(
        predictions.score.tolist(), abs=1e-5
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.strip_page_boilerplate,
        jobs.flag_benchmark_leaks,
        jobs.scan_document_licenses,
    ],
)
def test_sql_only_jobs_use_no_python_udfs(spark, event_log, small_dir, job):
    assert job(spark, small_dir).collect()
    plans = json.dumps([event.get("sparkPlanInfo") for event in event_log.read_new()])
    assert not re.search(r'"nodeName": "\w*(Python|Pandas|Arrow)', plans)


@pytest.mark.parametrize(
    "job",
    [
        jobs.strip_page_boilerplate,
        jobs.scan_document_licenses,
        jobs.search_benchmark_items,
    ],
)
def test_results_match_duckdb(spark, data_dir, job):
    with duckdb.connect() as connection:
        for table in ("pages", "documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(jobs_sql, job.__name__.upper())).fetchall()
    assert_same_rows(job(spark, data_dir).collect(), expected)


def test_only_small_tables_are_repartitioned(spark, small_dir, monkeypatch):
    assert "Exchange" in get_executed_plan(jobs.read_texts(spark, small_dir))
    monkeypatch.setattr(jobs, "MIN_BYTES_PER_CORE", 1)
    assert "Exchange" not in get_executed_plan(jobs.read_texts(spark, small_dir))


def test_cli_help_lists_every_job(monkeypatch, capsys):
    monkeypatch.setattr("sys.argv", ["featurecast.llm", "--help"])
    with pytest.raises(SystemExit):
        runpy.run_module("featurecast.llm")
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in jobs.JOBS)


def test_formats_every_conversation(spark, small_dir):
    turns = pd.read_parquet(f"{small_dir}/conversations.parquet")
    turn_counts = {
        row.conv_id: row.n_turns
        for row in jobs.format_chats(spark, small_dir).collect()
    }
    assert turn_counts == turns.groupby("conv_id").size().to_dict()


def test_each_pipeline_stage_drops_expected_documents(spark, corpus_dir):
    bodies = [generate_text(i, 100 + i) for i in range(100)]
    bodies += [generate_text(i).replace(" ", " | ") for i in range(100, 104)] + [
        "too short"
    ]
    bodies += [bodies[7]] * 30 + [
        replace_words(bodies[90], {50}),
        f"{generate_text(200)} {PASSAGE}",
    ]
    texts = [f"{body}\nhome about us" for body in bodies]
    table = {
        "doc_id": range(137),
        "text": texts,
        "source": ["one"] * 137,
        "n_chars": [0] * 137,
    }
    pq.write_table(pa.table(table), f"{corpus_dir}/documents.parquet")

    pieces = corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/out").collect()
    stage_outputs = [
        pd.read_parquet(f"{corpus_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    clean_ids = set(range(100))
    passed_ids = clean_ids | set(range(105, 137))
    assert [set(rows.doc_id) for rows in stage_outputs] == [
        passed_ids,
        passed_ids,
        clean_ids | {136},
        clean_ids,
    ]
    assert all(list(rows.columns) == list(table) for rows in stage_outputs)
    assert dict(zip(stage_outputs[-1].text, stage_outputs[-1].n_chars)) == {
        body: len(body) for body in bodies[:100]
    }
    assert {row.doc_id for row in pieces} == clean_ids
    assert all(row.ids_crc32 == zlib.crc32(row.token_ids) for row in pieces)


def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus_dir):
    inputs = {
        "odd": make_edge_case_documents(
            spark, generate_text(1), generate_text(2, 50_000)
        ),
        "none": documents(spark, []),
    }

    def run_stage(case):
        input_name, (_, stage) = case
        docs = inputs[input_name].selectExpr(
            "*", "string(NULL) AS source", "bigint(NULL) AS n_chars"
        )
        result_df = stage(spark, docs, corpus_dir)
        if stage is corpus_pipeline.pack_sequences:
            return result_df.where("piece = 0").count()
        assert result_df.dtypes == docs.dtypes
        return len(result_df.collect())

    counts = run_cases_concurrently(run_stage, product(inputs, corpus_pipeline.STAGES))
    assert [count.result() for count in counts.values()] == [4, 7, 4, 7, 7] + [0] * 5


def test_pipeline_resumes_after_interruption_unless_input_changed(
    spark, corpus_dir, monkeypatch
):
    seen_min_ids = []

    def drop_min_id(spark, docs, sf_dir):
        seen_min_ids.append(min(docs.collect()).doc_id)
        if seen_min_ids == [0, 1]:
            raise InterruptedError
        return docs.where(f"doc_id > {seen_min_ids[-1]}")

    def run_pipeline():
        result_df = corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/out")
        return sorted(row.doc_id for row in result_df.collect())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, drop_min_id) for name in "abc"]
    )
    pq.write_table(pa.table({"doc_id": range(5)}), f"{corpus_dir}/documents.parquet")
    with pytest.raises(InterruptedError):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == [3, 4]
    assert seen_min_ids == [0, 1, 1, 2]
    pq.write_table(
        pa.table({"doc_id": range(10, 13)}), f"{corpus_dir}/documents.parquet"
    )
    assert run_pipeline() == []
    assert seen_min_ids[4:] == [10, 11, 12]
    Path(corpus_dir, jobs.TOKENIZER).write_text("{}")
    monkeypatch.setenv("TOKENIZER_DIR", corpus_dir)
    assert run_pipeline() == []
    assert seen_min_ids[7:] == [10, 11, 12]
