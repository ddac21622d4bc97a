"""End-to-end tests for the corpus pipeline. The toxic text in this file is synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallymill.llm.__main__ import main
from tallymill.sources.scratch import materialize
from tests.frames import make_arrow_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOC_SCHEMA,
    replace_words,
    make_edge_case_rows,
    generate_text,
)

BENCHMARK_ITEM = generate_text(900, 30)


def write_input_tables(
    input_dir, documents: list, labels: list, benchmark: list
) -> str:
    tables = {
        "documents": make_arrow_table(documents, EDGE_CASE_DOC_SCHEMA),
        "labels": make_arrow_table(labels, "doc_id long, quality int, toxic int"),
        "benchmark": make_arrow_table(benchmark, "item_id long, text string"),
    }
    for name, table in tables.items():
        pq.write_table(table, input_dir / f"{name}.parquet")
    return str(input_dir)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(100, 160)}
    texts |= {
        n: f"{generate_text(n, 30)} nitwit. {generate_text(2 * n, 30)} nitwit"
        for n in range(200, 230)
    }
    texts |= {
        300: texts[100],
        301: replace_words(texts[101], 40),
        302: f"{generate_text(302, 60)} {BENCHMARK_ITEM}",
    }
    documents = make_edge_case_rows() + [
        (*pair, *CONFLICTING_COLUMNS) for pair in texts.items()
    ]
    labels = [(doc_id, None, int(doc_id >= 200)) for doc_id in texts if doc_id < 225]
    return write_input_tables(
        tmp_path, documents, labels, [(1, BENCHMARK_ITEM), (2, None)]
    )


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs_df, dropped_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), {}
    remaining_ids = [row.doc_id for row in docs_df.collect()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == input_df.dtypes
        dropped_by_stage[name], remaining_ids = remaining_ids, [
            row.doc_id for row in docs_df.collect()
        ]
        for doc_id in remaining_ids:
            dropped_by_stage[name].remove(doc_id)
    assert {
        name: set(dropped_ids) for name, dropped_ids in dropped_by_stage.items()
    } == {
        "toxicity": set(range(200, 230)),
        "exact_dedup": {None, 1, 6, 100},
        "near_dedup": {301},
        "decontamination": {302},
    }
    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
        .filter("piece = 0")
        .collect()
    )
    assert sorted(str(piece.doc_id) for piece in pieces) == sorted(
        map(str, remaining_ids)
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(
        spark, write_input_tables(tmp_path, [], [], [])
    ).isEmpty()


def test_cli_runs_plan(spark, folder, tmp_path):
    main(["personal_data_spans", "--data", folder, "--output", f"{tmp_path}/spans"])
    assert (
        spark.read.parquet(f"{tmp_path}/spans").count()
        == spark.read.parquet(f"{folder}/documents.parquet").count()
    )
