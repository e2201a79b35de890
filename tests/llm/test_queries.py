"""Tests for queries that have a SQL equivalent, and end-to-end pipeline tests."""

import duckdb
import pytest

import corpus_pipeline
from smearlab.llm import queries, queries_sql
from smearlab.sources.workspace import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, collect_doc_ids, generate_text, make_df
from tests.support import assert_same_rows, collect_rows

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_tables(spark, output_dir, **tables):
    for name, schema in SCHEMAS.items():
        make_df(spark, tables.get(name, []), schema).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.benchmark_overlap,
            queries_sql.BENCHMARK_OVERLAP,
            id="benchmark_overlap",
        ),
        pytest.param(
            queries.jaccard_components,
            queries_sql.JACCARD_COMPONENTS,
            id="jaccard_components",
        ),
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql).to_arrow_table().to_pylist()
    assert_same_rows(collect_rows(query(spark, data_dir)), expected)


def test_each_stage_removes_exactly_the_expected_documents(spark, tmp_path):
    # Synthetic corpus: clean documents plus toxic ones, duplicates, a leaked benchmark item and an unknown language.
    languages = ["north"] * 150 + ["south"] * 30
    clean = [
        (index, generate_text(index, 80, language), language)
        for index, language in enumerate(languages)
    ]
    toxic = [
        (index, f"{generate_text(index)} stupid idiot", "north")
        for index in range(200, 260)
    ]
    duplicates = [(300, clean[0][1], "north"), (301, f"{clean[1][1]} ulver", "north")]
    contaminated = [(400, f"{generate_text(400)} {generate_text('item', 12)}", "north")]
    unlabelled = [
        (500, "Съешь же ещё этих мягких французских булок", None),
        *((*row, None) for row in EDGE_CASE_ROWS),
    ]
    input_dir = write_tables(
        spark,
        tmp_path,
        documents=clean + toxic + duplicates + contaminated + unlabelled,
        labels=[(row[0], int(row in toxic)) for row in clean[50:] + toxic[:40]],
        benchmark=[(1, generate_text("item", 12))],
    )
    docs = original = queries.read_text_table(spark, input_dir, "documents")
    expected_dropped_ids = [
        {500, 9001, 9002, 9003},
        set(range(200, 260)),
        {300, 301},
        {400},
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_dropped_ids):
        filtered = materialize(stage(spark, docs, input_dir))
        assert (
            set(collect_doc_ids(docs)) - set(collect_doc_ids(filtered)),
            filtered.columns,
        ) == (expected, original.columns)
        docs = filtered
    assert collect_doc_ids(docs).count(9005) == 1

    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir)
    assert (
        mixed.filter("lang = 'south'").count() > 30
        and mixed.filter("lang = 'north'").count() < 150
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).count() == 0
