"""Integration tests for the jobs and the corpus pipeline, covering held-out accuracy and per-stage filtering."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfcast.llm import jobs
from shelfcast.llm.__main__ import parse_arguments, run_job
from shelfcast.llm.definitions import EMBEDDING_COMPONENTS_SQL
from shelfcast.llm.groups import bounded_sample
from tests.comparison import assert_same_rows, run_sql, to_sorted_tuples
from tests.llm.corpus import (
    make_low_quality_text,
    prose,
    stored,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def tables():
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


def joined(result_df, input_dir, table_name):
    return (
        result_df.toArrow()
        .to_pandas()
        .merge(
            pq.read_table(input_dir / f"{table_name}.parquet").to_pandas(), on="doc_id"
        )
    )


def test_quality_filter_matches_unseen_labels(spark, tables):
    scored_pdf = joined(jobs.quality_scores(spark, str(tables)), tables, "labels")
    keep_rate = scored_pdf.groupby("quality")["kept"].mean()
    assert keep_rate[1] > 0.99
    assert keep_rate[0] < 0.05


def test_language_accuracy_on_held_out_documents(spark, tables):
    held_out_pdf = joined(
        jobs.document_languages(spark, str(tables)), tables, "documents"
    ).query("held_out")
    assert len(held_out_pdf) > 200
    assert (held_out_pdf["lang_pred"] == held_out_pdf["lang"]).mean() > 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark, tables):
    held_out_pdf = joined(
        jobs.toxicity_scores(spark, str(tables)), tables, "labels"
    ).query("held_out")
    positive_rate = held_out_pdf.groupby("toxic")["predicted"].mean()
    assert positive_rate[1] > 0.7
    assert positive_rate[0] < 0.03


@pytest.mark.parametrize(
    ("job", "rows", "schema"),
    [
        ("page_texts", 250, "page_id:bigint,url:string,text:string,n_chars:bigint"),
        (
            "nearest_neighbours",
            500,
            "query_id:bigint,rank:int,vec_id:bigint,score:double",
        ),
        (
            "simhash_components",
            1000,
            "doc_id:bigint,fingerprint:string,component_id:bigint",
        ),
        (
            "token_counts",
            1000,
            "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
        ),
    ],
)
def test_cli_writes_expected_row_count_and_schema(
    spark, tables, folder, job, rows, schema
):
    run_job(
        spark, parse_arguments([job, "--input", str(tables), "--output", folder.path])
    )
    result_df = (folder / job).read_table()
    assert (result_df.count(), result_df.schema.simpleString()) == (
        rows,
        f"struct<{schema}>",
    )


def test_embedding_components_match_sql_definition(spark, tables):
    expected = run_sql(str(tables), EMBEDDING_COMPONENTS_SQL)
    assert_same_rows(jobs.embedding_components(spark, str(tables)), expected)


def test_each_stage_filters_expected_rows_and_preserves_columns(spark, folder):
    clean = [
        (seed, prose(seed, 400, language), language)
        for seed, language in enumerate(["aa", "bb"] * 10)
    ]
    unlabelled = (20, prose(20), None)
    unknown_language = (
        30,
        "Привет, мир. Это совсем другой язык, и его здесь нет.",
        None,
    )
    duplicates = [(40, clean[0][1], "aa"), (41, clean[1][1] + " Zu.", "bb"), clean[2]]
    low_quality = [
        *(
            (50 + defect_type, make_low_quality_text(defect_type, defect_type), "aa")
            for defect_type in range(5)
        ),
        (60, None, "aa"),
        (None, "", None),
    ]
    docs_df = with_conflicting_columns(
        stored(
            spark,
            [*clean, unlabelled, unknown_language, *duplicates, *low_quality],
            DOCUMENTS_SCHEMA,
        )
    )
    (folder / "documents.parquet").write_table(docs_df)

    packing_plan_df = corpus_pipeline.run(spark, folder.path, folder.path)
    extra_ids_by_stage = {
        "quality": [2, 30, 40, 41],
        "language": [2, 40, 41],
        "near_duplicates": [],
    }
    for stage, extra_ids in extra_ids_by_stage.items():
        stage_df = (folder / stage).read_table()
        assert stage_df.columns == docs_df.columns
        assert [doc_id for (doc_id,) in to_sorted_tuples(stage_df, "doc_id")] == sorted(
            [*range(21), *extra_ids]
        )
    assert packing_plan_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert to_sorted_tuples(packing_plan_df.where("piece = 0"), "doc_id") == list(
        zip(range(21))
    )


def test_pipeline_handles_empty_input(spark, folder):
    (folder / "documents.parquet").write_table(stored(spark, [], DOCUMENTS_SCHEMA))
    assert corpus_pipeline.run(spark, folder.path).isEmpty()


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    samples = [
        to_sorted_tuples(
            bounded_sample(
                spark.range(5000, numPartitions=num_partitions), "id", 100, seed=1
            )
        )
        for num_partitions in (1, 3)
    ]
    assert samples[0] == samples[1]
    assert len(samples[0]) == 100
