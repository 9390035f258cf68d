"""Test the corpus pipeline, and run every query on empty and all-null tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from dockledger.llm import queries, toxicity
from dockledger.llm.credentials import find_secrets
from dockledger.llm.label_model import LabelModel
from dockledger.llm.rows import in_fold
from dockledger.operators.stacking import create_literal_df
from dockledger.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, records, split_words

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "folder"]
} | {"pipeline": corpus_pipeline.run}


@pytest.fixture(scope="module", params=[0, 2], ids=["empty", "nulls"])
def blank_results(request, spark, tmp_path_factory) -> tuple[int, dict]:
    folder = tmp_path_factory.mktemp("corpus")
    for name, schema in SCHEMAS.items():
        rows = [[None] * len(schema.split(","))] * request.param
        create_literal_df(spark, rows, schema).write.parquet(
            str(folder / f"{name}.parquet")
        )
    with ThreadPoolExecutor(max_workers=6) as pool:
        return request.param, {
            name: pool.submit(lambda query: query(spark, str(folder)).toArrow(), query)
            for name, query in reversed(QUERIES.items())
        }


@pytest.mark.parametrize("name", QUERIES)
def test_row_counts_on_empty_and_all_null_tables(blank_results, name):
    row_count, futures = blank_results
    assert futures[name].result().num_rows == (0 if name == "pipeline" else row_count)


@pytest.fixture(scope="module")
def stages(spark, sample_data) -> dict:
    """Return the input (with edge-case rows and conflicting columns) and each stage's output."""
    folder = str(sample_data / "sf0.001")
    texts = [*EDGE_CASE_TEXTS, "This password=hunter2x is made up for the test."]
    edge_case_df = create_literal_df(
        spark, [(None, text, None, None, None) for text in texts], SCHEMAS["documents"]
    )
    docs_df = queries.read_table(spark, folder, "documents")
    conflicting_cols = [
        "score",
        "row",
        "given",
        "fingerprint",
        "size",
        "key",
        "label",
        "odd.name",
    ]
    docs_df = docs_df.union(edge_case_df).union(docs_df.filter("doc_id < 9"))
    results = {
        "input": docs_df.select(
            "*", *(lit("mine").alias(name) for name in conflicting_cols)
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(stage(spark, [*results.values()][-1], folder))
    return results


def test_all_stages_except_last_preserve_schema(stages):
    assert all(df.dtypes == stages["input"].dtypes for df in [*stages.values()][:-1])


def test_toxicity_stage_drops_toxic_and_keeps_clean_documents(
    spark, sample_data, stages
):
    retained_ids = {row["doc_id"] for row in records(stages["toxicity"])}
    labels = records(queries.read_table(spark, str(sample_data / "sf0.001"), "labels"))
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]}
    assert {row["doc_id"] for row in labels} - toxic_ids <= retained_ids
    assert len(toxic_ids & retained_ids) < len(toxic_ids) / 2


def test_toxicity_stage_counts_all_votes_and_excludes_held_out_labels(
    spark, sample_data, monkeypatch
):
    fit_counts, original_fit = [], LabelModel.fit

    def spy_fit(voters, patterns, unlabeled, labeled):
        fit_counts.append((unlabeled.sum() + labeled.sum(), labeled.sum()))
        return original_fit(voters, patterns, unlabeled, labeled)

    monkeypatch.setattr(toxicity, "LabelModel", SimpleNamespace(fit=spy_fit))
    folder = str(sample_data / "sf0.001")
    docs_df, labels_df = (
        queries.read_table(spark, folder, name) for name in ("documents", "labels")
    )
    corpus_pipeline.drop_toxic(spark, docs_df, folder)
    assert fit_counts == [
        (docs_df.count(), labels_df.filter(~in_fold("doc_id", 3, 1)).count())
    ]


def test_near_duplicates_stage_removes_duplicates(stages):
    before, after = (
        [row["text"] for row in records(stages[name])]
        for name in ("toxicity", "near_duplicates")
    )
    assert 0.9 * len(set(before)) < len(after) == len(set(after)) < len(before)


def test_secrets_stage_redacts_without_dropping_documents(stages):
    assert stages["secrets"].count() == stages["near_duplicates"].count()
    assert (
        not stages["secrets"]
        .filter(col("text").contains("password=[REDACTED] is"))
        .isEmpty()
    )
    rescanned_df = find_secrets(stages["secrets"])
    assert rescanned_df.filter(
        "size(findings) > 0 OR n_chars <> length(text)"
    ).isEmpty()


def test_mixing_preserves_word_count_and_all_rows_are_tokenized(stages):
    before, mixed, encoded = (
        records(stages[name]) for name in ("secrets", "mixing", "tokens")
    )
    word_counts = [
        sum(len(split_words(row["text"])) for row in rows) for rows in (before, mixed)
    ]
    assert word_counts[1] == pytest.approx(
        word_counts[0], abs=len({row["source"] for row in before}) / 2
    )
    assert len(encoded) == len(mixed) > len({row["doc_id"] for row in mixed})
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["ids"]) > 0 for row in encoded
    )
