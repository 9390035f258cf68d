import random

import duckdb
import pytest
from pyspark.sql.functions import lit

from dockledger import crosscheck
from dockledger.llm.queries import repeated_passage_removal
from dockledger.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.compare import assert_same
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    sorted_rows,
    random_text,
    with_edge_case_rows,
    split_words,
)


def reference_substring_removal(rows: list[tuple], window: int) -> list[tuple]:
    def get_windows(text: str | None) -> list[tuple]:
        words = split_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids, results = {}, []
    for doc_id, text in rows:
        for passage in get_windows(text) if doc_id is not None else ():
            min_doc_ids[passage] = min(doc_id, min_doc_ids.get(passage, doc_id))
    for doc_id, text in rows:
        starts = (
            n
            for n, passage in enumerate(get_windows(text))
            if doc_id is not None and min_doc_ids[passage] < doc_id
        )
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        retained_words = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ]
        results.append(
            (
                doc_id,
                text,
                len(retained_words) + len(removed_positions),
                len(removed_positions),
                " ".join(retained_words),
            )
        )
    return sorted_rows(results)


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_finds_single_window_match_at_every_offset_pair(table):
    rng, texts = random.Random(1), []
    for pair in range(2 * 49):
        passage = random_text(rng, 12 + pair // 49)
        texts += [
            f"{random_text(rng, offset)}\n{passage}" for offset in divmod(pair % 49, 7)
        ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    actual = remove_repeated_passages(table(DOCUMENT_SCHEMA, *rows)).collect()
    assert sum(row.n_removed for row in actual) == 49 * 13
    assert sorted_rows(actual) == reference_substring_removal(rows, 13)


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize("window", [1, 6, 13, 50])
def test_removal_matches_brute_force_reference(table, window):
    rng = random.Random(window)
    common_passage = random_text(rng, 60)
    texts = [random_text(rng, rng.randrange(90), vocabulary=2) for _ in range(60)]
    texts += [
        f"{random_text(rng, n)} {common_passage} {random_text(rng, n % 5)}"
        for n in range(40)
    ]
    rows = with_edge_case_rows([*texts, common_passage.upper(), "x " * 200, "x " * 100])
    rng.shuffle(rows)
    conflicting_cols = {"places": lit(1), "variant": lit(2), "given": lit(3)}
    actual_df = remove_repeated_passages(
        table(DOCUMENT_SCHEMA, *rows).withColumns(conflicting_cols), window
    )
    assert sorted_rows(
        actual_df.drop(*conflicting_cols).collect()
    ) == reference_substring_removal(rows, window)


def test_query_matches_reference_sql(spark, sample_data):
    folder = sample_data / "sf0.001"
    with duckdb.connect() as connection:
        connection.read_parquet(str(folder / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(
            crosscheck.build_statement("repeated_passage_removal")
        ).to_arrow_table()
    assert_same(repeated_passage_removal(spark, str(folder)), expected)
