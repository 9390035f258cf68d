import random
from collections import Counter
from itertools import pairwise, product
from math import log10, prod

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from dockledger.llm.hidden_markov import SPAN_LENGTH, HiddenMarkov
from dockledger.llm.language_model import score_texts
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    ascii_lower,
    random_text,
    records,
    with_edge_case_rows,
    split_words,
)

SEQUENCES = [[2], [0, 1, 3, 1], [3, 3], [1, 0, 2, 2, 0]]
PACKED_SEQUENCES = np.concatenate(SEQUENCES), np.array(
    [len(sequence) for sequence in SEQUENCES]
)


@pytest.fixture
def model() -> HiddenMarkov:
    dirichlet = np.random.default_rng(1).dirichlet
    return HiddenMarkov(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


def path_probabilities(model: HiddenMarkov, sequence: list[int]) -> dict[tuple, float]:
    return {
        path: model.initial[path[0]]
        * prod(model.transition[state_pair] for state_pair in pairwise(path))
        * prod(model.emission[sequence, path])
        for path in product(range(3), repeat=len(sequence))
    }


@pytest.mark.parametrize("span", [1, 2, 3, SPAN_LENGTH])
def test_forward_pass_sums_over_all_paths(model, span):
    expected = [
        log10(sum(path_probabilities(model, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert model.log10_likelihoods(*PACKED_SEQUENCES, span) == pytest.approx(expected)


@pytest.mark.parametrize("span", [1, 2, 3, SPAN_LENGTH])
def test_expected_counts_match_brute_force_enumeration(model, span):
    actual = model.empty_table()
    expected = model.empty_table()
    model.add_expected_counts(*PACKED_SEQUENCES, HiddenMarkov.from_table(actual), span)
    counts = HiddenMarkov.from_table(expected)
    for sequence in SEQUENCES:
        probabilities = path_probabilities(model, sequence)
        for path, probability in probabilities.items():
            posterior = probability / sum(probabilities.values())
            counts.initial[path[0]] += posterior
            np.add.at(counts.emission, (sequence, path), posterior)
            for state_pair in pairwise(path):
                counts.transition[state_pair] += posterior
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("span", [5, SPAN_LENGTH])
def test_chunking_long_sequences_does_not_change_results(model, span):
    lengths = np.array([3, 3 * SPAN_LENGTH + 1, SPAN_LENGTH, 1, 2 * SPAN_LENGTH])
    symbols = np.random.default_rng(2).integers(4, size=lengths.sum())
    chunked = model.empty_table()
    unchunked = model.empty_table()
    model.add_expected_counts(symbols, lengths, HiddenMarkov.from_table(chunked), span)
    model.add_expected_counts(
        symbols, lengths, HiddenMarkov.from_table(unchunked), lengths.max()
    )
    assert chunked == pytest.approx(unchunked, rel=1e-9)
    assert HiddenMarkov.from_table(chunked).transition.sum() == pytest.approx(
        (lengths - 1).sum()
    )
    assert model.log10_likelihoods(symbols, lengths, span) == pytest.approx(
        model.log10_likelihoods(symbols, lengths, lengths.max()), rel=1e-9
    )


@pytest.mark.usefixtures("small_batches")
def test_counts_are_exact_and_single_state_model_matches_base_score(table):
    rng = random.Random(1)
    rows = with_edge_case_rows([random_text(rng, 40, 60) for _ in range(20)])
    tokenized_docs = [[*split_words(ascii_lower(text)), ""] for _, text in rows]
    held_out = [
        doc_id is not None and doc_id > 0 and doc_id % 3 == 1 for doc_id, _ in rows
    ]
    train_counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = train_counts.total() + 0.5 * (len(train_counts) + 1)
    expected = [
        (
            sum(
                log10((train_counts[token] + 0.5) / smoothed_total) for token in tokens
            ),
            (
                doc_id,
                is_held_out,
                len(tokens),
                sum(token in train_counts for token in tokens),
                train_counts.total(),
            ),
        )
        for (doc_id, _), tokens, is_held_out in zip(rows, tokenized_docs, held_out)
    ]

    documents = table(DOCUMENT_SCHEMA, *rows).withColumns(
        {"row": lit(1), "token": lit("x")}
    )
    scored = score_texts(
        documents, expr("doc_id % 3 = 1"), states=1, passes=1, symbols=20
    )
    scored = scored.collect()
    assert Counter((round(row.base_score, 5), row[:5]) for row in scored) == Counter(
        (round(score, 5), counts) for score, counts in expected
    )
    assert [row.score for row in scored] == pytest.approx(
        [row.base_score for row in scored]
    )


def test_model_scores_held_out_monolingual_texts_above_mixed_text(table):
    rng = random.Random(2)
    texts = [random_text(rng, 200, 50, "ab"[i % 2]) for i in range(62)]
    mixed_text = " ".join(random_text(rng, 1, 50, rng.choice("ab")) for _ in range(200))
    scored = score_texts(
        table(DOCUMENT_SCHEMA, *enumerate([*texts, mixed_text])), expr("doc_id >= 60")
    )
    gains = {row["doc_id"]: row["score"] - row["base_score"] for row in records(scored)}
    assert min(gains[60], gains[61]) > 0.8 * 200 * log10(2)
    assert gains[62] < 0


def test_handles_empty_training_set(table):
    scored = score_texts(table(DOCUMENT_SCHEMA, (1, "a b")), lit(True), passes=1)
    assert tuple(scored.first()) == pytest.approx((1, True, 3, 0, 0, 0.0, 0.0))
