"""The insults and the language in these texts are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from dockledger.llm.label_model import LabelModel
from dockledger.llm.queries import read_table, toxicity_scores
from dockledger.llm.toxicity import THRESHOLD, ToxicityModel
from dockledger.llm.voters import LabellingFunctions
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    sorted_rows,
    random_text,
    records,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def test_accuracies_and_correlations_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    rates = np.array([[0.02, 0.1, 0.01, 0.05, 0.2], [0.7, 0.6, 0.4, 0.8, 0.2]])
    is_toxic = rng.random(200_000) < 0.15
    votes = rng.random((len(is_toxic), 5)) < rates[is_toxic.astype(int)]
    correlated_votes = votes[:, 1] ^ (rng.random(len(is_toxic)) < 0.02)
    patterns, counts = np.unique_counts(
        np.column_stack([votes, correlated_votes]) @ 2 ** np.arange(6)
    )
    model = LabelModel.fit(6, patterns, counts, np.zeros((len(patterns), 2)), trust=0)

    assert model.correlated == [(1, 5)]
    assert model.prevalence == pytest.approx(0.15, abs=0.01)
    assert model.rates[:, :5] == pytest.approx(rates, abs=0.02)
    assert model.accuracies[0] == pytest.approx(is_toxic[votes[:, 0]].mean(), abs=0.02)
    single_posterior, pair_posterior = model.posterior(np.array([0b000010, 0b100010]))
    assert pair_posterior == pytest.approx(single_posterior, abs=0.03)


@pytest.mark.parametrize("scale", [1, 10**6])
def test_predicts_toxicity_when_all_voters_are_correlated(scale):
    patterns = np.array([0b000, 0b011, 0b101, 0b111])
    counts = np.array([900, 20, 20, 60]) * scale
    posteriors = LabelModel.fit(3, patterns, counts, np.zeros((4, 2))).posterior(
        patterns
    )
    assert (posteriors >= THRESHOLD).tolist() == [False, True, True, True]


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("What «IDIOTS»!", ["stupidity"]),
        ("Shut up,loser", ["contempt", "dismissal"]),
        ("stupid clown", ["stupidity", "contempt", "repeated_abuse"]),
        ("A closer look at dumbbells", []),
        ("Take out the trash. " + "Then rest. " * 900, []),
        (None, []),
    ],
    ids=range(6),
)
def test_votes(text, names):
    votes = LabellingFunctions().vote(pa.array([text], pa.string()))[0].as_py()
    assert [
        name for bit, name in enumerate(LabellingFunctions().names) if votes >> bit & 1
    ] == names


def corpus(insults: list[str]) -> list[tuple]:
    """Generate (doc_id, text) rows in which every fifth text contains three of the insults."""
    rng = random.Random(2)
    return [
        (
            n,
            " ".join(
                [random_text(rng, 60, 300), *rng.sample(insults, 3 * (n % 5 == 0))]
            ),
        )
        for n in range(400)
    ]


def test_classifier_trains_on_votes_without_labels(table):
    rows = corpus(["idiot", "loser", "scum", "bastard", "grumkin"])
    model = ToxicityModel.fit(table(DOCUMENT_SCHEMA, *rows), table(LABEL_SCHEMA))
    assert "grumkin" in model.classifier.terms
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    docs_df = table(DOCUMENT_SCHEMA, *rows, *edge_case_rows).withColumns(
        {"score": lit(9), "given": lit(1)}
    )
    expected = [
        (*row, 9, 1) for row in [*(row for row in rows if row[0] % 5), *edge_case_rows]
    ]
    assert sorted_rows(model.drop_toxic(docs_df).collect()) == sorted_rows(expected)


def test_learns_stems_of_unknown_language_from_few_labels(table):
    rows = corpus(
        [
            stem + suffix
            for stem in ("grumk", "öblat")
            for suffix in ("a", "en", "is", "u")
        ]
    )
    labels = [(n, int(n % 5 == 0)) for n in range(120)]
    labels += [(0, 1), (1, 1), (2, None), (None, 1), (999, 1)]
    model = ToxicityModel.fit(
        table(DOCUMENT_SCHEMA, *rows), table(LABEL_SCHEMA, *labels), sample_size=300
    )
    unseen_df = table(
        DOCUMENT_SCHEMA, (1, "w1 Grumkov, w2 öblatty öblatz!"), (0, "w1 w2 w3")
    )
    assert all(
        (row["score"] >= THRESHOLD) == row["doc_id"]
        for row in records(model.score(unseen_df))
    )


def test_held_out_recall_and_precision(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    scored_df = toxicity_scores(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    agg_exprs = "sum(predicted * toxic)", "sum(toxic)", "sum(predicted)"
    true_positives, actual_positives, predicted_positives = (
        scored_df.filter("held_out").selectExpr(*agg_exprs).first()
    )
    assert true_positives / actual_positives >= 0.9
    assert true_positives / predicted_positives >= 0.95
