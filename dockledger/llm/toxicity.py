"""Toxicity scoring with weak supervision.

1. Labelling functions (lexicons and patterns) vote on every training text. Ground-truth labels, if
   available, are used to induce additional lexicons.
2. A generative `LabelModel` estimates the accuracies and correlations of the labelling functions
   from their votes, and assigns each text a posterior label.
3. A linear classifier over words and stems is trained on the posterior labels. It learns terms
   that no labelling function covers, and is the only model used for scoring.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    xxhash64,
)

from dockledger.llm.batches import map_column_batches
from dockledger.llm.label_model import LabelModel
from dockledger.llm.logistic import SparseDesignMatrix, fit_logistic, sigmoid
from dockledger.llm.rows import sample_by_hash
from dockledger.llm.terms import (
    TermHits,
    collect_hits,
    covers,
    find_terms,
    select_discriminative_terms,
)
from dockledger.llm.voters import MAX_VOTERS, WORDS_PER_HIT, LabellingFunctions
from dockledger.operators.joins import skew_join
from dockledger.sources.scratch import materialize

THRESHOLD = 0.7
SAMPLE_SIZE = 20_000
MAX_TERMS = 1024


class Classifier(NamedTuple):
    """Logistic regression on the counts of ``terms`` and the total count of ``pooled`` terms.

    Pooling lets a rare toxic term share the weight of common ones until it has enough data of its own.
    """

    terms: list[str]
    pooled: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        terms: list[str],
        lexicon_terms: set[str],
        hits: TermHits,
        labels: np.ndarray,
    ) -> Self:
        """Fit to soft labels in [0, 1], pooling ``lexicon_terms`` without double-counting words."""
        broadest_terms = [
            term
            for term in lexicon_terms
            if sum(covers(other, term) for other in lexicon_terms) == 1
        ]
        pooled = np.isin(terms, broadest_terms)
        l2_penalties = np.append(np.full(len(terms), 2.0), np.full(3, 0.01))
        weights = fit_logistic(
            _build_features(hits, pooled), labels, np.ones(len(labels)), l2_penalties
        )
        return cls(terms, pooled, weights)

    def chances(self, texts: pa.Array) -> pa.Array:
        """Predict the probability that each text is toxic."""
        features = _build_features(find_terms(texts, self.terms), self.pooled)
        return pa.array(sigmoid(features.times(self.weights, len(texts))))


class ToxicityModel(NamedTuple):
    """A toxicity classifier with the labelling functions and label model used to train it."""

    voters: LabellingFunctions
    label_model: LabelModel
    classifier: Classifier

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        voters: LabellingFunctions = LabellingFunctions(),
        sample_size: int = SAMPLE_SIZE,
    ) -> Self:
        """Train on the ``text`` of ``documents``, using ``toxic`` labels (0 or 1) where available.

        ``labels`` may be empty. Null, conflicting and unmatched labels are ignored. Votes are
        aggregated over all documents. Lexicons are induced from at most ``sample_size`` labelled
        texts. The classifier is fitted to at most ``sample_size`` texts from the full corpus, for
        which only the counts of `MAX_TERMS` terms are collected. Duplicate texts are sampled once.
        """
        if len(voters.names) > MAX_VOTERS:
            raise ValueError(f"At most {MAX_VOTERS} voters can take part")
        text = coalesce("text", lit(""))
        texts_df = documents.select(
            "doc_id", xxhash64(text).alias("key"), text.alias("text")
        )
        gold_labels_df = _get_unanimous_labels(labels)
        labelled_df = _sample_labelled_texts(
            texts_df,
            skew_join(texts_df.drop("text"), gold_labels_df, ["doc_id"]),
            sample_size,
        )
        candidates = _select_candidate_terms(labelled_df, voters)
        voters = voters.with_induced(candidates, *collect_hits(labelled_df, candidates))

        votes = map_column_batches(texts_df, voters.vote, "text", "long").alias("votes")
        votes_df = materialize(texts_df.select("doc_id", "key", votes))
        label_model = _fit_label_model(len(voters.names), votes_df, gold_labels_df)

        def compute_posterior(patterns: pa.Array) -> pa.Array:
            return pa.array(label_model.posterior(patterns.to_numpy()))

        soft_labels_df = votes_df.withColumn(
            "label", map_column_batches(votes_df, compute_posterior, "votes", "double")
        )
        sample_df = _sample_labelled_texts(texts_df, soft_labels_df, sample_size)
        terms = _select_candidate_terms(sample_df, voters)
        lexicon_accuracies = zip(voters.lexicons.values(), label_model.accuracies)
        reliable_terms = {
            term
            for lexicon, accuracy in lexicon_accuracies
            if accuracy > 0.5
            for term in lexicon.terms
        }
        classifier = Classifier.fit(
            terms, reliable_terms, *collect_hits(sample_df, terms)
        )
        return cls(voters, label_model, classifier)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is toxic. Null is treated as empty."""
        probability = map_column_batches(
            documents, self.classifier.chances, "text", "double"
        )
        return documents.withColumn("score", probability)

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        scored_df = self.score(documents.select(struct("*").alias("given"), "text"))
        return scored_df.filter(col("score") < threshold).select("given.*")


def _get_unanimous_labels(labels: DataFrame) -> DataFrame:
    mean_label = avg(col("toxic").cast("double")).alias("label")
    return labels.groupBy("doc_id").agg(mean_label).filter("label IN (0, 1)")


def _sample_labelled_texts(
    texts_df: DataFrame, labelled_df: DataFrame, size: int
) -> DataFrame:
    """Sample ``text`` and ``label`` for up to ``size`` distinct keys, shuffling only those texts."""
    keys_df = materialize(labelled_df.groupBy("key").agg(F.max("label").alias("label")))
    sampled_keys_df = broadcast(sample_by_hash(keys_df, size, col("key")))
    return materialize(
        texts_df.join(sampled_keys_df, "key").select("key", "label", "text").distinct()
    )


def _fit_label_model(
    num_voters: int, votes_df: DataFrame, gold_labels_df: DataFrame
) -> LabelModel:
    count_exprs = (count_if(col("label").eqNullSafe(label)) for label in (None, 0, 1))
    counts_df = (
        skew_join(votes_df, gold_labels_df, ["doc_id"], "left")
        .groupBy("votes")
        .agg(*count_exprs)
    )
    patterns, unlabelled_counts, *class_counts = (
        c.to_numpy() for c in counts_df.toArrow().sort_by("votes").columns
    )
    return LabelModel.fit(
        num_voters, patterns, unlabelled_counts, np.column_stack(class_counts)
    )


def _select_candidate_terms(
    sample_df: DataFrame, voters: LabellingFunctions
) -> list[str]:
    return list(
        dict.fromkeys(
            [*voters.terms, *select_discriminative_terms(sample_df, MAX_TERMS)]
        )
    )


def _build_features(hits: TermHits, pooled: np.ndarray) -> SparseDesignMatrix:
    """Build the design matrix: term counts, pooled count, pooled density and an intercept.

    Counts are log-scaled and, for long texts, normalized by length.
    """
    length_norms = np.maximum(hits.lengths / WORDS_PER_HIT, 1)
    pooled_counts = hits.totals(pooled)
    density = np.minimum(20 * pooled_counts / np.maximum(hits.lengths, 1), 1)
    dense_features = np.column_stack(
        [
            np.log2(1 + pooled_counts / length_norms),
            density,
            np.ones(len(pooled_counts)),
        ]
    )
    rows, columns = np.nonzero(dense_features)
    return SparseDesignMatrix(
        np.concatenate([hits.texts, rows]),
        np.concatenate([hits.terms, len(pooled) + columns]),
        np.concatenate(
            [
                np.log2(1 + hits.counts / length_norms[hits.texts]),
                dense_features[rows, columns],
            ]
        ),
    )
