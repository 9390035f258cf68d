"""Score texts with a hidden Markov language model trained on the corpus itself.

Tokens are ASCII-lowercased words followed by an end-of-sequence (EOS) token. Exact counts of all
training tokens are kept in a distributed table. The most frequent tokens get their own symbols. The
rest share an out-of-vocabulary (OOV) symbol, whose probability is split by token count. This bounds
the size of the model sent to tasks while still giving every token its own probability.
"""

from collections.abc import Iterator
from functools import partial
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from dockledger.llm.arrays import to_list_array, get_bytes_and_offsets
from dockledger.llm.batches import map_batches, map_partitions
from dockledger.llm.hidden_markov import HiddenMarkov
from dockledger.llm.rows import top_k_by_count
from dockledger.llm.words import WordBatch, split_words
from dockledger.operators.joins import skew_join
from dockledger.sources.scratch import materialize

# Additive smoothing for every token count, including the single unknown token for unseen words.
SMOOTHING = 0.5
# Symbols are stored as uint16. Symbol 0 is OOV, and tokens over the byte limit always map to it.
MAX_SYMBOLS = 2**16
MAX_SYMBOL_BYTES = 64


class _Vocabulary(NamedTuple):
    """Tokens for symbols 1 and up, smoothed counts for all symbols, and total training tokens."""

    tokens: pa.Array
    frequencies: np.ndarray
    total: int


def score_texts(
    documents: DataFrame,
    held_out: Column,
    *,
    states: int = 8,
    passes: int = 5,
    symbols: int = MAX_SYMBOLS,
    seed: int = 0,
) -> DataFrame:
    """Train on the ``documents`` that are not ``held_out``, then score every ``text`` in full.

    Returns one row per input row, with only these columns:

    - ``doc_id`` and ``held_out``, which is false where the condition is null;
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``;
    - ``base_score``, the log10 probability under a unigram model with add-half smoothing;
    - ``score``, the log10 probability under the HMM after ``passes`` Baum-Welch iterations.

    A null or empty text contains only the EOS token. Duplicate rows are counted separately. If the
    training set is empty, every token is unknown and both scores are 0.
    """
    if not 1 <= symbols <= MAX_SYMBOLS:
        raise ValueError(f"symbols must be between 1 and {MAX_SYMBOLS}")
    texts = documents.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "text"
    )
    token_counts = materialize(count_tokens(texts.filter("NOT held_out")))
    vocabulary = _build_vocabulary(token_counts, symbols)
    encoded = materialize(
        map_batches(
            texts,
            partial(_encode, vocabulary),
            f"doc_id {texts.dtypes[0][1]}, held_out boolean, n_tokens long, symbols binary,"
            " frequent_logs double, n_rare long, rare array<string>",
        ).withColumn("row", monotonically_increasing_id())
    )

    model = HiddenMarkov.seeded(vocabulary.frequencies, states, seed)
    for _ in range(passes):
        expected_counts = _expected_counts(
            encoded.filter("NOT held_out").select("symbols"), model
        )
        model = expected_counts.normalized(vocabulary.frequencies)

    scored = _with_likelihood(encoded.drop("rare"), model)
    rare_logs = coalesce("rare_logs", lit(0.0))
    log_total = log10(vocabulary.frequencies.sum())
    log_oov_total = log10(vocabulary.frequencies[0])
    return scored.join(
        _compute_rare_token_totals(encoded, token_counts), "row", "left"
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        expr("n_tokens - coalesce(n_unseen, 0) AS n_known"),
        lit(vocabulary.total).cast("long").alias("train_tokens"),
        (col("frequent_logs") + rare_logs - col("n_tokens") * log_total).alias(
            "base_score"
        ),
        (col("likelihood") + rare_logs - col("n_rare") * log_oov_total).alias("score"),
    )


def count_tokens(documents: DataFrame) -> DataFrame:
    """Return each distinct ``token`` and its count ``n``. The EOS token is the empty string."""

    def count_batch(batch: pa.RecordBatch) -> list:
        return _tokenise(batch["text"]).flat.value_counts().flatten()

    batch_counts = map_batches(
        documents.select("text"), count_batch, "token string, n long"
    )
    return batch_counts.groupBy("token").agg(F.sum("n").alias("n"))


def _tokenise(texts: pa.Array) -> WordBatch:
    return split_words(pc.ascii_lower(texts), with_end=True)


def _build_vocabulary(token_counts: DataFrame, symbols: int) -> _Vocabulary:
    total, n_distinct = token_counts.selectExpr(
        "coalesce(sum(n), 0)", "count(*)"
    ).first()
    short_tokens = token_counts.filter(octet_length("token") <= MAX_SYMBOL_BYTES)
    top_tokens = top_k_by_count(short_tokens, "token", symbols - 1).toArrow()
    top_counts = top_tokens["n"].to_numpy() + SMOOTHING
    oov_count = total + SMOOTHING * (n_distinct + 1) - top_counts.sum()
    return _Vocabulary(
        top_tokens["token"].combine_chunks(),
        np.concatenate([[oov_count], top_counts]),
        total,
    )


def _encode(vocabulary: _Vocabulary, batch: pa.RecordBatch) -> list:
    tokens = _tokenise(batch["text"])
    symbols = pc.index_in(tokens.flat, vocabulary.tokens).fill_null(-1).to_numpy() + 1
    is_rare = symbols == 0
    n_rare = tokens.count_by_text(is_rare)
    return [
        batch["doc_id"],
        batch["held_out"],
        tokens.counts,
        [
            sequence.tobytes()
            for sequence in np.split(symbols.astype("<u2"), tokens.bounds[1:-1])
        ],
        tokens.sum_by_text(
            np.where(is_rare, 0, np.log10(vocabulary.frequencies)[symbols])
        ),
        n_rare,
        to_list_array(tokens.flat.filter(is_rare), n_rare),
    ]


def _unpack_sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(batch["symbols"])
    return data.view("<u2"), np.diff(offsets) // 2


def _expected_counts(encoded: DataFrame, model: HiddenMarkov) -> HiddenMarkov:
    """Run one E-step, pre-aggregating counts per partition before summing them in a shuffle."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        table = model.empty_table()
        for batch in batches:
            model.add_expected_counts(
                *_unpack_sequences(batch), HiddenMarkov.from_table(table)
            )
        nonzero_rows = np.flatnonzero(table.any(axis=1))
        yield [nonzero_rows, *table[nonzero_rows].T]

    state_cols = [f"state_{index}" for index in range(len(model.initial))]
    schema = ", ".join(["event long", *(f"{name} double" for name in state_cols)])
    sums = (
        map_partitions(encoded, aggregate_partition, schema)
        .groupBy("event")
        .sum(*state_cols)
        .toArrow()
    )
    totals = model.empty_table()
    totals[sums["event"].to_numpy()] = np.column_stack(sums.columns[1:])
    return HiddenMarkov.from_table(totals)


def _with_likelihood(encoded: DataFrame, model: HiddenMarkov) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> list:
        passthrough_cols = batch.drop_columns(["symbols"]).columns
        return [*passthrough_cols, model.log10_likelihoods(*_unpack_sequences(batch))]

    schema = f"{encoded.drop('symbols').schema.toNullable().toDDL()}, likelihood double"
    return map_batches(encoded, score_batch, schema)


def _compute_rare_token_totals(
    encoded: DataFrame, token_counts: DataFrame
) -> DataFrame:
    """Sum OOV log counts and count unseen tokens per row. Vocabulary hot keys skip this join."""
    rare_tokens = encoded.select("row", explode("rare").alias("token"))
    return (
        skew_join(rare_tokens, token_counts, ["token"], "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(coalesce("n", lit(0)) + SMOOTHING)).alias("rare_logs"),
            count_if(col("n").isNull()).alias("n_unseen"),
        )
    )
