"""Term matching and discriminative term selection, where a term is a word or a word stem.

Texts are lower-cased and tokenised on whitespace and punctuation. A stem is written ``idiot*`` and
matches every word with that prefix, which covers inflected forms in any language.
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, xxhash64, zeroifnull

from dockledger.llm.arrays import (
    to_list_array,
    get_bytes_and_offsets,
    expand_run_lengths,
)
from dockledger.llm.batches import map_batches
from dockledger.llm.words import WordBatch, split_words
from dockledger.sources.scratch import materialize

STEM_LENGTHS = range(3, 9)
MAX_TERM_LENGTH = 40

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Non-ASCII punctuation to trim from both ends of each word.
_TRIM_CHARS = "¡¿«»‘’‚“”„–—…"


class TermHits(NamedTuple):
    """Sparse document-term counts in COO format. ``lengths`` holds each text's word count."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    def totals(self, term_mask: np.ndarray) -> np.ndarray:
        """Return each text's total count of the terms selected by ``term_mask``."""
        return np.bincount(
            self.texts, self.counts * term_mask[self.terms], len(self.lengths)
        )


def covers(term: str, other: str) -> bool:
    """Return whether ``term`` matches every word that ``other`` matches."""
    return other.startswith(term[:-1]) if term.endswith("*") else other == term


def find_terms(texts: pa.Array, terms: Sequence[str]) -> TermHits:
    """Count occurrences of ``terms``, which must be distinct, in a batch of texts, ordered by text."""
    words, codes, vocabulary = _dictionary_encode_words(texts)
    text_indexes = words.owners
    term_array = pa.array(terms, pa.string())
    keys = []
    for form in _iter_word_forms(vocabulary):
        term_indexes = pc.index_in(form, term_array).fill_null(-1).to_numpy()
        hits = np.flatnonzero((term_indexes >= 0)[codes])
        keys.append(text_indexes[hits] * len(terms) + term_indexes[codes[hits]])
    pairs, counts = np.unique_counts(np.concatenate(keys))
    return TermHits(*np.divmod(pairs, max(len(terms), 1)), counts, words.counts)


def collect_hits(
    sample_df: DataFrame, terms: Sequence[str]
) -> tuple[TermHits, np.ndarray]:
    """Collect `find_terms` counts and each ``label`` from a bounded sample, in deterministic order."""

    def count_terms(batch: pa.RecordBatch) -> list:
        hits = find_terms(batch["text"], terms)
        sizes = np.bincount(hits.texts, minlength=len(batch))
        hit_lists = to_list_array(hits.terms, sizes), to_list_array(hits.counts, sizes)
        return [batch["key"], batch["label"], hits.lengths, *hit_lists]

    keyed_df = sample_df.select(xxhash64("text").alias("key"), "label", "text")
    schema = (
        "key long, label double, length long, terms array<long>, counts array<long>"
    )
    table = map_batches(keyed_df, count_terms, schema).toArrow().sort_by("key")
    text_indexes, _ = expand_run_lengths(
        pc.list_value_length(table["terms"]).to_numpy()
    )
    hit_arrays = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "counts")
    )
    return (
        TermHits(text_indexes, *hit_arrays, table["length"].to_numpy()),
        table["label"].to_numpy(),
    )


def select_discriminative_terms(
    sample_df: DataFrame, limit: int, min_evidence: float = 8.0
) -> list[str]:
    """Return up to ``limit`` terms that occur mostly in texts with a high ``label`` (0 to 1).

    Each word is counted once per text. Terms are ranked by evidence: the log-likelihood ratio of
    the term's positive rate against the base rate over all words.
    """

    def count_words(batch: pa.RecordBatch) -> list:
        words, codes, vocabulary = _dictionary_encode_words(batch["text"])
        vocab_size = max(len(vocabulary), 1)
        text_indexes, codes = np.divmod(
            np.unique_counts(words.owners * vocab_size + codes).values, vocab_size
        )
        positive_counts = np.bincount(
            codes, batch["label"].to_numpy()[text_indexes]
        ).astype(np.float64)
        return [vocabulary, positive_counts, np.bincount(codes)]

    agg_exprs = F.sum("positive").alias("positive"), F.sum("n").alias("n")
    schema = "word string, positive double, n long"
    batch_counts_df = map_batches(
        sample_df.select("text", "label"), count_words, schema
    )
    word_counts_df = materialize(batch_counts_df.groupBy("word").agg(*agg_exprs))
    total_positive, total = word_counts_df.agg(*agg_exprs).first()
    if not total or not 0 < total_positive < total:
        return []

    stem_exprs = (
        f"if(length(word) >= {n}, left(word, {n}) || '*', NULL)" for n in STEM_LENGTHS
    )
    base_rate = total_positive / total
    positive_rate = col("positive") / col("n")
    kl_divergence = positive_rate * log(positive_rate / base_rate)
    kl_divergence += zeroifnull(
        (1 - positive_rate) * log((1 - positive_rate) / (1 - base_rate))
    )
    ranked_df = (
        word_counts_df.selectExpr(
            f"explode(array(word, {', '.join(stem_exprs)})) AS term", "positive", "n"
        )
        .filter(F.length("term").between(1, MAX_TERM_LENGTH))
        .groupBy("term")
        .agg(*agg_exprs)
        .withColumn("evidence", F.round(col("n") * kl_divergence, 6))
        .filter(
            (positive_rate >= (1 + base_rate) / 2) & (col("evidence") >= min_evidence)
        )
        .orderBy(desc("evidence"), col("term").endswith("*"), -F.length("term"), "term")
    )
    return [row["term"] for row in ranked_df.take(limit)]


def _dictionary_encode_words(texts: pa.Array) -> tuple[WordBatch, np.ndarray, pa.Array]:
    """Tokenise a batch and return its words, their vocabulary indexes and the vocabulary."""
    data, offsets = get_bytes_and_offsets(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE)),
    ]
    words = split_words(pa.Array.from_buffers(pa.large_string(), len(texts), buffers))
    raw = words.flat.dictionary_encode()
    normalized = pc.utf8_trim(
        pc.utf8_lower(raw.dictionary), _TRIM_CHARS
    ).dictionary_encode()
    return (
        words,
        normalized.indices.to_numpy()[raw.indices.to_numpy()],
        normalized.dictionary,
    )


def _iter_word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their stems of each length, with null for words that are too short."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)
