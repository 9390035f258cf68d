"""Tokenization on ASCII whitespace, and hashing of words and word spans."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from dockledger.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    splitmix64,
    expand_run_lengths,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multipliers, one for each independent hash of a span.
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


class WordBatch(NamedTuple):
    """A batch of tokenized texts. The words of text ``i`` are ``flat[bounds[i]:bounds[i + 1]]``."""

    flat: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.bounds) - 1).astype(np.float64)

    def count_by_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(lengths_to_offsets(mask)[self.bounds])

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and stop of every shingle.

        A text with at least one word but fewer than ``width`` yields a single shingle.
        """
        counts = self.counts
        text_indices, positions = expand_run_lengths(
            np.maximum(counts - width + 1, counts > 0)
        )
        starts = self.bounds[text_indices] + positions
        return text_indices, starts, starts + np.minimum(counts, width)[text_indices]


def split_words(texts: pa.Array, *, with_end: bool = False) -> WordBatch:
    """Split each text into words. If ``with_end`` is set, append an empty string as an end marker."""
    texts = texts.cast(pa.string()).fill_null("")
    tokens = pc.ascii_split_whitespace(pc.binary_join_element_wise(texts, "", " "))
    offsets = tokens.offsets.to_numpy()
    keep_mask = pc.binary_length(tokens.values).to_numpy() > 0
    keep_mask[offsets[1:] - 1] = with_end
    return WordBatch(
        tokens.values.filter(keep_mask), lengths_to_offsets(keep_mask)[offsets]
    )


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, in 8-byte chunks. Words must be non-empty."""
    data, offsets = get_bytes_and_offsets(words)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = np.diff(offsets)
    word_indices, positions = expand_run_lengths((lengths + 7) // 8)
    remaining = (lengths[word_indices] - 8 * positions).astype(np.uint64)
    chunks = uint64_view[offsets[word_indices] + 8 * positions] << (
        8 * (8 - np.minimum(remaining, 8))
    )
    chunk_hashes = splitmix64(chunks + remaining * _HASH_MULTIPLIERS[0])
    return np.add.reduceat(chunk_hashes, np.flatnonzero(positions == 0))


def hash_word_spans(
    word_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, lane: int = 0
) -> np.ndarray:
    """Compute a 64-bit rolling hash of each word span. Lanes 0 and 1 together give 128 bits."""
    multiplier = _HASH_MULTIPLIERS[lane]
    powers = np.full(len(word_hashes), multiplier, np.uint64).cumprod()
    inverses = np.full(
        len(word_hashes), pow(multiplier, -1, 2**64), np.uint64
    ).cumprod()
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * powers, out=prefix_sums[1:])
    return splitmix64((prefix_sums[stops] - prefix_sums[starts]) * inverses[starts])
