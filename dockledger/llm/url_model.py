"""Byte-level variable-order Markov models of URLs, one each for accepted and rejected URLs.

Byte probabilities use Witten-Bell smoothing, interpolating from the longest known context down to
a uniform prior. All URLs are counted, but only the most frequent contexts are kept. This bounds the
model size while allowing long contexts where data is dense; other contexts back off to shorter ones.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, shiftright

from dockledger.llm.arrays import get_bytes_and_offsets, expand_run_lengths
from dockledger.llm.batches import map_batches
from dockledger.llm.rows import top_k_by_count
from dockledger.sources.scratch import materialize

# A context is encoded as a 1 followed by its bytes; an n-gram adds a byte. Both must fit in 63 bits.
MAX_ORDER = 6
# Sentinel for the start and end of a URL. This byte never occurs in UTF-8.
_BOUNDARY_BYTE = 0xFF


class UrlModel(NamedTuple):
    """Sorted contexts and n-grams, with one count column each for accepted and rejected URLs.

    Each count table ends with a row of zeros, used for out-of-vocabulary lookups.
    """

    order: int
    contexts: np.ndarray
    context_counts: np.ndarray
    follower_kinds: np.ndarray
    grams: np.ndarray
    gram_counts: np.ndarray

    def log_likelihoods(self, urls: pa.Array) -> np.ndarray:
        """Return each URL's mean natural log probability per byte under both models.

        The end-of-URL sentinel counts as a byte.
        """
        url_indices, symbols, contexts = _extract_byte_contexts(urls, self.order)
        probs = np.full((len(symbols), 2), 1 / 256)
        for context in contexts:
            context_indices = _find_sorted_indices(self.contexts, context)
            counts = self.gram_counts[
                _find_sorted_indices(self.grams, context << 8 | symbols)
            ]
            escape = np.maximum(self.follower_kinds[context_indices], 1)
            probs = (counts + escape * probs) / (
                self.context_counts[context_indices] + escape
            )
        totals = np.column_stack(
            [np.bincount(url_indices, log_probs) for log_probs in np.log(probs).T]
        )
        return totals / np.bincount(url_indices)[:, None]

    def log_ratios(self, urls: pa.Array) -> pa.Array:
        """Return each URL's per-byte log-likelihood ratio of rejected to accepted."""
        accepted, rejected = self.log_likelihoods(urls).T
        return pa.array(rejected - accepted)


def fit_url_model(
    examples: DataFrame, order: int = 5, max_contexts: int = 2**15
) -> UrlModel:
    """Fit the model by counting the ``url`` n-grams of all ``examples`` per ``rejected`` label.

    The model keeps at most ``max_contexts`` contexts, each with up to 256 n-grams.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    batch_counts = map_batches(
        examples.select("url", "rejected"),
        partial(_count_ngrams, order),
        "gram long, accepted long, rejected long",
    )
    counts = materialize(
        batch_counts.groupBy("gram")
        .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        .withColumn("context", shiftright("gram", 8))
    )
    context_totals = counts.groupBy("context").agg(
        expr("sum(accepted + rejected) AS n")
    )
    top_contexts = top_k_by_count(
        context_totals.filter("n > 1"), "context", max_contexts
    )
    table = (
        counts.join(broadcast(top_contexts), "context", "left_semi")
        .toArrow()
        .sort_by("gram")
    )

    contexts, context_indices = np.unique(
        table["context"].to_numpy(), return_inverse=True
    )
    gram_counts = np.column_stack(
        [table[name].to_numpy() for name in ("accepted", "rejected")]
    )
    context_counts, distinct_successors = np.zeros((2, len(contexts) + 1, 2))
    np.add.at(context_counts, context_indices, gram_counts)
    np.add.at(distinct_successors, context_indices, gram_counts > 0)
    grams = table["gram"].to_numpy()
    gram_counts = np.pad(gram_counts, ((0, 1), (0, 0)))
    return UrlModel(
        order, contexts, context_counts, distinct_successors, grams, gram_counts
    )


def _extract_byte_contexts(
    urls: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, Iterator[np.ndarray]]:
    """Return each byte's URL index, its value, and its contexts of length 0 to ``order``."""
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(urls))
    symbols = np.insert(data, offsets[1:], _BOUNDARY_BYTE).astype(np.int64)
    url_indices, positions = expand_run_lengths(np.diff(offsets) + 1)

    def iter_contexts() -> Iterator[np.ndarray]:
        context = np.ones(len(symbols), np.int64)
        yield context
        for lag in range(1, order + 1):
            context = context << 8 | np.where(
                positions >= lag, np.roll(symbols, lag), _BOUNDARY_BYTE
            )
            yield context

    return url_indices, symbols, iter_contexts()


def _count_ngrams(order: int, batch: pa.RecordBatch) -> list:
    url_indices, symbols, contexts = _extract_byte_contexts(batch["url"], order)
    rejected = batch["rejected"].to_numpy(zero_copy_only=False)[url_indices]
    counts_by_order = [
        np.unique_counts((context << 8 | symbols) << 1 | rejected)
        for context in contexts
    ]
    keys, counts = map(np.concatenate, zip(*counts_by_order))
    return [keys >> 1, counts * (1 - keys % 2), counts * (keys % 2)]


def _find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is missing."""
    positions = np.searchsorted(sorted_values, targets)
    return np.where(np.append(sorted_values, 0)[positions] == targets, positions, -1)
