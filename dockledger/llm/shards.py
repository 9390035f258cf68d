"""Assign source blocks to the slots of each output shard.

Shards are sampled in independent *sets*, each of which gets its share of every source's blocks.
Within a set, a shard's per-source counts come from a multinomial weighted by the remaining quotas,
so shard composition is random while the totals are exact. A source's slots are indexed across all
shards, and a keyed permutation maps each index to a block, so blocks are sampled without
replacement within an epoch. Sampling is deterministic given the seed, so task retries are safe.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dockledger.llm.arrays import splitmix64, expand_run_lengths
from dockledger.llm.batches import map_partitions

SHARDS_PER_SET = 16
_FEISTEL_ROUNDS = 4


class ShardLayout(NamedTuple):
    """Sharding settings: words per block, approximate maximum blocks per shard, and random seed."""

    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


def draw_slots(
    spark: SparkSession,
    sizes: Sequence[int],
    wanted: Sequence[int],
    layout: ShardLayout,
) -> DataFrame:
    """Return slots that sample ``wanted[i]`` words from the ``sizes[i]`` in the source of ``rank`` i.

    Each row has a ``shard``, a ``position`` in that shard, the source ``block``, the ``epoch``
    (number of completed passes over the source) and the ``length`` to read. Only a source's last
    block and its last slot can be partial.
    """
    sizes = np.array(sizes, np.int64)
    wanted = np.array(wanted, np.int64)
    num_shards = -(
        -int(_compute_block_quotas(sizes, wanted, layout).sum()) // layout.shard_blocks
    )
    sets = -(-num_shards // SHARDS_PER_SET)
    return map_partitions(
        spark.range(sets),
        partial(
            _draw_shard_sets,
            sizes,
            wanted,
            layout,
            sets,
            -(-num_shards // max(sets, 1)),
        ),
        "shard long, position long, rank long, epoch long, block long, length long",
    )


def permute(
    indexes: np.ndarray, domain_sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(domain_size)``, without a lookup table.

    Uses a Feistel network over the next power of four with cycle walking: results outside the
    domain are permuted again until they fall inside it.
    """
    values = indexes.astype(np.uint64)
    domain_sizes = domain_sizes.astype(np.uint64)
    half_bits = ((np.frexp(domain_sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64(splitmix64(keys[pending] + round_index) + right) & mask
            )
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= domain_sizes[pending]]
    return values.astype(np.int64)


def _count_blocks(word_counts: np.ndarray, layout: ShardLayout) -> np.ndarray:
    return -(-word_counts // layout.block_words)


def _compute_block_quotas(
    sizes: np.ndarray, wanted: np.ndarray, layout: ShardLayout
) -> np.ndarray:
    epochs, remainder = np.divmod(wanted, np.maximum(sizes, 1))
    return epochs * _count_blocks(sizes, layout) + _count_blocks(remainder, layout)


def _draw_shard_sets(
    sizes: np.ndarray,
    wanted: np.ndarray,
    layout: ShardLayout,
    sets: int,
    shards_per_set: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    quotas = _compute_block_quotas(sizes, wanted, layout)
    rounding_offsets = np.random.default_rng(layout.seed).integers(
        max(sets, 1), size=len(quotas)
    )
    for set_id in (set_id for batch in batches for set_id in batch["id"].to_pylist()):
        rng = np.random.default_rng([layout.seed, set_id])
        starts, stops = (
            (quotas * boundary + rounding_offsets) // sets
            for boundary in (set_id, set_id + 1)
        )
        for shard in range(shards_per_set):
            remaining = stops - starts
            counts = _draw_counts(
                remaining, -(-remaining.sum() // (shards_per_set - shard)), rng
            )
            ranks, offsets = expand_run_lengths(counts)
            yield [
                np.full(len(ranks), set_id * shards_per_set + shard),
                rng.permutation(len(ranks)),
                ranks,
                *_locate_blocks(
                    starts[ranks] + offsets, ranks, sizes[ranks], wanted[ranks], layout
                ),
            ]
            starts = starts + counts


def _draw_counts(
    quotas: np.ndarray, num_slots: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample multinomial counts per source, capped at ``quotas``. Any excess is resampled."""
    counts = np.zeros_like(quotas)
    while num_unfilled := num_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            rng.multinomial(num_unfilled, remaining / remaining.sum()), remaining
        )
    return counts


def _locate_blocks(
    slot_indexes: np.ndarray,
    ranks: np.ndarray,
    sizes: np.ndarray,
    wanted: np.ndarray,
    layout: ShardLayout,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Map per-source slot indexes to (epoch, block, length). A partial block is last in its epoch."""
    epochs, indexes = np.divmod(slot_indexes, _count_blocks(sizes, layout))
    keys = splitmix64(
        splitmix64(ranks.astype(np.uint64) + 1) + layout.seed
    ) ^ epochs.astype(np.uint64)
    num_full_blocks = sizes // layout.block_words
    blocks = indexes.copy()
    is_full = indexes < num_full_blocks
    blocks[is_full] = permute(
        indexes[is_full], num_full_blocks[is_full], splitmix64(keys[is_full])
    )
    remaining_words = (
        np.minimum(sizes, wanted - epochs * sizes) - indexes * layout.block_words
    )
    return epochs, blocks, np.minimum(remaining_words, layout.block_words)
