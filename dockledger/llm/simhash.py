"""Near-duplicate document detection using SimHash with pigeonring filtering.

The filter follows Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity
Search" (2018). Treat a fingerprint's 8 bytes as a ring. If two fingerprints differ in at most ``d``
bits, there is a start position from which every chain of ``n`` consecutive bytes differs in at most
``n * d / 8`` bits. For ``d = 3`` the distance budgets are 0, 0, 1, 1, 1, 2, 2, so four of a chain's
first five bytes must be equal. Those 32 bits form the bucket key, the budgets prune candidate pairs
within each bucket, and the full Hamming distance is computed only for the remaining pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from dockledger.llm.arrays import (
    get_bytes_and_offsets,
    union_components,
    expand_run_lengths,
)
from dockledger.llm.batches import map_column_batches, map_batches
from dockledger.llm.rows import content_hash, wrap_with_row_id, unwrap_rows
from dockledger.llm.words import split_words
from dockledger.operators.components import connected_components
from dockledger.operators.joins import skew_join
from dockledger.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SEGMENTS = 8
# Larger buckets are salted into sub-buckets (lots) of about this size. Tasks process pairs of lots.
LOT_SIZE = 512


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Each connected
    component is identified by its minimum ``doc_id``, or null if all its ids are null. Texts
    without words have fingerprint 0, which is matched like any other.
    """
    fingerprint = _fingerprint(documents, shingle_words)
    fingerprints_df = materialize(
        documents.select("doc_id", fingerprint.alias("fingerprint"))
    )
    min_ids_df = _min_per_component(fingerprints_df, col("doc_id"), max_distance)
    return skew_join(fingerprints_df, min_ids_df, ["fingerprint"]).withColumnRenamed(
        "least", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by `find_near_duplicate_groups`.

    The row with the minimum ``doc_id`` is kept. Null ids sort last, and a content hash breaks ties.
    """
    fingerprint = _fingerprint(documents, shingle_words)
    rows = wrap_with_row_id(documents, fingerprint=fingerprint, tie=content_hash())
    sort_key = struct(
        isnull("given.doc_id").alias("nameless"), "given.doc_id", "tie", "row"
    )
    retained_ids_df = (
        _min_per_component(rows, sort_key, max_distance).select("least.row").distinct()
    )
    return unwrap_rows(rows.join(retained_ids_df, "row", "left_semi"))


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute each text's SimHash: the bits set in over half its lower-cased shingles' XXH64 hashes."""
    words = split_words(pc.ascii_lower(texts))
    text_indexes, starts, stops = words.shingles(shingle_words)
    word_bytes, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(words.flat, "", " ")
    )
    data = word_bytes.tobytes()
    digest = xxhash.xxh64_intdigest
    ranges = zip(memoryview(offsets[starts]), memoryview(offsets[stops] - 1))
    hashes = np.fromiter(
        (digest(data[a:b], HASH_SEED) for a, b in ranges), "<u8", len(text_indexes)
    )

    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        np.float64
    )
    majority_threshold = np.bincount(text_indexes, minlength=len(texts))[:, None] / 2
    result = np.empty((len(texts), 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            text_indexes * 256 + byte_values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        result[:, byte_index] = np.packbits(histogram @ bit_table > majority_threshold)
    return pa.array(result.view("<i8").ravel())


def find_spanning_links(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges ``(a, b)`` spanning each near-duplicate group of distinct ``fingerprint`` values.

    The connected components are the same as with all matching pairs. Each task emits only a
    spanning forest of its matches, so a dense group produces no more rows than it has members.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be between 0 and {SEGMENTS - 1}")
    starts, masks = zip(*_generate_chain_keys(max_distance))
    buckets = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    bucketed_df = fingerprints_df.select(
        "fingerprint", posexplode(buckets).alias("chain", "bucket")
    )
    bucket_sizes_df = bucketed_df.groupBy("chain", "bucket").count().filter("count > 1")
    num_lots = greatest(ceil(col("count") / LOT_SIZE), lit(2))
    other_lots = array_remove(sequence(lit(0), num_lots - 1), col("lot"))
    # Force a sort-merge join. Spark's size estimate ignores the number of keys per fingerprint and
    # would allow an oversized broadcast.
    tiles = (
        skew_join(bucketed_df, bucket_sizes_df.hint("merge"), ["chain", "bucket"])
        .withColumn("lot", pmod(xxhash64("fingerprint"), num_lots))
        .withColumn("other", explode(other_lots))
        .groupBy("chain", "bucket", least("lot", "other"), greatest("lot", "other"))
        .agg(collect_list("fingerprint").alias("members"))
        .select("chain", "members")
    )
    find_edges = partial(_link_tiles, np.array(starts, np.uint64), max_distance)
    return map_batches(tiles, find_edges, "a long, b long")


def _fingerprint(documents: DataFrame, shingle_words: int) -> Column:
    return map_column_batches(
        documents, partial(fingerprints, shingle_words=shingle_words), "text", "long"
    )


def _min_per_component(rows: DataFrame, value: Column, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its component's minimum ``value`` as ``least``."""
    distinct_df = materialize(
        rows.groupBy("fingerprint").agg(F.min(value).alias("least"))
    )
    roots_df = connected_components(
        find_spanning_links(distinct_df, max_distance)
    ).toDF("fingerprint", "root")
    members_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_min_df = members_df.groupBy("root").agg(F.min("least").alias("least"))
    return skew_join(members_df.drop("least"), component_min_df, ["root"]).drop("root")


def _distance_budget(length: int, max_distance: int) -> int:
    """Return the maximum Hamming distance allowed for a chain of ``length`` segments."""
    return length * max_distance // SEGMENTS


def _generate_chain_keys(max_distance: int) -> Iterator[tuple[int, int]]:
    """Yield the start position and mask of equal segments for each chain prefix within budget.

    A key covers the longest chain that may differ in one bit, excluding the segment with that bit.
    """
    budgets = [
        _distance_budget(length, max_distance) for length in range(1, SEGMENTS + 1)
    ]
    chain = [offset for offset, budget in enumerate(budgets) if budget <= 1]
    skippable = [offset for offset in chain if budgets[offset]]
    for start in range(SEGMENTS if skippable else 1):
        for skipped in combinations(skippable, min(len(skippable), 1)):
            equal_segments = {
                (start + offset) % SEGMENTS for offset in chain if offset not in skipped
            }
            mask = bytes(
                0xFF * (segment in equal_segments) for segment in range(SEGMENTS)
            )
            yield start, int.from_bytes(mask, "little", signed=True)


def _link_tiles(
    chain_starts: np.ndarray, max_distance: int, tiles: pa.RecordBatch
) -> list:
    """Compare all pairs within each tile and return a spanning forest of the matches.

    Comparisons are vectorized across tiles, with one pass for each offset between members.
    """
    sizes = tiles["members"].value_lengths().to_numpy()
    unique_fingerprints, nodes = np.unique(
        tiles["members"].flatten().to_numpy(), return_inverse=True
    )
    tile_ids, positions = expand_run_lengths(sizes)
    starts = chain_starts[tiles["chain"].to_numpy()][tile_ids]
    max_offsets = sizes[tile_ids] - positions - 1
    roots = np.arange(len(unique_fingerprints))
    members = np.arange(len(nodes))
    for offset in range(1, sizes.max()):
        members = members[max_offsets[members] >= offset]
        left = nodes[members]
        right = nodes[members + offset]
        diff_bits = (unique_fingerprints[left] ^ unique_fingerprints[right]).view(
            np.uint64
        )
        candidates = _within_budgets(diff_bits, starts[members], max_distance)
        matches = candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        union_components(roots, left[matches], right[matches])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return [unique_fingerprints[non_roots], unique_fingerprints[roots[non_roots]]]


def _within_budgets(
    diff_bits: np.ndarray, starts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indexes of pairs whose chains, excluding the full ring, are all within budget."""
    rotated = (diff_bits >> (8 * starts)) | (diff_bits << ((64 - 8 * starts) % 64))
    candidates = np.arange(len(rotated))
    for length in range(1, SEGMENTS):
        distances = np.bitwise_count(rotated[candidates] & (2 ** (8 * length) - 1))
        candidates = candidates[distances <= _distance_budget(length, max_distance)]
    return candidates
