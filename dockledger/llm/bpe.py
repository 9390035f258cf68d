"""Byte-level BPE encoding and decoding as a tree reduction.

The encodings of adjacent byte ranges form a monoid. A text is recursively halved into small leaves,
which are encoded independently. Adjacent results are combined by re-encoding a window around the
split point. The window doubles until its outermost tokens are unchanged.

This check guarantees correctness. A token sequence is the encoding of its bytes if and only if each
adjacent pair re-encodes to itself in isolation: the first merge to cross a token boundary in the
full sequence would also cross it in the pair. Pairs inside the window come from an encoding, and
those outside it or across its unchanged edges come from one of the halves.

Merges never cross the boundaries of pieces (matches of the split pattern). Pre-tokenization runs
once over the full text, so the choice of split point cannot change the pieces.
"""

import base64
from array import array
from bisect import bisect_left, bisect_right
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dockledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from dockledger.llm.batches import map_column_batches

# The pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LEAF_BYTES = 2048
LEAF_TOKENS = 1024
# Per-task encoding cache limits: maximum number of pieces and maximum bytes per piece.
_CACHED_PIECES, _CACHED_PIECE_BYTES = 340_000, 64


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary from a rank file with one base64 token and its id per line.

    The file is only needed on the submitting machine.
    """
    lines = (
        line.rpartition(" ")
        for line in Path(path).read_text("ascii").splitlines()
        if line
    )
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


def encode(
    docs_df: DataFrame,
    ranks: dict[bytes, int],
    *,
    pattern: str = SPLIT_PATTERN,
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``. Null or empty text gives an empty array.

    Each match of ``pattern``, which must have no capturing groups, is encoded independently.
    Special token strings are treated as ordinary text. ``leaf_bytes`` does not affect the output.
    """
    encoder = TreeEncoder(ranks, pattern, leaf_bytes)
    ids = map_column_batches(
        docs_df, encoder.encode_all, "text", "array<int>", apart=True
    )
    return docs_df.withColumn("ids", ids)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes for ``ids``, or null if ``ids`` is null or has an unknown id."""
    decoded = map_column_batches(
        encoded, partial(_decode_batch, _build_decode_table(ranks)), "ids", "binary"
    )
    return encoded.withColumn("decoded", decoded)


def encode_and_verify(
    docs_df: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """In one pass, add ``ids`` as in `encode` and ``round_trips``, true if they decode to ``text``."""
    encoder = TreeEncoder(ranks, pattern, LEAF_BYTES)
    tokens = _build_decode_table(ranks)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = encoder.encode_all(texts)
        matches_text = pc.equal(
            _decode_batch(tokens, ids), texts.fill_null("").cast(pa.binary())
        )
        return pa.StructArray.from_arrays([ids, matches_text], ["ids", "same"])

    result = map_column_batches(
        docs_df, round_trip, "text", "struct<ids:array<int>,same:boolean>"
    )
    output_cols = {"ids": col("ids.ids"), "round_trips": col("ids.same")}
    return docs_df.withColumn("ids", result).withColumns(output_cols)


class TreeEncoder:
    """Tree-reduction BPE encoder that runs within a single task."""

    def __init__(self, ranks: dict[bytes, int], pattern: str, leaf_bytes: int):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._longest = max(self._sizes.values())
        self._pattern = regex.compile(pattern)
        self._leaf_bytes = max(leaf_bytes, 1)
        self._whole_pieces = _PieceCache(ranks)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text in a batch."""
        encoded = [self.encode(text or "") for text in texts.to_pylist()]
        return to_list_array(
            np.frombuffer(b"".join(encoded), np.int32), [len(ids) for ids in encoded]
        )

    def encode(self, text: str) -> array:
        """Return the token ids for a single text."""
        pieces = list(map(str.encode, self._pattern.findall(text, concurrent=False)))
        offsets = list(accumulate(map(len, pieces), initial=0))
        return self._reduce(pieces, offsets, 0, offsets[-1]) if pieces else array("i")

    def _reduce(
        self, pieces: list[bytes], offsets: list[int], start: int, stop: int
    ) -> array:
        if stop - start <= self._leaf_bytes:
            return self._encode_range(pieces, offsets, start, stop)
        split = (start + stop) // 2
        index = bisect_right(offsets, split) - 1
        if len(pieces[index]) <= self._longest and pieces[index] in self._ranks:
            # Never split an in-vocabulary piece: it is one token even if no merges produce it.
            split = offsets[index] if offsets[index] > start else offsets[index + 1]
            if split == stop:
                return self._encode_range(pieces, offsets, start, stop)
        left = self._reduce(pieces, offsets, start, split)
        return self._join(
            pieces, offsets, left, split, self._reduce(pieces, offsets, split, stop)
        )

    def _join(
        self,
        pieces: list[bytes],
        offsets: list[int],
        left: array,
        split: int,
        right: array,
    ) -> array:
        """Combine the encodings of two adjacent ranges by re-encoding around the split point."""
        radius = 2
        while True:
            left_tail = left[-radius:]
            right_head = right[:radius]
            start = split - sum(map(self._sizes.__getitem__, left_tail))
            stop = split + sum(map(self._sizes.__getitem__, right_head))
            window = self._encode_range(pieces, offsets, start, stop)
            left_stable = radius >= len(left) or window[0] == left_tail[0]
            right_stable = radius >= len(right) or window[-1] == right_head[-1]
            if left_stable and right_stable:
                return left[:-radius] + window + right[radius:]
            radius *= 2

    def _encode_range(
        self, pieces: list[bytes], offsets: list[int], start: int, stop: int
    ) -> array:
        """Encode a byte range in isolation, including any partial pieces at either end."""
        first = bisect_left(offsets, start)
        last = bisect_right(offsets, stop) - 1
        if first > last:
            return _merge_byte_pairs(
                pieces[last][start - offsets[last] : stop - offsets[last]], self._ranks
            )
        ids = array("i")
        if start < offsets[first]:
            ids += _merge_byte_pairs(
                pieces[first - 1][start - offsets[first] :], self._ranks
            )
        ids.frombytes(b"".join(map(self._whole_pieces.__getitem__, pieces[first:last])))
        if stop > offsets[last]:
            ids += _merge_byte_pairs(pieces[last][: stop - offsets[last]], self._ranks)
        return ids


class _PieceCache(dict):
    """Cache of packed token ids for whole pieces, populated lazily and cleared when full."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        rank = self._ranks.get(piece)
        packed = (
            _merge_byte_pairs(piece, self._ranks)
            if rank is None
            else array("i", [rank])
        ).tobytes()
        if len(self) >= _CACHED_PIECES:
            self.clear()
        if len(piece) <= _CACHED_PIECE_BYTES:
            self[piece] = packed
        return packed


def _merge_byte_pairs(data: bytes, ranks: dict[bytes, int]) -> array:
    """Apply standard BPE: repeatedly merge the lowest-ranked pair, taking the leftmost on ties."""
    size, get_rank = len(data), ranks.get
    stops = list(
        range(1, size + 2)
    )  # End offset of the part starting here; 0 once merged away
    prev_starts = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(data[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = stops[start]
        if not middle or stops[middle] != stop:
            continue
        stops[start], stops[middle], prev_starts[stop] = stop, 0, start
        if start and (rank := get_rank(data[prev_starts[start] : stop])) is not None:
            heappush(heap, (rank, prev_starts[start], stop))
        if stop < size and (rank := get_rank(data[start : stops[stop]])) is not None:
            heappush(heap, (rank, start, stops[stop]))
    return array(
        "i",
        [ranks[data[start:stop]] for start, stop in enumerate(stops[:size]) if stop],
    )


def _build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    """Build an id-to-bytes lookup table with a trailing null sentinel for out-of-range ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)],
        pa.large_binary(),
    )


def _decode_batch(tokens: pa.Array, encoded: pa.ListArray) -> pa.Array:
    """Decode all ids with one vectorised lookup, then assemble each text by tree reduction."""
    ids = encoded.flatten().fill_null(-1).to_numpy()
    unknown_id = len(tokens) - 1
    token_bytes = tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    data, offsets = get_bytes_and_offsets(token_bytes)
    row_offsets = lengths_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
    has_unknown = (
        np.diff(
            lengths_to_offsets(token_bytes.is_null().to_numpy(zero_copy_only=False))[
                row_offsets
            ]
        )
        > 0
    )
    texts = [
        _concatenate(data, offsets[start : stop + 1])
        for start, stop in pairwise(row_offsets)
    ]
    null_mask = has_unknown | encoded.is_null().to_numpy(zero_copy_only=False)
    return pa.array(texts, pa.binary(), mask=null_mask)


def _concatenate(data: np.ndarray, offsets: np.ndarray) -> bytes:
    """Concatenate token bytes recursively. Splitting inside a multi-byte character is safe."""
    if len(offsets) <= LEAF_TOKENS + 1:
        return data[offsets[0] : offsets[-1]].tobytes()
    split = len(offsets) // 2
    return _concatenate(data, offsets[: split + 1]) + _concatenate(
        data, offsets[split:]
    )
