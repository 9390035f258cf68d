"""FracMinHash document sketches (Irber et al., 2022).

A sketch retains every shingle hash below a fixed threshold, so its size scales with the text.
Whether a shingle is retained does not depend on the surrounding text. The sketch of a union is
therefore the union of the sketches, and the fraction of one text's hashes found in another's
estimates containment, even when their lengths are very different.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from dockledger.llm.arrays import to_list_array
from dockledger.llm.batches import map_column_batches
from dockledger.llm.words import WordBatch, hash_word_spans, hash_words, split_words

SHINGLE_WORDS = 5
FRACTION = 1 / 8
# Use 63-bit hashes so that signed and unsigned sort orders agree.
_HASH_RANGE = 2**63
_SKETCH_SCHEMA = "struct<least:long,hashes:array<long>>"


def with_sketch(
    rows: DataFrame,
    text: str = "text",
    output_col: str = "sketch",
    *,
    fraction: float = FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add a struct column with the sketch of each full text, after ASCII lower-casing.

    ``hashes`` holds the sorted, distinct shingle hashes in the lowest ``fraction`` of the hash
    range. It may be empty for short texts, so ``least`` stores the minimum hash, retained or not,
    to distinguish them. A text shorter than ``shingle_words`` is a single shingle, and a text with
    no words has a null ``least``. Sketches can be compared or merged only if they were built with
    the same parameters.
    """
    threshold = _hash_threshold(fraction)

    def sketch_batch(texts: pa.Array) -> pa.StructArray:
        return _sketch(threshold, shingle_words, _tokenise(texts))

    return rows.withColumn(
        output_col, map_column_batches(rows, sketch_batch, text, _SKETCH_SCHEMA)
    )


def with_containment(
    rows: DataFrame,
    query_col: str,
    reference_cols: Sequence[str],
    *,
    fraction: float = FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add ``<col>_sketch`` per text column and the query's containment as ``in_<reference_col>``.

    Containment is estimated from the sketches with `containment`. If the query has words but no
    retained hashes, or is shorter than a full shingle, it is computed exactly from all shingles of
    both texts. A query shorter than a shingle matches wherever its words occur consecutively.
    """
    text_cols = [query_col, *reference_cols]
    output_types = {f"{c}_sketch": _SKETCH_SCHEMA for c in text_cols} | {
        f"in_{c}": "double" for c in reference_cols
    }
    fields = ",".join(
        f"_{n}:{data_type}" for n, data_type in enumerate(output_types.values())
    )
    compare_batch = partial(
        _sketch_and_compare, _hash_threshold(fraction), shingle_words
    )
    result = map_column_batches(
        rows, compare_batch, struct(*text_cols), f"struct<{fields}>"
    )
    output_cols = {name: result[f"_{n}"] for n, name in enumerate(output_types)}
    for reference_col in reference_cols:
        estimate = containment(
            output_cols[f"{query_col}_sketch"], output_cols[f"{reference_col}_sketch"]
        )
        output_cols[f"in_{reference_col}"] = coalesce(
            output_cols[f"in_{reference_col}"], estimate
        )
    return rows.withColumns(output_cols)


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    If ``query`` has no retained hashes, return 1 when the minimum hashes are equal or both null,
    and 0 otherwise. This fallback only distinguishes texts. To find such a text within another,
    use `with_containment`.
    """
    return _share(query, reference, size(query["hashes"]))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity, using the `containment` fallback if neither sketch has hashes."""
    return _share(left, right, size(array_union(left["hashes"], right["hashes"])))


def merge(left: Column, right: Column) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    hashes = sort_array(array_union(left["hashes"], right["hashes"]))
    return struct(
        least(left["least"], right["least"]).alias("least"), hashes.alias("hashes")
    )


def merge_sketches_by_group(
    rows: DataFrame, group_cols: Sequence[str], sketch_col: str = "sketch"
) -> DataFrame:
    """Merge each group's sketches, returning one row per ``hash`` to support any sketch size."""
    return rows.select(
        *group_cols, explode(col(sketch_col)["hashes"]).alias("hash")
    ).distinct()


def format_sketch(sketch: Column) -> Column:
    """Format a sketch as hexadecimal ``least:hash,hash,...``, or ``:`` for a text with no words."""
    hashes = array_join(transform(sketch["hashes"], lambda value: F.hex(value)), ",")
    return lower(concat(coalesce(F.hex(sketch["least"]), lit("")), lit(":"), hashes))


def _share(left: Column, right: Column, denominator: Column) -> Column:
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    min_hash_match = left["least"].eqNullSafe(right["least"]).cast("double")
    return coalesce(try_divide(intersection_size, denominator), min_hash_match)


def _hash_threshold(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    return int(fraction * _HASH_RANGE)


def _tokenise(texts: pa.Array) -> WordBatch:
    return split_words(pc.ascii_lower(texts))


def _hash_shingles(
    words: WordBatch, width: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    text_indexes, starts, stops = words.shingles(width)
    return text_indexes, hash_word_spans(hash_words(words.flat), starts, stops) >> 1


def _sketch_and_compare(
    threshold: int, shingle_words: int, texts: pa.StructArray
) -> pa.StructArray:
    """Return each text's sketch, then the exact containment of the first text in each of the rest.

    Exact containment is null where the sketch estimate can be used instead.
    """
    query, *references = texts.flatten()
    words = _tokenise(query)
    query_sketch = _sketch(threshold, shingle_words, words)
    has_no_hashes = query_sketch.field("hashes").value_lengths().to_numpy() == 0
    needs_exact = (words.counts > 0) & (has_no_hashes | (words.counts < shingle_words))
    results = [
        query_sketch,
        *(_sketch(threshold, shingle_words, _tokenise(ref)) for ref in references),
    ]
    for ref in references:
        scores = np.zeros(len(query))
        if needs_exact.any():
            scores[needs_exact] = _compute_exact_containment(
                shingle_words, query.filter(needs_exact), ref.filter(needs_exact)
            )
        results.append(pa.array(scores, mask=~needs_exact))
    return pa.StructArray.from_arrays(results, [f"_{n}" for n in range(len(results))])


def _compute_exact_containment(
    shingle_words: int, queries: pa.Array, references: pa.Array
) -> np.ndarray:
    """Return the fraction of each query's distinct shingles that occur in its reference text.

    Every query must contain at least one word.
    """
    words = _tokenise(queries)
    widths = np.minimum(words.counts, shingle_words)
    query_indexes, query_hashes = _hash_shingles(words, widths)
    reference_indexes, reference_hashes = _hash_shingles(_tokenise(references), widths)
    # Add the row index to each hash so that shingles match only within the same pair of texts.
    query_keys, first_indexes = np.unique(
        query_hashes + query_indexes.astype(np.uint64), return_index=True
    )
    is_match = np.isin(
        query_keys, reference_hashes + reference_indexes.astype(np.uint64)
    )
    return np.bincount(query_indexes[first_indexes], is_match) / np.bincount(
        query_indexes[first_indexes]
    )


def _sketch(threshold: int, shingle_words: int, words: WordBatch) -> pa.StructArray:
    text_indexes, hashes = _hash_shingles(words, shingle_words)
    min_hashes = np.full(len(words.counts), _HASH_RANGE - 1, np.uint64)
    np.minimum.at(min_hashes, text_indexes, hashes)

    retained = np.flatnonzero(hashes < threshold)
    retained = retained[np.lexsort((hashes[retained], text_indexes[retained]))]
    text_indexes = text_indexes[retained]
    hashes = hashes[retained].view(np.int64)
    is_first = (np.diff(text_indexes, prepend=-1) != 0) | (
        np.diff(hashes, prepend=0) != 0
    )
    hash_lists = to_list_array(
        hashes[is_first], np.bincount(text_indexes[is_first], minlength=len(min_hashes))
    )
    return pa.StructArray.from_arrays(
        [pa.array(min_hashes.view(np.int64), mask=words.counts == 0), hash_lists],
        ["least", "hashes"],
    )
