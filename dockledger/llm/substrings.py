"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period whose differences produce every residue.
Wherever a passage starts in two documents, some offset smaller than the period falls on a cover
position in both. Only short *anchors* at cover positions need to be hashed and shuffled, and no
sufficiently long match is missed. For 13-word windows, anchors are 7 words long and start at 3 of
every 7 positions.

Each anchor shared by two documents is then extended in both directions to the windows containing
it. Windows are grouped by a 128-bit hash rather than compared by document pair, so the cost of a
passage is linear in its number of occurrences.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct, xxhash64

from dockledger.llm.arrays import to_list_array, expand_run_lengths
from dockledger.llm.batches import map_column_batches, map_batches
from dockledger.llm.rows import unwrap_rows
from dockledger.llm.words import WordBatch, hash_word_spans, hash_words, split_words
from dockledger.operators.joins import skew_join
from dockledger.sources.scratch import materialize

WINDOW_WORDS = 13

# Perfect difference sets, keyed by period. Each is a minimum-size cover for its period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}


class _AnchorConfig(NamedTuple):
    window: int
    period: int

    @property
    def anchor(self) -> int:
        """Maximum anchor length, in words, that fits in a window at any offset below the period."""
        return self.window - self.period + 1


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words joined by single spaces).
    Words are compared without normalization, and windows are matched against the original input.
    ``doc_id`` must be an integer. Duplicates within a document or between rows with the same id are
    kept. Rows with a null id are excluded from matching, so they neither lose words nor cause
    removals.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    config = _AnchorConfig(
        window, max(period for period in DIFFERENCE_COVERS if 2 * period <= window + 1)
    )
    wrapped_df = documents.select(
        struct("*").alias("given"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias(
            "variant"
        ),  # Distinguishes different texts with the same id
    )
    texts_df = wrapped_df.filter("doc_id IS NOT NULL").select(
        "doc_id", "variant", "given.text"
    )
    with _eager_shuffle_cleanup(documents.sparkSession):
        anchors_df = materialize(_find_shared_anchors(texts_df, config))
        duplicates_df = materialize(
            _find_repeated_windows(skew_join(texts_df, anchors_df, ["doc_id"]), config)
        )

    marked = skew_join(wrapped_df, duplicates_df, ["doc_id", "variant"], "left")
    dedup_result = map_column_batches(
        marked,
        partial(_remove_marked_windows, window),
        struct("given.text", "places"),
        "struct<n_words:long,n_removed:long,kept_text:string>",
    )
    output_cols = {
        name: col("cut")[name] for name in ("n_words", "n_removed", "kept_text")
    }
    return unwrap_rows(marked.withColumn("cut", dedup_result), **output_cols)


def _find_shared_anchors(texts_df: DataFrame, config: _AnchorConfig) -> DataFrame:
    """Return, per ``doc_id``, the positions (``places``) of anchors shared with another document."""

    def hash_anchors(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"])
        text_indexes, positions = expand_run_lengths(
            np.maximum(words.counts - config.anchor + 1, 0)
        )
        in_cover = np.isin(positions % config.period, DIFFERENCE_COVERS[config.period])
        text_indexes = text_indexes[in_cover]
        positions = positions[in_cover]
        starts = words.bounds[text_indexes] + positions
        doc_ids = batch["doc_id"].to_numpy()[text_indexes]
        keys = hash_word_spans(hash_words(words.flat), starts, starts + config.anchor)[
            None
        ]
        keys, _, is_shared = _resolve_batch_duplicates(keys, doc_ids)
        return [*keys, doc_ids, positions.astype(np.int32), is_shared]

    schema = "key long, doc_id long, place int, shared boolean"
    key_window = Window.partitionBy("key")
    in_multiple_docs = F.min("doc_id").over(key_window) < F.max("doc_id").over(
        key_window
    )
    return (
        map_batches(texts_df.select("doc_id", "text"), hash_anchors, schema)
        .withColumn("shared", col("shared") | in_multiple_docs)
        .filter("shared")
        .groupBy("doc_id")
        .agg(collect_set("place").alias("places"))
    )


def _find_repeated_windows(anchored_df: DataFrame, config: _AnchorConfig) -> DataFrame:
    """Return, per text, the positions (``places``) of windows that also occur under a smaller id."""

    def extend_anchors(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"])
        text_indexes, positions = _listed(batch["places"])
        min_starts = np.maximum(positions - config.period + 1, 0)
        max_starts = np.minimum(positions, words.counts[text_indexes] - config.window)
        starts = np.flatnonzero(
            _build_range_mask(words, text_indexes, min_starts, max_starts + 1)
        )
        text_indexes = words.owners[starts]
        hashes = hash_words(words.flat)
        doc_ids = batch["doc_id"].to_numpy()[text_indexes]
        keys = [
            hash_word_spans(hashes, starts, starts + config.window, lane)
            for lane in (0, 1)
        ]
        keys, is_duplicate, _ = _resolve_batch_duplicates(np.stack(keys), doc_ids)
        positions = (starts - words.bounds[text_indexes]).astype(np.int32)
        return [
            *keys,
            doc_ids,
            batch["variant"].take(text_indexes),
            positions,
            is_duplicate,
        ]

    schema = "high long, low long, doc_id long, variant long, place int, later boolean"
    min_doc_id = F.min("doc_id").over(Window.partitionBy("high", "low"))
    return (
        map_batches(anchored_df, extend_anchors, schema)
        .withColumn("later", col("later") | (col("doc_id") > min_doc_id))
        .filter("later")
        .groupBy("doc_id", "variant")
        .agg(collect_set("place").alias("places"))
    )


def _resolve_batch_duplicates(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return shuffle keys and masks for keys seen in the batch under a smaller id, and any other id.

    An occurrence that matches a smaller id in the batch is a known duplicate and cannot affect
    other batches, so it is re-keyed by its own id. This limits skew: a hot key's task receives only
    one document per batch.
    """
    order = np.argsort(keys[0])
    is_group_start = np.ones(len(doc_ids), bool)
    is_group_start[1:] = np.diff(keys[:, order]).any(axis=0)
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.empty(len(doc_ids), np.intp)
    group_ids[order] = np.cumsum(is_group_start) - 1
    min_ids = np.minimum.reduceat(doc_ids[order], group_starts)[group_ids]
    max_ids = np.maximum.reduceat(doc_ids[order], group_starts)[group_ids]
    is_duplicate = doc_ids > min_ids
    return (
        np.where(is_duplicate, doc_ids, keys.view(np.int64)),
        is_duplicate,
        min_ids < max_ids,
    )


def _remove_marked_windows(window: int, marked: pa.StructArray) -> pa.StructArray:
    texts, duplicate_positions = marked.flatten()
    words = split_words(texts)
    text_indexes, positions = _listed(duplicate_positions)
    keep_mask = ~_build_range_mask(words, text_indexes, positions, positions + window)
    n_kept = words.count_by_text(keep_mask)
    kept_texts = pc.binary_join(
        to_list_array(words.flat.filter(keep_mask), n_kept), " "
    )
    return pa.StructArray.from_arrays(
        [words.counts, words.counts - n_kept, kept_texts],
        ["n_words", "n_removed", "kept_text"],
    )


def _listed(positions: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text position lists into parallel arrays of text indexes and positions."""
    text_indexes, _ = expand_run_lengths(
        positions.value_lengths().fill_null(0).to_numpy()
    )
    return text_indexes, positions.flatten().to_numpy()


def _build_range_mask(
    words: WordBatch, text_indexes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a mask of the words in any ``[start, stop)`` range, each relative to its own text."""
    is_nonempty = starts < stops
    size = len(words.flat) + 1
    start_counts = np.bincount(
        (words.bounds[text_indexes] + starts)[is_nonempty], minlength=size
    )
    stop_counts = np.bincount(
        (words.bounds[text_indexes] + stops)[is_nonempty], minlength=size
    )
    return np.cumsum(start_counts - stop_counts)[:-1] > 0


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete corpus-sized shuffle files once each result is materialized."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, True)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
