import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, lit

from dockledger.llm.mixing import SourceMix, allocate_capped_targets, cycle_weights
from dockledger.llm.shards import ShardLayout, draw_slots, permute
from tests.llm.corpus import sorted_rows, records, split_words

SCHEMA = "doc_id long, source string, text string"
LAYOUT = ShardLayout(block_words=8, shard_blocks=5)
WEIGHTS = cycle_weights(5, 2, 1)
SOURCES = ["Z", "a10", "a2", "é", None]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate documents in which every word is unique and prefixed with its source."""
    rng, documents = random.Random(1), []
    for doc_id in range(80):
        source = rng.choices(SOURCES, [1, 12, 4, 4, 2])[0]
        words = (
            f"{source}-{doc_id}-{position}" for position in range(rng.randrange(40))
        )
        documents.append((doc_id if doc_id % 9 else None, source, " \n".join(words)))
    return [*documents, (1, "Z", None), (2, None, " ")]


def test_redistributes_excess_until_no_target_exceeds_cap():
    assert allocate_capped_targets([1, 20, 179], [5, 2, 1], 200, 3) == [3, 60, 137]
    assert allocate_capped_targets([0, 50, 40], [5, 2, 1], 90, 3) == [0, 60, 30]
    assert allocate_capped_targets([10, 90], [1, 0], 100, 3) == [30, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_indexes_are_permuted(size):
    permutations = [
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 99)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or (permutations[0] != permutations[1]).mean() > 0.7


def test_shard_counts_have_multinomial_variance_and_exact_totals(spark):
    slots = draw_slots(spark, [9000, 50_000], [20_000, 20_000], ShardLayout(1, 400))
    counts = (
        slots.groupBy("shard").agg(count_if(col("rank") == 0)).toArrow()[1].to_numpy()
    )
    assert counts.sum() == 20_000
    assert 0.7 < counts.std() / np.sqrt(counts.mean() / 2) < 1.5


@pytest.mark.usefixtures("small_batches")
def test_usage_documents_and_blocks_are_consistent(table, rows):
    conflicting_columns = {
        "row": lit(1),
        "rank": lit(2),
        "size": lit("x"),
        "words": lit(3),
    }
    mix = SourceMix(
        table(SCHEMA, *rows).withColumns(conflicting_columns), WEIGHTS, layout=LAYOUT
    )
    usage = records(mix.usage())
    blocks = records(mix.blocks())
    word_counts = Counter(word for block in blocks for word in block["words"])
    assert word_counts == Counter(
        word for row in records(mix.documents()) for word in split_words(row["text"])
    )
    assert len(usage) == len(rows)
    assert all(
        row["taken"] == sum(word_counts[word] for word in split_words(row["text"]))
        for row in usage
    )
    assert len({(block["shard"], block["position"]) for block in blocks}) == len(blocks)

    words_by_source = [
        [
            w
            for _, row_source, text in rows
            if row_source == source
            for w in split_words(text)
        ]
        for source in SOURCES
    ]
    sizes = list(map(len, words_by_source))
    targets = allocate_capped_targets(sizes, WEIGHTS(SOURCES), sum(sizes), 3)
    for source, source_words, target in zip(SOURCES, words_by_source, targets):
        reported = {
            (row["source_size"], row["target"])
            for row in usage
            if row["source"] == source
        }
        repeat_counts = [word_counts[word] for word in source_words]
        block_lengths = [
            len(block["words"]) for block in blocks if block["source"] == source
        ]
        assert reported == {(len(source_words), float(target))}
        assert sum(repeat_counts) == round(target)
        assert max(repeat_counts) <= min(3, min(repeat_counts) + 1)
        assert sum(length != LAYOUT.block_words for length in block_lengths) <= max(
            repeat_counts
        )


def test_mix_is_deterministic_with_reordered_and_duplicate_rows(table, rows):
    rows = rows + [rows[3]] * 30
    input_dfs = table(SCHEMA, *rows), table(SCHEMA, *reversed(rows)).repartition(3)
    first_run, second_run = (
        SourceMix(df, WEIGHTS, layout=LAYOUT).usage().collect() for df in input_dfs
    )
    assert sorted_rows(first_run) == sorted_rows(second_run)
    assert all(row.taken <= 3 * row.size for row in first_run)
