import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit

from dockledger.llm import simhash
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    sorted_rows,
    ascii_lower,
    random_text,
    with_edge_case_rows,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def group_fingerprints(fingerprints, links) -> dict[int, frozenset]:
    groups = {value: frozenset([value]) for value in fingerprints}
    for a, b in links:
        if a not in groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_groups(fingerprints, distance: int = 3) -> dict[int, frozenset]:
    return group_fingerprints(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (a ^ b).bit_count() <= distance
        ),
    )


def actual_groups(table, fingerprints, distance: int) -> dict[int, frozenset]:
    signed_df = table(
        "fingerprint long",
        *([(value + 2**63) % 2**64 - 2**63] for value in fingerprints),
    )
    links = simhash.find_spanning_links(signed_df, distance).distinct().collect()
    return group_fingerprints(fingerprints, ((a % 2**64, b % 2**64) for a, b in links))


def flip_random_bits(
    rng: random.Random, value: int, num_bits: int, among: int = 64
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(among), num_bits))


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_grouping_is_exact_at_hamming_distance_threshold(table, distance):
    rng = random.Random(distance)
    bases = [rng.getrandbits(64) for _ in range(600)]
    fingerprints = {
        *bases,
        *(
            flip_random_bits(rng, base, distance + n % 2)
            for n, base in enumerate(bases)
        ),
    }
    assert actual_groups(table, fingerprints, distance) == reference_groups(
        fingerprints, distance
    )


def test_skewed_bucket_is_split_without_losing_links(table, monkeypatch):
    monkeypatch.setattr(simhash, "LOT_SIZE", 40)
    rng = random.Random(1)
    fingerprints = {
        flip_random_bits(rng, 0, rng.randrange(12), among=24) for _ in range(400)
    }
    assert actual_groups(table, fingerprints, 3) == reference_groups(fingerprints)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    texts = [random_text(rng, 400) for _ in range(5)]
    return with_edge_case_rows(
        [*texts, texts[1].upper(), *(f"{text} more" for text in texts)]
    )


@pytest.mark.usefixtures("small_batches")
def test_groups_match_brute_force_comparison(table, rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups({value for _, value in fingerprints})
    expected = [
        (
            doc_id,
            value,
            min(
                i
                for i, other in fingerprints
                if other in groups[value] and i is not None
            ),
        )
        for doc_id, value in fingerprints
    ]
    actual = simhash.find_near_duplicate_groups(table(DOCUMENT_SCHEMA, *rows)).collect()
    assert max(map(len, groups.values())) > 1
    assert sorted_rows(
        (i, value % 2**64, min_id) for i, value, min_id in actual
    ) == sorted_rows(expected)


def test_deduplication_keeps_one_row_per_group(table, rows):
    rows = [*rows, *[(None, "a text that has no id at all")] * 2]
    docs_df = table(DOCUMENT_SCHEMA, *rows).withColumns(
        {"row": lit(7), "fingerprint": lit("x")}
    )
    groups = reference_groups({reference_fingerprint(text) for _, text in rows})
    first_by_group = {}
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        first_by_group.setdefault(groups[reference_fingerprint(row[1])], (*row, 7, "x"))
    assert sorted_rows(simhash.drop_near_duplicates(docs_df).collect()) == sorted_rows(
        first_by_group.values()
    )
