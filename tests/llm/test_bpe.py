import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from dockledger.llm import bpe
from dockledger.llm.queries import load_default_ranks
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, records

TEXT_FRAGMENTS = [" ", "  ", "\n", "\r\n", "\u00a0", "\x1c", "'", "'ll", "l", "s"]
TEXT_FRAGMENTS += ["the", "aaa", "00", "-", "é", "語", "😀"]


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return load_default_ranks()


def reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize("leaf_bytes", [1, 3, 16, bpe.LEAF_BYTES])
def test_tree_encoder_matches_reference_for_any_leaf_size(ranks, leaf_bytes):
    encoder = bpe.TreeEncoder(ranks, bpe.SPLIT_PATTERN, leaf_bytes)
    reference_encode = reference_encoder(ranks)

    @settings(max_examples=200, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS)
            | st.text(st.characters(max_codepoint=0x52F))
        )
    )
    def assert_matches_reference(fragments):
        assert list(encoder.encode("".join(fragments))) == reference_encode(
            "".join(fragments)
        )

    assert_matches_reference()


def test_merges_across_leaf_boundaries_with_random_vocabularies():
    # These synthetic vocabularies include tokens that no sequence of merges can produce.
    rng = random.Random(1)
    for _ in range(30):
        multibyte_tokens = (
            "".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(25)
        )
        tokens = dict.fromkeys(
            [*(bytes([value]) for value in range(256)), *multibyte_tokens]
        )
        ranks = {token: rank for rank, token in enumerate(tokens)}
        encoder = bpe.TreeEncoder(ranks, bpe.SPLIT_PATTERN, 2)
        reference_encode = reference_encoder(ranks)
        for _ in range(20):
            text = "".join(rng.choices("ab ", [9, 6, 1], k=rng.randrange(120)))
            assert list(encoder.encode(text)) == reference_encode(text)


def test_encode_decode_round_trip(ranks, table):
    rng = random.Random(2)
    long_runs = [
        "a" * 30_001,
        " " * 9001 + "x",
        "=" * 20_003,
        "".join(rng.choices("abcé語", k=9000)),
    ]
    texts = [*EDGE_CASE_TEXTS, *long_runs, "<|endoftext|>", "one"]
    documents = table(DOCUMENT_SCHEMA, *((None, text) for text in texts)).withColumn(
        "ids", lit("old")
    )
    rows = records(bpe.decode(bpe.encode(documents, ranks), ranks))
    reference_encode = reference_encoder(ranks)
    assert len(rows) == len(texts)
    for row in rows:
        assert row["ids"] == reference_encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
    for row in records(bpe.encode_and_verify(documents, ranks)):
        assert row["round_trips"] and row["ids"] == reference_encode(row["text"] or "")


def test_invalid_token_ids_decode_to_null(ranks, table):
    id_lists = [[ranks[b"a"]], None, [], [-1], [len(ranks)], [0, 10**9], [None]]
    decoded = bpe.decode(
        table("ids array<int>", *([ids] for ids in id_lists)).coalesce(1), ranks
    )
    assert [row["decoded"] for row in records(decoded)] == [
        b"a",
        None,
        b"",
        *[None] * 4,
    ]


def test_plan_encodes_text_once_when_ids_are_reused(ranks, table, capsys):
    bpe.decode(bpe.encode(table(DOCUMENT_SCHEMA, (1, "a")), ranks), ranks).explain()
    assert capsys.readouterr().out.count("(text#") == 1
