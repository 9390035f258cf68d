import pytest

from dockledger.operators import hot_keys, sieves
from tests.compare import sorted_rows


@pytest.mark.parametrize(("words", "most"), [(1, 20_000), (sieves.MAX_WORDS, 1000)])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(hot_keys, "MIN_COUNTED_BYTES", 0)
    monkeypatch.setattr(sieves, "MAX_WORDS", words)
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS k")
    keys_df = spark.range(200).selectExpr("int(nullif(id * 7, 0)) AS k")
    candidate_rows = sorted_rows(sieves.prefilter_rows(df, keys_df, ["k"]))
    assert set(candidate_rows) >= set(sorted_rows(keys_df))
    assert len(candidate_rows) <= most
    assert sieves.prefilter_rows(df, keys_df.filter("k < 0"), ["k"]).isEmpty()
