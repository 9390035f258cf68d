import re

from dockledger.operators.sizes import source_bytes
from dockledger.quality import profiles
from tests.compare import sorted_rows


def test_profiling_shuffles_values_once_and_scales_partitions_with_size(spark, capsys):
    for row_count in (2**24, 2**26):
        df = spark.range(row_count)
        profiles.profile_columns(spark, {"t": df}).explain()
        partition_counts = re.findall(
            r"hashpartitioning\(.*value.*, (\d+)\)", capsys.readouterr().out
        )
        assert partition_counts == [str(source_bytes(df) // profiles.BYTES_PER_TASK)]


def test_counts_are_exact_when_values_span_multiple_buckets(spark, monkeypatch):
    monkeypatch.setattr(profiles, "LOT_BYTES", 1)
    code_expr = "elt(int(id % 4) + 1, ' é', 'é', 'É', NULL) || (id div 4 % 100) AS code"
    df = spark.range(60_000, numPartitions=2).selectExpr(code_expr)
    assert sorted_rows(profiles.profile_columns(spark, {"t": df})) == [
        ("t", "code", 60_000, 15_000, 15_000, 300, 100, 4)
    ]
