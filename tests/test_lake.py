import shutil
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from dockledger import Lake
from dockledger.sources import catalog
from dockledger.sources.compaction import compact_table, file_sizes
from dockledger.sources.scratch import (
    materialize,
    get_checkpoint_folder,
    short_lived_scratch,
)
from tests.compare import assert_same, sorted_rows

KEY_VALUE_SCHEMA = "key string, value int"


def test_commits_are_atomic_and_reads_are_snapshot_isolated(lake, table):
    lake.replace("a", table(KEY_VALUE_SCHEMA, ("x", 1)))
    lake.commit()
    reader = lake.reopen()
    lake.replace("a", table(KEY_VALUE_SCHEMA, ("x", 2)))
    lake.replace("b", table(KEY_VALUE_SCHEMA))
    assert sorted_rows(lake["a"]) == [("x", 2)]
    assert list(lake.reopen()) == ["a"]
    assert sorted_rows(lake.reopen()["a"]) == [("x", 1)]
    lake.commit()
    assert [sorted_rows(df) for df in lake.reopen().values()] == [[("x", 2)], []]
    assert sorted_rows(reader["a"]) == [("x", 1)]


def test_reopen_loads_latest_commit(lake):
    for version in range(1, 21):
        lake.notes["number"] = version
        lake.commit()
        assert lake.reopen().notes == {"number": version}


def test_stale_writer_cannot_commit(lake):
    stale_writer = lake.reopen()
    lake.commit()
    with pytest.raises(FileExistsError):
        stale_writer.commit()


def test_changes_apply_in_order(lake, table):
    lake.replace(
        "t", table(KEY_VALUE_SCHEMA, ("x", 1), ("x", 2), (None, 3), ("y", 4), ("z", 5))
    )
    lake.upsert("t", table(KEY_VALUE_SCHEMA, ("x", 6), (None, 7), ("new", 8)), ["key"])
    lake.delete("t", table("key string", ["y"], ["new"]))
    lake.append("t", table(KEY_VALUE_SCHEMA, ("y", 9), ("z", 10)))
    assert sorted_rows(lake["t"]) == [
        (None, 7),
        ("x", 6),
        ("y", 9),
        ("z", 5),
        ("z", 10),
    ]


def test_upserts_do_not_rewrite_existing_data(lake, table):
    expected = {}
    for value in range(12):
        previous_folders = lake.folders("t") if value else []
        expected[str(value % 4)] = value
        lake.upsert("t", table(KEY_VALUE_SCHEMA, (str(value % 4), value)), ["key"])
        assert lake.folders("t")[:-1] == previous_folders
    assert sorted_rows(lake["t"]) == sorted(expected.items())
    with pytest.raises(ValueError, match="compact"):
        lake.delete("t", table("value int", [1]))
    compact_table(lake, "t")
    assert (len(lake.folders("t")), sorted_rows(lake["t"])) == (
        1,
        sorted(expected.items()),
    )


@pytest.mark.parametrize(
    "schema",
    [f"{KEY_VALUE_SCHEMA}, note string", "key string", "key string, value long"],
)
def test_append_rejects_schema_mismatch(lake, table, schema):
    lake.replace("t", table(KEY_VALUE_SCHEMA, ("x", 1)))
    with pytest.raises(TypeError, match="note:string|value:int"):
        lake.append("t", table(schema))


@pytest.mark.parametrize("sort_by", [(), ("bucket",)])
def test_compaction_preserves_rows_without_increasing_file_count(spark, lake, sort_by):
    df = spark.range(40_000, numPartitions=20).selectExpr(
        "xxhash64(id) AS x", "id % 2 AS bucket"
    )
    lake.replace("t", df)
    lake.commit()
    reader = lake.reopen()
    compact_table(lake, "t", target_bytes=1, sort_by=sort_by)
    assert len(file_sizes(lake, "t")) == 20
    compact_table(
        lake, "t", target_bytes=sum(file_sizes(lake, "t")) // 4 + 1, sort_by=sort_by
    )
    assert len(file_sizes(lake, "t")) == 4
    compact_table(lake, "t", sort_by=sort_by)
    assert len(file_sizes(lake.reopen(), "t")) == 1
    assert_same(lake.reopen()["t"], df)
    assert_same(reader["t"], df)


def test_copied_lake_reads_from_new_location(spark, lake, table, tmp_path):
    lake.replace("t", table(KEY_VALUE_SCHEMA, ("x", 1)))
    lake.commit()
    copied_lake = Lake(
        spark, str(shutil.copytree(tmp_path / "lake", tmp_path / "theirs"))
    )
    assert all("/theirs/" in file for file in copied_lake["t"].inputFiles())
    assert sorted_rows(copied_lake["t"]) == [("x", 1)]


def test_superseded_folders_exclude_referenced_and_uncommitted_data(
    spark, lake, table, tmp_path
):
    def overwrite_and_commit(value: int) -> list[str]:
        lake.replace("t", table(KEY_VALUE_SCHEMA, ("x", value)))
        lake.commit()
        return lake.folders("t")

    old_folders = overwrite_and_commit(1)
    published_folders = overwrite_and_commit(2)
    published = Lake(spark, str(tmp_path / "published"))
    published.adopt(lake, ["t"])
    published.commit()
    overwrite_and_commit(3)
    lake.replace("t", table(KEY_VALUE_SCHEMA, ("still being loaded", 4)))
    assert lake.reopen().superseded_folders(published.reopen()) == old_folders
    assert lake.reopen().superseded_folders() == old_folders + published_folders
    (tmp_path / "alias").symlink_to(tmp_path / "lake")
    assert len(
        Lake(spark, str(tmp_path / "alias")).superseded_folders(published)
    ) == len(old_folders)


def test_catalog_view_tracks_only_commits_from_its_source_lake(
    spark, lake, table, tmp_path
):
    lake.replace("t", table(KEY_VALUE_SCHEMA, ("x", 1), ("y", 2), (None, 3)))
    lake.delete("t", table("key string", ["x"]))
    catalog.register_catalog_views(lake, "shared", ["t"])
    lake.upsert("t", table(KEY_VALUE_SCHEMA, (None, 4), ("x", 5)), ["key"])
    assert sorted_rows(spark.table("shared.t")) == [(None, 3), ("y", 2)]
    lake.commit()
    assert sorted_rows(spark.table("shared.t")) == [(None, 4), ("x", 5), ("y", 2)]

    other_lake = Lake(spark, str(tmp_path / "other"))
    other_lake.replace("t", table(KEY_VALUE_SCHEMA))
    catalog.register_catalog_views(other_lake, "shared", ["t"])
    compact_table(lake, "t")
    assert spark.table("shared.t").isEmpty()


def test_scratch_uses_checkpoint_folder_and_deletes_only_scoped_data(spark):
    def materialize_and_get_path(df) -> Path:
        return Path(urlparse(materialize(df).inputFiles()[0]).path)

    retained_path = materialize_and_get_path(spark.range(1))
    with short_lived_scratch(spark):
        scoped_path = materialize_and_get_path(spark.range(1))
        assert scoped_path.exists()
    assert retained_path.is_relative_to(urlparse(get_checkpoint_folder(spark)).path)
    assert retained_path.exists()
    assert not scoped_path.exists()
