"""Updates of the stored training table."""

from __future__ import annotations

from siteseries.plans import refresh, tables
from siteseries.sources import sinks, versions


def test_changes_list_each_copy(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "n int, t string")
    new = spark.createDataFrame([(1, "a"), (2, None), (4, "d"), (4, "d")], "n int, t string")
    got = sorted(map(tuple, refresh.table_changes(old, new).collect()))
    assert got == [("added", 4, "d"), ("added", 4, "d"), ("removed", 1, "a"), ("removed", 3, "c")]
    assert refresh.table_changes(old, old).isEmpty()


def test_stored_table_with_its_changes_is_the_updated_table(spark, small_dir):
    changes = refresh.training_table_refresh(spark, small_dir)
    assert changes.columns == ["change", *tables.TABLE_COLUMNS] and not changes.isEmpty()
    folder = sinks.stored_table(spark, refresh.TABLE, small_dir)
    updated = spark.read.parquet(folder)
    table, _, _ = folder.rpartition("/")
    before = spark.read.parquet(f"{table}/{versions.published(spark, table)[-2]}")
    added, removed = (changes.where(f"change = '{c}'").drop("change") for c in ("added", "removed"))
    assert refresh.table_changes(before.exceptAll(removed).unionAll(added), updated).isEmpty()
    assert refresh.refresh(updated, refresh.TABLE, small_dir).isEmpty()
    assert sinks.stored_table(spark, refresh.TABLE, small_dir) == folder
