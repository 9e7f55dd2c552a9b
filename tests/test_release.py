"""Table versions and the release of all final tables."""

from __future__ import annotations

import math

import pytest

from siteseries.plans import catalog, power, tables
from siteseries.session import table_path
from siteseries.sources import sinks, versions


def test_readers_keep_the_old_version_until_the_new_one_is_complete(spark, tmp_path):
    place = str(tmp_path / "data")
    first = sinks.write_table(spark.range(3), "numbers", place)

    def half(path):
        spark.range(9).write.parquet(path)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        sinks.write_files(spark, "numbers", place, half)
    assert spark.read.parquet(sinks.stored_table(spark, "numbers", place)).count() == 3
    second = sinks.write_table(spark.range(4), "numbers", place)
    assert (first.count(), second.count()) == (3, 4)
    assert spark.read.parquet(sinks.stored_table(spark, "numbers", place)).count() == 4


def test_versions_of_this_run_are_removed_and_others_listed(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    old = versions.publish(spark, table, spark.range(1).write.parquet)
    monkeypatch.setattr(versions, "_written", versions.defaultdict(list))  # as if another run had written it
    new = [versions.publish(spark, table, spark.range(n).write.parquet) for n in range(2, 6)]
    assert versions.current(spark, table) == new[-1]
    assert versions.superseded(spark, table) == [old]
    assert len(versions.published(spark, table)) == 3
    with pytest.raises(FileNotFoundError):
        versions.current(spark, f"{table}-none")


def test_utc5_table_is_written_once(spark, tiny_dir):
    tables.training_table_utc5(spark, tiny_dir)
    assert versions.published(spark, table_path(spark, "training_table_utc5", tiny_dir))
    assert not versions.published(spark, table_path(spark, "training_table_utc5_sites", tiny_dir))


def test_utc5_holdout_table_is_written_once(spark, tiny_dir):
    tables.testing_table_utc5_drop_irregular_days(spark, tiny_dir)
    name = "testing_table_utc5_drop_irregular_days"
    assert versions.published(spark, table_path(spark, name, tiny_dir))
    assert not versions.published(spark, table_path(spark, f"{name}_sites", tiny_dir))
