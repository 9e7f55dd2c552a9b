"""Plan shape: no Python in the hot path, no product of fact tables, filters at the scan."""

from __future__ import annotations

import re

from siteseries.operators import repair
from siteseries.plans import power, tables, weather

from .rows import weather as weather_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_table_plan_has_no_python_and_no_cartesian_product(spark, tiny_dir):
    joined, _ = tables.build_training(spark, tiny_dir)
    text = plan_text(joined)
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "CartesianProduct" not in text


def _wide_plan(spark, n_sites):
    names = [f"site {i}" for i in range(n_sites)]
    rows = [(0, "2023-01-01T00:00", 1.0, 2.0, 3.0, 4.0, n) for n in names]
    dim = spark.createDataFrame([(n, i + 1) for i, n in enumerate(names)], "name string, labels int")
    return plan_text(weather.build_wide_weather(weather_rows(spark, rows), dim))


def test_alignment_joins_do_not_grow_with_sites(spark):
    assert _wide_plan(spark, 3).count("Join") == _wide_plan(spark, 39).count("Join")


def test_alignment_deals_its_rows_once_and_keeps_no_table_of_them(spark):
    text = _wide_plan(spark, 3)
    assert text.count("hashpartitioning(ordinal") == 1
    assert " HashAggregate(keys=[ordinal" not in text


def test_clean_power_reads_only_needed_columns(spark, tiny_dir):
    text = plan_text(power.clean_power_of(spark, tiny_dir))
    schemas = [line for line in text.split("\n") if "ReadSchema" in line]
    assert schemas and all("Total" not in line and "received_at" not in line for line in schemas)


def _assert_no_python_or_pair_products(text: str) -> None:
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_clock_check_plans_pair_rows_only_by_equi_joins(spark, tiny_dir):
    from siteseries.plans import clock_normalisation

    lag = tables.lag_correlation(weather.wide_weather_of(spark, tiny_dir), power.clean_power_of(spark, tiny_dir))
    _assert_no_python_or_pair_products(plan_text(lag))
    _assert_no_python_or_pair_products(plan_text(weather.site_weather_utc5_alignment(spark, tiny_dir)))
    _assert_no_python_or_pair_products(plan_text(clock_normalisation.weather_clock_normalisation(spark, tiny_dir)))


def test_csv_round_trip_check_is_one_aggregation_without_joins(spark, tiny_dir):
    from siteseries.plans import site_files

    text = plan_text(site_files.site_weather_csv_check(spark, tiny_dir))
    _assert_no_python_or_pair_products(text)
    assert "Join" not in text


def test_clock_normalisation_scans_the_weather_twice_at_most(spark, tiny_dir):
    from siteseries.plans import clock_normalisation

    assert plan_text(clock_normalisation.weather_clock_normalisation(spark, tiny_dir)).count("FileScan") <= 2


def test_clean_power_sorts_its_rows_after_one_shuffle_and_groups_nothing(spark, tiny_dir):
    text = plan_text(power.clean_power_of(spark, tiny_dir))
    assert "Aggregate" not in text and "Join" not in text
    assert (text.count("FileScan"), text.count("Exchange")) == (1, 1)
    assert text.count(" Sort ") == 1


def test_irregular_days_are_found_by_sorts_without_tables_of_all_hours(spark, tiny_dir):
    text = plan_text(power.drop_irregular_days(spark, tiny_dir))
    assert "Aggregate" not in text and "Join" not in text
    assert (text.count("FileScan"), text.count("Exchange")) == (1, 2)


def test_renumbering_counts_rows_of_blocks_not_of_hours(spark, monkeypatch):
    hours = spark.range(4000).selectExpr(
        "'Z' zone", "id row_id", "timestampadd(HOUR, id, timestamp_ntz'2022-01-01 00:00:00') time", "1.0D Wind", "2022 Year")
    counted = []

    def positions(df, keys, order, bucket, *names, find=repair.ordered_positions):
        counted.append(df.select(bucket).distinct().count())
        return find(df, keys, order, bucket, *names)

    monkeypatch.setattr(repair, "ordered_positions", positions)
    assert repair.reindex_sequential(hours).count() == 4000
    assert len(counted) == 1 and counted[0] < 10


def test_single_gaps_are_filled_without_writing_clean_power_first(spark, tiny_dir):
    text = plan_text(power.dedupe_interpolate(spark, tiny_dir))
    assert "power_readings.parquet" in text and "Join" not in text
    assert (text.count("FileScan"), text.count("Exchange")) == (1, 2)


def test_completed_series_keeps_no_table_of_all_readings(spark, tiny_dir, monkeypatch):
    from siteseries.plans import completion

    plans = {}

    def write(df, name, write=completion.write_version):
        plans[name] = plan_text(df)
        return write(df, name)

    monkeypatch.setattr(completion, "write_version", write)
    speeds = spark.createDataFrame([], "time timestamp_ntz, speed double")
    completion.complete_series(power.clean_power_of(spark, tiny_dir), speeds)
    assert "zone" in plans["power_hours"]
    assert not re.search(r"Aggregate\(keys=\[zone#\d+, time#", plans["power_hours"])


def test_weather_quality_groups_by_location_only(spark, tiny_dir):
    text = plan_text(weather.weather_quality_report(spark, tiny_dir))
    assert text.count("HashAggregate") == text.count("HashAggregate(keys=[location") == 2


def test_utc5_clock_parses_each_time_once_per_scan(spark, tiny_dir):
    text = plan_text(weather.site_weather_utc5_alignment(spark, tiny_dir))
    assert 1 <= text.count("RLIKE") <= text.count("FileScan")
