"""Results do not depend on how Spark partitions the work or on the session time zone.

Each job runs twice over the odd tables (NULLs, repeated rows and keys):
once with the session in UTC, eight shuffle partitions and adaptive
execution on; once in a daylight-saving zone, three shuffle partitions,
adaptive execution off and no broadcast joins chosen by size.  The rows must
be the same.
"""

from __future__ import annotations

import pytest

from siteseries.plans import catalog, clock_normalisation, power, responses, tables, trends, weather

from .compare import normalise, spark_rows

JOBS = {
    "hourly_spine": power.hourly_spine,
    "rows_per_year": power.rows_per_year,
    "distinct_years": power.distinct_years,
    "distinct_offsets": power.distinct_offsets,
    "power_period_slice": power.power_period_slice,
    "power_preview": power.power_preview,
    "clean_power": power.clean_power,
    "patch_by_id": power.patch_by_id,
    "repair_nearest": power.repair_nearest,
    "drop_irregular_days": power.drop_irregular_days,
    "reindex_sequential": power.reindex_sequential,
    "dedupe_interpolate": power.dedupe_interpolate,
    "duplicate_context": power.duplicate_context,
    "missing_hours": power.missing_hours,
    "audit_counts": power.audit_counts,
    "power_gap_runs": power.power_gap_runs,
    "duplicate_extras": power.duplicate_extras,
    "duplicate_members": power.duplicate_members,
    "power_quality_by_year": power.power_quality_by_year,
    "dst_anomaly_report": power.dst_anomaly_report,
    "late_reading_report": power.late_reading_report,
    "zone_hourly_profile": power.zone_hourly_profile,
    "monthly_power_summary": power.monthly_power_summary,
    "trend_series": trends.trend_series,
    "yearly_overlay": trends.yearly_overlay,
    "quarterly_overlay": trends.quarterly_overlay,
    "listing_items": catalog.listing_items,
    "map_markers": catalog.map_markers,
    "site_catalog": catalog.site_catalog,
    "site_catalog_compat": catalog.site_catalog_compat,
    "active_sites": catalog.active_sites,
    "commissioning_ranges": catalog.commissioning_ranges,
    "capacity_by_region": catalog.capacity_by_region,
    "wide_weather": weather.wide_weather,
    "alignment_gaps": weather.alignment_gaps,
    "active_site_weather": weather.active_site_weather,
    "weather_quality_report": weather.weather_quality_report,
    "weather_duplicate_keys": weather.weather_duplicate_keys,
    "weather_daily_summary": weather.weather_daily_summary,
    "weather_distinct_hours_approx": weather.weather_distinct_hours_approx,
    "site_weather_coverage": weather.site_weather_coverage,
    "weather_trend_series": weather.weather_trend_series,
    "weather_clock_normalisation": clock_normalisation.weather_clock_normalisation,
    "site_weather_utc5_alignment": weather.site_weather_utc5_alignment,
    "training_table": tables.training_table,
    "training_table_utc5": tables.training_table_utc5,
    "testing_table_drop_irregular_days": tables.testing_table_drop_irregular_days,
    "testing_table_reindex_sequential": tables.testing_table_reindex_sequential,
    "testing_table_dedupe_interpolate": tables.testing_table_dedupe_interpolate,
    "testing_table_utc5_drop_irregular_days": tables.testing_table_utc5_drop_irregular_days,
    "wind_speed_power_correlation": tables.wind_speed_power_correlation,
    "weather_power_lag_correlation": tables.weather_power_lag_correlation,
    "weather_clock_offsets": tables.weather_clock_offsets,
    "weather_request_plan": responses.weather_request_plan,
    "response_triage": responses.response_triage,
    "response_wait_summary": responses.response_wait_summary,
    "weather_payload_decode": responses.weather_payload_decode,
    "pending_weather_requests": responses.pending_weather_requests,
    "weather_ingest": responses.weather_ingest,
}

SETTINGS = [
    {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    },
    {
        "spark.sql.session.timeZone": "America/Toronto",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
]


def _run(spark, job, data_dir, settings):
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return normalise(spark_rows(job(spark, data_dir)))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_rows_under_other_partitioning_and_zone(spark, odd_dir, name):
    first, second = (_run(spark, JOBS[name], odd_dir, s) for s in SETTINGS)
    assert len(first) == len(second)
    assert first == second
