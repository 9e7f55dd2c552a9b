"""Alignment of sites into one row per hour."""

from __future__ import annotations

from siteseries.operators import align
from siteseries.plans import weather

from .rows import weather as weather_rows

MEASURES = weather.MEASURES


def sites(spark, names):
    return spark.createDataFrame([(n, i + 1) for i, n in enumerate(names)], "name string, labels int")


def test_alignment_is_an_inner_join_over_sites(spark):
    rows = []
    for o in range(4):
        t = f"2023-01-01T{o:02d}:00"
        for s in ["s1", "s2", "s3"]:
            if (o, s) == (1, "s2"):
                continue  # s2 lacks hour 1: the hour is dropped
            temp = None if (o, s) == (2, "s3") else 1.0  # a NULL measure keeps the hour
            rows.append((o, t, temp, 50.0, 3.0, 90.0, s))
    rows.append((3, "2023-01-01T03:00", 9.0, 50.0, 3.0, 90.0, "s1"))  # s1 repeats hour 3: dropped
    rows.append((0, "2024-06-01T00:00", 1.0, 1.0, 1.0, 1.0, "s1"))  # 2024 is left out
    rows.append((0, "2023-01-01T00:00", 1.0, 1.0, 1.0, 1.0, "unlisted"))
    df = weather_rows(spark, rows)
    dim = sites(spark, ["s1", "s2", "s3", "no rows"])
    aligned = weather.build_wide_weather(df, dim).collect()
    assert sorted(r["ordinal"] for r in aligned) == [0, 2]
    hour2 = [r for r in aligned if r["ordinal"] == 2][0]
    assert [s["labels"] for s in hour2["sites"]] == [1, 2, 3]
    assert hour2["sites"][2]["temperature_2m"] is None
    gaps = {r["ordinal"]: r for r in weather.align.alignment_gaps(
        weather.alignment_rows(df, dim), weather.ALIGN_KEYS, MEASURES).collect()}
    assert set(gaps) == {1, 3}
    assert (gaps[1]["sites_present"], gaps[1]["sites_repeated"], gaps[1]["missing_labels"]) == (2, 0, [2])
    assert (gaps[3]["sites_present"], gaps[3]["sites_repeated"], gaps[3]["missing_labels"]) == (2, 1, [])


def test_wide_form_has_one_column_per_measure_and_label(spark):
    names = [f"site {i}" for i in range(39)]
    rows = [(0, "2023-01-01T00:00", 1.0, 2.0, 3.0, 4.0, n) for n in names]
    aligned = weather.build_wide_weather(weather_rows(spark, rows), sites(spark, names))
    wide = align.spread_sites(aligned, align.labels_of(aligned), MEASURES, ["ordinal", "time"])
    assert len(wide.columns) == 158
    assert wide.columns[2:6] == ["temperature_2m_1", "relative_humidity_2m_1", "wind_speed_10m_1",
                                 "wind_direction_10m_1"]
    assert wide.columns[-1] == "wind_direction_10m_39"
