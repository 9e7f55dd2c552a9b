"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state.

Each statement reads the raw tables registered as views under their own
names (``power_readings``, ``site_weather``, ``weather_responses``,
``time_patches``) and is written independently of the Spark plans: windows
and self-joins where the jobs use bucketed positions and shifted-hour
equi-joins.  Tests run both and compare the rows.

The catalog statements strip tags but do not decode HTML character
references (DuckDB has no such function); they state the result for pages
written without them, and unit tests cover decoding.
"""

from __future__ import annotations

INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2}|Z)$"
WALL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"

#: Parsed power readings on the fixed UTC-5 clock, floored to the hour.
BASE_ROWS_CTE = f"""
parsed AS (
  SELECT zone, row_id, Wind, Date, received_at, TRY_CAST(Date AS TIMESTAMPTZ) AS inst
  FROM power_readings
  WHERE regexp_matches(Date, '{INSTANT_PATTERN}')
),
base AS (
  SELECT zone, row_id, Wind, Date, received_at, inst,
         make_timestamp(CAST(floor((epoch_us(inst) - 18000000000) / 3600000000) AS BIGINT) * 3600000000) AS time
  FROM parsed WHERE inst IS NOT NULL
)"""

#: Nearest-neighbour repair of two readings sharing an hour after an empty hour.
REPAIRED_CTE = BASE_ROWS_CTE + """,
hs AS (
  SELECT zone, time, count(*) AS n, count(Wind) AS nw,
         min(row_id) AS lo_id, max(row_id) AS hi_id
  FROM base GROUP BY zone, time
),
hv AS (
  SELECT h.*, lo.Wind AS lo_w, hi.Wind AS hi_w
  FROM hs h
  JOIN base lo ON lo.row_id = h.lo_id
  JOIN base hi ON hi.row_id = h.hi_id
),
moves AS (
  SELECT c.zone, c.time,
         CASE WHEN abs(c.lo_w - a.lo_w) <= abs(c.hi_w - a.lo_w) THEN c.lo_id ELSE c.hi_id END AS move_id
  FROM hv c
  JOIN hv a ON a.zone = c.zone AND a.time = c.time - INTERVAL 2 HOUR AND a.n = 1 AND a.nw = 1
  WHERE c.n = 2 AND c.nw = 2
    AND NOT EXISTS (SELECT 1 FROM hs b WHERE b.zone = c.zone AND b.time = c.time - INTERVAL 1 HOUR)
),
repaired AS (
  SELECT b.zone, b.row_id,
         CASE WHEN m.move_id = b.row_id THEN b.time - INTERVAL 1 HOUR ELSE b.time END AS time,
         b.Wind, coalesce(m.move_id = b.row_id, false) AS moved
  FROM base b LEFT JOIN moves m ON m.zone = b.zone AND m.time = b.time
),
clean AS (
  SELECT zone, row_id, time, Wind, CAST(year(time) AS INTEGER) AS Year, strftime(time, '%m-%d') AS MonthDay
  FROM repaired
)"""

STUDY_SPINE = "SELECT unnest(generate_series(TIMESTAMP '2019-01-01 00:00:00', " \
              "TIMESTAMP '2023-12-31 23:00:00', INTERVAL 1 HOUR)) AS time"

CLEAN_POWER_SQL = "WITH " + REPAIRED_CTE + "\nSELECT zone, row_id, time, Wind, Year, MonthDay FROM clean"

REPAIR_NEAREST_SQL = "WITH " + REPAIRED_CTE + "\nSELECT zone, row_id, time, Wind, moved FROM repaired"

DISTINCT_YEARS_SQL = "WITH " + REPAIRED_CTE + "\nSELECT DISTINCT zone, Year FROM clean"

POWER_PERIOD_SLICE_SQL = "WITH " + REPAIRED_CTE + """
SELECT zone, row_id, time, Wind, Year, MonthDay FROM clean
WHERE time >= TIMESTAMP '2022-01-01 00:00:00' AND time < TIMESTAMP '2023-01-01 00:00:00'"""

POWER_PREVIEW_SQL = "WITH " + REPAIRED_CTE + """
SELECT zone, row_id, time, Wind, Year, MonthDay FROM clean
QUALIFY row_number() OVER (PARTITION BY zone ORDER BY time NULLS LAST, row_id) <= 5"""

PATCH_BY_ID_SQL = "WITH " + BASE_ROWS_CTE + """,
p AS (SELECT row_id, min(new_time) AS nt FROM time_patches GROUP BY row_id HAVING count(DISTINCT new_time) = 1),
t AS (SELECT b.zone, b.row_id, coalesce(p.nt, b.time) AS time, b.Wind, p.nt IS NOT NULL AS patched
      FROM base b LEFT JOIN p ON p.row_id = b.row_id)
SELECT zone, row_id, time, Wind, CAST(year(time) AS INTEGER) AS Year, strftime(time, '%m-%d') AS MonthDay, patched FROM t"""

DROP_IRREGULAR_DAYS_SQL = "WITH " + REPAIRED_CTE + """,
days AS (SELECT zone, CAST(time AS DATE) AS d FROM clean GROUP BY zone, CAST(time AS DATE)
         HAVING count(*) = 24 AND count(DISTINCT time) = 24)
SELECT c.zone, c.row_id, c.time, c.Wind, c.Year, c.MonthDay FROM clean c
JOIN days ON days.zone = c.zone AND days.d = CAST(c.time AS DATE)"""

REINDEX_SEQUENTIAL_SQL = "WITH " + REPAIRED_CTE + """,
g AS (SELECT *, row_number() OVER (PARTITION BY zone, Year ORDER BY time, row_id) - 1 AS k,
             count(*) OVER (PARTITION BY zone, Year) AS n,
             min(time) OVER (PARTITION BY zone, Year) AS t0, max(time) OVER (PARTITION BY zone, Year) AS t1
      FROM clean),
r AS (SELECT zone, row_id,
             CASE WHEN n = date_diff('hour', t0, t1) + 1 THEN t0 + to_hours(CAST(k AS BIGINT)) ELSE time END AS time,
             Wind FROM g)
SELECT zone, row_id, time, Wind, CAST(year(time) AS INTEGER) AS Year, strftime(time, '%m-%d') AS MonthDay FROM r"""

DEDUPE_INTERPOLATE_SQL = "WITH " + REPAIRED_CTE + """,
k AS (SELECT zone, row_id, time, Wind FROM clean
      QUALIFY row_number() OVER (PARTITION BY zone, time ORDER BY row_id) = 1),
f AS (SELECT a.zone, CAST(NULL AS BIGINT) AS row_id, a.time + INTERVAL 1 HOUR AS time, (a.Wind + b.Wind) / 2 AS Wind
      FROM k a JOIN k b ON b.zone = a.zone AND b.time = a.time + INTERVAL 2 HOUR
      WHERE NOT EXISTS (SELECT 1 FROM k c WHERE c.zone = a.zone AND c.time = a.time + INTERVAL 1 HOUR)),
u AS (SELECT *, false AS filled FROM k UNION ALL SELECT *, true AS filled FROM f)
SELECT zone, row_id, time, Wind, CAST(year(time) AS INTEGER) AS Year, strftime(time, '%m-%d') AS MonthDay, filled FROM u"""

HOURLY_SPINE_SQL = f"""
SELECT z.zone, s.time FROM (SELECT DISTINCT zone FROM power_readings) z CROSS JOIN ({STUDY_SPINE}) s"""

MISSING_HOURS_SQL = "WITH " + BASE_ROWS_CTE + f""",
s AS (SELECT z.zone, g.time FROM (SELECT DISTINCT zone FROM base) z CROSS JOIN ({STUDY_SPINE}) g)
SELECT zone, time FROM s EXCEPT SELECT zone, time FROM base"""

POWER_GAP_RUNS_SQL = "WITH " + BASE_ROWS_CTE + f""",
s AS (SELECT z.zone, g.time FROM (SELECT DISTINCT zone FROM base) z CROSS JOIN ({STUDY_SPINE}) g),
m AS (SELECT zone, time FROM s EXCEPT SELECT zone, time FROM base),
i AS (SELECT zone, time,
             CAST(epoch(time) / 3600 AS BIGINT) - row_number() OVER (PARTITION BY zone ORDER BY time) AS grp FROM m)
SELECT zone, min(time) AS gap_start, max(time) AS gap_end, count(*) AS hours FROM i GROUP BY zone, grp"""

AUDIT_COUNTS_SQL = "WITH " + BASE_ROWS_CTE + """,
h AS (SELECT zone, time, count(*) AS n FROM base
      WHERE time BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2023-12-31 23:00:00'
      GROUP BY zone, time)
SELECT zone, CAST(43824 AS BIGINT) AS slots, count(*) AS present_hours, 43824 - count(*) AS missing,
       count(*) FILTER (WHERE n > 1) AS duplicated_hours,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS duplicated_rows
FROM h GROUP BY zone"""

DUPLICATE_MEMBERS_SQL = "WITH " + BASE_ROWS_CTE + """,
d AS (SELECT zone, time, count(*) AS n FROM base GROUP BY zone, time HAVING count(*) > 1)
SELECT b.row_id, b.zone, b.time, b.Wind, d.n FROM base b JOIN d ON d.zone = b.zone AND d.time = b.time"""

DUPLICATE_CONTEXT_SQL = "WITH " + BASE_ROWS_CTE + """,
d AS (SELECT zone, time AS dup_time FROM base GROUP BY zone, time HAVING count(*) > 1)
SELECT d.zone, d.dup_time, b.row_id, b.time, b.Wind FROM d
JOIN base b ON b.zone = d.zone AND b.time BETWEEN d.dup_time - INTERVAL 2 HOUR AND d.dup_time + INTERVAL 1 HOUR"""

DUPLICATE_EXTRAS_SQL = """
SELECT row_id, zone, Date, Wind, first_row_id FROM (
  SELECT row_id, zone, Date, Wind, min(row_id) OVER (PARTITION BY zone, Date, Wind) AS first_row_id
  FROM power_readings) t
WHERE row_id > first_row_id"""

ROWS_PER_YEAR_SQL = """
WITH r AS (SELECT zone, year(TRY_STRPTIME(substr(Date, 1, 19), '%Y-%m-%dT%H:%M:%S')) AS Year
           FROM power_readings
           WHERE regexp_matches(Date, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}')),
z AS (SELECT DISTINCT zone FROM r WHERE Year IS NOT NULL),
y AS (SELECT unnest([2019, 2020, 2021, 2022, 2023]) AS Year)
SELECT z.zone, CAST(y.Year AS INTEGER) AS Year, count(r.zone) AS rows
FROM z CROSS JOIN y LEFT JOIN r ON r.zone = z.zone AND r.Year = y.Year
GROUP BY z.zone, y.Year"""

DISTINCT_OFFSETS_SQL = """
SELECT zone, nullif(regexp_extract(Date, '([+-]\\d{2}:\\d{2}|Z)$', 1), '') AS "offset", count(*) AS rows
FROM power_readings GROUP BY ALL"""

POWER_QUALITY_BY_YEAR_SQL = "WITH " + BASE_ROWS_CTE + """,
h AS (SELECT zone, CAST(year(time) AS INTEGER) AS Year, time, count(*) AS n FROM base
      WHERE year(time) BETWEEN 2019 AND 2023 GROUP BY ALL),
a AS (SELECT zone, Year, sum(n) AS rows, count(*) FILTER (WHERE n > 1) AS dup, count(*) AS present
      FROM h GROUP BY zone, Year),
y AS (SELECT unnest([2019, 2020, 2021, 2022, 2023]) AS Year)
SELECT z.zone, CAST(y.Year AS INTEGER) AS Year, CAST(coalesce(a.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(a.dup, 0) AS BIGINT) AS duplicated_hours,
       CAST((CASE WHEN y.Year % 4 = 0 THEN 8784 ELSE 8760 END) - coalesce(a.present, 0) AS BIGINT) AS missing
FROM (SELECT DISTINCT zone FROM base) z CROSS JOIN y LEFT JOIN a ON a.zone = z.zone AND a.Year = y.Year"""

#: Clock-change days of 2019-2023: second Sunday of March, first Sunday of November.
CLOCK_CHANGE_DAYS = ["2019-03-10", "2019-11-03", "2020-03-08", "2020-11-01", "2021-03-14",
                     "2021-11-07", "2022-03-13", "2022-11-06", "2023-03-12", "2023-11-05"]

DST_ANOMALY_REPORT_SQL = "WITH " + BASE_ROWS_CTE + """,
d AS (SELECT unnest([""" + ", ".join(f"DATE '{d}'" for d in CLOCK_CHANGE_DAYS) + """]) AS day),
h AS (SELECT zone, CAST(time AS DATE) AS day, time, count(*) AS n FROM base GROUP BY ALL),
a AS (SELECT zone, day, count(*) AS present, count(*) FILTER (WHERE n > 1) AS dup FROM h
      WHERE day IN (SELECT day FROM d) GROUP BY zone, day),
j AS (SELECT z.zone, d.day, CAST(24 - coalesce(a.present, 0) AS BIGINT) AS hours_missing,
             CAST(coalesce(a.dup, 0) AS BIGINT) AS hours_duplicated
      FROM (SELECT DISTINCT zone FROM base) z CROSS JOIN d LEFT JOIN a ON a.zone = z.zone AND a.day = d.day)
SELECT zone, day, hours_missing, hours_duplicated,
       CASE WHEN hours_missing > 0 AND hours_duplicated > 0 THEN 'gap_and_duplicate'
            WHEN hours_missing > 0 THEN 'gap' WHEN hours_duplicated > 0 THEN 'duplicate' ELSE 'clean' END AS pattern
FROM j"""

LATE_READING_REPORT_SQL = "WITH " + BASE_ROWS_CTE + """,
l AS (SELECT row_id, zone, Date, received_at,
             CAST(floor((epoch_us(received_at) - epoch_us(inst)) / 1000000) AS BIGINT) AS lag_seconds FROM base)
SELECT * FROM l WHERE lag_seconds > 86400"""

ZONE_HOURLY_PROFILE_SQL = "WITH " + REPAIRED_CTE + """
SELECT zone, CAST(month(time) AS INTEGER) AS month, CAST(hour(time) AS INTEGER) AS hour,
       count(Wind) AS readings, avg(Wind) AS mean_wind, max(Wind) AS max_wind
FROM clean GROUP BY ALL"""

MONTHLY_POWER_SUMMARY_SQL = "WITH " + REPAIRED_CTE + """
SELECT zone, CAST(date_trunc('month', time) AS DATE) AS month_start, count(*) AS rows, sum(Wind) AS energy_mwh,
       min(Wind) AS min_wind, max(Wind) AS max_wind, count(*) FILTER (WHERE Wind IS NULL) AS null_wind
FROM clean GROUP BY ALL"""

#: Shares of readings up to every value, compared between a year and all others.
YEAR_CONSISTENCY_REPORT_SQL = "WITH " + REPAIRED_CTE + """,
w AS (SELECT zone, Year, CAST(quarter(time) AS INTEGER) AS Quarter, Wind FROM clean WHERE Wind IS NOT NULL AND NOT isnan(Wind)),
years AS (SELECT DISTINCT zone, Year, Quarter FROM w),
means AS (
  SELECT y.zone, y.Year, y.Quarter,
         count(*) FILTER (w.Year = y.Year) AS readings, avg(w.Wind) FILTER (w.Year = y.Year) AS mean_wind,
         count(*) FILTER (w.Year <> y.Year) AS other_readings, avg(w.Wind) FILTER (w.Year <> y.Year) AS other_mean
  FROM years y JOIN w USING (zone, Quarter) GROUP BY ALL
),
per_value AS (SELECT zone, Quarter, Year, Wind, count(*) AS n FROM w GROUP BY ALL),
grid AS (
  SELECT y.zone, y.Year, y.Quarter, v.Wind, sum(v.n) FILTER (v.Year = y.Year) AS own, sum(v.n) FILTER (v.Year <> y.Year) AS other
  FROM years y JOIN per_value v USING (zone, Quarter) GROUP BY ALL
),
shares AS (
  SELECT zone, Year, Quarter, sum(own) OVER up / sum(own) OVER everything AS own, sum(other) OVER up / sum(other) OVER everything AS other
  FROM grid
  WINDOW up AS (PARTITION BY zone, Year, Quarter ORDER BY Wind), everything AS (PARTITION BY zone, Year, Quarter)
)
SELECT m.*, d.distance FROM means m JOIN (
  SELECT zone, Year, Quarter, max(abs(coalesce(own, 0) - CASE WHEN other IS NULL AND m2.other_readings > 0 THEN 0 ELSE other END)) AS distance
  FROM shares JOIN means m2 USING (zone, Year, Quarter) GROUP BY ALL) d USING (zone, Year, Quarter)"""

_TREND_ROWS = BASE_ROWS_CTE + """,
w AS (SELECT zone, row_id, Wind, inst, TRY_STRPTIME(substr(Date, 1, 19), '%Y-%m-%dT%H:%M:%S') AS wall FROM base)"""

TREND_SERIES_SQL = "WITH " + _TREND_ROWS + """,
p AS (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY inst, row_id) - 1 AS pos,
             count(*) OVER (PARTITION BY zone) AS n FROM w)
SELECT zone, pos, row_id, wall AS time, Wind FROM p WHERE pos % 200 = 0 AND pos < n - 1"""

YEARLY_OVERLAY_SQL = "WITH " + _TREND_ROWS + """,
y AS (SELECT *, CAST(year(wall) AS INTEGER) AS Year FROM w WHERE year(wall) <> 2020),
p AS (SELECT *, row_number() OVER (PARTITION BY zone, Year ORDER BY inst, row_id) - 1 AS pos,
             count(*) OVER (PARTITION BY zone, Year) AS n FROM y)
SELECT zone, Year, pos, row_id, strftime(wall, '%m-%d') AS MonthDay, Wind FROM p WHERE pos % 400 = 0 AND pos < n - 1"""

QUARTERLY_OVERLAY_SQL = "WITH " + _TREND_ROWS + """,
y AS (SELECT *, CAST(year(wall) AS INTEGER) AS Year, CAST(quarter(wall) AS INTEGER) AS Quarter
      FROM w WHERE year(wall) <> 2020),
p AS (SELECT *, row_number() OVER (PARTITION BY zone, Year, Quarter ORDER BY inst, row_id) - 1 AS pos,
             count(*) OVER (PARTITION BY zone, Year, Quarter) AS n FROM y)
SELECT zone, Year, Quarter, pos, row_id, strftime(wall, '%m-%d') AS MonthDay, Wind
FROM p WHERE pos % 200 = 0 AND pos < n - 1"""

POWER_STREAM_UPSERT_SQL = "WITH " + BASE_ROWS_CTE + """
SELECT zone, time, row_id, Wind, received_at FROM base
QUALIFY row_number() OVER (PARTITION BY zone, time ORDER BY received_at DESC NULLS LAST, row_id DESC) = 1"""

POWER_STREAM_DAILY_COUNTS_SQL = "WITH " + BASE_ROWS_CTE + """,
d AS (SELECT zone, CAST(time AS DATE) AS day, received_at FROM base)
SELECT zone, day,
       count(*) FILTER (WHERE epoch_us(received_at) <= epoch_us(CAST(day AS TIMESTAMP)) + 86400000000 + 172800000000)
         AS readings,
       count(*) - count(*) FILTER (WHERE epoch_us(received_at) <= epoch_us(CAST(day AS TIMESTAMP))
         + 86400000000 + 172800000000) AS late
FROM d GROUP BY zone, day"""

_WEATHER_PARSED = f"""
p AS (SELECT *, CASE WHEN regexp_matches(time, '{WALL_PATTERN}') THEN TRY_STRPTIME(time, '%Y-%m-%dT%H:%M') END AS t
      FROM site_weather)"""

WEATHER_QUALITY_REPORT_SQL = f"""
WITH c AS (SELECT ordinal, time, temperature_2m, relative_humidity_2m, wind_speed_10m, wind_direction_10m, location,
                  count(*) AS copies FROM site_weather GROUP BY ALL),
f AS (SELECT location, copies,
             NOT coalesce(regexp_matches(time, '{WALL_PATTERN}') AND TRY_STRPTIME(time, '%Y-%m-%dT%H:%M') IS NOT NULL,
                          false) AS bad,
             (temperature_2m IS NULL OR relative_humidity_2m IS NULL OR wind_speed_10m IS NULL
              OR wind_direction_10m IS NULL) AS nm,
             coalesce(relative_humidity_2m < 0 OR relative_humidity_2m > 100
                      OR wind_direction_10m < 0 OR wind_direction_10m > 360, false) AS oor
      FROM c)
SELECT location, CAST(sum(copies) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN bad THEN copies ELSE 0 END) AS BIGINT) AS bad_time,
       CAST(sum(CASE WHEN nm THEN copies ELSE 0 END) AS BIGINT) AS null_measure_rows,
       CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN oor THEN copies ELSE 0 END) AS BIGINT) AS out_of_range,
       count(*) FILTER (WHERE NOT (bad OR nm OR oor)) AS good_rows
FROM f GROUP BY location"""

WEATHER_DUPLICATE_KEYS_SQL = """
SELECT location, time, count(*) AS rows, count(DISTINCT ordinal) AS ordinals,
       count(DISTINCT {'o': ordinal, 'a': temperature_2m, 'b': relative_humidity_2m,
                       'c': wind_speed_10m, 'd': wind_direction_10m}) = 1 AS identical
FROM site_weather GROUP BY location, time HAVING count(*) > 1"""

WEATHER_DAILY_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT ordinal, time, temperature_2m, relative_humidity_2m, wind_speed_10m, wind_direction_10m,
                           location FROM site_weather),
p AS (SELECT *, CASE WHEN regexp_matches(time, '{WALL_PATTERN}') THEN TRY_STRPTIME(time, '%Y-%m-%dT%H:%M') END AS t
      FROM d)
SELECT location, CAST(t AS DATE) AS day, count(*) AS hours, min(temperature_2m) AS min_temp,
       max(temperature_2m) AS max_temp, avg(wind_speed_10m) AS mean_wind_speed
FROM p WHERE t IS NOT NULL GROUP BY ALL"""

SITE_WEATHER_COVERAGE_SQL = "WITH " + _WEATHER_PARSED + """,
a AS (SELECT location, min(t) AS first_time, max(t) AS last_time, count(DISTINCT t) AS distinct_hours
      FROM p WHERE t IS NOT NULL GROUP BY location)
SELECT location, first_time, last_time, distinct_hours,
       CAST(date_diff('hour', first_time, last_time) + 1 AS BIGINT) AS expected_hours,
       CAST(greatest(date_diff('hour', first_time, last_time) + 1 - distinct_hours, 0) AS BIGINT) AS missing_hours
FROM a"""

WEATHER_TREND_SERIES_SQL = "WITH " + _WEATHER_PARSED + """,
q AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY t, ordinal, time,
                                   temperature_2m NULLS FIRST, relative_humidity_2m NULLS FIRST,
                                   wind_speed_10m NULLS FIRST, wind_direction_10m NULLS FIRST) - 1 AS pos,
             count(*) OVER (PARTITION BY location) AS n
      FROM p WHERE t IS NOT NULL)
SELECT location, pos, t AS time, ordinal, temperature_2m, wind_speed_10m FROM q WHERE pos % 200 = 0 AND pos < n - 1"""

SITE_WEATHER_EXPORT_SQL = "SELECT location, count(*) AS rows FROM site_weather GROUP BY location"

#: Per-site CSV files lose nothing: every row of every site reads back, none bad.
SITE_WEATHER_CSV_CHECK_SQL = """
SELECT location, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS bad_rows, true AS same_values
FROM site_weather GROUP BY location"""

_TRIAGE_CTE = """
c AS (SELECT location, latitude, longitude, start_date, end_date, attempt, status, retry_after, body
      FROM weather_responses WHERE attempt BETWEEN 1 AND 5
      QUALIFY row_number() OVER (PARTITION BY location, latitude, longitude, start_date, end_date, attempt
                                 ORDER BY request_id) = 1),
w AS (SELECT *, min(attempt) FILTER (WHERE status <> 429)
                  OVER (PARTITION BY location, latitude, longitude, start_date, end_date) AS dec
      FROM c),
g AS (SELECT location, latitude, longitude, start_date, end_date, any_value(dec) AS dec, count(*) AS cnt,
             coalesce(sum(coalesce(retry_after, 10)) FILTER (WHERE status = 429 AND (dec IS NULL OR attempt < dec)), 0)
               AS wait
      FROM w GROUP BY location, latitude, longitude, start_date, end_date),
triage AS (
  SELECT g.location, g.latitude, g.longitude, g.start_date, g.end_date,
         CASE WHEN g.dec IS NULL THEN 'exhausted' WHEN x.status = 200 THEN 'ok' ELSE 'failed' END AS outcome,
         CAST(CASE WHEN g.dec IS NULL THEN g.cnt ELSE g.dec END AS INTEGER) AS attempts,
         CAST(g.wait AS BIGINT) AS wait_seconds,
         CASE WHEN x.status = 200 THEN x.body END AS body
  FROM g LEFT JOIN c x
    ON x.location IS NOT DISTINCT FROM g.location AND x.latitude = g.latitude AND x.longitude = g.longitude
   AND x.start_date = g.start_date AND x.end_date = g.end_date AND x.attempt = g.dec)"""

RESPONSE_TRIAGE_SQL = "WITH " + _TRIAGE_CTE + "\nSELECT * FROM triage"

RESPONSE_WAIT_SUMMARY_SQL = "WITH " + _TRIAGE_CTE + """,
f AS (SELECT location, latitude, longitude, start_date, end_date,
             CAST(TIMESTAMP '1970-01-01 00:00:00'
                  + to_days(CAST(floor(epoch(min(received_at)) / 86400) AS INTEGER)) AS DATE) AS day
      FROM weather_responses GROUP BY location, latitude, longitude, start_date, end_date)
SELECT f.day, t.outcome, count(*) AS requests, CAST(sum(t.wait_seconds) AS BIGINT) AS wait_seconds
FROM triage t JOIN f
  ON f.location IS NOT DISTINCT FROM t.location AND f.latitude = t.latitude AND f.longitude = t.longitude
 AND f.start_date = t.start_date AND f.end_date = t.end_date
GROUP BY f.day, t.outcome"""


_DECODED_CTE = _TRIAGE_CTE + f""",
ok AS (SELECT * FROM triage WHERE outcome = 'ok' AND body IS NOT NULL AND json_valid(body)),
arrs AS (SELECT location, latitude, longitude, start_date,
             TRY_CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) AS t,
             TRY_CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) AS a,
             TRY_CAST(json_extract(body, '$.hourly.relative_humidity_2m') AS DOUBLE[]) AS b,
             TRY_CAST(json_extract(body, '$.hourly.wind_speed_10m') AS DOUBLE[]) AS c,
             TRY_CAST(json_extract(body, '$.hourly.wind_direction_10m') AS DOUBLE[]) AS d
      FROM ok),
whole AS (SELECT * FROM arrs WHERE t IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL
        AND len(t) = len(a) AND len(t) = len(b) AND len(t) = len(c) AND len(t) = len(d)),
pos AS (SELECT whole.*, unnest(generate_series(1, len(t))) AS i FROM whole WHERE len(t) > 0),
decoded AS (
  SELECT location, latitude, longitude, start_date, CAST(i - 1 AS BIGINT) AS ordinal,
         CASE WHEN regexp_matches(t[i], '{WALL_PATTERN}') THEN TRY_STRPTIME(t[i], '%Y-%m-%dT%H:%M') END AS time,
         a[i] AS temperature_2m, b[i] AS relative_humidity_2m, c[i] AS wind_speed_10m, d[i] AS wind_direction_10m
  FROM pos)"""

WEATHER_PAYLOAD_DECODE_SQL = "WITH " + _DECODED_CTE + """
SELECT location, latitude, longitude, ordinal, time, temperature_2m, relative_humidity_2m, wind_speed_10m,
       wind_direction_10m FROM decoded"""

WEATHER_INGEST_SQL = "WITH " + _DECODED_CTE + """,
fresh AS (SELECT ordinal, strftime(time, '%Y-%m-%dT%H:%M') AS time, temperature_2m, relative_humidity_2m,
                 wind_speed_10m, wind_direction_10m, location
          FROM decoded WHERE location IS NOT NULL AND time IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY location, strftime(time, '%Y-%m-%dT%H:%M')
                                     ORDER BY start_date DESC, ordinal DESC) = 1)
SELECT ordinal, time, temperature_2m, relative_humidity_2m, wind_speed_10m, wind_direction_10m, location
FROM site_weather s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.location = s.location AND f.time = s.time)
UNION ALL
SELECT * FROM fresh"""


_SPACE = "[\\s\\x{00A0}]"
_NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _class_value(word: str, label: str) -> str:
    cls = ("CASE WHEN contains(x, 'Capacity') THEN 'capacity' WHEN contains(x, 'Status') THEN 'status' "
           "WHEN contains(x, 'commissioning') THEN 'commissioning' WHEN contains(x, 'Region') THEN 'region' "
           "WHEN contains(x, 'Type') THEN 'type' END")
    line = f"list_filter(lines, lambda x: ({cls}) = '{word}')[-1]"
    head = label.rstrip()
    no_label = f"regexp_replace({line}, '^{_SPACE}*{head}{_SPACE}*', '')"
    return f"regexp_replace({no_label}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


#: Site catalog from each url's latest fetch (pages without character references).
CATALOG_CTE = f"""
latest AS (SELECT * FROM listing_pages
           QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1),
cleaned AS (SELECT page_id,
                   regexp_replace(html, '(?is)<script\\b.*?</script\\s*>|<style\\b.*?</style\\s*>|<!--.*?-->', '', 'g')
                     AS html
            FROM latest),
parts AS (SELECT page_id, html, string_split_regex(html, '(?i)<h2') AS arr FROM cleaned),
chunks AS (SELECT page_id, i - 2 AS item_pos, arr[i] AS chunk
           FROM (SELECT page_id, arr, unnest(generate_series(2, len(arr))) AS i FROM parts WHERE len(arr) > 1)),
items AS (
  SELECT page_id, CAST(item_pos AS INTEGER) AS item_pos,
         regexp_replace(regexp_extract(chunk, '(?is)^[^>]*>(.*?)</h2\\s*>', 1), '<[^>]*>', '', 'g') AS name,
         list_transform(
           regexp_extract_all(regexp_extract(regexp_extract(chunk, '(?is)</h2\\s*>(.*)$', 1),
                                             '(?is)<ul\\b[^>]*>(.*?)</ul\\s*>', 1),
                              '(?is)<li\\b[^>]*>(.*?)</li\\s*>', 1),
           lambda x: regexp_replace(x, '<[^>]*>', '', 'g')) AS lines
  FROM chunks),
typed AS (
  SELECT page_id, item_pos, name,
         {_class_value('type', 'Type of project: ')} AS project_type,
         {_class_value('capacity', 'Capacity: ')} AS capacity,
         {_class_value('region', 'Region: ')} AS region,
         {_class_value('status', 'Status: ')} AS status,
         {_class_value('commissioning', 'Date of commissioning: ')} AS commissioning_date
  FROM items),
tags AS (SELECT page_id, unnest(regexp_extract_all(html, '(?is)<marker\\b[^>]*>')) AS tag FROM cleaned),
markers AS (
  SELECT page_id,
         CASE WHEN regexp_matches(tag, '(?is)\\btitle\\s*=\\s*"') THEN regexp_extract(tag, '(?is)\\btitle\\s*=\\s*"([^"]*)"', 1) END
           AS title,
         string_split(regexp_replace(regexp_extract(tag, '(?is)\\bposition\\s*=\\s*"([^"]*)"', 1), '[\\[\\]]', '', 'g'), ',')
           AS pos
  FROM tags),
coords AS (
  SELECT page_id, title,
         CASE WHEN regexp_matches(trim(pos[1]), '{_NUMBER}') THEN TRY_CAST(trim(pos[1]) AS DOUBLE) END AS latitude,
         CASE WHEN len(pos) >= 2 AND regexp_matches(trim(pos[2]), '{_NUMBER}') THEN TRY_CAST(trim(pos[2]) AS DOUBLE) END
           AS longitude
  FROM markers),
catalog AS (
  SELECT t.page_id, t.item_pos, t.name, t.project_type,
         CASE WHEN regexp_matches(regexp_replace(replace(t.capacity, 'MW', ''), '{_SPACE}', '', 'g'), '{_NUMBER}')
              THEN TRY_CAST(regexp_replace(replace(t.capacity, 'MW', ''), '{_SPACE}', '', 'g') AS DOUBLE) END AS capacity_MW,
         t.region, t.status, t.commissioning_date, c.latitude, c.longitude
  FROM typed t JOIN coords c ON c.page_id = t.page_id AND c.title = t.name
  WHERE t.project_type = 'Wind farm'),
active AS (
  SELECT name, CAST(row_number() OVER (ORDER BY page_id, item_pos, name, latitude, longitude) AS INTEGER) AS labels,
         page_id, item_pos, project_type, capacity_MW, region, status, commissioning_date, latitude, longitude
  FROM catalog WHERE status IS DISTINCT FROM 'Planned')"""

SITE_CATALOG_SQL = "WITH " + CATALOG_CTE + "\nSELECT * FROM catalog"

ACTIVE_SITES_SQL = "WITH " + CATALOG_CTE + "\nSELECT * FROM active"

CAPACITY_BY_REGION_SQL = "WITH " + CATALOG_CTE + """
SELECT region, count(*) AS sites, sum(capacity_MW) AS capacity_mw,
       count(*) FILTER (WHERE capacity_MW IS NULL) AS unknown_capacity
FROM active GROUP BY region"""

ACTIVE_SITE_WEATHER_SQL = "WITH " + CATALOG_CTE + """
SELECT s.*, a.labels FROM site_weather s JOIN active a ON a.name = s.location"""

_WIDE_CTE = CATALOG_CTE + f""",
w AS (SELECT s.ordinal, TRY_STRPTIME(s.time, '%Y-%m-%dT%H:%M') AS t, s.temperature_2m, s.relative_humidity_2m,
             s.wind_speed_10m, s.wind_direction_10m, a.labels
      FROM site_weather s JOIN active a ON a.name = s.location
      WHERE regexp_matches(s.time, '{WALL_PATTERN}')),
wy AS (SELECT * FROM w WHERE t IS NOT NULL AND NOT (t >= TIMESTAMP '2024-01-01' AND t < TIMESTAMP '2025-01-01')),
ps AS (SELECT ordinal, t, labels, count(*) AS n, max(temperature_2m) AS a, max(relative_humidity_2m) AS b,
              max(wind_speed_10m) AS c, max(wind_direction_10m) AS d
       FROM wy GROUP BY ordinal, t, labels),
site_count AS (SELECT count(DISTINCT labels) AS s FROM ps),
wide AS (
  SELECT ordinal, t AS time,
         list({{'labels': labels, 'temperature_2m': a, 'relative_humidity_2m': b, 'wind_speed_10m': c,
                'wind_direction_10m': d}} ORDER BY labels) AS sites
  FROM ps GROUP BY ordinal, t
  HAVING count(*) FILTER (WHERE n = 1) = (SELECT s FROM site_count) AND count(*) FILTER (WHERE n > 1) = 0)"""

WIDE_WEATHER_SQL = "WITH " + _WIDE_CTE + "\nSELECT * FROM wide"

ALIGNMENT_GAPS_SQL = "WITH " + _WIDE_CTE + """,
all_labels AS (SELECT list(DISTINCT labels ORDER BY labels) AS l FROM ps)
SELECT ordinal, t AS time, count(*) FILTER (WHERE n = 1) AS sites_present, count(*) FILTER (WHERE n > 1) AS sites_repeated,
       list_sort(list_filter((SELECT l FROM all_labels), lambda x: NOT list_contains(list(labels), x))) AS missing_labels
FROM ps GROUP BY ordinal, t
HAVING count(*) FILTER (WHERE n = 1) <> (SELECT s FROM site_count) OR count(*) FILTER (WHERE n > 1) > 0"""

TRAINING_TABLE_SQL = "WITH " + _WIDE_CTE + ", " + REPAIRED_CTE + """
SELECT wide.ordinal, wide.time, wide.sites, clean.zone, clean.Wind, clean.Year, clean.MonthDay
FROM wide JOIN clean ON clean.time = wide.time
WHERE NOT (clean.time >= TIMESTAMP '2023-01-01' AND clean.time < TIMESTAMP '2024-01-01')"""


TESTING_TABLE_SQL = "WITH " + _WIDE_CTE + ", " + REPAIRED_CTE + """,
hold AS (SELECT * FROM clean WHERE time >= TIMESTAMP '2023-01-01' AND time < TIMESTAMP '2024-01-01'),
regular AS (SELECT zone, CAST(time AS DATE) AS d FROM hold GROUP BY zone, CAST(time AS DATE)
            HAVING count(*) = 24 AND count(DISTINCT time) = 24),
fixed AS (SELECT h.* FROM hold h JOIN regular r ON r.zone = h.zone AND r.d = CAST(h.time AS DATE))
SELECT wide.ordinal, wide.time, wide.sites, fixed.zone, fixed.Wind, fixed.Year, fixed.MonthDay
FROM wide JOIN fixed ON fixed.time = wide.time"""

MISSING_SITE_REPORT_SQL = "WITH " + CATALOG_CTE + """
SELECT name, labels FROM active a WHERE NOT EXISTS (SELECT 1 FROM site_weather s WHERE s.location = a.name)"""

_PLAN_CTE = CATALOG_CTE + """,
plan AS (
  SELECT name AS location, latitude, longitude, '2019-01-01' AS start_date, '2024-12-31' AS end_date,
         ['temperature_2m', 'relative_humidity_2m', 'wind_speed_10m', 'wind_direction_10m'] AS measures,
         'auto' AS timezone
  FROM (SELECT *, count(*) OVER (PARTITION BY name) AS copies FROM catalog)
  WHERE copies = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL)"""

WEATHER_REQUEST_PLAN_SQL = "WITH " + _PLAN_CTE + "\nSELECT * FROM plan"

PENDING_WEATHER_REQUESTS_SQL = "WITH " + _PLAN_CTE + ", " + _DECODED_CTE + """
SELECT * FROM plan p WHERE NOT EXISTS (SELECT 1 FROM decoded d WHERE d.location = p.location)"""

WIND_SPEED_POWER_CORRELATION_SQL = "WITH " + _WIDE_CTE + ", " + REPAIRED_CTE + """,
train AS (SELECT wide.sites, clean.zone, clean.Wind FROM wide JOIN clean ON clean.time = wide.time
          WHERE NOT (clean.time >= TIMESTAMP '2023-01-01' AND clean.time < TIMESTAMP '2024-01-01')),
long AS (SELECT zone, Wind AS y, unnest(sites) AS s FROM train),
pairs AS (SELECT s.labels AS labels, zone, s.wind_speed_10m AS x, y FROM long
          WHERE s.wind_speed_10m IS NOT NULL AND y IS NOT NULL)
SELECT labels, zone, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND min(x) <> max(x) AND min(y) <> max(y) THEN corr(x, y) END AS r
FROM pairs GROUP BY labels, zone"""


#: Site wind speed at hour t against zone power at hour t + lag, each side averaged per key and hour first.
WEATHER_POWER_LAG_CORRELATION_SQL = "WITH " + _WIDE_CTE + ", " + REPAIRED_CTE + """,
xs AS (SELECT s.labels AS labels, time, avg(s.wind_speed_10m) AS x
       FROM (SELECT time, unnest(sites) AS s FROM wide) WHERE s.wind_speed_10m IS NOT NULL GROUP BY 1, 2),
ys AS (SELECT zone, time, avg(Wind) AS y FROM clean WHERE Wind IS NOT NULL GROUP BY 1, 2),
lags AS (SELECT CAST(unnest([-3, -2, -1, 0, 1, 2, 3]) AS INTEGER) AS l),
pairs AS (SELECT xs.labels, ys.zone, lags.l, xs.x, ys.y FROM xs, lags, ys
          WHERE ys.time = xs.time + lags.l * INTERVAL 1 HOUR)
SELECT labels, zone, l AS "lag", count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND min(x) <> max(x) AND min(y) <> max(y) THEN corr(x, y) END AS r
FROM pairs GROUP BY labels, zone, l"""


#: The best lag per site and zone: highest r, then smallest |lag|, then the earlier lag.
WEATHER_CLOCK_OFFSETS_SQL = """
SELECT labels, zone, best_lag, best_r, r_at_zero FROM (
  SELECT labels, zone, "lag" AS best_lag, r AS best_r,
         max(CASE WHEN "lag" = 0 THEN r END) OVER (PARTITION BY labels, zone) AS r_at_zero,
         row_number() OVER (PARTITION BY labels, zone ORDER BY r DESC, abs("lag"), "lag") AS k
  FROM (""" + WEATHER_POWER_LAG_CORRELATION_SQL + """) lagged
  WHERE r IS NOT NULL) ranked
WHERE k = 1"""


_ALL_FETCHES_CTE = CATALOG_CTE.replace("FROM latest),", "FROM listing_pages),", 1)

LISTING_ITEMS_SQL = "WITH " + _ALL_FETCHES_CTE + """
SELECT page_id, item_pos, name, lines AS properties FROM items"""

MAP_MARKERS_SQL = "WITH " + _ALL_FETCHES_CTE + f""",
tag_lists AS (SELECT page_id, regexp_extract_all(html, '(?is)<marker\\b[^>]*>') AS l FROM cleaned),
numbered AS (SELECT page_id, CAST(i - 1 AS INTEGER) AS marker_pos, l[i] AS tag
             FROM (SELECT page_id, l, unnest(generate_series(1, len(l))) AS i FROM tag_lists WHERE len(l) > 0)),
attrs AS (
  SELECT page_id, marker_pos,
         CASE WHEN regexp_matches(tag, '(?is)\\btitle\\s*=\\s*"') THEN regexp_extract(tag, '(?is)\\btitle\\s*=\\s*"([^"]*)"', 1) END
           AS title,
         CASE WHEN regexp_matches(tag, '(?is)\\bposition\\s*=\\s*"')
              THEN regexp_extract(tag, '(?is)\\bposition\\s*=\\s*"([^"]*)"', 1) END AS position
  FROM numbered),
parts2 AS (SELECT *, string_split(regexp_replace(position, '[\\[\\]]', '', 'g'), ',') AS pos FROM attrs)
SELECT page_id, marker_pos, title, position,
       CASE WHEN regexp_matches(trim(pos[1]), '{_NUMBER}') THEN TRY_CAST(trim(pos[1]) AS DOUBLE) END AS latitude,
       CASE WHEN len(pos) >= 2 AND regexp_matches(trim(pos[2]), '{_NUMBER}') THEN TRY_CAST(trim(pos[2]) AS DOUBLE) END
         AS longitude
FROM parts2"""


def _compat_value(word: str, label: str) -> str:
    cls = ("CASE WHEN contains(x, 'Capacity') THEN 'capacity' WHEN contains(x, 'Status') THEN 'status' "
           "WHEN contains(x, 'commissioning') THEN 'commissioning' WHEN contains(x, 'Region') THEN 'region' "
           "WHEN contains(x, 'Type') THEN 'type' END")
    line = f"list_filter(lines, lambda x: ({cls}) = '{word}')[-1]"
    value = f"trim({line}, '{label}')"
    return f"trim({value}, 'MW')" if word == "capacity" else value


_CARRY = "OVER (PARTITION BY page_id ORDER BY item_pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

SITE_CATALOG_COMPAT_SQL = "WITH " + CATALOG_CTE.split(",\ntyped AS")[0] + f""",
raw AS (
  SELECT page_id, item_pos, name,
         {_compat_value('type', 'Type of project: ')} AS project_type,
         {_compat_value('capacity', 'Capacity: ')} AS capacity,
         {_compat_value('region', 'Region: ')} AS region,
         {_compat_value('status', 'Status: ')} AS status,
         {_compat_value('commissioning', 'Date of commissioning: ')} AS commissioning_date
  FROM items),
typed AS (
  SELECT page_id, item_pos, name,
         last_value(project_type IGNORE NULLS) {_CARRY} AS project_type,
         last_value(capacity IGNORE NULLS) {_CARRY} AS capacity,
         last_value(region IGNORE NULLS) {_CARRY} AS region,
         last_value(status IGNORE NULLS) {_CARRY} AS status,
         last_value(commissioning_date IGNORE NULLS) {_CARRY} AS commissioning_date
  FROM raw),""" + CATALOG_CTE.split("FROM items),", 1)[1].split(",\nactive AS")[0] + """
SELECT * FROM catalog"""


def all_sql() -> dict[str, str]:
    """Job name -> reference SQL."""
    return {
        "clean_power": CLEAN_POWER_SQL,
        "repair_nearest": REPAIR_NEAREST_SQL,
        "distinct_years": DISTINCT_YEARS_SQL,
        "power_period_slice": POWER_PERIOD_SLICE_SQL,
        "power_preview": POWER_PREVIEW_SQL,
        "patch_by_id": PATCH_BY_ID_SQL,
        "drop_irregular_days": DROP_IRREGULAR_DAYS_SQL,
        "reindex_sequential": REINDEX_SEQUENTIAL_SQL,
        "dedupe_interpolate": DEDUPE_INTERPOLATE_SQL,
        "hourly_spine": HOURLY_SPINE_SQL,
        "missing_hours": MISSING_HOURS_SQL,
        "power_gap_runs": POWER_GAP_RUNS_SQL,
        "audit_counts": AUDIT_COUNTS_SQL,
        "duplicate_members": DUPLICATE_MEMBERS_SQL,
        "duplicate_context": DUPLICATE_CONTEXT_SQL,
        "duplicate_extras": DUPLICATE_EXTRAS_SQL,
        "rows_per_year": ROWS_PER_YEAR_SQL,
        "distinct_offsets": DISTINCT_OFFSETS_SQL,
        "power_quality_by_year": POWER_QUALITY_BY_YEAR_SQL,
        "dst_anomaly_report": DST_ANOMALY_REPORT_SQL,
        "late_reading_report": LATE_READING_REPORT_SQL,
        "zone_hourly_profile": ZONE_HOURLY_PROFILE_SQL,
        "monthly_power_summary": MONTHLY_POWER_SUMMARY_SQL,
        "year_consistency_report": YEAR_CONSISTENCY_REPORT_SQL,
        "trend_series": TREND_SERIES_SQL,
        "yearly_overlay": YEARLY_OVERLAY_SQL,
        "quarterly_overlay": QUARTERLY_OVERLAY_SQL,
        "power_stream_upsert": POWER_STREAM_UPSERT_SQL,
        "power_stream_daily_counts": POWER_STREAM_DAILY_COUNTS_SQL,
        "weather_quality_report": WEATHER_QUALITY_REPORT_SQL,
        "weather_duplicate_keys": WEATHER_DUPLICATE_KEYS_SQL,
        "weather_daily_summary": WEATHER_DAILY_SUMMARY_SQL,
        "site_weather_coverage": SITE_WEATHER_COVERAGE_SQL,
        "weather_trend_series": WEATHER_TREND_SERIES_SQL,
        "site_weather_export": SITE_WEATHER_EXPORT_SQL,
        "site_weather_csv_check": SITE_WEATHER_CSV_CHECK_SQL,
        "response_triage": RESPONSE_TRIAGE_SQL,
        "response_wait_summary": RESPONSE_WAIT_SUMMARY_SQL,
        "weather_payload_decode": WEATHER_PAYLOAD_DECODE_SQL,
        "weather_ingest": WEATHER_INGEST_SQL,
        "site_catalog": SITE_CATALOG_SQL,
        "active_sites": ACTIVE_SITES_SQL,
        "capacity_by_region": CAPACITY_BY_REGION_SQL,
        "active_site_weather": ACTIVE_SITE_WEATHER_SQL,
        "wide_weather": WIDE_WEATHER_SQL,
        "alignment_gaps": ALIGNMENT_GAPS_SQL,
        "training_table": TRAINING_TABLE_SQL,
        "testing_table": TESTING_TABLE_SQL,
        "missing_site_report": MISSING_SITE_REPORT_SQL,
        "weather_request_plan": WEATHER_REQUEST_PLAN_SQL,
        "pending_weather_requests": PENDING_WEATHER_REQUESTS_SQL,
        "wind_speed_power_correlation": WIND_SPEED_POWER_CORRELATION_SQL,
        "weather_power_lag_correlation": WEATHER_POWER_LAG_CORRELATION_SQL,
        "weather_clock_offsets": WEATHER_CLOCK_OFFSETS_SQL,
        "listing_items": LISTING_ITEMS_SQL,
        "map_markers": MAP_MARKERS_SQL,
        "site_catalog_compat": SITE_CATALOG_COMPAT_SQL,
    }
