"""DuckDB SQL restating the trip questions, used to test the Spark jobs.

Each constant restates one question over the tables ``trip_raw`` and
``trip_files`` registered as views, written independently of the Spark
code: validity by header text, parsing by regular expressions and
``try_strptime``, the day of the week by ``isodow``. Questions whose result
carries trip ids have no constant here, because ids depend on where a
line is stored; tests compare those on their other columns.
"""

from __future__ import annotations

from tripscope.config import DEFAULT_REGION, LANDMARK, STANDARD_HEADER


def _s(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def _int(col: str) -> str:
    return f"CASE WHEN regexp_full_match({_s(col)}, '[+-]?[0-9]+') THEN try_cast({_s(col)} AS INTEGER) END"


def _dbl(col: str) -> str:
    return f"try_cast({_s(col)} AS DOUBLE)"


def _ts(col: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]"
    return (
        f"CASE WHEN regexp_full_match({_s(col)}, '{pattern}') "
        f"THEN try_strptime({_s(col)}, '%Y-%m-%d %H:%M:%S') END"
    )


_BOX = (
    f"dlon BETWEEN ({LANDMARK.lon!r}::DOUBLE - {LANDMARK.half_width!r}::DOUBLE) "
    f"AND ({LANDMARK.lon!r}::DOUBLE + {LANDMARK.half_width!r}::DOUBLE) "
    f"AND dlat BETWEEN ({LANDMARK.lat!r}::DOUBLE - {LANDMARK.half_width!r}::DOUBLE) "
    f"AND ({LANDMARK.lat!r}::DOUBLE + {LANDMARK.half_width!r}::DOUBLE) "
    "AND NOT isnan(dlon) AND NOT isnan(dlat)"
)

_REGION = (
    f"lon >= {DEFAULT_REGION.min_lon!r} AND lon < {DEFAULT_REGION.max_lon!r} "
    f"AND lat >= {DEFAULT_REGION.min_lat!r} AND lat < {DEFAULT_REGION.max_lat!r}"
)

VALID_LINES = f"""
SELECT r.* FROM trip_raw r
WHERE r.file_id IN (
  SELECT file_id FROM trip_files
  WHERE (CASE WHEN ends_with(header, chr(13)) THEN left(header, length(header) - 1) ELSE header END)
        = '{STANDARD_HEADER}')
"""

PARSED_LINES = f"""
SELECT v.*,
  {_int('VendorID')} AS p_vendor,
  {_ts('tpep_pickup_datetime')} AS p_pickup,
  {_ts('tpep_dropoff_datetime')} AS p_dropoff,
  {_int('passenger_count')} AS p_pass,
  {_dbl('trip_distance')} AS p_dist,
  {_dbl('pickup_longitude')} AS p_lon,
  {_dbl('pickup_latitude')} AS p_lat,
  {_dbl('dropoff_longitude')} AS dlon,
  {_dbl('dropoff_latitude')} AS dlat
FROM ({VALID_LINES}) v
"""

_REASON = """CASE WHEN p_vendor IS NULL THEN 'VendorID'
  WHEN p_pickup IS NULL THEN 'tpep_pickup_datetime'
  WHEN p_dropoff IS NULL THEN 'tpep_dropoff_datetime'
  WHEN p_pass IS NULL THEN 'passenger_count'
  WHEN p_dist IS NULL THEN 'trip_distance'
  WHEN p_lon IS NULL THEN 'pickup_longitude'
  WHEN p_lat IS NULL THEN 'pickup_latitude' END"""

IN_BOX_LINES = f"SELECT *, {_REASON} AS reason FROM ({PARSED_LINES}) WHERE {_BOX}"

STORED_TRIPS = f"""
SELECT p_vendor AS vendor_id, p_pickup AS pickup_ts, p_dropoff AS dropoff_ts,
  p_pass AS passenger_count, p_dist AS trip_distance, hour(p_dropoff)::INTEGER AS dropoff_hour,
  p_lon AS lon, p_lat AS lat
FROM ({IN_BOX_LINES})
WHERE reason IS NULL AND isodow(p_pickup) - 1 IN (0, 1, 2, 3, 4, 5)
"""

TRIPS_PER_DROPOFF_HOUR = f"""
SELECT dropoff_hour, count(*) AS trips FROM ({STORED_TRIPS}) GROUP BY dropoff_hour
"""

HOURS_BY_VOLUME = f"""
SELECT (row_number() OVER (ORDER BY trips, dropoff_hour))::INTEGER AS position, dropoff_hour, trips
FROM ({TRIPS_PER_DROPOFF_HOUR})
"""

TOP_RUSH_HOURS = f"""
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY trips DESC, dropoff_hour))::INTEGER AS rank, dropoff_hour, trips
  FROM ({TRIPS_PER_DROPOFF_HOUR})) WHERE rank <= 3
"""

REGION_PICKUP_COUNT = f"SELECT count(*) AS pickups FROM ({STORED_TRIPS}) WHERE {_REGION}"

REGION_HOURLY_PICKUPS = f"""
SELECT dropoff_hour, count(*) AS pickups FROM ({STORED_TRIPS}) WHERE {_REGION} GROUP BY dropoff_hour
"""

REGION_PEAK_HOURS = f"""
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY pickups DESC, dropoff_hour))::INTEGER AS rank, dropoff_hour, pickups
  FROM ({REGION_HOURLY_PICKUPS})) WHERE rank <= 3
"""

WEEKDAY_HOUR_PROFILE = f"""
SELECT (isodow(pickup_ts) - 1)::INTEGER AS weekday, dropoff_hour, count(*) AS trips
FROM ({STORED_TRIPS}) GROUP BY 1, 2
"""

VENDOR_HOURLY_COUNTS = f"""
SELECT vendor_id, dropoff_hour, count(*) AS trips FROM ({STORED_TRIPS}) GROUP BY 1, 2
"""

DAILY_LANDMARK_ARRIVALS = f"""
SELECT CAST(dropoff_ts AS DATE) AS dropoff_date, count(*) AS trips FROM ({STORED_TRIPS}) GROUP BY 1
"""

STORED_TRIP_ANOMALIES = f"""
SELECT anomaly, trips FROM (
  SELECT 'dropoff_before_pickup' AS anomaly, count(*) FILTER (WHERE dropoff_ts < pickup_ts) AS trips FROM ({STORED_TRIPS})
  UNION ALL SELECT 'zero_duration', count(*) FILTER (WHERE dropoff_ts = pickup_ts) FROM ({STORED_TRIPS})
  UNION ALL SELECT 'over_one_day', count(*) FILTER (WHERE dropoff_ts > pickup_ts + INTERVAL 24 HOUR) FROM ({STORED_TRIPS})
  UNION ALL SELECT 'no_passengers', count(*) FILTER (WHERE passenger_count <= 0) FROM ({STORED_TRIPS})
  UNION ALL SELECT 'zero_distance', count(*) FILTER (WHERE trip_distance = 0) FROM ({STORED_TRIPS})
  UNION ALL SELECT 'pickup_at_origin', count(*) FILTER (WHERE lon = 0 AND lat = 0) FROM ({STORED_TRIPS})
) WHERE trips > 0
"""

CITYWIDE_DROPOFF_HOURS = f"""
SELECT hour(p_dropoff)::INTEGER AS dropoff_hour, count(*) AS trips
FROM ({PARSED_LINES})
WHERE p_vendor IS NOT NULL AND p_pickup IS NOT NULL AND p_dropoff IS NOT NULL AND p_pass IS NOT NULL
  AND p_dist IS NOT NULL AND p_lon IS NOT NULL AND p_lat IS NOT NULL
GROUP BY 1
"""

TRIP_FILE_HEADER_CHECK = f"""
SELECT f.file_id, f.file_name,
  COALESCE((CASE WHEN ends_with(header, chr(13)) THEN left(header, length(header) - 1) ELSE header END)
           = '{STANDARD_HEADER}', false) AS valid,
  (SELECT count(*) FROM trip_raw r WHERE r.file_id = f.file_id) AS data_lines
FROM trip_files f
"""

_ALL_FIELDS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, "
    "dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, "
    "improvement_surcharge, total_amount"
)

RAW_DUPLICATE_LINES = f"""
WITH per_line AS (
  SELECT file_id, {_ALL_FIELDS}, count(*) AS n FROM trip_raw GROUP BY ALL)
SELECT f.file_id,
  COALESCE(sum(n), 0)::BIGINT AS data_lines,
  count(n)::BIGINT AS distinct_lines,
  (COALESCE(sum(n), 0) - count(n))::BIGINT AS repeated_lines
FROM trip_files f LEFT JOIN per_line p ON p.file_id = f.file_id
GROUP BY f.file_id
"""

REDELIVERED_FILE_CHANGES = f"""
WITH ordered AS (
  SELECT file_id, file_name,
    lag(file_id) OVER (PARTITION BY file_name ORDER BY received_at, file_id) AS earlier_file_id
  FROM trip_files),
pairs AS (SELECT file_name, earlier_file_id, file_id AS later_file_id FROM ordered WHERE earlier_file_id IS NOT NULL),
per_line AS (SELECT file_id, {_ALL_FIELDS}, count(*) AS n FROM trip_raw GROUP BY ALL),
sides AS (
  SELECT p.file_name, p.earlier_file_id, p.later_file_id, {_ALL_FIELDS},
    sum(CASE WHEN l.file_id = p.later_file_id THEN n ELSE 0 END) AS later_n,
    sum(CASE WHEN l.file_id = p.earlier_file_id THEN n ELSE 0 END) AS earlier_n
  FROM pairs p JOIN per_line l ON l.file_id IN (p.earlier_file_id, p.later_file_id)
  GROUP BY ALL)
SELECT p.file_name, p.earlier_file_id, p.later_file_id,
  COALESCE(sum(greatest(later_n - earlier_n, 0)), 0)::BIGINT AS lines_added,
  COALESCE(sum(greatest(earlier_n - later_n, 0)), 0)::BIGINT AS lines_removed
FROM pairs p LEFT JOIN sides s
  ON s.file_name = p.file_name AND s.earlier_file_id = p.earlier_file_id AND s.later_file_id = p.later_file_id
GROUP BY p.file_name, p.earlier_file_id, p.later_file_id
"""

OFF_MONTH_LINES = f"""
WITH files AS (
  SELECT file_id, regexp_extract(file_name, '([0-9]{{4}}-[0-9]{{2}})', 1) AS file_month
  FROM trip_files
  WHERE (CASE WHEN ends_with(header, chr(13)) THEN left(header, length(header) - 1) ELSE header END)
        = '{STANDARD_HEADER}'),
months AS (
  SELECT file_id, file_month, try_strptime(file_month || '-01', '%Y-%m-%d') AS m0 FROM files
  WHERE file_month <> ''),
lines AS (SELECT file_id, {_ts('tpep_pickup_datetime')} AS ts FROM trip_raw)
SELECT m.file_id, m.file_month,
  count(*) FILTER (WHERE l.ts < m.m0)::BIGINT AS before_month,
  count(*) FILTER (WHERE l.ts >= m.m0 AND l.ts < m.m0 + INTERVAL 1 MONTH)::BIGINT AS in_month,
  count(*) FILTER (WHERE l.ts >= m.m0 + INTERVAL 1 MONTH)::BIGINT AS after_month
FROM months m LEFT JOIN lines l ON l.file_id = m.file_id AND l.ts IS NOT NULL
WHERE m.m0 IS NOT NULL
GROUP BY m.file_id, m.file_month
"""

TRIP_PROJECTION = f"""
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
  pickup_longitude, pickup_latitude FROM ({VALID_LINES})
"""

TRIP_TIMESTAMP_PARSE = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
  {_ts('tpep_pickup_datetime')} AS pickup_ts, {_ts('tpep_dropoff_datetime')} AS dropoff_ts
FROM ({VALID_LINES})
"""

DROPOFF_HOUR_OF_TRIP = f"""
SELECT tpep_dropoff_datetime, hour({_ts('tpep_dropoff_datetime')})::INTEGER AS dropoff_hour FROM ({VALID_LINES})
"""

PICKUP_WEEKDAY = f"""
SELECT tpep_pickup_datetime, (isodow({_ts('tpep_pickup_datetime')}) - 1)::INTEGER AS weekday FROM ({VALID_LINES})
"""

PICKUP_POINTS = f"""
SELECT pickup_longitude, pickup_latitude,
  CASE WHEN p_lon IS NOT NULL AND p_lat IS NOT NULL THEN struct_pack(lon := p_lon, lat := p_lat) END
    AS pickup_location
FROM ({PARSED_LINES})
"""

LANDMARK_BOX_FILTER = f"""
SELECT file_id, {_ALL_FIELDS} FROM ({PARSED_LINES}) WHERE {_BOX}
"""

PICKUP_DAY_FILTER = f"""
SELECT file_id, {_ALL_FIELDS} FROM ({PARSED_LINES})
WHERE p_pickup IS NOT NULL AND isodow(p_pickup) - 1 IN (0, 1, 2, 3, 4, 5)
"""

TRIP_TYPING = f"""
SELECT p_vendor AS vendor_id, p_pickup AS pickup_ts, p_dropoff AS dropoff_ts, p_pass AS passenger_count,
  p_dist AS trip_distance, hour(p_dropoff)::INTEGER AS dropoff_hour,
  struct_pack(lon := p_lon, lat := p_lat) AS pickup_location
FROM ({PARSED_LINES})
WHERE p_vendor IS NOT NULL AND p_pickup IS NOT NULL AND p_dropoff IS NOT NULL AND p_pass IS NOT NULL
  AND p_dist IS NOT NULL AND p_lon IS NOT NULL AND p_lat IS NOT NULL
"""

TRIP_ROW_REJECTS = f"""
SELECT file_id, reason, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
  trip_distance, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
FROM ({IN_BOX_LINES})
WHERE p_pickup IS NULL OR (isodow(p_pickup) - 1 IN (0, 1, 2, 3, 4, 5) AND reason IS NOT NULL)
"""
