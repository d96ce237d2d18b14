"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is one self-contained query over the raw tables, registered as
views under their file names (``yellow_tripdata_2023_01`` ...,
``taxi_zone_lookup``). The tests run them on DuckDB and compare with the
Spark jobs of the same name. Amounts are rounded to cents through their
shortest decimal text, which is how Spark converts a double to a decimal.
"""

from __future__ import annotations

_MONTH_TABLES = [
    ("2023-01", "yellow_tripdata_2023_01"),
    ("2023-02", "yellow_tripdata_2023_02"),
    ("2023-03", "yellow_tripdata_2023_03"),
]

_CONVERT = """SELECT
    TRY_CAST(VendorID AS INTEGER) AS VendorID,
    CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
    CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
    TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
    CAST(trip_distance AS DOUBLE) AS trip_distance,
    TRY_CAST(trunc(RatecodeID) AS INTEGER) AS RatecodeID,
    CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
    TRY_CAST(PULocationID AS INTEGER) AS PULocationID,
    TRY_CAST(DOLocationID AS INTEGER) AS DOLocationID,
    TRY_CAST(payment_type AS INTEGER) AS payment_type,
    CAST(fare_amount AS DOUBLE) AS fare_amount,
    CAST(extra AS DOUBLE) AS extra,
    CAST(mta_tax AS DOUBLE) AS mta_tax,
    CAST(tip_amount AS DOUBLE) AS tip_amount,
    CAST(tolls_amount AS DOUBLE) AS tolls_amount,
    CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
    CAST(total_amount AS DOUBLE) AS total_amount,
    CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
    CAST(airport_fee AS DOUBLE) AS airport_fee,
    '{month}' AS source_month
  FROM {table}"""


def _converted(tables: list[tuple[str, str]]) -> str:
    return "\n  UNION ALL\n  ".join(_CONVERT.format(month=m, table=t) for m, t in tables)


# Common table expressions: converted rows, clean trips, lookup, enriched trips.
CONVERTED_CTE = f"converted AS (\n  {_converted(_MONTH_TABLES)}\n)"

CLEAN_CTE = """clean AS (
  SELECT *,
    CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
    CAST(weekofyear(tpep_pickup_datetime) AS INTEGER) AS week_of_year,
    CASE WHEN VendorID = 1 THEN 'Creative' WHEN VendorID = 2 THEN 'VeriFone'
         ELSE coalesce(CAST(VendorID AS VARCHAR), 'Unknown') END AS vendor_name
  FROM converted
  WHERE passenger_count > 0
    AND trip_distance > 0 AND NOT isnan(trip_distance)
    AND fare_amount >= 0 AND NOT isnan(fare_amount)
)"""

ZONES_CTE = """zones AS (
  SELECT DISTINCT CAST(LocationID AS BIGINT) AS LocationID,
         CAST(Borough AS VARCHAR) AS Borough, CAST(Zone AS VARCHAR) AS Zone,
         CAST(service_zone AS VARCHAR) AS service_zone
  FROM taxi_zone_lookup WHERE LocationID IS NOT NULL
)"""

ENRICHED_CTE = """enriched AS (
  SELECT c.*, pu.Borough AS PU_Borough, pu.Zone AS PU_Zone,
         dz.Borough AS DO_Borough, dz.Zone AS DO_Zone
  FROM clean c
  LEFT JOIN zones pu ON c.PULocationID = pu.LocationID
  LEFT JOIN zones dz ON c.DOLocationID = dz.LocationID
)"""

TRIP_COLS = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, "
    "RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, "
    "extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
    "congestion_surcharge, airport_fee"
)
CLEAN_COLS = TRIP_COLS + ", pickup_date, pickup_hour, week_of_year, vendor_name"
CURATED_COLS = CLEAN_COLS + ", PU_Borough, PU_Zone, DO_Borough, DO_Zone"


def _cents(expr: str) -> str:
    return f"CAST(CAST({expr} AS VARCHAR) AS DECIMAL(18,2))"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_ENRICHED = _with(CONVERTED_CTE, CLEAN_CTE, ZONES_CTE, ENRICHED_CTE)
_CLEAN = _with(CONVERTED_CTE, CLEAN_CTE)

DRIFTED_MONTHS_SCAN_SQL = _with(CONVERTED_CTE) + f"SELECT {TRIP_COLS} FROM converted"

MONTH_SELECTION_SCAN_SQL = (
    _with(f"converted AS (\n  {_converted([_MONTH_TABLES[2], _MONTH_TABLES[0]])}\n)")
    + f"SELECT {TRIP_COLS}, source_month FROM converted"
)

ZONE_LOOKUP_LOAD_SQL = _with(ZONES_CTE) + "SELECT LocationID, Borough, Zone, service_zone FROM zones"

CLEAN_TRIPS_SQL = _CLEAN + f"SELECT {CLEAN_COLS} FROM clean"

REJECTED_TRIPS_BY_RULE_SQL = _with(CONVERTED_CTE) + f"""SELECT {TRIP_COLS}, source_month,
  CASE WHEN passenger_count IS NULL OR passenger_count <= 0 THEN 'passenger_count'
       WHEN trip_distance IS NULL OR isnan(trip_distance) OR trip_distance <= 0 THEN 'trip_distance'
       ELSE 'fare_amount' END AS reason
FROM converted
WHERE NOT (coalesce(passenger_count > 0, false)
           AND coalesce(trip_distance > 0 AND NOT isnan(trip_distance), false)
           AND coalesce(fare_amount >= 0 AND NOT isnan(fare_amount), false))"""

ENRICH_ZONES_SQL = _ENRICHED + f"SELECT {CURATED_COLS} FROM enriched"

TAXI_ETL_RUN_SQL = ENRICH_ZONES_SQL

CURATED_DATE_RANGE_READ_SQL = (
    _ENRICHED
    + f"SELECT {CURATED_COLS} FROM enriched "
    + "WHERE pickup_date BETWEEN DATE '2023-02-10' AND DATE '2023-02-16'"
)

HOURLY_PICKUPS_SQL = _ENRICHED + """SELECT pickup_date, pickup_hour, PU_Zone, count(*) AS trip_count
FROM enriched GROUP BY pickup_date, pickup_hour, PU_Zone"""

HOURLY_PICKUPS_BOROUGH_SQL = _ENRICHED + """SELECT pickup_date, pickup_hour, PU_Borough,
  count(*) AS trip_count
FROM enriched GROUP BY pickup_date, pickup_hour, PU_Borough"""

DAILY_ZONE_TRIPS_SQL = _ENRICHED + """SELECT pickup_date, PU_Zone, count(*) AS trip_count
FROM enriched GROUP BY pickup_date, PU_Zone"""

_RANKED = _with(
    CONVERTED_CTE,
    CLEAN_CTE,
    ZONES_CTE,
    ENRICHED_CTE,
    """daily AS (
  SELECT pickup_date, PU_Zone, count(*) AS trip_count
  FROM enriched WHERE PU_Zone IS NOT NULL GROUP BY pickup_date, PU_Zone
)""",
)

RANK_ZONES_DAILY_SQL = _RANKED + """SELECT pickup_date, PU_Zone, trip_count,
  CAST(rank() OVER (PARTITION BY pickup_date ORDER BY trip_count DESC) AS INTEGER) AS zone_rank
FROM daily"""

TOP10_ZONES_DAILY_SQL = (
    "SELECT * FROM (" + RANK_ZONES_DAILY_SQL + ") r WHERE zone_rank <= 10"
)

TOP10_ZONES_DAILY_UNIQUE_RANK_SQL = _RANKED + """SELECT * FROM (
  SELECT pickup_date, PU_Zone, trip_count,
    CAST(row_number() OVER (PARTITION BY pickup_date
                            ORDER BY trip_count DESC, PU_Zone ASC) AS INTEGER)
      AS zone_rank
  FROM daily) r
WHERE zone_rank <= 10"""

WEEKLY_REVENUE_VENDOR_SQL = _CLEAN + f"""SELECT vendor_name, week_of_year,
  CAST(sum({_cents('total_amount')}) AS DOUBLE) AS total_revenue
FROM clean GROUP BY vendor_name, week_of_year"""

WEEKLY_REVENUE_VENDOR_BY_WEEK_YEAR_SQL = _CLEAN + f"""SELECT vendor_name,
  CAST(isoyear(tpep_pickup_datetime) AS INTEGER) AS week_year, week_of_year,
  CAST(sum({_cents('total_amount')}) AS DOUBLE) AS total_revenue
FROM clean GROUP BY vendor_name, week_year, week_of_year"""


# Data quality ------------------------------------------------------------------

_ZONED_CONVERTED = _with(CONVERTED_CTE, ZONES_CTE)

TRIP_QUALITY_PROFILE_SQL = _ZONED_CONVERTED + """, flagged AS (
  SELECT c.*, pu.LocationID IS NOT NULL AS pu_hit, dz.LocationID IS NOT NULL AS do_hit
  FROM converted c
  LEFT JOIN zones pu ON c.PULocationID = pu.LocationID
  LEFT JOIN zones dz ON c.DOLocationID = dz.LocationID
), wide AS (
  SELECT source_month, count(*) AS rows,
    count(*) FILTER (WHERE VendorID IS NULL) AS vendor_null,
    count(*) FILTER (WHERE passenger_count IS NULL) AS passenger_missing,
    count(*) FILTER (WHERE passenger_count <= 0) AS passenger_nonpositive,
    count(*) FILTER (WHERE trip_distance IS NULL OR isnan(trip_distance) OR trip_distance <= 0) AS distance_invalid,
    count(*) FILTER (WHERE fare_amount IS NULL OR isnan(fare_amount) OR fare_amount < 0) AS fare_invalid,
    count(*) FILTER (WHERE total_amount < 0) AS total_negative,
    count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
    count(*) FILTER (WHERE tpep_pickup_datetime IS NULL
                     OR strftime(tpep_pickup_datetime, '%Y-%m') <> source_month) AS pickup_outside_month,
    count(*) FILTER (WHERE NOT pu_hit) AS pu_unmatched,
    count(*) FILTER (WHERE NOT do_hit) AS do_unmatched
  FROM flagged GROUP BY source_month
)
SELECT source_month, "check", rows, CAST(failing AS BIGINT) AS failing
FROM wide UNPIVOT (failing FOR "check" IN (vendor_null, passenger_missing, passenger_nonpositive,
  distance_invalid, fare_invalid, total_negative, dropoff_before_pickup, pickup_outside_month,
  pu_unmatched, do_unmatched))"""

STRAY_PICKUP_TRIPS_SQL = _with(CONVERTED_CTE) + """SELECT source_month,
  strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trip_count
FROM converted
WHERE tpep_pickup_datetime IS NULL OR strftime(tpep_pickup_datetime, '%Y-%m') <> source_month
GROUP BY ALL"""

DUPLICATE_TRIP_ROWS_SQL = _with(CONVERTED_CTE) + f"""SELECT source_month, {TRIP_COLS}, count(*) AS copies
FROM converted GROUP BY ALL HAVING count(*) > 1"""

VOIDED_TRIP_PAIRS_SQL = _with(CONVERTED_CTE) + """, voids AS (
  SELECT * FROM converted WHERE total_amount < 0
), flagged AS (
  SELECT v.source_month, EXISTS (
    SELECT 1 FROM converted o
    WHERE o.source_month = v.source_month AND o.VendorID = v.VendorID
      AND o.tpep_pickup_datetime = v.tpep_pickup_datetime
      AND o.tpep_dropoff_datetime = v.tpep_dropoff_datetime
      AND o.PULocationID = v.PULocationID AND o.DOLocationID = v.DOLocationID
      AND o.trip_distance = v.trip_distance
      AND o.fare_amount = -v.fare_amount AND o.total_amount = -v.total_amount) AS has_twin
  FROM voids v
), months AS (SELECT DISTINCT source_month FROM converted)
SELECT m.source_month, count(f.source_month) AS void_rows,
  count(*) FILTER (WHERE f.has_twin) AS matched,
  count(f.source_month) - count(*) FILTER (WHERE f.has_twin) AS unmatched
FROM months m LEFT JOIN flagged f ON f.source_month = m.source_month
GROUP BY m.source_month"""

NET_REVENUE_WEEKLY_VENDOR_SQL = _CLEAN + f""", counted AS (
  SELECT {CLEAN_COLS}, count(*) AS copies, {_cents('total_amount')} AS amount FROM clean GROUP BY ALL
), judged AS (
  SELECT *, total_amount < 0 OR EXISTS (
    SELECT 1 FROM converted v
    WHERE v.total_amount < 0 AND v.VendorID = c.VendorID
      AND v.tpep_pickup_datetime = c.tpep_pickup_datetime AND v.tpep_dropoff_datetime = c.tpep_dropoff_datetime
      AND v.PULocationID = c.PULocationID AND v.DOLocationID = c.DOLocationID AND v.trip_distance = c.trip_distance
      AND v.fare_amount = -c.fare_amount AND v.total_amount = -c.total_amount) AS voided
  FROM counted c
)
SELECT vendor_name, week_of_year,
  CAST(sum(amount * copies) AS DOUBLE) AS gross_revenue,
  CAST(sum(amount * (copies - 1)) AS DOUBLE) AS repeated_revenue,
  CAST(sum(CASE WHEN voided THEN amount ELSE 0 END) AS DOUBLE) AS voided_revenue,
  CAST(sum(CASE WHEN voided THEN 0 ELSE amount END) AS DOUBLE) AS net_revenue
FROM judged GROUP BY vendor_name, week_of_year"""

DEDUPLICATED_CLEAN_TRIPS_SQL = _CLEAN + f"SELECT DISTINCT {CLEAN_COLS} FROM clean"

UNKNOWN_LOCATION_TRIPS_SQL = _with(CONVERTED_CTE, CLEAN_CTE, ZONES_CTE) + """, roles AS (
  SELECT 'pickup' AS role, CAST(PULocationID AS BIGINT) AS LocationID FROM clean
  UNION ALL
  SELECT 'dropoff' AS role, CAST(DOLocationID AS BIGINT) AS LocationID FROM clean
), tagged AS (
  SELECT r.role, r.LocationID,
    CASE WHEN z.LocationID IS NULL THEN 'missing'
         WHEN z.Borough IN ('Unknown', 'N/A') THEN 'unknown' END AS status
  FROM roles r LEFT JOIN zones z ON r.LocationID = z.LocationID
)
SELECT role, LocationID, status, count(*) AS trip_count
FROM tagged WHERE status IS NOT NULL GROUP BY ALL"""

ZONES_WITHOUT_PICKUPS_SQL = _with(CONVERTED_CTE, CLEAN_CTE, ZONES_CTE) + """, months AS (
  SELECT * FROM (VALUES ('2023-01'), ('2023-02'), ('2023-03')) m(pickup_month)
)
SELECT m.pickup_month, z.LocationID, z.Borough, z.Zone
FROM months m, zones z
WHERE NOT EXISTS (
  SELECT 1 FROM clean c
  WHERE strftime(c.tpep_pickup_datetime, '%Y-%m') = m.pickup_month AND c.PULocationID = z.LocationID)"""

IMPLAUSIBLE_TRIPS_SQL = _CLEAN + f""", timed AS (
  SELECT *, epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS us FROM clean
)
SELECT {CLEAN_COLS},
  CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'dropoff_missing'
       WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'nonpositive_duration'
       WHEN us > 86400000000 THEN 'over_24h'
       WHEN trip_distance / (us / 3600000000.0) > 100 THEN 'speed_over_100mph' END AS issue
FROM timed WHERE issue IS NOT NULL"""

STORE_AND_FORWARD_SHARE_SQL = _CLEAN + """SELECT pickup_date, vendor_name, count(*) AS trips,
  count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS flagged,
  count(store_and_fwd_flag) AS known,
  CASE WHEN count(store_and_fwd_flag) > 0
       THEN count(*) FILTER (WHERE store_and_fwd_flag = 'Y') / count(store_and_fwd_flag) END AS share
FROM clean GROUP BY ALL"""

_REDELIVERY = [("2023-02", "yellow_tripdata_2023_02"), ("2023-02", "yellow_tripdata_2023_02_redelivery")]

RESTATED_DAYS_DIFF_SQL = f"""WITH first_rows AS (
  {_CONVERT.format(month='first', table='yellow_tripdata_2023_02')}
), reissue_rows AS (
  {_CONVERT.format(month='reissue', table='yellow_tripdata_2023_02_redelivery')}
), days AS (
  SELECT CAST(d AS DATE) AS pickup_date FROM (VALUES ('2023-02-06'), ('2023-02-13'), ('2023-02-27')) t(d)
), a AS (
  SELECT {TRIP_COLS}, count(*) AS n FROM first_rows
  WHERE CAST(tpep_pickup_datetime AS DATE) IN (SELECT pickup_date FROM days) GROUP BY ALL
), b AS (
  SELECT {TRIP_COLS}, count(*) AS n FROM reissue_rows
  WHERE CAST(tpep_pickup_datetime AS DATE) IN (SELECT pickup_date FROM days) GROUP BY ALL
), both_sides AS (
  SELECT CAST(coalesce(a.tpep_pickup_datetime, b.tpep_pickup_datetime) AS DATE) AS pickup_date,
         coalesce(a.n, 0) AS na, coalesce(b.n, 0) AS nb
  FROM a FULL OUTER JOIN b ON {' AND '.join(f'a.{c} IS NOT DISTINCT FROM b.{c}' for c in TRIP_COLS.split(', '))}
), per_day AS (
  SELECT pickup_date, sum(least(na, nb)) AS unchanged, sum(na - least(na, nb)) AS withdrawn,
         sum(nb - least(na, nb)) AS added
  FROM both_sides GROUP BY pickup_date
), changes AS (
  SELECT pickup_date, change FROM days, (VALUES ('unchanged'), ('withdrawn'), ('added')) c(change)
)
SELECT c.pickup_date, c.change,
  CAST(coalesce(CASE c.change WHEN 'unchanged' THEN p.unchanged WHEN 'withdrawn' THEN p.withdrawn
                ELSE p.added END, 0) AS BIGINT) AS rows
FROM changes c LEFT JOIN per_day p ON c.pickup_date = p.pickup_date"""

PASSENGER_COUNT_DISTRIBUTION_SQL = _with(CONVERTED_CTE) + """SELECT source_month, passenger_count,
  count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY source_month) AS share
FROM converted GROUP BY source_month, passenger_count"""


# Flows, shares and trends ------------------------------------------------------------

OD_BOROUGH_MATRIX_SQL = _ENRICHED + f"""SELECT PU_Borough, DO_Borough, count(*) AS trip_count,
  CAST(sum({_cents('total_amount')}) AS DOUBLE) AS total_revenue
FROM enriched GROUP BY ALL"""

TOP_OD_PAIRS_DAILY_SQL = _ENRICHED + """SELECT * FROM (
  SELECT pickup_date, PU_Zone, DO_Zone, count(*) AS trip_count,
    CAST(rank() OVER (PARTITION BY pickup_date ORDER BY count(*) DESC) AS INTEGER) AS pair_rank
  FROM enriched WHERE PU_Zone IS NOT NULL AND DO_Zone IS NOT NULL GROUP BY pickup_date, PU_Zone, DO_Zone) r
WHERE pair_rank <= 5"""

ZONE_DAILY_SHARE_SQL = _ENRICHED + """SELECT pickup_date, PU_Zone, count(*) AS trip_count,
  sum(count(*)) OVER (PARTITION BY pickup_date) AS day_trips,
  count(*) / sum(count(*)) OVER (PARTITION BY pickup_date) AS share
FROM enriched GROUP BY pickup_date, PU_Zone"""

ROLLING_7DAY_ZONE_TRIPS_SQL = _ENRICHED + """SELECT PU_Zone, pickup_date, count(*) AS trip_count,
  CAST(sum(count(*)) OVER (PARTITION BY PU_Zone ORDER BY pickup_date
       RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_trips
FROM enriched WHERE PU_Zone IS NOT NULL AND pickup_date IS NOT NULL GROUP BY PU_Zone, pickup_date"""

WEEK_OVER_WEEK_VENDOR_REVENUE_SQL = _CLEAN + f""", weekly AS (
  SELECT vendor_name, CAST(isoyear(tpep_pickup_datetime) AS INTEGER) AS week_year, week_of_year,
    CAST(date_trunc('week', tpep_pickup_datetime) AS DATE) AS monday,
    sum({_cents('total_amount')}) AS rev
  FROM clean WHERE week_of_year IS NOT NULL GROUP BY ALL
)
SELECT w.vendor_name, w.week_year, w.week_of_year, CAST(w.rev AS DOUBLE) AS total_revenue,
  CAST(p.rev AS DOUBLE) AS prev_revenue, CAST(w.rev - p.rev AS DOUBLE) AS change
FROM weekly w LEFT JOIN weekly p
  ON p.vendor_name = w.vendor_name AND p.monday = w.monday - INTERVAL 7 DAYS"""

MONTH_TO_DATE_REVENUE_VENDOR_SQL = _CLEAN + f""", daily AS (
  SELECT vendor_name, pickup_date, sum({_cents('total_amount')}) AS rev
  FROM clean WHERE pickup_date IS NOT NULL GROUP BY ALL
)
SELECT vendor_name, pickup_date, CAST(rev AS DOUBLE) AS day_revenue,
  CAST(sum(rev) OVER (PARTITION BY vendor_name, date_trunc('month', pickup_date)
       ORDER BY pickup_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS month_to_date
FROM daily"""

BUSIEST_HOUR_PER_ZONE_DAILY_SQL = _ENRICHED + """SELECT pickup_date, PU_Zone, pickup_hour AS peak_hour,
  trip_count FROM (
  SELECT pickup_date, PU_Zone, pickup_hour, count(*) AS trip_count,
    row_number() OVER (PARTITION BY pickup_date, PU_Zone ORDER BY count(*) DESC, pickup_hour) AS rn
  FROM enriched
  WHERE PU_Zone IS NOT NULL AND pickup_date IS NOT NULL AND pickup_hour IS NOT NULL GROUP BY pickup_date, PU_Zone, pickup_hour) t
WHERE rn = 1"""

HOURLY_DEMAND_PROFILE_SQL = _ENRICHED + """, dates AS (
  SELECT CAST(isodow(d) AS INTEGER) AS day_of_week, count(*) AS n
  FROM generate_series(DATE '2023-01-01', DATE '2023-03-31', INTERVAL 1 DAY) g(d) GROUP BY 1
), per AS (
  SELECT PU_Borough, CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS day_of_week, pickup_hour,
    count(*) AS trips
  FROM enriched
  WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2023-04-01 00:00:00'
  GROUP BY ALL
)
SELECT p.PU_Borough, p.day_of_week, p.pickup_hour, p.trips, p.trips / d.n AS avg_trips
FROM per p JOIN dates d ON p.day_of_week = d.day_of_week"""

REVENUE_ROLLUP_BOROUGH_ZONE_SQL = _ENRICHED + f"""SELECT
  CASE grouping(PU_Borough, PU_Zone) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'all' END AS level,
  PU_Borough, PU_Zone, count(*) AS trip_count,
  CAST(sum({_cents('total_amount')}) AS DOUBLE) AS total_revenue
FROM enriched GROUP BY ROLLUP (PU_Borough, PU_Zone)"""

PAYMENT_TYPE_REVENUE_MONTHLY_SQL = _CLEAN + f"""SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
  payment_type, count(*) AS trips,
  CAST(sum({_cents('fare_amount')}) AS DOUBLE) AS fare_sum,
  CAST(sum({_cents('tip_amount')}) AS DOUBLE) AS tip_sum,
  CAST(sum({_cents('total_amount')}) AS DOUBLE) AS total_sum
FROM clean GROUP BY ALL"""

TIP_RATE_BY_HOUR_SQL = _CLEAN + f"""SELECT pickup_hour, count(*) AS trips,
  count(*) FILTER (WHERE tip_amount > 0) AS tipped,
  CAST(sum({_cents('tip_amount')}) AS DOUBLE) / CAST(sum({_cents('fare_amount')}) AS DOUBLE) AS tip_rate
FROM clean WHERE payment_type = 1 AND fare_amount > 0 AND pickup_hour IS NOT NULL GROUP BY ALL"""

AIRPORT_TRIP_SUMMARY_SQL = _with(CONVERTED_CTE, CLEAN_CTE, ZONES_CTE) + f""", airports AS (
  SELECT LocationID FROM zones WHERE service_zone = 'Airports'
)
SELECT pickup_date, count(*) AS trips,
  count(*) FILTER (WHERE PULocationID IN (SELECT LocationID FROM airports)) AS from_airport,
  count(*) FILTER (WHERE DOLocationID IN (SELECT LocationID FROM airports)) AS to_airport,
  CAST(sum({_cents('airport_fee')}) AS DOUBLE) AS airport_fees
FROM clean WHERE pickup_date IS NOT NULL GROUP BY ALL"""

CONGESTION_SURCHARGE_DAILY_SQL = _CLEAN + f"""SELECT pickup_date, count(*) AS trips,
  count(*) FILTER (WHERE congestion_surcharge > 0) AS charged,
  count(*) FILTER (WHERE congestion_surcharge IS NULL) AS unknown,
  CAST(sum({_cents('congestion_surcharge')}) AS DOUBLE) AS surcharge_sum
FROM clean GROUP BY ALL"""

TRIP_DURATION_PERCENTILES_ZONE_SQL = _ENRICHED + """, d AS (
  SELECT PU_Zone, CAST((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS BIGINT) AS s,
    row_number() OVER (PARTITION BY PU_Zone ORDER BY epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) AS rn,
    count(*) OVER (PARTITION BY PU_Zone) AS n
  FROM enriched WHERE tpep_dropoff_datetime > tpep_pickup_datetime
)
SELECT PU_Zone, max(n) AS trips,
  max(s) FILTER (WHERE rn = CAST(ceil(0.5 * n) AS BIGINT)) AS p50_s,
  max(s) FILTER (WHERE rn = CAST(ceil(0.9 * n) AS BIGINT)) AS p90_s
FROM d GROUP BY PU_Zone"""

FARE_PER_MILE_VENDOR_MONTHLY_SQL = _CLEAN + """SELECT vendor_name,
  strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
  sum(trip_distance) AS miles, sum(fare_amount) AS fares, sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM clean GROUP BY ALL"""

DISTINCT_ACTIVE_ZONES_DAILY_SQL = _ENRICHED + """SELECT pickup_date, count(DISTINCT PU_Zone) AS zones,
  count(DISTINCT PULocationID) AS location_ids
FROM enriched GROUP BY ALL"""

MONTHLY_KPI_SUMMARY_SQL = _CLEAN + f"""SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
  count(*) AS trips, CAST(sum({_cents('total_amount')}) AS DOUBLE) AS revenue,
  avg(trip_distance) AS avg_distance, avg(passenger_count) AS avg_passengers,
  count(*) FILTER (WHERE total_amount < 0) AS voided
FROM clean GROUP BY ALL"""

ZONE_MONTH_OVER_MONTH_SQL = _ENRICHED + """, counts AS (
  SELECT PU_Zone, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS n
  FROM enriched
  WHERE PU_Zone IS NOT NULL AND strftime(tpep_pickup_datetime, '%Y-%m') IN ('2023-01', '2023-02', '2023-03')
  GROUP BY ALL
), grid AS (
  SELECT z.PU_Zone, m.pickup_month FROM (SELECT DISTINCT PU_Zone FROM counts) z,
    (VALUES ('2023-01'), ('2023-02'), ('2023-03')) m(pickup_month)
), full_grid AS (
  SELECT g.PU_Zone, g.pickup_month, coalesce(c.n, 0) AS trips
  FROM grid g LEFT JOIN counts c ON c.PU_Zone = g.PU_Zone AND c.pickup_month = g.pickup_month
)
SELECT PU_Zone, pickup_month, trips,
  lag(trips) OVER (PARTITION BY PU_Zone ORDER BY pickup_month) AS prev_trips,
  trips - lag(trips) OVER (PARTITION BY PU_Zone ORDER BY pickup_month) AS change
FROM full_grid"""

VENDOR_MARKET_SHARE_DAILY_SQL = _CLEAN + """SELECT pickup_date, vendor_name, count(*) AS trips,
  sum(count(*)) OVER (PARTITION BY pickup_date) AS day_trips,
  count(*) / sum(count(*)) OVER (PARTITION BY pickup_date) AS share
FROM clean GROUP BY pickup_date, vendor_name"""

HOURLY_DROPOFFS_SQL = _ENRICHED + """SELECT CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date,
  CAST(hour(tpep_dropoff_datetime) AS INTEGER) AS dropoff_hour, DO_Zone, count(*) AS trip_count
FROM enriched GROUP BY ALL"""

HOURLY_PICKUPS_DENSE_SQL = _ENRICHED + """, counts AS (
  SELECT PU_Zone, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS n
  FROM enriched
  WHERE PU_Zone IS NOT NULL AND tpep_pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2023-04-01 00:00:00'
  GROUP BY ALL
), hours AS (
  SELECT h AS hour_start FROM generate_series(TIMESTAMP '2023-01-01 00:00:00',
    TIMESTAMP '2023-03-31 23:00:00', INTERVAL 1 HOUR) g(h)
)
SELECT z.PU_Zone, h.hour_start, coalesce(c.n, 0) AS trip_count
FROM (SELECT DISTINCT PU_Zone FROM counts) z CROSS JOIN hours h
LEFT JOIN counts c ON c.PU_Zone = z.PU_Zone AND c.hour_start = h.hour_start"""

TRIP_DISTANCE_HISTOGRAM_SQL = _CLEAN + """, banded AS (
  SELECT vendor_name, CASE WHEN trip_distance >= 100 THEN '100+' WHEN trip_distance >= 50 THEN '50-100'
    WHEN trip_distance >= 20 THEN '20-50' WHEN trip_distance >= 10 THEN '10-20'
    WHEN trip_distance >= 5 THEN '5-10' WHEN trip_distance >= 2 THEN '2-5'
    WHEN trip_distance >= 1 THEN '1-2' WHEN trip_distance > 0 THEN '0-1' END AS band
  FROM clean
)
SELECT vendor_name, band, count(*) AS trips,
  count(*) / sum(count(*)) OVER (PARTITION BY vendor_name) AS share
FROM banded GROUP BY vendor_name, band"""

BOROUGH_DAILY_REVENUE_SQL = _ENRICHED + f"""SELECT pickup_date, PU_Borough, count(*) AS trips,
  CAST(sum({_cents('total_amount')}) AS DOUBLE) AS revenue
FROM enriched GROUP BY ALL"""

APPROX_DISTINCT_OD_PAIRS_DAILY_EXACT_SQL = _CLEAN + """SELECT pickup_date,
  count(DISTINCT (coalesce(PULocationID, -1), PULocationID IS NULL, coalesce(DOLocationID, -1),
                  DOLocationID IS NULL)) AS distinct_pairs
FROM clean WHERE pickup_date IS NOT NULL GROUP BY ALL"""


# Release and pooling ---------------------------------------------------------------

PUBLIC_TRIP_RELEASE_SQL = _ENRICHED + f""", trips AS (
  SELECT DISTINCT {CURATED_COLS} FROM enriched
), first AS (
  SELECT *, count(*) OVER (PARTITION BY pickup_date, pickup_hour, PU_Zone, DO_Zone) AS n1 FROM trips
), second AS (
  SELECT *, count(*) FILTER (WHERE n1 < 5)
    OVER (PARTITION BY pickup_date, pickup_hour, PU_Borough, DO_Borough) AS n2 FROM first
), third AS (
  SELECT *, count(*) FILTER (WHERE n1 < 5 AND n2 < 5)
    OVER (PARTITION BY pickup_date, PU_Borough, DO_Borough) AS n3 FROM second
), levels AS (
  SELECT *, CASE WHEN n1 >= 5 THEN 1 WHEN n2 >= 5 THEN 2 WHEN n3 >= 5 THEN 3 END AS level FROM third
)
SELECT level,
  CASE WHEN level < 3 THEN date_trunc('hour', tpep_pickup_datetime)
       ELSE CAST(pickup_date AS TIMESTAMP) END AS pickup_from,
  CASE WHEN level = 1 THEN PU_Zone ELSE PU_Borough END AS pickup_area,
  CASE WHEN level = 1 THEN DO_Zone ELSE DO_Borough END AS dropoff_area,
  CAST(floor(trip_distance) AS DOUBLE) AS trip_miles, CAST(floor(fare_amount) AS DOUBLE) AS fare_dollars
FROM levels WHERE level IS NOT NULL"""

POOLED_RIDE_POTENTIAL_SQL = _with(CONVERTED_CTE, CLEAN_CTE, ZONES_CTE) + f""", known AS (
  SELECT LocationID FROM zones WHERE Borough NOT IN ('Unknown', 'N/A')
), trips AS (
  SELECT DISTINCT {CLEAN_COLS} FROM clean
  WHERE PULocationID IN (FROM known) AND DOLocationID IN (FROM known)
), gaps AS (
  SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS pickup,
    coalesce(pickup - lag(pickup) OVER pair > INTERVAL 5 MINUTES, true) AS opens
  FROM trips WINDOW pair AS (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime)
), runs AS (
  SELECT PULocationID, DOLocationID, count(*) AS n FROM (
    SELECT *, count(*) FILTER (WHERE opens)
      OVER (PARTITION BY PULocationID, DOLocationID ORDER BY pickup) AS run FROM gaps)
  GROUP BY PULocationID, DOLocationID, run
)
SELECT PULocationID, DOLocationID, CAST(sum(n) AS BIGINT) AS trip_count, CAST(sum(n // 2) AS BIGINT) AS pooled_pairs
FROM runs GROUP BY PULocationID, DOLocationID"""


# Writes, reruns and streams: results that equal a batch computation ----------------


def _enriched_of(tables: list[tuple[str, str]]) -> str:
    return _with(f"converted AS (\n  {_converted(tables)}\n)", CLEAN_CTE, ZONES_CTE, ENRICHED_CTE)


TAXI_ETL_RERUN_SQL = ENRICH_ZONES_SQL
STREAMING_CURATED_INGEST_SQL = ENRICH_ZONES_SQL
STREAMING_HOURLY_PICKUPS_SQL = HOURLY_PICKUPS_SQL
STREAMING_WEEKLY_REVENUE_VENDOR_SQL = WEEKLY_REVENUE_VENDOR_SQL
STREAMING_DEDUP_TRIPS_SQL = _with(CONVERTED_CTE) + f"SELECT DISTINCT {TRIP_COLS} FROM converted"

CURATED_WRITE_OVERWRITE_SQL = _enriched_of([_MONTH_TABLES[1]]) + f"SELECT {CURATED_COLS} FROM enriched"

CURATED_WRITE_APPEND_SQL = (
    _enriched_of([_MONTH_TABLES[0], _MONTH_TABLES[1]]) + f"SELECT {CURATED_COLS} FROM enriched"
)

_RESTATED = "(DATE '2023-02-06', DATE '2023-02-13', DATE '2023-02-27')"

CURATED_RESTATEMENT_DYNAMIC_OVERWRITE_SQL = (
    _enriched_of([("first", "yellow_tripdata_2023_02"), ("reissue", "yellow_tripdata_2023_02_redelivery")])
    + f"""SELECT {CURATED_COLS} FROM enriched
WHERE (source_month = 'first' AND (pickup_date IS NULL OR pickup_date NOT IN {_RESTATED}))
   OR (source_month = 'reissue' AND pickup_date IN {_RESTATED})"""
)


# Adding and replacing deliveries, and compaction, end with the trips of all three months.
TAXI_ETL_ADD_MONTH_SQL = ENRICH_ZONES_SQL
TAXI_ETL_REPLACE_MONTH_SQL = ENRICH_ZONES_SQL
CURATED_COMPACTION_SQL = ENRICH_ZONES_SQL

_WITH_REISSUE = _enriched_of([*_MONTH_TABLES, ("reissue", "yellow_tripdata_2023_02_redelivery")])

# Restated before March came: the restated days hold the re-issue's trips and March's.
CURATED_LOAD_STREAM_RESTATE_SQL = _WITH_REISSUE + f"""SELECT {CURATED_COLS} FROM enriched
WHERE source_month = '2023-03'
   OR (source_month = 'reissue') = coalesce(pickup_date IN {_RESTATED}, false)"""

# Restated after March came: the restated days hold the re-issue's trips alone.
REPORTS_REFRESH_AFTER_RESTATEMENT_SQL = _WITH_REISSUE + f"""SELECT vendor_name, week_of_year,
  CAST(sum({_cents('total_amount')}) AS DOUBLE) AS total_revenue
FROM enriched
WHERE (source_month = 'reissue') = coalesce(pickup_date IN {_RESTATED}, false)
GROUP BY vendor_name, week_of_year"""


def _count_of(name: str, query: str) -> str:
    return f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({query}) q"


REPORT_DATASETS_WRITE_SQL = "\nUNION ALL\n".join(
    [
        _count_of("hourly_pickups", HOURLY_PICKUPS_SQL),
        _count_of("top10_zones_daily", TOP10_ZONES_DAILY_SQL),
        _count_of("weekly_revenue_vendor", WEEKLY_REVENUE_VENDOR_SQL),
    ]
)

WAREHOUSE_PUBLISH_SQL = (
    "SELECT upper(report_name) AS table_name, row_count FROM (" + REPORT_DATASETS_WRITE_SQL + ") r"
)

# Per delivered file k (in month order): the watermark is the latest clean
# pickup of files before k minus two hours; rows at or before it, or without
# a pickup, are late. The first file has no watermark.
_WATERMARKED = _CLEAN + """, marks AS (
  SELECT m.source_month,
    (SELECT max(c.tpep_pickup_datetime) FROM clean c WHERE c.source_month < m.source_month)
      - INTERVAL 2 HOURS AS wm
  FROM (SELECT DISTINCT source_month FROM clean) m
), flagged_late AS (
  SELECT c.*, (c.tpep_pickup_datetime IS NULL OR c.tpep_pickup_datetime <= k.wm) AS late
  FROM clean c JOIN marks k ON c.source_month = k.source_month
)
"""

STREAMING_WINDOWED_ZONE_COUNTS_SQL = _WATERMARKED + """SELECT
  date_trunc('hour', tpep_pickup_datetime) AS window_start,
  date_trunc('hour', tpep_pickup_datetime) + INTERVAL 1 HOUR AS window_end,
  PULocationID, count(*) AS trip_count
FROM flagged_late WHERE NOT coalesce(late, false) GROUP BY ALL"""

# A row counts until its hour has ended by the watermark.
STREAMING_ZONE_COUNTS_WINDOW_RULE_SQL = _WATERMARKED + """SELECT
  date_trunc('hour', tpep_pickup_datetime) AS window_start,
  date_trunc('hour', tpep_pickup_datetime) + INTERVAL 1 HOUR AS window_end,
  PULocationID, count(*) AS trip_count
FROM clean JOIN marks USING (source_month)
WHERE tpep_pickup_datetime IS NOT NULL
  AND coalesce(date_trunc('hour', tpep_pickup_datetime) + INTERVAL 1 HOUR > wm, true)
GROUP BY ALL"""

STREAMING_LATE_TRIP_REPORT_SQL = _WATERMARKED + """SELECT source_month,
  strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS late_rows
FROM flagged_late WHERE late GROUP BY ALL"""


# Single operators -----------------------------------------------------------------

SCAN_TRIPS_SQL = """SELECT * FROM yellow_tripdata_2023_02
UNION ALL
SELECT * FROM yellow_tripdata_2023_03"""

SCAN_ZONES_SQL = "SELECT * FROM taxi_zone_lookup"

FILTER_PASSENGERS_SQL = _with(CONVERTED_CTE) + f"SELECT {TRIP_COLS} FROM converted WHERE passenger_count > 0"

FILTER_DISTANCE_SQL = _with(CONVERTED_CTE) + (
    f"SELECT {TRIP_COLS} FROM converted WHERE trip_distance > 0 AND NOT isnan(trip_distance)"
)

FILTER_FARE_SQL = _with(CONVERTED_CTE) + (
    f"SELECT {TRIP_COLS} FROM converted WHERE fare_amount >= 0 AND NOT isnan(fare_amount)"
)

JOIN_PICKUP_ZONE_SQL = _ENRICHED + f"SELECT {CLEAN_COLS}, PU_Borough, PU_Zone FROM enriched"

JOIN_DROPOFF_ZONE_SQL = _ENRICHED + f"SELECT {CLEAN_COLS}, DO_Borough, DO_Zone FROM enriched"
