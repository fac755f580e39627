"""DuckDB SQL stating what each of the warehouse's named queries returns, over the raw
tables ``trip_records``, ``zone_lookup`` and ``zone_revisions``.

Each constant states plainly what its query returns; the test suite runs it in
DuckDB and compares the Spark result with it.
"""

from __future__ import annotations

from strata.schemas import CODE_DICTIONARY, MEASURES, TRIP_COLUMNS, TRIP_SCHEMA

_DICTIONARY_VALUES = ", ".join(
    "('{}', {}, '{}')".format(cat, code, desc.replace("'", "''")) for cat, code, desc in CODE_DICTIONARY
)
DICTIONARY_SQL = f"SELECT * FROM (VALUES {_DICTIONARY_VALUES}) AS d(category, code, description)"

_TRIPS = ", ".join(f't."{c}"' for c in TRIP_COLUMNS)
_PLAIN_TRIPS = ", ".join(f'"{c}"' for c in TRIP_COLUMNS)

SILVER_TRIPS_SQL = f"""
SELECT {_TRIPS},
       CAST(2026 AS INTEGER) AS year, CAST(5 AS INTEGER) AS month, CAST(9 AS INTEGER) AS day,
       z.Borough, z.Zone, z.service_zone,
       coalesce(d.description, 'Unknown') AS payment_method
FROM trip_records t
LEFT JOIN zone_lookup z ON t.PULocationID = z.LocationID
LEFT JOIN ({DICTIONARY_SQL}) d ON d.category = 'payment_type' AND t.payment_type = d.code
WHERE t.trip_distance > 0 AND t.total_amount > 0
"""

BRONZE_TRIPS_SQL = f"""
SELECT {_PLAIN_TRIPS}, CAST(2026 AS INTEGER) AS year, CAST(5 AS INTEGER) AS month, CAST(9 AS INTEGER) AS day
FROM trip_records
"""

BRONZE_TWO_RUN_DATES_SQL = f"""
SELECT {_PLAIN_TRIPS}, CAST(2026 AS INTEGER) AS year, CAST(5 AS INTEGER) AS month, CAST(d AS INTEGER) AS day
FROM trip_records, (VALUES (9), (10)) AS days(d)
"""


def _with_silver(body: str) -> str:
    return f"WITH silver AS ({SILVER_TRIPS_SQL})\n{body}"


def _decode(code_col: str, category: str, label: str, source: str) -> str:
    return f"""
SELECT s.*, coalesce(d.description, 'Unknown') AS {label}
FROM {source} s
LEFT JOIN ({DICTIONARY_SQL}) d ON d.category = '{category}' AND s."{code_col}" = d.code
"""


RATE_CODE_DECODED_SQL = _decode("RatecodeID", "RatecodeID", "rate_description", "trip_records")
VENDOR_DECODED_SQL = _decode("VendorID", "VendorID", "vendor_name", "trip_records")

SILVER_ALL_CODES_DECODED_SQL = _with_silver(
    f"""
, r AS ({_decode("RatecodeID", "RatecodeID", "rate_description", "silver")})
{_decode("VendorID", "VendorID", "vendor_name", "r")}
"""
)

DROPOFF_ZONE_ENRICHED_SQL = _with_silver(
    """
SELECT s.*, z.Borough AS DO_Borough, z.Zone AS DO_Zone, z.service_zone AS DO_service_zone
FROM silver s LEFT JOIN zone_lookup z ON s.DOLocationID = z.LocationID
"""
)

SILVER_DEDUPLICATED_SQL = _with_silver("SELECT DISTINCT * FROM silver")

SILVER_ORDERED_PREVIEW_SQL = _with_silver(
    """
SELECT tpep_pickup_datetime, Borough, Zone, payment_method, trip_distance, total_amount
FROM silver
ORDER BY tpep_pickup_datetime NULLS FIRST, Borough NULLS FIRST, Zone NULLS FIRST,
         payment_method NULLS FIRST, trip_distance NULLS FIRST, total_amount NULLS FIRST
LIMIT 20
"""
)

UNKNOWN_PAYMENT_BREAKDOWN_SQL = _with_silver(
    """
, causes(cause) AS (VALUES ('listed_unknown'), ('unlisted'), ('null_code'))
, u AS (
  SELECT CASE WHEN payment_type IS NULL THEN 'null_code'
              WHEN payment_type = 5 THEN 'listed_unknown'
              ELSE 'unlisted' END AS cause, total_amount
  FROM silver WHERE payment_method = 'Unknown')
SELECT c.cause, CAST(count(u.cause) AS BIGINT) AS trips, coalesce(sum(u.total_amount), 0.0) AS revenue
FROM causes c LEFT JOIN u ON u.cause = c.cause
GROUP BY c.cause
"""
)

UNMATCHED_ZONE_TRIPS_SQL = _with_silver(
    """
SELECT PULocationID, CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue
FROM silver s
WHERE NOT EXISTS (SELECT 1 FROM zone_lookup z WHERE z.LocationID = s.PULocationID)
GROUP BY PULocationID
"""
)

TRIP_TABLE_SHAPE_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows, CAST(20 AS INTEGER) AS columns FROM trip_records"

TRIP_QUARANTINE_SQL = f"""
SELECT {_PLAIN_TRIPS},
       CASE WHEN trip_distance IS NULL THEN 'distance_null'
            WHEN NOT trip_distance > 0 THEN 'distance_not_positive'
            WHEN total_amount IS NULL THEN 'total_null'
            ELSE 'total_not_positive' END AS reason
FROM trip_records
WHERE NOT coalesce(trip_distance > 0 AND total_amount > 0, false)
"""

TRIP_EXACT_REPEATS_SQL = f"""
SELECT {_PLAIN_TRIPS}, CAST(count(*) AS BIGINT) AS copies
FROM trip_records GROUP BY ALL HAVING count(*) >= 2
"""

TRIPS_OUTSIDE_PERIOD_SQL = f"""
SELECT {_PLAIN_TRIPS}, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month
FROM trip_records
WHERE tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00' OR tpep_pickup_datetime >= TIMESTAMP '2026-01-01 00:00:00'
"""

TRIPS_NEGATIVE_DURATION_SQL = f"""
SELECT {_PLAIN_TRIPS},
       CAST(trunc((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1000000.0) AS BIGINT)
         AS duration_seconds
FROM trip_records WHERE tpep_dropoff_datetime < tpep_pickup_datetime
"""

_RULES_SQL = """
  ('distance_null', trip_distance IS NULL),
  ('distance_not_positive', trip_distance <= 0),
  ('distance_nan', lower(CAST(trip_distance AS VARCHAR)) = 'nan'),
  ('total_null', total_amount IS NULL),
  ('total_not_positive', total_amount <= 0),
  ('pickup_outside_2025', tpep_pickup_datetime < TIMESTAMP '2025-01-01' OR tpep_pickup_datetime >= TIMESTAMP '2026-01-01'),
  ('dropoff_before_pickup', tpep_dropoff_datetime < tpep_pickup_datetime),
  ('duration_over_24h', epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) > 86400000000),
  ('pickup_zone_unmatched', PULocationID IS NULL OR PULocationID NOT IN (SELECT LocationID FROM zone_lookup)),
  ('dropoff_zone_unmatched', DOLocationID IS NULL OR DOLocationID NOT IN (SELECT LocationID FROM zone_lookup)),
  ('payment_unlisted', payment_type IS NULL OR payment_type NOT IN (1, 2, 3, 4, 5, 6)),
  ('ratecode_unlisted', RatecodeID IS NULL OR RatecodeID NOT IN (1, 2, 3, 4, 5, 6)),
  ('vendor_unlisted', VendorID IS NULL OR VendorID NOT IN (1, 2)),
  ('passenger_null', passenger_count IS NULL)
"""

TRIP_QUALITY_REPORT_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM trip_records),
flags AS (
  SELECT r.rule, coalesce(r.hit, false) AS hit
  FROM trip_records, LATERAL (VALUES {_RULES_SQL}) AS r(rule, hit)),
per AS (SELECT rule, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS rows FROM flags GROUP BY rule),
rep AS (SELECT 'repeated_copy' AS rule, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS rows
        FROM (SELECT count(*) AS c FROM trip_records GROUP BY {_PLAIN_TRIPS}))
SELECT rule, rows, CASE WHEN n > 0 THEN rows / n END AS share
FROM (SELECT * FROM per UNION ALL SELECT * FROM rep), n
"""

_LONG_MEASURES = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, CAST(\"{m}\" AS DOUBLE) AS value FROM trip_records" for m in MEASURES
)
_MEASURE_ORDER = ", ".join(f"('{m}', {i})" for i, m in enumerate(MEASURES))

TRIP_SUMMARY_EXACT_SQL = f"""
WITH names(measure, pos) AS (VALUES {_MEASURE_ORDER}),
long AS (SELECT * FROM ({_LONG_MEASURES}) WHERE value IS NOT NULL),
v AS (SELECT measure, value, count(*) AS n FROM long GROUP BY measure, value),
c AS (SELECT *, sum(n) OVER (PARTITION BY measure ORDER BY value ROWS UNBOUNDED PRECEDING) AS cum,
             sum(n) OVER (PARTITION BY measure) AS tot FROM v),
q AS (SELECT measure,
             min(value) FILTER (WHERE cum * 4 >= tot) AS p25,
             min(value) FILTER (WHERE cum * 2 >= tot) AS p50,
             min(value) FILTER (WHERE cum * 4 >= tot * 3) AS p75
      FROM c GROUP BY measure),
b AS (SELECT measure, count(*) AS cnt, avg(value) AS mean, min(value) AS mn, max(value) AS mx
      FROM long GROUP BY measure)
SELECT names.measure, CAST(coalesce(b.cnt, 0) AS BIGINT) AS count, b.mean, b.mn AS min, q.p25, q.p50, q.p75, b.mx AS max
FROM names LEFT JOIN b USING (measure) LEFT JOIN q USING (measure)
ORDER BY names.pos
"""

DAILY_ZONE_REVENUE_SQL = _with_silver(
    """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID,
       any_value(Borough) AS Borough, any_value(Zone) AS Zone,
       CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue, sum(tip_amount) AS tips,
       CAST(sum(passenger_count) AS BIGINT) AS passengers
FROM silver GROUP BY 1, 2
"""
)

BOROUGH_MONTHLY_SQL = _with_silver(
    """
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month, Borough,
       CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue,
       sum(total_amount) / count(*) AS avg_total, avg(trip_distance) AS avg_distance
FROM silver GROUP BY 1, 2
"""
)

PAYMENT_MIX_SQL = _with_silver(
    """
SELECT payment_method, CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue,
       count(*) / sum(count(*)) OVER () AS trip_share,
       sum(total_amount) / sum(sum(total_amount)) OVER () AS revenue_share
FROM silver GROUP BY 1
"""
)

HOURLY_DEMAND_SQL = _with_silver(
    """
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS weekday, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS trips, avg(total_amount) AS avg_total, avg(fare_amount) AS avg_fare
FROM silver GROUP BY 1, 2
"""
)

_MINUTES = "(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0"

ORIGIN_DESTINATION_SQL = _with_silver(
    f"""
SELECT PULocationID, DOLocationID, CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue,
       avg({_MINUTES}) AS avg_minutes
FROM silver GROUP BY 1, 2
"""
)

TIP_RATE_BY_BOROUGH_SQL = _with_silver(
    """
SELECT Borough, CAST(count(*) AS BIGINT) AS card_trips, sum(tip_amount) AS tips, sum(fare_amount) AS fares,
       CASE WHEN sum(fare_amount) <> 0 THEN sum(tip_amount) / sum(fare_amount) END AS tip_rate,
       avg(CASE WHEN tip_amount > 0 THEN 1.0 ELSE 0.0 END) AS tipped_share
FROM silver WHERE payment_type = 1 GROUP BY 1
"""
)

AIRPORT_DAILY_SQL = _with_silver(
    """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID, any_value(Zone) AS Zone,
       CAST(count(*) AS BIGINT) AS trips, coalesce(sum(Airport_fee), 0.0) AS airport_fees, sum(total_amount) AS revenue
FROM silver WHERE service_zone = 'Airports' GROUP BY 1, 2
"""
)

VENDOR_DAILY_SQL = _with_silver(
    f"""
, per AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, VendorID,
                 CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue
          FROM silver GROUP BY 1, 2)
SELECT pickup_date, VendorID, coalesce(d.description, 'Unknown') AS vendor_name, trips, revenue
FROM per LEFT JOIN ({DICTIONARY_SQL}) d ON d.category = 'VendorID' AND per.VendorID = d.code
"""
)

RATECODE_SUMMARY_SQL = _with_silver(
    f"""
, per AS (SELECT RatecodeID, CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue,
                 sum(fare_amount) AS fares, sum(trip_distance) AS miles
          FROM silver GROUP BY 1)
SELECT RatecodeID, coalesce(d.description, 'Unknown') AS rate_description, trips, revenue,
       CASE WHEN miles <> 0 THEN fares / miles END AS fare_per_mile
FROM per LEFT JOIN ({DICTIONARY_SQL}) d ON d.category = 'RatecodeID' AND per.RatecodeID = d.code
"""
)

TOP_ZONES_PER_BOROUGH_SQL = _with_silver(
    """
, per AS (SELECT Borough, PULocationID, any_value(Zone) AS Zone, CAST(count(*) AS BIGINT) AS trips
          FROM silver WHERE Borough IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY Borough ORDER BY trips DESC, PULocationID) AS INTEGER) AS rank,
             trips / sum(trips) OVER (PARTITION BY Borough) AS borough_share FROM per)
SELECT Borough, rank, PULocationID, Zone, trips, borough_share FROM r WHERE rank <= 5
"""
)

REVENUE_ROLLUP_SQL = _with_silver(
    """
SELECT CASE grouping(Borough, PULocationID) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'total' END AS level,
       Borough, PULocationID, CAST(count(*) AS BIGINT) AS trips, sum(total_amount) AS revenue
FROM silver GROUP BY ROLLUP (Borough, PULocationID)
"""
)

PAYMENT_PIVOT_SQL = _with_silver(
    """
SELECT Borough,
       CAST(count(*) FILTER (WHERE payment_method = 'Credit card') AS BIGINT) AS credit_card,
       CAST(count(*) FILTER (WHERE payment_method = 'Cash') AS BIGINT) AS cash,
       CAST(count(*) FILTER (WHERE payment_method = 'No charge') AS BIGINT) AS no_charge,
       CAST(count(*) FILTER (WHERE payment_method = 'Dispute') AS BIGINT) AS dispute,
       CAST(count(*) FILTER (WHERE payment_method = 'Unknown') AS BIGINT) AS unknown,
       CAST(count(*) FILTER (WHERE payment_method = 'Voided trip') AS BIGINT) AS voided_trip
FROM silver GROUP BY 1
"""
)

MONTHLY_REVENUE_CHANGE_SQL = _with_silver(
    """
, per AS (SELECT Borough, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
                 sum(total_amount) AS revenue FROM silver GROUP BY 1, 2)
SELECT a.Borough, a.pickup_month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN a.revenue / b.revenue - 1 END AS change
FROM per a LEFT JOIN per b
  ON a.Borough IS NOT DISTINCT FROM b.Borough AND b.pickup_month = CAST(a.pickup_month - INTERVAL 1 MONTH AS DATE)
"""
)

CUMULATIVE_DAILY_REVENUE_SQL = _with_silver(
    """
, per AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS trips,
                 sum(total_amount) AS revenue FROM silver GROUP BY 1)
SELECT pickup_date, trips, revenue, sum(revenue) OVER (ORDER BY pickup_date ROWS UNBOUNDED PRECEDING) AS cumulative_revenue
FROM per
"""
)

DISTINCT_DESTINATIONS_SQL = _with_silver(
    """
SELECT PULocationID, CAST(count(DISTINCT DOLocationID) AS BIGINT) AS destinations, CAST(count(*) AS BIGINT) AS trips
FROM silver GROUP BY 1
"""
)

DURATION_PERCENTILES_SQL = _with_silver(
    f"""
, m AS (SELECT Borough, {_MINUTES} AS minutes FROM silver),
v AS (SELECT Borough, minutes, count(*) AS n FROM m GROUP BY 1, 2),
c AS (SELECT *, sum(n) OVER (PARTITION BY Borough ORDER BY minutes ROWS UNBOUNDED PRECEDING) AS cum,
             sum(n) OVER (PARTITION BY Borough) AS tot FROM v)
SELECT Borough, CAST(sum(n) AS BIGINT) AS trips,
       min(minutes) FILTER (WHERE cum * 2 >= tot) AS p50,
       min(minutes) FILTER (WHERE cum * 10 >= tot * 9) AS p90,
       max(minutes) AS max_minutes
FROM c GROUP BY 1
"""
)

ZONE_SUPPLY_GAPS_SQL = _with_silver(
    """
, drops AS (SELECT DISTINCT DOLocationID, tpep_dropoff_datetime AS dropped FROM silver WHERE DOLocationID IS NOT NULL),
g AS (SELECT s.PULocationID, CAST(hour(s.tpep_pickup_datetime) AS INTEGER) AS hour,
             epoch_us(s.tpep_pickup_datetime - d.dropped) / 60000000.0 AS gap
      FROM (SELECT * FROM silver WHERE PULocationID IS NOT NULL) s
      ASOF LEFT JOIN drops d ON s.PULocationID = d.DOLocationID AND s.tpep_pickup_datetime >= d.dropped),
v AS (SELECT PULocationID, hour, gap, count(*) AS n FROM g GROUP BY ALL),
c AS (SELECT *, sum(n) OVER (PARTITION BY PULocationID, hour, gap IS NULL ORDER BY gap ROWS UNBOUNDED PRECEDING) AS cum,
             sum(n) OVER (PARTITION BY PULocationID, hour, gap IS NULL) AS tot FROM v)
SELECT PULocationID, hour, CAST(sum(n) AS BIGINT) AS trips, CAST(coalesce(sum(n) FILTER (WHERE gap IS NULL), 0) AS BIGINT) AS no_dropoff,
       CAST(min(gap) FILTER (WHERE cum * 2 >= tot) AS DOUBLE) AS median_gap, CAST(min(gap) FILTER (WHERE cum * 10 >= tot * 9) AS DOUBLE) AS p90_gap
FROM c GROUP BY 1, 2
"""
)

PASSENGER_DISTRIBUTION_SQL = _with_silver(
    """
SELECT passenger_count, CAST(count(*) AS BIGINT) AS trips, count(*) / sum(count(*)) OVER () AS share,
       avg(total_amount) AS avg_total
FROM silver GROUP BY 1
"""
)

CONGESTION_FEES_DAILY_SQL = _with_silver(
    """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE cbd_congestion_fee > 0) AS BIGINT) AS cbd_trips,
       sum(cbd_congestion_fee) AS cbd_fees, coalesce(sum(congestion_surcharge), 0.0) AS congestion_fees
FROM silver GROUP BY 1
"""
)

WEEKDAY_WEEKEND_SQL = _with_silver(
    """
SELECT Borough, CASE WHEN isodow(tpep_pickup_datetime) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(count(*) AS BIGINT) AS trips, avg(total_amount) AS avg_total, avg(tip_amount) AS avg_tip
FROM silver GROUP BY 1, 2
"""
)

PEAK_HOUR_PER_ZONE_SQL = _with_silver(
    """
, per AS (SELECT PULocationID, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS trips
          FROM silver GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY trips DESC, hour) AS rn,
             sum(trips) OVER (PARTITION BY PULocationID) AS total FROM per)
SELECT PULocationID, hour AS peak_hour, trips AS peak_trips, CAST(total AS BIGINT) AS trips FROM r WHERE rn = 1
"""
)

ZONE_NAME_COLLISIONS_SQL = """
WITH n AS (SELECT lower(regexp_replace(Zone, '^\\s+|\\s+$', '', 'g')) AS name, LocationID FROM zone_lookup)
SELECT name, list_sort(list(DISTINCT LocationID)) AS ids, CAST(count(DISTINCT LocationID) AS INTEGER) AS zones
FROM n WHERE name IS NOT NULL AND name <> '' GROUP BY name HAVING count(DISTINCT LocationID) >= 2
"""


_ZONE_VERSIONS = """
SELECT CAST(LocationID AS BIGINT) AS LocationID, CAST(NULL AS BIGINT) AS revision_id, Borough, Zone, service_zone,
       CAST(NULL AS TIMESTAMP) AS valid_from
FROM zone_lookup
UNION ALL
SELECT CAST(LocationID AS BIGINT), CAST(revision_id AS BIGINT), Borough, Zone, service_zone, revised_at
FROM zone_revisions
"""

ZONE_HISTORY_SQL = f"""
SELECT LocationID, revision_id, Borough, Zone, service_zone, valid_from,
       lead(valid_from) OVER w AS valid_to, (lead(1) OVER w) IS NULL AS is_current
FROM ({_ZONE_VERSIONS})
WINDOW w AS (PARTITION BY LocationID ORDER BY valid_from NULLS FIRST, revision_id NULLS FIRST)
"""

ZONE_UPSERT_SQL = f"""
SELECT LocationID, Borough, Zone, service_zone, revision_id
FROM ({_ZONE_VERSIONS})
QUALIFY row_number() OVER (PARTITION BY LocationID ORDER BY valid_from DESC NULLS LAST, revision_id DESC NULLS LAST) = 1
"""

SILVER_ZONE_AS_OF_SQL = _with_silver(
    f"""
, h AS ({ZONE_HISTORY_SQL})
SELECT {", ".join(f's."{c}"' for c in TRIP_COLUMNS)}, s.payment_method,
       h.Borough, h.Zone, h.service_zone, h.revision_id
FROM silver s
LEFT JOIN h ON h.LocationID = s.PULocationID
  AND (h.valid_from IS NULL OR h.valid_from <= s.tpep_pickup_datetime)
  AND (h.valid_to IS NULL OR s.tpep_pickup_datetime < h.valid_to)
"""
)

DICTIONARY_PUBLISHED_SQL = f"""
SELECT category, code, description, CAST(2026 AS INTEGER) AS year, CAST(5 AS INTEGER) AS month,
       CAST(9 AS INTEGER) AS day
FROM ({DICTIONARY_SQL})
"""

ZONE_PROFITABILITY_SQL = _with_silver(
    f"""
, u AS (SELECT *, {_MINUTES} AS minutes,
               (lower(CAST(trip_distance AS VARCHAR)) NOT IN ('nan', 'inf', '-inf', 'infinity', '-infinity')
                AND {_MINUTES} > 0) AS usable
        FROM silver)
SELECT PULocationID, any_value(Borough) AS Borough, any_value(Zone) AS Zone, CAST(count(*) AS BIGINT) AS trips,
       sum(total_amount) AS revenue, sum(total_amount) / count(*) AS revenue_per_trip,
       CASE WHEN sum(CASE WHEN usable THEN trip_distance END) <> 0
            THEN sum(CASE WHEN usable THEN total_amount END) / sum(CASE WHEN usable THEN trip_distance END) END
         AS revenue_per_mile,
       CASE WHEN sum(CASE WHEN usable THEN minutes END) <> 0
            THEN sum(CASE WHEN usable THEN total_amount END) * 60.0 / sum(CASE WHEN usable THEN minutes END) END
         AS revenue_per_hour
FROM u GROUP BY PULocationID
"""
)

_SPARK_TYPE = """CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
     WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DATE' THEN 'date'
     ELSE lower(data_type) END"""

TRIP_SCHEMA_REPORT_SQL = f"""
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS name, {_SPARK_TYPE} AS type,
       is_nullable = 'YES' AS nullable
FROM information_schema.columns WHERE table_name = 'trip_records'
"""

TRIP_SCHEMA_COMPARE_SQL = f"""
WITH l AS (SELECT column_name AS name, CAST(ordinal_position AS INTEGER) AS pos, {_SPARK_TYPE} AS type
           FROM information_schema.columns WHERE table_name = 'trip_records'),
r AS (SELECT name, pos, type FROM l
      UNION ALL SELECT * FROM (VALUES ('year', 21, 'int'), ('month', 22, 'int'), ('day', 23, 'int')) AS s(name, pos, type))
SELECT coalesce(l.name, r.name) AS name, l.pos AS left_position, l.type AS left_type,
       CAST(r.pos AS INTEGER) AS right_position, r.type AS right_type,
       CASE WHEN r.name IS NULL THEN 'only_left' WHEN l.name IS NULL THEN 'only_right'
            WHEN l.type <> r.type THEN 'type_changed' WHEN l.pos <> r.pos THEN 'moved' ELSE 'same' END AS status
FROM l FULL JOIN r ON l.name = r.name
"""

_EXPECTED_TRIP_TYPES = ", ".join(f"('{f.name}', '{f.dataType.simpleString()}')" for f in TRIP_SCHEMA.fields)

TRIP_SCHEMA_VALIDATION_SQL = f"""
WITH e(name, type) AS (VALUES {_EXPECTED_TRIP_TYPES}),
f AS (SELECT column_name AS name, {_SPARK_TYPE} AS type FROM information_schema.columns WHERE table_name = 'trip_records')
SELECT coalesce(e.name, f.name) AS "column", e.type AS expected_type, f.type AS found_type,
       CASE WHEN f.name IS NULL THEN 'missing' WHEN e.name IS NULL THEN 'unexpected'
            WHEN e.type <> f.type THEN 'type_mismatch' ELSE 'ok' END AS status
FROM e FULL JOIN f ON lower(e.name) = lower(f.name)
"""

ZONE_CONNECTED_COMPONENTS_SQL = _with_silver(
    """
, e AS (SELECT DISTINCT PULocationID AS a, DOLocationID AS b FROM silver
        WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
nodes AS (SELECT a AS id FROM u UNION SELECT b FROM u),
reach AS (SELECT src, dst FROM (
  WITH RECURSIVE r(src, dst) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT r.src, u.b FROM r JOIN u ON r.dst = u.a)
  SELECT * FROM r)),
comp AS (SELECT src AS LocationID, min(dst) AS component FROM reach GROUP BY src)
SELECT CAST(LocationID AS INTEGER) AS LocationID, CAST(component AS INTEGER) AS component,
       CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS size
FROM comp
"""
)

_PICKUP_ORDER = "tpep_pickup_datetime, " + ", ".join(
    f'"{c}" NULLS FIRST' for c in TRIP_COLUMNS if c != "tpep_pickup_datetime"
)
CHARGE_AUDIT_SAMPLE_SQL = f"""
WITH weighed AS (
  SELECT *, CAST(floor(total_amount * 100 + 0.5) AS BIGINT) AS cents FROM ({SILVER_TRIPS_SQL}) WHERE isfinite(total_amount)
),
lined AS (
  SELECT *, sum(cents) OVER (PARTITION BY Borough) AS total, sum(cents) OVER (
    PARTITION BY Borough ORDER BY {_PICKUP_ORDER}
    ROWS UNBOUNDED PRECEDING
  ) AS upto
  FROM weighed
)
SELECT Borough, CAST(point AS INTEGER) AS point, {_PLAIN_TRIPS}
FROM lined JOIN range(100) AS points(point) ON (2 * point + 1) * total // 200 >= upto - cents AND (2 * point + 1) * total // 200 < upto
"""

STAR_SCHEMA_SQL = f"""
WITH silver AS ({SILVER_TRIPS_SQL}),
dictionary AS ({DICTIONARY_SQL}),
listed AS (
  SELECT 'pickup_zone' AS fact_key, CAST(LocationID AS BIGINT) AS code FROM zone_lookup
  UNION ALL SELECT 'dropoff_zone', LocationID FROM zone_lookup
  UNION ALL SELECT CASE category WHEN 'payment_type' THEN 'payment' WHEN 'RatecodeID' THEN 'rate' ELSE 'vendor' END, code FROM dictionary
),
used AS (
  SELECT 'pickup_zone' AS fact_key, CAST(PULocationID AS BIGINT) AS code FROM silver
  UNION ALL SELECT 'dropoff_zone', DOLocationID FROM silver
  UNION ALL SELECT 'payment', payment_type FROM silver
  UNION ALL SELECT 'rate', RatecodeID FROM silver
  UNION ALL SELECT 'vendor', VendorID FROM silver
)
SELECT fact_key, (SELECT count(*) + 1 FROM listed l WHERE l.fact_key = u.fact_key) AS members, count(*) AS trips,
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM listed l WHERE l.fact_key = u.fact_key AND l.code = u.code)) AS missing
FROM used u GROUP BY fact_key
UNION ALL
SELECT 'pickup_date', date_diff('day', min(tpep_pickup_datetime), max(tpep_pickup_datetime)) + 1, count(*), 0 FROM silver
"""
