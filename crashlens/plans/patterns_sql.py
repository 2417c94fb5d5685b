"""The answers of :mod:`crashlens.plans.patterns` as plain SQL over the tables (DuckDB dialect)."""

_CURRENT = """
current AS (SELECT DISTINCT ON (CRASH_ID) * FROM crash_reports ORDER BY CRASH_ID, VERSION_NBR DESC)"""

CRASH_HOTSPOTS_SQL = f"""
WITH {_CURRENT},
cells AS (SELECT floor(16 * LATITUDE)::INT AS a, floor(16 * LONGITUDE)::INT AS b, count(*) AS x FROM current
  WHERE LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180 AND NOT (LATITUDE = 0 AND LONGITUDE = 0) GROUP BY 1, 2),
s AS (SELECT count(*) AS n, avg(x) AS m, sqrt(avg(x * x) - avg(x) ** 2) AS s FROM cells),
near AS (SELECT c.a, c.b, c.x, count(*) AS w, sum(d.x) AS t FROM cells c JOIN cells d ON abs(c.a - d.a) <= 1 AND abs(c.b - d.b) <= 1 GROUP BY ALL)
SELECT a, b, x::BIGINT, CASE WHEN s > 0 AND w < n THEN (t - w * m) / (s * sqrt((n * w - w * w) / (n - 1))) END FROM near, s
"""

SECONDARY_CRASHES_SQL = f"""
WITH {_CURRENT}
SELECT c.CRASH_ID, first(p.CRASH_ID ORDER BY p.CRASH_TS DESC, p.CRASH_ID), min(epoch_us(c.CRASH_TS) - epoch_us(p.CRASH_TS)) / 1e6
FROM current c JOIN current p ON c.CNTY_ID = p.CNTY_ID AND c.RPT_STREET_NAME = p.RPT_STREET_NAME
  AND p.CRASH_TS < c.CRASH_TS AND epoch_us(c.CRASH_TS) - epoch_us(p.CRASH_TS) <= 7200000000
GROUP BY 1
"""

FACTOR_PAIR_FATALITY_SQL = """
WITH f AS (
  SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_1_ID AS f FROM units UNION SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_2_ID FROM units
  UNION SELECT CRASH_ID, UNIT_NBR, CONTRIB_FACTR_P1_ID FROM units),
u AS (SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR, p.CRASH_ID IS NOT NULL AS dead FROM units u LEFT JOIN (
  SELECT DISTINCT CRASH_ID, UNIT_NBR FROM primary_person WHERE PRSN_INJRY_SEV_ID = 'KILLED') p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
SELECT a.f, b.f, count(*), count(*) FILTER (WHERE dead), (count(*) FILTER (WHERE dead) / count(*)) / nullif((SELECT avg(dead::INT) FROM u), 0)
FROM f a JOIN f b ON a.CRASH_ID = b.CRASH_ID AND a.UNIT_NBR = b.UNIT_NBR AND a.f < b.f JOIN u ON u.CRASH_ID = a.CRASH_ID AND u.UNIT_NBR = a.UNIT_NBR
WHERE a.f <> 'NA' AND b.f <> 'NA' GROUP BY 1, 2
"""

UNIT_PERSON_COUNT_OUTLIERS_SQL = """
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units),
v AS (SELECT CRASH_ID, count(*) AS vehicles FROM u GROUP BY 1),
s AS (SELECT u.CRASH_ID, u.UNIT_NBR, max(r.SEAT_CNT) AS seats FROM units u JOIN vehicle_registry r ON u.VIN = r.VIN WHERE r.SEAT_CNT > 0 GROUP BY 1, 2),
p AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS n, count(DISTINCT PRSN_NBR) AS persons FROM primary_person GROUP BY 1, 2),
j AS (SELECT u.*, n, persons, vehicles, seats, n > 5 * vehicles AS over_vehicles, coalesce(n - seats >= 2, false) AS over_seats
  FROM u JOIN p USING (CRASH_ID, UNIT_NBR) JOIN v USING (CRASH_ID) LEFT JOIN s USING (CRASH_ID, UNIT_NBR))
SELECT * FROM j WHERE over_vehicles OR over_seats
"""

PUBLIC_PERSON_RELEASE_SQL = """
WITH p AS (SELECT DISTINCT * FROM primary_person),
g AS (SELECT (floor(PRSN_AGE / 10) * 10)::INT AS age, PRSN_GNDR_ID AS g, PRSN_ETHNICITY_ID AS e, left(DRVR_ZIP, 3) AS z,
  count(*) AS n, count(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS k FROM p GROUP BY ALL)
SELECT age, g, e, CASE WHEN n >= 10 THEN z END AS z3, sum(n)::BIGINT, sum(k)::BIGINT FROM g GROUP BY ALL HAVING sum(n) >= 10
"""

CRASH_REPORT_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM crash_reports)
SELECT * FROM (
  SELECT a.CRASH_ID, a.VERSION_NBR, a.REPORTED_AT, (SELECT min(b.REPORTED_AT) FROM r b WHERE b.CRASH_ID = a.CRASH_ID AND b.VERSION_NBR > a.VERSION_NBR) AS upto,
    a.CRASH_TS, a.CNTY_ID, a.RPT_STREET_NAME, a.LATITUDE, a.LONGITUDE, a.SPEED_LIMIT, a.WTHR_COND_ID, a.LIGHT_COND_ID FROM r a)
WHERE upto IS NULL OR upto > REPORTED_AT
"""
