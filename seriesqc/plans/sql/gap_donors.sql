WITH obs AS (
  SELECT gh_id, el_abbreviation AS parameter, year, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at,
         CAST(try_strptime(concat_ws('-', year, month, day), '%Y-%m-%d') AS DATE) AS d
  FROM obs_export
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY gh_id, parameter, d ORDER BY loaded_at DESC, value DESC) AS place
  FROM obs WHERE d IS NOT NULL AND value IS NOT NULL
),
daily AS (SELECT gh_id, parameter, d, value FROM ranked WHERE place = 1),
calendar AS (
  SELECT gh_id, parameter, CAST(unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY)) AS DATE) AS d
  FROM (SELECT DISTINCT gh_id, parameter, year FROM obs)
),
missing AS (SELECT * FROM calendar ANTI JOIN daily USING (gh_id, parameter, d)),
stations AS (SELECT gh_id, radians(lon) AS lon, radians(lat) AS lat FROM station_geography WHERE lon IS NOT NULL AND lat IS NOT NULL),
covered AS (
  SELECT m.gh_id, m.parameter, v.gh_id AS donor_id, count(*) AS n_covered
  FROM missing m JOIN daily v ON v.parameter = m.parameter AND v.d = m.d AND v.gh_id <> m.gh_id GROUP BY ALL
),
measured AS (
  SELECT c.*, round(2 * 6371 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2
         + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))), 3) AS distance_km
  FROM covered c JOIN stations a ON a.gh_id = c.gh_id JOIN stations b ON b.gh_id = c.donor_id
),
placed AS (SELECT *, row_number() OVER (PARTITION BY gh_id, parameter ORDER BY distance_km, donor_id) AS position FROM measured),
nearest AS (SELECT * FROM placed WHERE position <= 5),
agreement AS (
  SELECT n.gh_id, n.parameter, n.donor_id, count(*) AS n_common,
         CASE WHEN count(DISTINCT x.value) > 1 AND count(DISTINCT y.value) > 1 THEN round(corr(x.value, y.value), 4) END AS correlation
  FROM nearest n JOIN daily x ON x.gh_id = n.gh_id AND x.parameter = n.parameter
  JOIN daily y ON y.gh_id = n.donor_id AND y.parameter = n.parameter AND y.d = x.d
  GROUP BY ALL
),
totals AS (SELECT gh_id, parameter, count(*) AS n_missing FROM missing GROUP BY ALL)
SELECT n.gh_id, n.parameter, CAST(n.position AS INTEGER) AS position, n.donor_id, n.distance_km, CAST(t.n_missing AS INTEGER) AS n_missing,
       CAST(n.n_covered AS INTEGER) AS n_covered, CAST(coalesce(a.n_common, 0) AS INTEGER) AS n_common, a.correlation
FROM nearest n JOIN totals t USING (gh_id, parameter) LEFT JOIN agreement a USING (gh_id, parameter, donor_id)
