WITH obs AS (
  SELECT gh_id,
         name AS station_name,
         el_abbreviation AS parameter,
         year, month, day,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         CAST(try_strptime(concat_ws('-', year, month, day), '%Y-%m-%d') AS DATE) AS obs_date,
         CASE right(gh_id, 1)
           WHEN 'S' THEN 'Synoptique' WHEN 'P' THEN 'Pluviometrique' WHEN 'A' THEN 'Agrometeorologique'
           WHEN 'C' THEN 'Climatologique' WHEN 'W' THEN 'Automatique' ELSE 'Inconnue' END AS station_type
  FROM obs_export
),
names AS (SELECT DISTINCT station_name AS name FROM obs WHERE station_name IS NOT NULL),
reqs AS (SELECT request_id, any_value(station) AS station, any_value(years) AS years, any_value(variable) AS variable
         FROM report_requests GROUP BY request_id),
bounds AS (
  SELECT *,
         CASE WHEN length(years) <= 4 THEN TRY_CAST(years AS INTEGER)
              ELSE TRY_CAST(split_part(years, '-', 1) AS INTEGER) END AS year_from,
         CASE WHEN length(years) <= 4 THEN TRY_CAST(years AS INTEGER)
              ELSE TRY_CAST(split_part(years, '-', 2) AS INTEGER) END AS year_to
  FROM reqs
),
listed AS (
  SELECT request_id, unnest(string_split(station, ',')) AS station_name, variable, year_from, year_to
  FROM bounds WHERE contains(station, ',')
  UNION ALL
  SELECT request_id, unnest(string_split(station, ';')) AS station_name, variable, year_from, year_to
  FROM bounds WHERE NOT contains(station, ',') AND contains(station, ';')
),
singles AS (
  SELECT b.*, EXISTS (SELECT 1 FROM names n WHERE n.name = b.station) AS known
  FROM bounds b WHERE NOT contains(station, ',') AND NOT contains(station, ';')
),
ranged AS (
  SELECT s.request_id, n.name AS station_name, s.variable, s.year_from, s.year_to
  FROM singles s JOIN names n
    ON n.name >= least(split_part(s.station, '-', 1), split_part(s.station, '-', 2))
   AND n.name <= greatest(split_part(s.station, '-', 1), split_part(s.station, '-', 2))
  WHERE NOT s.known AND contains(s.station, '-')
),
resolved AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM listed
    UNION ALL
    SELECT request_id, station AS station_name, variable, year_from, year_to FROM singles
    WHERE known OR NOT contains(station, '-')
    UNION ALL
    SELECT * FROM ranged)
),
selection AS (
  SELECT r.request_id, o.*
  FROM resolved r JOIN obs o
    ON o.station_name = r.station_name AND o.parameter = r.variable AND o.year BETWEEN r.year_from AND r.year_to
),
sel_years AS (SELECT DISTINCT request_id, station_name, parameter, year FROM selection),
calendar AS (
  SELECT request_id, station_name, parameter, year,
         CAST(unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY)) AS DATE) AS day_date
  FROM sel_years
),
valid_days AS (
  SELECT DISTINCT request_id, station_name, parameter, obs_date FROM selection WHERE value IS NOT NULL AND obs_date IS NOT NULL
),
flagged AS (
  SELECT c.*, v.obs_date IS NOT NULL AS ok
  FROM calendar c LEFT JOIN valid_days v
    ON c.request_id = v.request_id AND c.station_name = v.station_name AND c.parameter = v.parameter AND c.day_date = v.obs_date
),
islands AS (
  SELECT *, row_number() OVER (PARTITION BY request_id, station_name, parameter, year ORDER BY day_date)
          - row_number() OVER (PARTITION BY request_id, station_name, parameter, year, ok ORDER BY day_date) AS grp
  FROM flagged
),
gaps AS (
  SELECT request_id, station_name, parameter, year, min(day_date) AS gap_start, max(day_date) AS gap_end,
         CAST(count(*) AS INTEGER) AS gap_days
  FROM islands WHERE NOT ok GROUP BY request_id, station_name, parameter, year, grp
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY request_id, station_name, parameter, year ORDER BY gap_days DESC, gap_start) AS rk
  FROM gaps
),
per_year AS (
  SELECT request_id, station_name, parameter, year, count(*) FILTER (WHERE NOT ok) AS n_bad, count(*) AS n_days
  FROM flagged GROUP BY ALL
)
SELECT p.request_id, p.station_name, p.parameter, p.year, CAST(p.n_bad AS DOUBLE) / p.n_days AS missing_rate,
       COALESCE(b.gap_days, 0) AS max_gap, b.gap_start, b.gap_end
FROM per_year p LEFT JOIN best b
  ON p.request_id = b.request_id AND p.station_name = b.station_name AND p.parameter = b.parameter
 AND p.year = b.year AND b.rk = 1
