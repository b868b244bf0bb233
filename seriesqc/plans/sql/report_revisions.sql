WITH obs AS (
  SELECT gh_id,
         name AS station_name,
         el_abbreviation AS parameter,
         year, month, day, loaded_at,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         CAST(try_strptime(concat_ws('-', year, month, day), '%Y-%m-%d') AS DATE) AS obs_date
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
asked AS (SELECT request_id, max(requested_at) AS requested_at FROM report_requests GROUP BY request_id),
selection AS (
  SELECT r.request_id, o.station_name, o.year, o.obs_date, o.value IS NOT NULL AND o.obs_date IS NOT NULL AS valid,
         o.loaded_at <= a.requested_at AS known
  FROM resolved r JOIN asked a ON a.request_id = r.request_id
  JOIN obs o ON o.station_name = r.station_name AND o.parameter = r.variable AND o.year BETWEEN r.year_from AND r.year_to
),
years AS (SELECT request_id, station_name, year, bool_or(known) AS had_rows FROM selection GROUP BY ALL),
days AS (
  SELECT request_id, station_name, obs_date, bool_or(known) AS known FROM selection WHERE valid GROUP BY ALL
),
calendar AS (
  SELECT *, CAST(unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY)) AS DATE) AS day_date
  FROM years
),
marked AS (
  SELECT c.*, d.obs_date IS NOT NULL AS ok_now, COALESCE(d.known, false) AS ok_then
  FROM calendar c LEFT JOIN days d
    ON c.request_id = d.request_id AND c.station_name = d.station_name AND c.day_date = d.obs_date
),
-- Days of one gap share the number of valid days before them.
placed AS (
  SELECT *, count(*) FILTER (WHERE ok_now) OVER w AS now_before, count(*) FILTER (WHERE ok_then) OVER w AS then_before
  FROM marked WINDOW w AS (PARTITION BY request_id, station_name, year ORDER BY day_date)
),
gaps AS (
  SELECT request_id, station_name, year,
         count(*) FILTER (WHERE NOT ok_now) OVER (PARTITION BY request_id, station_name, year, now_before) AS gap_now,
         count(*) FILTER (WHERE NOT ok_then) OVER (PARTITION BY request_id, station_name, year, then_before) AS gap_then,
         had_rows, ok_now, ok_then
  FROM placed
)
SELECT request_id, station_name, year,
       CASE WHEN had_rows THEN CAST(count(*) FILTER (WHERE NOT ok_then) AS DOUBLE) / count(*) END AS rate_then,
       CAST(count(*) FILTER (WHERE NOT ok_now) AS DOUBLE) / count(*) AS rate_now,
       CASE WHEN had_rows THEN CAST(max(gap_then) AS INTEGER) END AS gap_then,
       CAST(max(gap_now) AS INTEGER) AS gap_now,
       CAST(count(*) FILTER (WHERE ok_now AND NOT ok_then) AS INTEGER) AS days_added
FROM gaps GROUP BY request_id, station_name, year, had_rows
