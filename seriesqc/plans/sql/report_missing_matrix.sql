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
mm AS (SELECT request_id, station_name, year, month,
              ((((CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) * 100) // (count(*))) + CASE WHEN 2 * ((CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) * 100) % (count(*))) > (count(*)) OR (2 * ((CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) * 100) % (count(*))) = (count(*)) AND ((CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) * 100) // (count(*))) % 2 = 1) THEN 1 ELSE 0 END) / 100.0) AS rate
       FROM selection GROUP BY ALL)
SELECT request_id, station_name, year,
       max(rate) FILTER (WHERE month = 1) AS january,
       max(rate) FILTER (WHERE month = 2) AS february,
       max(rate) FILTER (WHERE month = 3) AS march,
       max(rate) FILTER (WHERE month = 4) AS april,
       max(rate) FILTER (WHERE month = 5) AS may,
       max(rate) FILTER (WHERE month = 6) AS june,
       max(rate) FILTER (WHERE month = 7) AS july,
       max(rate) FILTER (WHERE month = 8) AS august,
       max(rate) FILTER (WHERE month = 9) AS september,
       max(rate) FILTER (WHERE month = 10) AS october,
       max(rate) FILTER (WHERE month = 11) AS november,
       max(rate) FILTER (WHERE month = 12) AS december
FROM mm GROUP BY request_id, station_name, year
