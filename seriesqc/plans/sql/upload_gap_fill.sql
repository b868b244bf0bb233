WITH tok AS (
  SELECT CASE WHEN Station_type IN ('', 'NA', 'N/A', 'na') THEN NULL ELSE Station_type END AS station_type,
         CASE WHEN Station_name IN ('', 'NA', 'N/A', 'na') THEN NULL ELSE Station_name END AS station_name,
         CASE WHEN Year IN ('', 'NA', 'N/A', 'na') THEN NULL ELSE Year END AS y,
         CASE WHEN Month IN ('', 'NA', 'N/A', 'na') THEN NULL ELSE Month END AS m,
         CASE WHEN Day IN ('', 'NA', 'N/A', 'na') THEN NULL ELSE Day END AS d,
         CASE WHEN Parameter IN ('', 'NA', 'N/A', 'na') THEN NULL ELSE Parameter END AS parameter,
         CASE WHEN Value IN ('', 'NA', 'N/A', 'na') THEN NULL ELSE Value END AS v,
         CASE WHEN Commentaire IN ('', 'NA', 'N/A', 'na') THEN NULL ELSE Commentaire END AS Commentaire
  FROM obs_upload
),
upload AS (
  SELECT station_type, station_name,
         TRY_CAST(trunc(CASE WHEN regexp_full_match(y, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(y) AS DOUBLE) END) AS INTEGER) AS year,
         TRY_CAST(trunc(CASE WHEN regexp_full_match(m, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(m) AS DOUBLE) END) AS INTEGER) AS month,
         TRY_CAST(trunc(CASE WHEN regexp_full_match(d, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(d) AS DOUBLE) END) AS INTEGER) AS day,
         parameter,
         CASE WHEN regexp_full_match(v, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(v) AS DOUBLE) END AS value,
         Commentaire
  FROM tok
),
dated AS (
  SELECT station_name, parameter, year, CASE WHEN isinf(value) THEN NULL ELSE value END AS value,
         CAST(try_strptime(concat_ws('-', year, month, day), '%Y-%m-%d') AS DATE) AS d
  FROM upload WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
),
uploaded AS (
  SELECT DISTINCT u.station_name, p.el_abbreviation AS parameter, u.year, u.d, u.value
  FROM dated u JOIN parameter_codes p ON u.parameter = p.el_abbreviation OR u.parameter = p.label
  WHERE u.station_name IS NOT NULL AND u.value IS NOT NULL AND u.d IS NOT NULL
),
exported AS (
  SELECT name AS station_name, el_abbreviation AS parameter, year, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         CAST(try_strptime(concat_ws('-', year, month, day), '%Y-%m-%d') AS DATE) AS d
  FROM obs_export
),
valid AS (SELECT DISTINCT station_name, parameter, year, d, value FROM exported WHERE value IS NOT NULL AND d IS NOT NULL),
series_years AS (SELECT station_name, parameter, year FROM exported UNION SELECT station_name, parameter, year FROM uploaded),
calendar AS (
  SELECT *, CAST(unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY)) AS DATE) AS d
  FROM series_years
),
per_day AS (
  SELECT c.station_name, c.parameter, c.year, c.d, count(e.d) > 0 AS has_export, count(u.d) > 0 AS has_upload,
         count(*) FILTER (WHERE e.value = u.value) > 0 AS agree
  FROM calendar c
  LEFT JOIN valid e ON e.station_name IS NOT DISTINCT FROM c.station_name AND e.parameter = c.parameter AND e.d = c.d
  LEFT JOIN uploaded u ON u.station_name = c.station_name AND u.parameter = c.parameter AND u.d = c.d
  GROUP BY ALL
)
SELECT station_name, parameter, year, CAST(count(*) FILTER (WHERE NOT has_export) AS INTEGER) AS days_missing,
       CAST(count(*) FILTER (WHERE NOT has_export AND has_upload) AS INTEGER) AS days_filled,
       CAST(count(*) FILTER (WHERE has_export AND has_upload AND NOT agree) AS INTEGER) AS days_differing,
       count(*) FILTER (WHERE NOT has_export AND NOT has_upload) / count(*) AS rate_after
FROM per_day GROUP BY ALL
