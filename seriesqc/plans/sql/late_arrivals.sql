WITH obs AS (
  SELECT name AS station_name, el_abbreviation AS parameter, year, month, loaded_at,
         CASE WHEN month BETWEEN 1 AND 12 THEN last_day(make_date(year, month, 1)) + 30 END AS closes
  FROM obs_export
)
SELECT station_name, parameter, year, month,
       count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) > closes) AS n_late,
       min(loaded_at) AS first_loaded,
       max(loaded_at) AS last_loaded
FROM obs GROUP BY station_name, parameter, year, month
