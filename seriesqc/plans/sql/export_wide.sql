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
monthly AS (
  SELECT station_name, parameter, year, month,
         count(*) AS n_total,
         count(*) FILTER (WHERE value IS NULL) AS n_missing
  FROM obs GROUP BY ALL
),
monthly_pct AS (
  SELECT *, ((((CAST(n_missing AS BIGINT) * 1000) // (n_total)) + CASE WHEN 2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) > (n_total) OR (2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) = (n_total) AND ((CAST(n_missing AS BIGINT) * 1000) // (n_total)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) AS pct_miss,
         CAST(round(((((CAST(n_missing AS BIGINT) * 1000) // (n_total)) + CASE WHEN 2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) > (n_total) OR (2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) = (n_total) AND ((CAST(n_missing AS BIGINT) * 1000) // (n_total)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) * 10) AS BIGINT) AS tenths
  FROM monthly
)
SELECT station_name, parameter, year,
       max(pct_miss) FILTER (WHERE month = 1) AS pct_miss_01,
       max(pct_miss) FILTER (WHERE month = 2) AS pct_miss_02,
       max(pct_miss) FILTER (WHERE month = 3) AS pct_miss_03,
       max(pct_miss) FILTER (WHERE month = 4) AS pct_miss_04,
       max(pct_miss) FILTER (WHERE month = 5) AS pct_miss_05,
       max(pct_miss) FILTER (WHERE month = 6) AS pct_miss_06,
       max(pct_miss) FILTER (WHERE month = 7) AS pct_miss_07,
       max(pct_miss) FILTER (WHERE month = 8) AS pct_miss_08,
       max(pct_miss) FILTER (WHERE month = 9) AS pct_miss_09,
       max(pct_miss) FILTER (WHERE month = 10) AS pct_miss_10,
       max(pct_miss) FILTER (WHERE month = 11) AS pct_miss_11,
       max(pct_miss) FILTER (WHERE month = 12) AS pct_miss_12,
       max(n_total) FILTER (WHERE month = 1) AS n_total_01,
       max(n_total) FILTER (WHERE month = 2) AS n_total_02,
       max(n_total) FILTER (WHERE month = 3) AS n_total_03,
       max(n_total) FILTER (WHERE month = 4) AS n_total_04,
       max(n_total) FILTER (WHERE month = 5) AS n_total_05,
       max(n_total) FILTER (WHERE month = 6) AS n_total_06,
       max(n_total) FILTER (WHERE month = 7) AS n_total_07,
       max(n_total) FILTER (WHERE month = 8) AS n_total_08,
       max(n_total) FILTER (WHERE month = 9) AS n_total_09,
       max(n_total) FILTER (WHERE month = 10) AS n_total_10,
       max(n_total) FILTER (WHERE month = 11) AS n_total_11,
       max(n_total) FILTER (WHERE month = 12) AS n_total_12,
       max(n_missing) FILTER (WHERE month = 1) AS n_missing_01,
       max(n_missing) FILTER (WHERE month = 2) AS n_missing_02,
       max(n_missing) FILTER (WHERE month = 3) AS n_missing_03,
       max(n_missing) FILTER (WHERE month = 4) AS n_missing_04,
       max(n_missing) FILTER (WHERE month = 5) AS n_missing_05,
       max(n_missing) FILTER (WHERE month = 6) AS n_missing_06,
       max(n_missing) FILTER (WHERE month = 7) AS n_missing_07,
       max(n_missing) FILTER (WHERE month = 8) AS n_missing_08,
       max(n_missing) FILTER (WHERE month = 9) AS n_missing_09,
       max(n_missing) FILTER (WHERE month = 10) AS n_missing_10,
       max(n_missing) FILTER (WHERE month = 11) AS n_missing_11,
       max(n_missing) FILTER (WHERE month = 12) AS n_missing_12
FROM monthly_pct GROUP BY station_name, parameter, year
