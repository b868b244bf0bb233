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
),
qi AS (
  SELECT station_name, parameter,
         (((CAST(sum(tenths) AS BIGINT) * 1) // (count(*))) + CASE WHEN 2 * ((CAST(sum(tenths) AS BIGINT) * 1) % (count(*))) > (count(*)) OR (2 * ((CAST(sum(tenths) AS BIGINT) * 1) % (count(*))) = (count(*)) AND ((CAST(sum(tenths) AS BIGINT) * 1) // (count(*))) % 2 = 1) THEN 1 ELSE 0 END) / 10.0 AS mean_pct,
         max(pct_miss) AS max_pct,
         count(*) AS n_months,
         count(*) FILTER (WHERE pct_miss = 0) AS n_complete,
         count(*) FILTER (WHERE pct_miss < 10) AS n_good,
         count(*) FILTER (WHERE pct_miss >= 50) AS n_critical
  FROM monthly_pct GROUP BY station_name, parameter
)
SELECT station_name, parameter, mean_pct, max_pct, n_months, n_complete, n_good, n_critical, CASE WHEN mean_pct = 0 THEN 'Complet' WHEN mean_pct < 5 THEN 'Excellent' WHEN mean_pct < 10 THEN 'Bon' WHEN mean_pct < 20 THEN 'Acceptable' WHEN mean_pct < 30 THEN 'Dégradé' WHEN mean_pct < 50 THEN 'Mauvais' ELSE 'Critique' END AS grade,
       CAST((((CAST(n_complete AS BIGINT) * 100) // (n_months)) + CASE WHEN 2 * ((CAST(n_complete AS BIGINT) * 100) % (n_months)) > (n_months) OR (2 * ((CAST(n_complete AS BIGINT) * 100) % (n_months)) = (n_months) AND ((CAST(n_complete AS BIGINT) * 100) // (n_months)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) AS pct_complete,
       CAST((((CAST(n_critical AS BIGINT) * 100) // (n_months)) + CASE WHEN 2 * ((CAST(n_critical AS BIGINT) * 100) % (n_months)) > (n_months) OR (2 * ((CAST(n_critical AS BIGINT) * 100) % (n_months)) = (n_months) AND ((CAST(n_critical AS BIGINT) * 100) // (n_months)) % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) AS pct_critical
FROM qi
