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
annual AS (
  SELECT station_name, parameter, year, count(*) AS n_total, count(*) FILTER (WHERE value IS NULL) AS n_missing
  FROM obs GROUP BY ALL
),
annual_pct AS (SELECT *, ((((CAST(n_missing AS BIGINT) * 1000) // (n_total)) + CASE WHEN 2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) > (n_total) OR (2 * ((CAST(n_missing AS BIGINT) * 1000) % (n_total)) = (n_total) AND ((CAST(n_missing AS BIGINT) * 1000) // (n_total)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) AS pct_miss FROM annual)
SELECT station_name, parameter, year, n_total, n_missing, pct_miss, CASE WHEN pct_miss = 0 THEN 'Complet' WHEN pct_miss < 5 THEN 'Excellent' WHEN pct_miss < 10 THEN 'Bon' WHEN pct_miss < 20 THEN 'Acceptable' WHEN pct_miss < 30 THEN 'Dégradé' WHEN pct_miss < 50 THEN 'Mauvais' ELSE 'Critique' END AS grade FROM annual_pct
