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
c AS (SELECT station_name, parameter, count(*) AS n_total, count(value) AS n_present FROM obs GROUP BY ALL)
SELECT station_name, parameter, n_total, n_present, n_total - n_present AS n_missing,
       ((((CAST(n_total - n_present AS BIGINT) * 1000) // (n_total)) + CASE WHEN 2 * ((CAST(n_total - n_present AS BIGINT) * 1000) % (n_total)) > (n_total) OR (2 * ((CAST(n_total - n_present AS BIGINT) * 1000) % (n_total)) = (n_total) AND ((CAST(n_total - n_present AS BIGINT) * 1000) // (n_total)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) AS pct_miss FROM c
