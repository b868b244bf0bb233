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
per_code AS (SELECT gh_id, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS m FROM obs GROUP BY gh_id),
j AS (SELECT g.gh_id, g.name, g.lon, g.lat, g.elevation_m, g.admin_area, p.n_rows, p.m
      FROM station_geography g LEFT JOIN per_code p ON g.gh_id = p.gh_id)
SELECT gh_id, name, lon, lat, elevation_m, admin_area, COALESCE(n_rows, 0) AS n_rows,
       CASE WHEN n_rows IS NOT NULL THEN ((((CAST(m AS BIGINT) * 1000) // (n_rows)) + CASE WHEN 2 * ((CAST(m AS BIGINT) * 1000) % (n_rows)) > (n_rows) OR (2 * ((CAST(m AS BIGINT) * 1000) % (n_rows)) = (n_rows) AND ((CAST(m AS BIGINT) * 1000) // (n_rows)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) END AS pct_miss,
       CASE WHEN n_rows IS NOT NULL THEN CASE WHEN ((((CAST(m AS BIGINT) * 1000) // (n_rows)) + CASE WHEN 2 * ((CAST(m AS BIGINT) * 1000) % (n_rows)) > (n_rows) OR (2 * ((CAST(m AS BIGINT) * 1000) % (n_rows)) = (n_rows) AND ((CAST(m AS BIGINT) * 1000) // (n_rows)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) = 0 THEN 'Complet' WHEN ((((CAST(m AS BIGINT) * 1000) // (n_rows)) + CASE WHEN 2 * ((CAST(m AS BIGINT) * 1000) % (n_rows)) > (n_rows) OR (2 * ((CAST(m AS BIGINT) * 1000) % (n_rows)) = (n_rows) AND ((CAST(m AS BIGINT) * 1000) // (n_rows)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) < 5 THEN 'Excellent' WHEN ((((CAST(m AS BIGINT) * 1000) // (n_rows)) + CASE WHEN 2 * ((CAST(m AS BIGINT) * 1000) % (n_rows)) > (n_rows) OR (2 * ((CAST(m AS BIGINT) * 1000) % (n_rows)) = (n_rows) AND ((CAST(m AS BIGINT) * 1000) // (n_rows)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) < 10 THEN 'Bon' WHEN ((((CAST(m AS BIGINT) * 1000) // (n_rows)) + CASE WHEN 2 * ((CAST(m AS BIGINT) * 1000) % (n_rows)) > (n_rows) OR (2 * ((CAST(m AS BIGINT) * 1000) % (n_rows)) = (n_rows) AND ((CAST(m AS BIGINT) * 1000) // (n_rows)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) < 20 THEN 'Acceptable' WHEN ((((CAST(m AS BIGINT) * 1000) // (n_rows)) + CASE WHEN 2 * ((CAST(m AS BIGINT) * 1000) % (n_rows)) > (n_rows) OR (2 * ((CAST(m AS BIGINT) * 1000) % (n_rows)) = (n_rows) AND ((CAST(m AS BIGINT) * 1000) // (n_rows)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) < 30 THEN 'Dégradé' WHEN ((((CAST(m AS BIGINT) * 1000) // (n_rows)) + CASE WHEN 2 * ((CAST(m AS BIGINT) * 1000) % (n_rows)) > (n_rows) OR (2 * ((CAST(m AS BIGINT) * 1000) % (n_rows)) = (n_rows) AND ((CAST(m AS BIGINT) * 1000) // (n_rows)) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) < 50 THEN 'Mauvais' ELSE 'Critique' END END AS grade
FROM j
