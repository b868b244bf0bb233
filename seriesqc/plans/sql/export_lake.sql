SELECT gh_id,
       CASE right(gh_id, 1)
         WHEN 'S' THEN 'Synoptique' WHEN 'P' THEN 'Pluviometrique' WHEN 'A' THEN 'Agrometeorologique'
         WHEN 'C' THEN 'Climatologique' WHEN 'W' THEN 'Automatique' ELSE 'Inconnue' END AS station_type,
       name AS station_name,
       el_abbreviation AS parameter,
       year, month, day,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
       CAST(try_strptime(concat_ws('-', year, month, day), '%Y-%m-%d') AS DATE) AS obs_date,
       loaded_at
FROM obs_export
