SELECT CASE right(gh_id, 1)
           WHEN 'S' THEN 'Synoptique' WHEN 'P' THEN 'Pluviometrique' WHEN 'A' THEN 'Agrometeorologique'
           WHEN 'C' THEN 'Climatologique' WHEN 'W' THEN 'Automatique' ELSE 'Inconnue' END AS station_type,
       name AS station_name, year, month, day, el_abbreviation AS parameter,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM obs_export
