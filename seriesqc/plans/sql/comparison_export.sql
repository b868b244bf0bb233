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
cmp AS (
  SELECT parameter, year, station_type, station_name, month,
         ((((CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) * 1000) // (count(*))) + CASE WHEN 2 * ((CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) * 1000) % (count(*))) > (count(*)) OR (2 * ((CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) * 1000) % (count(*))) = (count(*)) AND ((CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) * 1000) // (count(*))) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) AS pct_miss
  FROM obs GROUP BY ALL
),
cmp_t AS (SELECT *, CAST(round(pct_miss * 10) AS BIGINT) AS tenths FROM cmp)
SELECT parameter, year, station_type, station_name,
       max(pct_miss) FILTER (WHERE month = 1) AS m01,
       max(pct_miss) FILTER (WHERE month = 2) AS m02,
       max(pct_miss) FILTER (WHERE month = 3) AS m03,
       max(pct_miss) FILTER (WHERE month = 4) AS m04,
       max(pct_miss) FILTER (WHERE month = 5) AS m05,
       max(pct_miss) FILTER (WHERE month = 6) AS m06,
       max(pct_miss) FILTER (WHERE month = 7) AS m07,
       max(pct_miss) FILTER (WHERE month = 8) AS m08,
       max(pct_miss) FILTER (WHERE month = 9) AS m09,
       max(pct_miss) FILTER (WHERE month = 10) AS m10,
       max(pct_miss) FILTER (WHERE month = 11) AS m11,
       max(pct_miss) FILTER (WHERE month = 12) AS m12,
       CASE WHEN count(*) FILTER (WHERE month BETWEEN 1 AND 12) > 0 THEN (((CAST(sum(tenths) FILTER (WHERE month BETWEEN 1 AND 12) AS BIGINT) * 1) // (count(*) FILTER (WHERE month BETWEEN 1 AND 12))) + CASE WHEN 2 * ((CAST(sum(tenths) FILTER (WHERE month BETWEEN 1 AND 12) AS BIGINT) * 1) % (count(*) FILTER (WHERE month BETWEEN 1 AND 12))) > (count(*) FILTER (WHERE month BETWEEN 1 AND 12)) OR (2 * ((CAST(sum(tenths) FILTER (WHERE month BETWEEN 1 AND 12) AS BIGINT) * 1) % (count(*) FILTER (WHERE month BETWEEN 1 AND 12))) = (count(*) FILTER (WHERE month BETWEEN 1 AND 12)) AND ((CAST(sum(tenths) FILTER (WHERE month BETWEEN 1 AND 12) AS BIGINT) * 1) // (count(*) FILTER (WHERE month BETWEEN 1 AND 12))) % 2 = 1) THEN 1 ELSE 0 END) / 10.0 END AS row_mean
FROM cmp_t GROUP BY parameter, year, station_type, station_name
