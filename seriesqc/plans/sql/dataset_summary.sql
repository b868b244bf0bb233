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
)
SELECT count(*) AS n_rows,
       count(DISTINCT station_name) + max(CASE WHEN station_name IS NULL THEN 1 ELSE 0 END) AS n_stations,
       count(DISTINCT parameter) + max(CASE WHEN parameter IS NULL THEN 1 ELSE 0 END) AS n_parameters
FROM upload
