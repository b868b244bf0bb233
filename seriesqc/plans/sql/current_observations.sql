WITH obs AS (
  SELECT gh_id, el_abbreviation AS parameter, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at,
         CAST(try_strptime(concat_ws('-', year, month, day), '%Y-%m-%d') AS DATE) AS obs_date
  FROM obs_export
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY gh_id, parameter, obs_date
                               ORDER BY value IS NULL, loaded_at DESC, value DESC) AS place
  FROM obs WHERE obs_date IS NOT NULL
)
SELECT gh_id, parameter, obs_date, value, loaded_at FROM ranked WHERE place = 1
