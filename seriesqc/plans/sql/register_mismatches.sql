WITH pairs AS (
  SELECT gh_id, name, count(*) AS n_rows FROM obs_export GROUP BY gh_id, name
),
joined AS (
  SELECT p.gh_id, p.name AS export_name, g.name AS register_name, g.gh_id IS NULL AS unknown, p.n_rows
  FROM pairs p LEFT JOIN station_geography g ON p.gh_id = g.gh_id
)
SELECT gh_id, export_name, register_name,
       CASE WHEN unknown THEN 'code_not_in_register'
            WHEN lower(trim(export_name)) = lower(trim(register_name)) THEN 'name_case_or_space'
            ELSE 'name_differs' END AS issue,
       n_rows
FROM joined
WHERE unknown OR export_name IS DISTINCT FROM register_name
