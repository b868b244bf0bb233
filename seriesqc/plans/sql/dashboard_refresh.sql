WITH obs AS (
  SELECT name AS station_name, el_abbreviation AS parameter, year, month FROM obs_export
),
monthly AS (SELECT DISTINCT station_name, parameter, year, month FROM obs)
SELECT 'monthly' AS table_name, count(*) AS n_rows FROM monthly
UNION ALL SELECT 'kpi_global_missing', 1
UNION ALL SELECT 'kpi_complete_months', 1
UNION ALL SELECT 'kpi_worst_month', 1
UNION ALL SELECT 'kpi_worst_year', 1
UNION ALL SELECT 'annual_trend', count(*) FROM (SELECT DISTINCT station_name, parameter, year FROM monthly)
UNION ALL SELECT 'monthly_profile', count(*) FROM (SELECT DISTINCT station_name, parameter, month FROM monthly)
UNION ALL SELECT 'quality', count(*) FROM (SELECT DISTINCT station_name, parameter FROM monthly)
UNION ALL SELECT 'heatmap', count(*) FROM (SELECT DISTINCT station_name, parameter, year FROM monthly)
UNION ALL SELECT 'heatmap_cells', count(*) FROM monthly
UNION ALL SELECT 'wide', count(*) FROM (SELECT DISTINCT station_name, parameter, year FROM monthly)
UNION ALL SELECT 'annual_continuity', count(*) FROM (SELECT DISTINCT station_name, parameter, year FROM monthly)
