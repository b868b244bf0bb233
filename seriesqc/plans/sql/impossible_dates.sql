SELECT * FROM obs_export
WHERE try_strptime(concat_ws('-', year, month, day), '%Y-%m-%d') IS NULL
