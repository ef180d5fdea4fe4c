-- Distinct stations of every stored fact table.
SELECT DISTINCT 'hourly_national' AS table_name, station FROM hourly_national
UNION ALL SELECT DISTINCT 'hourly_isd', station FROM hourly_isd
UNION ALL SELECT DISTINCT 'hourly_synop', station FROM hourly_synop
UNION ALL SELECT DISTINCT 'hourly_metar', station FROM hourly_metar
UNION ALL SELECT DISTINCT 'hourly_model', station FROM hourly_model
UNION ALL SELECT DISTINCT 'daily_national', station FROM daily_national
UNION ALL SELECT DISTINCT 'daily_ghcn', station FROM daily_ghcn
UNION ALL SELECT DISTINCT 'monthly_global', station FROM monthly_global
UNION ALL SELECT DISTINCT 'normals_global', station FROM normals_global
