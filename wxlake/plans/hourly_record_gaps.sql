-- Runs of at least 24 missing UTC hours between present hours, per table and station.
WITH h AS (
    SELECT DISTINCT 'hourly_national' AS table_name, station, date_trunc('hour', time) AS h FROM hourly_national
    UNION SELECT DISTINCT 'hourly_isd', station, date_trunc('hour', time) FROM hourly_isd
    UNION SELECT DISTINCT 'hourly_synop', station, date_trunc('hour', time) FROM hourly_synop
    UNION SELECT DISTINCT 'hourly_metar', station, date_trunc('hour', time) FROM hourly_metar
    UNION SELECT DISTINCT 'hourly_model', station, date_trunc('hour', time) FROM hourly_model
), p AS (
    SELECT table_name, station, lag(h) OVER (PARTITION BY table_name, station ORDER BY h) AS h1, h AS h2 FROM h
)
SELECT table_name, station, h1 + INTERVAL 1 HOUR AS gap_start, h2 - INTERVAL 1 HOUR AS gap_end,
       (date_diff('hour', h1, h2) - 1)::BIGINT AS missing_hours
FROM p WHERE h1 IS NOT NULL AND date_diff('hour', h1, h2) - 1 >= 24
