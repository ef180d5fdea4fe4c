-- Distinct stations with any hourly row per UTC date (exact).
SELECT d AS date, count(DISTINCT station)::BIGINT AS stations FROM (
    SELECT station, time::DATE AS d FROM hourly_national UNION ALL SELECT station, time::DATE FROM hourly_isd
    UNION ALL SELECT station, time::DATE FROM hourly_synop UNION ALL SELECT station, time::DATE FROM hourly_metar
    UNION ALL SELECT station, time::DATE FROM hourly_model) GROUP BY d
