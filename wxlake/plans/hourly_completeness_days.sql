-- Fused hours per station and local day (dated by the earliest report) and the temperature gates.
WITH src AS (
    SELECT station, time, temp, 0 AS rnk FROM hourly_national
    UNION ALL SELECT station, time, temp, 1 FROM hourly_isd
    UNION ALL SELECT station, time, temp, 2 FROM hourly_synop
    UNION ALL SELECT station, time, temp, 3 FROM hourly_metar
    UNION ALL SELECT station, time, temp, 4 FROM hourly_model
), fused AS (
    SELECT station, date_trunc('hour', time) AS h, min(time) AS first_time, count(temp) AS n_temp
    FROM src WHERE time <= TIMESTAMP '2024-06-30 00:00:00' GROUP BY station, date_trunc('hour', time)
), zoned AS (
    SELECT f.station, ((f.first_time AT TIME ZONE 'UTC') AT TIME ZONE s.tz)::DATE AS date, f.n_temp
    FROM fused f JOIN stations s ON s.id = f.station WHERE s.tz IS NOT NULL
)
SELECT station, date, count(*)::INTEGER AS hours, count(*) FILTER (WHERE n_temp > 0)::INTEGER AS temp_hours,
       count(*) FILTER (WHERE n_temp > 0) >= 23 AS pass_daily, count(*) FILTER (WHERE n_temp > 0) >= 24 AS pass_monthly
FROM zoned GROUP BY station, date
