-- One row per station: hourly range (model included) and daily range.
WITH h AS (
    SELECT station, time::DATE AS d FROM hourly_national UNION ALL SELECT station, time::DATE FROM hourly_isd
    UNION ALL SELECT station, time::DATE FROM hourly_synop UNION ALL SELECT station, time::DATE FROM hourly_metar
    UNION ALL SELECT station, time::DATE FROM hourly_model
), dd AS (SELECT station, date AS d FROM daily_national UNION ALL SELECT station, date FROM daily_ghcn),
hs AS (SELECT station, min(d) AS hourly_start, max(d) AS hourly_end FROM h GROUP BY station),
ds AS (SELECT station, min(d) AS daily_start, max(d) AS daily_end FROM dd GROUP BY station)
SELECT coalesce(hs.station, ds.station) AS station, hourly_start, hourly_end, daily_start, daily_end
FROM hs FULL JOIN ds ON hs.station = ds.station
