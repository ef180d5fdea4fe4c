-- Daily tmin and tmax departures from the station's 1991-2020 normals.
WITH d AS ({{fused_daily}}), n AS (SELECT * FROM ({{climate_normals}}) WHERE "start" = 1991 AND "end" = 2020)
SELECT d.station, d.date, (d.tmin - n.tmin)::DECIMAL(5,1) AS tmin_anom, (d.tmax - n.tmax)::DECIMAL(5,1) AS tmax_anom
FROM d JOIN n ON n.station = d.station AND n.month = month(d.date)
WHERE d.tmin - n.tmin IS NOT NULL OR d.tmax - n.tmax IS NOT NULL
