-- Daily station snapshot over all dates: the national daily table first,
-- GHCN second, then model hours rolled up per station-local date (24 values
-- per measure; means half away from zero in integer tenths).  Candidates need
-- tavg, tmin, tmax or prcp.  Coordinates are rounded to 0.01.
WITH model AS (
    SELECT DISTINCT m.station, m.time, m.temp, m.prcp, m.wspd, m.pres,
           ((m.time AT TIME ZONE 'UTC') AT TIME ZONE s.tz)::DATE AS date
    FROM hourly_model m JOIN stations s ON s.id = m.station
    WHERE s.tz IS NOT NULL
), agg AS (
    SELECT station, date,
           count(temp) AS n_temp, sum(CAST(temp * 10 AS BIGINT)) AS s_temp, min(temp) AS mn_temp, max(temp) AS mx_temp,
           count(prcp) AS n_prcp, sum(prcp) AS s_prcp,
           count(wspd) AS n_wspd, sum(CAST(wspd * 10 AS BIGINT)) AS s_wspd,
           count(pres) AS n_pres, sum(CAST(pres * 10 AS BIGINT)) AS s_pres
    FROM model GROUP BY station, date
), rolled AS (
    SELECT station, date,
           CASE WHEN n_temp >= 24 THEN (sign(s_temp) * ((2 * abs(s_temp) + n_temp) // (2 * n_temp)) / 10.0)::DECIMAL(4,1) END AS tavg,
           CASE WHEN n_temp >= 24 THEN mn_temp END AS tmin,
           CASE WHEN n_temp >= 24 THEN mx_temp END AS tmax,
           CASE WHEN n_prcp >= 24 THEN s_prcp::DECIMAL(6,1) END AS prcp,
           CASE WHEN n_wspd >= 24 THEN (sign(s_wspd) * ((2 * abs(s_wspd) + n_wspd) // (2 * n_wspd)) / 10.0)::DECIMAL(4,1) END AS wspd,
           CASE WHEN n_pres >= 24 THEN (sign(s_pres) * ((2 * abs(s_pres) + n_pres) // (2 * n_pres)) / 10.0)::DECIMAL(5,1) END AS pres,
           2 AS rnk
    FROM agg
), cand AS (
    SELECT station, date, tavg, tmin, tmax, prcp, wspd, pres, 0 AS rnk FROM daily_national
    UNION ALL SELECT station, date, tavg, tmin, tmax, prcp, wspd, NULL::DECIMAL(5,1), 1 FROM daily_ghcn
    UNION ALL SELECT * FROM rolled
), fused AS (
    SELECT station, date,
           arg_min(tavg, rnk) FILTER (WHERE tavg IS NOT NULL) AS tavg,
           arg_min(tmin, rnk) FILTER (WHERE tmin IS NOT NULL) AS tmin,
           arg_min(tmax, rnk) FILTER (WHERE tmax IS NOT NULL) AS tmax,
           arg_min(prcp, rnk) FILTER (WHERE prcp IS NOT NULL) AS prcp,
           arg_min(wspd, rnk) FILTER (WHERE wspd IS NOT NULL) AS wspd,
           arg_min(pres, rnk) FILTER (WHERE pres IS NOT NULL) AS pres
    FROM cand
    WHERE tavg IS NOT NULL OR tmin IS NOT NULL OR tmax IS NOT NULL OR prcp IS NOT NULL
    GROUP BY station, date
)
SELECT f.date, f.station, round(s.latitude, 2) AS latitude, round(s.longitude, 2) AS longitude,
       f.tavg, f.tmin, f.tmax, f.prcp, f.wspd, f.pres
FROM fused f JOIN stations s ON s.id = f.station
