-- Daily candidates of the legacy products, reference date 2024-06-20: the
-- national daily table (rnk 0), GHCN (1), then each hourly source rolled up
-- alone per station and local date of its reports: national 2, isd 3,
-- synop 4, metar 5, model 6.  A rolled-up measure needs 24 reports with a
-- value; means round half away from zero in integer tenths; wdir is the
-- circular mean to 0.1 degree in [0, 360).
WITH src AS (
    SELECT DISTINCT station, time, temp, prcp, NULL::INTEGER AS snow, wdir, wspd, NULL::DECIMAL(4,1) AS wpgt, pres,
           2 AS rnk FROM hourly_national
    UNION ALL SELECT DISTINCT station, time, temp, prcp, NULL, wdir, wspd, NULL, pres, 3 FROM hourly_isd
    UNION ALL SELECT DISTINCT station, time, temp, prcp, snow, wdir, wspd, wpgt, pres, 4 FROM hourly_synop
    UNION ALL SELECT DISTINCT station, time, temp, NULL, NULL, wdir, wspd, NULL, pres, 5 FROM hourly_metar
    UNION ALL SELECT DISTINCT station, time, temp, prcp, NULL, wdir, wspd, wpgt, pres, 6 FROM hourly_model
), zoned AS (
    SELECT r.*, ((r.time AT TIME ZONE 'UTC') AT TIME ZONE s.tz)::DATE AS date
    FROM src r JOIN stations s ON s.id = r.station
    WHERE s.tz IS NOT NULL
), agg AS (
    SELECT station, date, rnk,
           count(temp) AS n_temp, sum(CAST(temp * 10 AS BIGINT)) AS s_temp, min(temp) AS mn_temp, max(temp) AS mx_temp,
           count(prcp) AS n_prcp, sum(prcp) AS s_prcp,
           count(snow) AS n_snow, max(snow) AS mx_snow,
           count(wpgt) AS n_wpgt, max(wpgt) AS mx_wpgt,
           count(wspd) AS n_wspd, sum(CAST(wspd * 10 AS BIGINT)) AS s_wspd,
           count(pres) AS n_pres, sum(CAST(pres * 10 AS BIGINT)) AS s_pres,
           count(wdir) AS n_wdir, sum(sin(radians(wdir))) AS ws, sum(cos(radians(wdir))) AS wc
    FROM zoned GROUP BY station, date, rnk
), dirs AS (
    SELECT *, round(CASE WHEN d < 0 THEN d + 360 ELSE d END, 1) AS d1
    FROM (SELECT *, degrees(atan2(ws, wc)) AS d FROM agg)
), rolled AS (
    SELECT station, date,
           CASE WHEN n_temp >= 24 THEN (sign(s_temp) * ((2 * abs(s_temp) + n_temp) // (2 * n_temp)) / 10.0)::DECIMAL(4,1) END AS tavg,
           CASE WHEN n_temp >= 24 THEN mn_temp END AS tmin,
           CASE WHEN n_temp >= 24 THEN mx_temp END AS tmax,
           CASE WHEN n_prcp >= 24 THEN s_prcp::DECIMAL(6,1) END AS prcp,
           CASE WHEN n_snow >= 24 THEN mx_snow END AS snow,
           CASE WHEN n_wdir >= 24 AND sqrt(ws * ws + wc * wc) >= 1e-9 THEN
               (CASE WHEN d1 >= 360 THEN d1 - 360 ELSE d1 END)::DECIMAL(4,1) END AS wdir,
           CASE WHEN n_wspd >= 24 THEN (sign(s_wspd) * ((2 * abs(s_wspd) + n_wspd) // (2 * n_wspd)) / 10.0)::DECIMAL(4,1) END AS wspd,
           CASE WHEN n_wpgt >= 24 THEN mx_wpgt END AS wpgt,
           CASE WHEN n_pres >= 24 THEN (sign(s_pres) * ((2 * abs(s_pres) + n_pres) // (2 * n_pres)) / 10.0)::DECIMAL(5,1) END AS pres,
           NULL::INTEGER AS tsun,
           rnk
    FROM dirs
)
SELECT station, date, tavg, tmin, tmax, prcp, snow, NULL::DECIMAL(4,1) AS wdir, wspd, wpgt, pres, tsun, 0 AS rnk
FROM daily_national
UNION ALL
SELECT station, date, tavg, tmin, tmax, prcp, snow, wdir::DECIMAL(4,1), wspd, wpgt, NULL::DECIMAL(5,1), tsun, 1
FROM daily_ghcn
UNION ALL
SELECT * FROM rolled
