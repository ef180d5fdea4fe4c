-- Legacy monthly product with forecasts, reference date 2024-06-20: as the
-- legacy monthly product, with the model rolled up alone as the last daily
-- candidate.  A rebuilt value needs a daily value on every calendar day.
WITH days AS (
    SELECT station, date,
           arg_min(tavg, rnk) FILTER (WHERE tavg IS NOT NULL) AS tavg,
           arg_min(tmin, rnk) FILTER (WHERE tmin IS NOT NULL) AS tmin,
           arg_min(tmax, rnk) FILTER (WHERE tmax IS NOT NULL) AS tmax,
           arg_min(prcp, rnk) FILTER (WHERE prcp IS NOT NULL) AS prcp,
           arg_min(snow, rnk) FILTER (WHERE snow IS NOT NULL) AS snow,
           arg_min(wdir, rnk) FILTER (WHERE wdir IS NOT NULL) AS wdir,
           arg_min(wspd, rnk) FILTER (WHERE wspd IS NOT NULL) AS wspd,
           arg_min(wpgt, rnk) FILTER (WHERE wpgt IS NOT NULL) AS wpgt,
           arg_min(pres, rnk) FILTER (WHERE pres IS NOT NULL) AS pres,
           arg_min(tsun, rnk) FILTER (WHERE tsun IS NOT NULL) AS tsun
    FROM ({{per_source_days}})
    WHERE rnk <= 6 AND date <= DATE '2024-06-30'
    GROUP BY station, date
), mon AS (
    SELECT station, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
           day(last_day(min(date)))::INTEGER AS dim,
           count(tavg) AS n_tavg, sum(CAST(tavg * 10 AS BIGINT)) AS s_tavg,
           count(tmin) AS n_tmin, sum(CAST(tmin * 10 AS BIGINT)) AS s_tmin,
           count(tmax) AS n_tmax, sum(CAST(tmax * 10 AS BIGINT)) AS s_tmax,
           count(wspd) AS n_wspd, sum(CAST(wspd * 10 AS BIGINT)) AS s_wspd,
           count(pres) AS n_pres, sum(CAST(pres * 10 AS BIGINT)) AS s_pres,
           count(prcp) AS n_prcp, sum(prcp) AS s_prcp,
           count(tsun) AS n_tsun, sum(tsun) AS s_tsun,
           count(snow) AS n_snow, max(snow) AS mx_snow,
           count(wpgt) AS n_wpgt, max(wpgt) AS mx_wpgt,
           count(wdir) AS n_wdir, sum(sin(radians(wdir))) AS ws, sum(cos(radians(wdir))) AS wc
    FROM days GROUP BY station, year(date), month(date)
), dirs AS (
    SELECT *, round(CASE WHEN d < 0 THEN d + 360 ELSE d END, 1) AS d1
    FROM (SELECT *, degrees(atan2(ws, wc)) AS d FROM mon)
), rebuilt AS (
    SELECT station, year, month,
           CASE WHEN n_tavg = dim THEN (sign(s_tavg) * ((2 * abs(s_tavg) + n_tavg) // (2 * n_tavg)) / 10.0)::DECIMAL(4,1) END AS tavg,
           CASE WHEN n_tmin = dim THEN (sign(s_tmin) * ((2 * abs(s_tmin) + n_tmin) // (2 * n_tmin)) / 10.0)::DECIMAL(4,1) END AS tmin,
           CASE WHEN n_tmax = dim THEN (sign(s_tmax) * ((2 * abs(s_tmax) + n_tmax) // (2 * n_tmax)) / 10.0)::DECIMAL(4,1) END AS tmax,
           CASE WHEN n_prcp = dim THEN s_prcp::DECIMAL(6,1) END AS prcp,
           CASE WHEN n_snow = dim THEN mx_snow END AS snow,
           CASE WHEN n_wdir = dim AND sqrt(ws * ws + wc * wc) >= 1e-9 THEN
               (CASE WHEN d1 >= 360 THEN d1 - 360 ELSE d1 END)::DECIMAL(4,1) END AS wdir,
           CASE WHEN n_wspd = dim THEN (sign(s_wspd) * ((2 * abs(s_wspd) + n_wspd) // (2 * n_wspd)) / 10.0)::DECIMAL(4,1) END AS wspd,
           CASE WHEN n_wpgt = dim THEN mx_wpgt END AS wpgt,
           CASE WHEN n_pres = dim THEN (sign(s_pres) * ((2 * abs(s_pres) + n_pres) // (2 * n_pres)) / 10.0)::DECIMAL(5,1) END AS pres,
           CASE WHEN n_tsun = dim THEN s_tsun::INTEGER END AS tsun,
           1 AS rnk
    FROM dirs
), mcand AS (
    SELECT station, year, month, tavg, tmin, tmax, prcp, NULL::INTEGER AS snow, NULL::DECIMAL(4,1) AS wdir,
           NULL::DECIMAL(4,1) AS wspd, NULL::DECIMAL(4,1) AS wpgt, pres, tsun, 0 AS rnk
    FROM monthly_global
    UNION ALL
    SELECT * FROM rebuilt
), mkept AS (
    SELECT * FROM mcand
    WHERE (tavg IS NOT NULL OR tmin IS NOT NULL OR tmax IS NOT NULL OR prcp IS NOT NULL)
      AND make_date(year, month, 1) <= DATE '2024-06-30'
)
SELECT station, year, month,
       arg_min(tavg, rnk) FILTER (WHERE tavg IS NOT NULL) AS tavg,
       arg_min(tmin, rnk) FILTER (WHERE tmin IS NOT NULL) AS tmin,
       arg_min(tmax, rnk) FILTER (WHERE tmax IS NOT NULL) AS tmax,
       arg_min(prcp, rnk) FILTER (WHERE prcp IS NOT NULL) AS prcp,
       arg_min(snow, rnk) FILTER (WHERE snow IS NOT NULL) AS snow,
       arg_min(wdir, rnk) FILTER (WHERE wdir IS NOT NULL) AS wdir,
       arg_min(wspd, rnk) FILTER (WHERE wspd IS NOT NULL) AS wspd,
       arg_min(wpgt, rnk) FILTER (WHERE wpgt IS NOT NULL) AS wpgt,
       arg_min(pres, rnk) FILTER (WHERE pres IS NOT NULL) AS pres,
       arg_min(tsun, rnk) FILTER (WHERE tsun IS NOT NULL) AS tsun
FROM mkept GROUP BY station, year, month
