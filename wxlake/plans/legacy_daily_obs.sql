-- Legacy daily product, reference date 2024-06-20: both daily tables, then
-- the four observation sources rolled up alone (no model), fused by rank.
-- A candidate needs tavg, tmin, tmax or prcp; dates up to ten days ahead.
WITH kept AS (
    SELECT * FROM ({{per_source_days}})
    WHERE rnk <= 5
      AND (tavg IS NOT NULL OR tmin IS NOT NULL OR tmax IS NOT NULL OR prcp IS NOT NULL)
      AND date <= DATE '2024-06-30'
)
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
FROM kept GROUP BY station, date
