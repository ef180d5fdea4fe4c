-- Daily product, reference date 2024-06-20: per station and local day, the
-- national daily table (A), then GHCN (B), then rollups of fused hours
-- (national C, isd D, synop E, metar F, model G) gated at 23 values.
-- Means round half away from zero in integer tenths.
WITH src AS (
    SELECT station, time, temp, wdir, wspd, pres, prcp, NULL::INTEGER AS snow, NULL::DECIMAL(4,1) AS wpgt, 0 AS rnk
    FROM hourly_national
    UNION ALL SELECT station, time, temp, wdir, wspd, pres, prcp, NULL, NULL, 1 FROM hourly_isd
    UNION ALL SELECT station, time, temp, wdir, wspd, pres, prcp, snow, wpgt, 2 FROM hourly_synop
    UNION ALL SELECT station, time, temp, wdir, wspd, pres, NULL, NULL, NULL, 3 FROM hourly_metar
    UNION ALL SELECT station, time, temp, wdir, wspd, pres, prcp, NULL, wpgt, 4 FROM hourly_model
), rows AS (
    SELECT *, date_trunc('hour', time) AS h,
           rnk * 3600000000 + (epoch_us(time) - epoch_us(date_trunc('hour', time))) AS ord
    FROM src
), fused AS (
    SELECT station, h, min(time) AS first_time,
           arg_min(temp, ord) FILTER (WHERE temp IS NOT NULL) AS temp,
           arg_min(rnk, ord) FILTER (WHERE temp IS NOT NULL) AS temp_src,
           arg_min(prcp, ord) FILTER (WHERE prcp IS NOT NULL) AS prcp,
           arg_min(rnk, ord) FILTER (WHERE prcp IS NOT NULL) AS prcp_src,
           arg_min(snow, ord) FILTER (WHERE snow IS NOT NULL) AS snow,
           arg_min(rnk, ord) FILTER (WHERE snow IS NOT NULL) AS snow_src,
           arg_min(wdir, ord) FILTER (WHERE wdir IS NOT NULL) AS wdir,
           arg_min(rnk, ord) FILTER (WHERE wdir IS NOT NULL) AS wdir_src,
           arg_min(wspd, ord) FILTER (WHERE wspd IS NOT NULL) AS wspd,
           arg_min(rnk, ord) FILTER (WHERE wspd IS NOT NULL) AS wspd_src,
           arg_min(wpgt, ord) FILTER (WHERE wpgt IS NOT NULL) AS wpgt,
           arg_min(rnk, ord) FILTER (WHERE wpgt IS NOT NULL) AS wpgt_src,
           arg_min(pres, ord) FILTER (WHERE pres IS NOT NULL) AS pres,
           arg_min(rnk, ord) FILTER (WHERE pres IS NOT NULL) AS pres_src
    FROM rows GROUP BY station, h
), zoned AS (
    SELECT f.*, ((f.first_time AT TIME ZONE 'UTC') AT TIME ZONE s.tz)::DATE AS date
    FROM fused f JOIN stations s ON s.id = f.station
    WHERE s.tz IS NOT NULL
), agg AS (
    SELECT station, date,
           count(temp) AS n_temp, sum(CAST(temp * 10 AS BIGINT)) AS s_temp, min(temp) AS mn_temp, max(temp) AS mx_temp,
           count(prcp) AS n_prcp, sum(prcp) AS s_prcp,
           count(snow) AS n_snow, max(snow) AS mx_snow,
           count(wpgt) AS n_wpgt, max(wpgt) AS mx_wpgt,
           count(wspd) AS n_wspd, sum(CAST(wspd * 10 AS BIGINT)) AS s_wspd,
           count(pres) AS n_pres, sum(CAST(pres * 10 AS BIGINT)) AS s_pres,
           count(wdir) AS n_wdir, sum(sin(radians(wdir))) AS ws, sum(cos(radians(wdir))) AS wc,
           array_to_string(list_sort(list_distinct(list(chr(67 + temp_src)) FILTER (WHERE temp IS NOT NULL))), '') AS l_temp,
           array_to_string(list_sort(list_distinct(list(chr(67 + prcp_src)) FILTER (WHERE prcp IS NOT NULL))), '') AS l_prcp,
           array_to_string(list_sort(list_distinct(list(chr(67 + snow_src)) FILTER (WHERE snow IS NOT NULL))), '') AS l_snow,
           array_to_string(list_sort(list_distinct(list(chr(67 + wdir_src)) FILTER (WHERE wdir IS NOT NULL))), '') AS l_wdir,
           array_to_string(list_sort(list_distinct(list(chr(67 + wspd_src)) FILTER (WHERE wspd IS NOT NULL))), '') AS l_wspd,
           array_to_string(list_sort(list_distinct(list(chr(67 + wpgt_src)) FILTER (WHERE wpgt IS NOT NULL))), '') AS l_wpgt,
           array_to_string(list_sort(list_distinct(list(chr(67 + pres_src)) FILTER (WHERE pres IS NOT NULL))), '') AS l_pres
    FROM zoned GROUP BY station, date
), dirs AS (
    SELECT *, CASE WHEN d < 0 THEN d + 360 ELSE d END AS d360
    FROM (SELECT *, degrees(atan2(ws, wc)) AS d FROM agg)
), rolled AS (
    SELECT station, date,
           CASE WHEN n_temp >= 23 THEN (sign(s_temp) * ((2 * abs(s_temp) + n_temp) // (2 * n_temp)) / 10.0)::DECIMAL(4,1) END AS tavg,
           CASE WHEN n_temp >= 23 THEN mn_temp END AS tmin,
           CASE WHEN n_temp >= 23 THEN mx_temp END AS tmax,
           CASE WHEN n_prcp >= 23 THEN s_prcp::DECIMAL(6,1) END AS prcp,
           CASE WHEN n_snow >= 23 THEN mx_snow END AS snow,
           CASE WHEN n_wdir >= 23 AND sqrt(ws * ws + wc * wc) >= 1e-9 THEN
               floor(CASE WHEN round(d360, 1) >= 360 THEN round(d360, 1) - 360 ELSE round(d360, 1) END)::INTEGER END AS wdir,
           CASE WHEN n_wspd >= 23 THEN (sign(s_wspd) * ((2 * abs(s_wspd) + n_wspd) // (2 * n_wspd)) / 10.0)::DECIMAL(4,1) END AS wspd,
           CASE WHEN n_wpgt >= 23 THEN mx_wpgt END AS wpgt,
           CASE WHEN n_pres >= 23 THEN (sign(s_pres) * ((2 * abs(s_pres) + n_pres) // (2 * n_pres)) / 10.0)::DECIMAL(5,1) END AS pres,
           NULL::INTEGER AS tsun,
           l_temp AS tavg_f, l_temp AS tmin_f, l_temp AS tmax_f, l_prcp AS prcp_f, l_snow AS snow_f, l_wdir AS wdir_f,
           l_wspd AS wspd_f, l_wpgt AS wpgt_f, l_pres AS pres_f, NULL AS tsun_f,
           2 AS rnk
    FROM dirs
), cand AS (
    SELECT station, date, tavg, tmin, tmax, prcp, snow, NULL::INTEGER AS wdir, wspd, wpgt, pres, tsun,
           'A' AS tavg_f, 'A' AS tmin_f, 'A' AS tmax_f, 'A' AS prcp_f, 'A' AS snow_f, NULL AS wdir_f,
           'A' AS wspd_f, 'A' AS wpgt_f, 'A' AS pres_f, 'A' AS tsun_f, 0 AS rnk
    FROM daily_national
    UNION ALL
    SELECT station, date, tavg, tmin, tmax, prcp, snow, wdir, wspd, wpgt, NULL, tsun,
           'B', 'B', 'B', 'B', 'B', 'B', 'B', 'B', NULL, 'B', 1
    FROM daily_ghcn
    UNION ALL
    SELECT * FROM rolled
), kept AS (
    SELECT * FROM cand
    WHERE (tavg IS NOT NULL OR tmin IS NOT NULL OR tmax IS NOT NULL OR prcp IS NOT NULL)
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
       arg_min(tsun, rnk) FILTER (WHERE tsun IS NOT NULL) AS tsun,
       arg_min(tavg_f, rnk) FILTER (WHERE tavg IS NOT NULL) AS tavg_flag,
       arg_min(tmin_f, rnk) FILTER (WHERE tmin IS NOT NULL) AS tmin_flag,
       arg_min(tmax_f, rnk) FILTER (WHERE tmax IS NOT NULL) AS tmax_flag,
       arg_min(prcp_f, rnk) FILTER (WHERE prcp IS NOT NULL) AS prcp_flag,
       arg_min(snow_f, rnk) FILTER (WHERE snow IS NOT NULL) AS snow_flag,
       arg_min(wdir_f, rnk) FILTER (WHERE wdir IS NOT NULL) AS wdir_flag,
       arg_min(wspd_f, rnk) FILTER (WHERE wspd IS NOT NULL) AS wspd_flag,
       arg_min(wpgt_f, rnk) FILTER (WHERE wpgt IS NOT NULL) AS wpgt_flag,
       arg_min(pres_f, rnk) FILTER (WHERE pres IS NOT NULL) AS pres_flag,
       arg_min(tsun_f, rnk) FILTER (WHERE tsun IS NOT NULL) AS tsun_flag
FROM kept GROUP BY station, date
