-- Climate normals, reference date 2024-06-20: means per station, 30-year
-- period (ending 1990, 2000, 2010, 2020) and calendar month over the monthly
-- product; a measure needs 120 non-NULL months in the period; official
-- normals win value by value; wspd is computed only.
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
           array_to_string(list_sort(list_distinct(list(chr(69 + temp_src)) FILTER (WHERE temp IS NOT NULL))), '') AS l_temp,
           array_to_string(list_sort(list_distinct(list(chr(69 + prcp_src)) FILTER (WHERE prcp IS NOT NULL))), '') AS l_prcp,
           array_to_string(list_sort(list_distinct(list(chr(69 + snow_src)) FILTER (WHERE snow IS NOT NULL))), '') AS l_snow,
           array_to_string(list_sort(list_distinct(list(chr(69 + wdir_src)) FILTER (WHERE wdir IS NOT NULL))), '') AS l_wdir,
           array_to_string(list_sort(list_distinct(list(chr(69 + wspd_src)) FILTER (WHERE wspd IS NOT NULL))), '') AS l_wspd,
           array_to_string(list_sort(list_distinct(list(chr(69 + wpgt_src)) FILTER (WHERE wpgt IS NOT NULL))), '') AS l_wpgt,
           array_to_string(list_sort(list_distinct(list(chr(69 + pres_src)) FILTER (WHERE pres IS NOT NULL))), '') AS l_pres
    FROM zoned GROUP BY station, date
), dirs AS (
    SELECT *, CASE WHEN d < 0 THEN d + 360 ELSE d END AS d360
    FROM (SELECT *, degrees(atan2(ws, wc)) AS d FROM agg)
), rolled AS (
    SELECT station, date,
           CASE WHEN n_temp >= 24 THEN (sign(s_temp) * ((2 * abs(s_temp) + n_temp) // (2 * n_temp)) / 10.0)::DECIMAL(4,1) END AS tavg,
           CASE WHEN n_temp >= 24 THEN mn_temp END AS tmin,
           CASE WHEN n_temp >= 24 THEN mx_temp END AS tmax,
           CASE WHEN n_prcp >= 24 THEN s_prcp::DECIMAL(6,1) END AS prcp,
           CASE WHEN n_snow >= 24 THEN mx_snow END AS snow,
           CASE WHEN n_wdir >= 24 AND sqrt(ws * ws + wc * wc) >= 1e-9 THEN
               floor(CASE WHEN round(d360, 1) >= 360 THEN round(d360, 1) - 360 ELSE round(d360, 1) END)::INTEGER END AS wdir,
           CASE WHEN n_wspd >= 24 THEN (sign(s_wspd) * ((2 * abs(s_wspd) + n_wspd) // (2 * n_wspd)) / 10.0)::DECIMAL(4,1) END AS wspd,
           CASE WHEN n_wpgt >= 24 THEN mx_wpgt END AS wpgt,
           CASE WHEN n_pres >= 24 THEN (sign(s_pres) * ((2 * abs(s_pres) + n_pres) // (2 * n_pres)) / 10.0)::DECIMAL(5,1) END AS pres,
           NULL::INTEGER AS tsun,
           l_temp AS tavg_f, l_temp AS tmin_f, l_temp AS tmax_f, l_prcp AS prcp_f, l_snow AS snow_f, l_wdir AS wdir_f,
           l_wspd AS wspd_f, l_wpgt AS wpgt_f, l_pres AS pres_f, NULL AS tsun_f,
           2 AS rnk
    FROM dirs
), cand AS (
    SELECT station, date, tavg, tmin, tmax, prcp, snow, NULL::INTEGER AS wdir, wspd, wpgt, pres, tsun,
           'C' AS tavg_f, 'C' AS tmin_f, 'C' AS tmax_f, 'C' AS prcp_f, 'C' AS snow_f, NULL AS wdir_f,
           'C' AS wspd_f, 'C' AS wpgt_f, 'C' AS pres_f, 'C' AS tsun_f, 0 AS rnk
    FROM daily_national
    UNION ALL
    SELECT station, date, tavg, tmin, tmax, prcp, snow, wdir, wspd, wpgt, NULL, tsun,
           'D', 'D', 'D', 'D', 'D', 'D', 'D', 'D', NULL, 'D', 1
    FROM daily_ghcn
    UNION ALL
    SELECT * FROM rolled
), kept AS (
    SELECT * FROM cand
    WHERE (tavg IS NOT NULL OR tmin IS NOT NULL OR tmax IS NOT NULL OR prcp IS NOT NULL)
      AND date <= DATE '2024-06-30'
),
days AS (
    SELECT station, date,
           arg_min(tavg, rnk) FILTER (WHERE tavg IS NOT NULL) AS tavg,
           arg_min(tavg_f, rnk) FILTER (WHERE tavg IS NOT NULL) AS tavg_f,
           arg_min(tmin, rnk) FILTER (WHERE tmin IS NOT NULL) AS tmin,
           arg_min(tmin_f, rnk) FILTER (WHERE tmin IS NOT NULL) AS tmin_f,
           arg_min(tmax, rnk) FILTER (WHERE tmax IS NOT NULL) AS tmax,
           arg_min(tmax_f, rnk) FILTER (WHERE tmax IS NOT NULL) AS tmax_f,
           arg_min(prcp, rnk) FILTER (WHERE prcp IS NOT NULL) AS prcp,
           arg_min(prcp_f, rnk) FILTER (WHERE prcp IS NOT NULL) AS prcp_f,
           arg_min(wspd, rnk) FILTER (WHERE wspd IS NOT NULL) AS wspd,
           arg_min(wspd_f, rnk) FILTER (WHERE wspd IS NOT NULL) AS wspd_f,
           arg_min(pres, rnk) FILTER (WHERE pres IS NOT NULL) AS pres,
           arg_min(pres_f, rnk) FILTER (WHERE pres IS NOT NULL) AS pres_f,
           arg_min(tsun, rnk) FILTER (WHERE tsun IS NOT NULL) AS tsun,
           arg_min(tsun_f, rnk) FILTER (WHERE tsun IS NOT NULL) AS tsun_f
    FROM kept GROUP BY station, date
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
           array_to_string(list_sort(list_distinct(flatten(list(string_split(tavg_f, '')) FILTER (WHERE tavg IS NOT NULL)))), '') AS l_tavg,
           array_to_string(list_sort(list_distinct(flatten(list(string_split(tmin_f, '')) FILTER (WHERE tmin IS NOT NULL)))), '') AS l_tmin,
           array_to_string(list_sort(list_distinct(flatten(list(string_split(tmax_f, '')) FILTER (WHERE tmax IS NOT NULL)))), '') AS l_tmax,
           array_to_string(list_sort(list_distinct(flatten(list(string_split(prcp_f, '')) FILTER (WHERE prcp IS NOT NULL)))), '') AS l_prcp,
           array_to_string(list_sort(list_distinct(flatten(list(string_split(wspd_f, '')) FILTER (WHERE wspd IS NOT NULL)))), '') AS l_wspd,
           array_to_string(list_sort(list_distinct(flatten(list(string_split(pres_f, '')) FILTER (WHERE pres IS NOT NULL)))), '') AS l_pres,
           array_to_string(list_sort(list_distinct(flatten(list(string_split(tsun_f, '')) FILTER (WHERE tsun IS NOT NULL)))), '') AS l_tsun
    FROM days GROUP BY station, year(date), month(date)
), rebuilt AS (
    SELECT station, year, month,
           CASE WHEN n_tavg = dim THEN (sign(s_tavg) * ((2 * abs(s_tavg) + n_tavg) // (2 * n_tavg)) / 10.0)::DECIMAL(4,1) END AS tavg,
           CASE WHEN n_tmin = dim THEN (sign(s_tmin) * ((2 * abs(s_tmin) + n_tmin) // (2 * n_tmin)) / 10.0)::DECIMAL(4,1) END AS tmin,
           CASE WHEN n_tmax = dim THEN (sign(s_tmax) * ((2 * abs(s_tmax) + n_tmax) // (2 * n_tmax)) / 10.0)::DECIMAL(4,1) END AS tmax,
           CASE WHEN n_prcp = dim THEN s_prcp::DECIMAL(6,1) END AS prcp,
           CASE WHEN n_wspd = dim THEN (sign(s_wspd) * ((2 * abs(s_wspd) + n_wspd) // (2 * n_wspd)) / 10.0)::DECIMAL(4,1) END AS wspd,
           CASE WHEN n_pres = dim THEN (sign(s_pres) * ((2 * abs(s_pres) + n_pres) // (2 * n_pres)) / 10.0)::DECIMAL(5,1) END AS pres,
           CASE WHEN n_tsun = dim THEN s_tsun::INTEGER END AS tsun,
           CASE WHEN n_tavg = dim THEN l_tavg END AS tavg_f,
           CASE WHEN n_tmin = dim THEN l_tmin END AS tmin_f,
           CASE WHEN n_tmax = dim THEN l_tmax END AS tmax_f,
           CASE WHEN n_prcp = dim THEN l_prcp END AS prcp_f,
           CASE WHEN n_wspd = dim THEN l_wspd END AS wspd_f,
           CASE WHEN n_pres = dim THEN l_pres END AS pres_f,
           CASE WHEN n_tsun = dim THEN l_tsun END AS tsun_f,
           1 AS rnk
    FROM mon
), mcand AS (
    SELECT station, year, month, tavg, tmin, tmax, prcp, NULL::DECIMAL(4,1) AS wspd, pres, tsun,
           'B' AS tavg_f, 'B' AS tmin_f, 'B' AS tmax_f, 'B' AS prcp_f, 'B' AS wspd_f, 'B' AS pres_f, 'B' AS tsun_f, 0 AS rnk
    FROM monthly_global
    UNION ALL
    SELECT station, year, month, tavg, tmin, tmax, prcp, wspd, pres, tsun,
           tavg_f, tmin_f, tmax_f, prcp_f, wspd_f, pres_f, tsun_f, rnk
    FROM rebuilt
), mkept AS (
    SELECT * FROM mcand
    WHERE (tavg IS NOT NULL OR tmin IS NOT NULL OR tmax IS NOT NULL OR prcp IS NOT NULL)
      AND make_date(year, month, 1) <= DATE '2024-06-30'
),
product AS (
    SELECT station, year, month,
           arg_min(tmin, rnk) FILTER (WHERE tmin IS NOT NULL) AS tmin,
           arg_min(tmax, rnk) FILTER (WHERE tmax IS NOT NULL) AS tmax,
           arg_min(prcp, rnk) FILTER (WHERE prcp IS NOT NULL) AS prcp,
           arg_min(wspd, rnk) FILTER (WHERE wspd IS NOT NULL) AS wspd,
           arg_min(pres, rnk) FILTER (WHERE pres IS NOT NULL) AS pres,
           arg_min(tsun, rnk) FILTER (WHERE tsun IS NOT NULL) AS tsun
    FROM mkept GROUP BY station, year, month
), ends AS (
    SELECT unnest([1990, 2000, 2010, 2020]) AS e
), per AS (
    SELECT p.*, e - 29 AS start_y, e AS end_y FROM product p JOIN ends ON p.year BETWEEN e - 29 AND e
), comp AS (
    SELECT station, start_y, end_y, month,
           count(tmin) AS n_tmin, sum(CAST(tmin * 10 AS BIGINT)) AS s_tmin,
           count(tmax) AS n_tmax, sum(CAST(tmax * 10 AS BIGINT)) AS s_tmax,
           count(prcp) AS n_prcp, sum(CAST(prcp * 10 AS BIGINT)) AS s_prcp,
           count(wspd) AS n_wspd, sum(CAST(wspd * 10 AS BIGINT)) AS s_wspd,
           count(pres) AS n_pres, sum(CAST(pres * 10 AS BIGINT)) AS s_pres,
           count(tsun) AS n_tsun, sum(tsun) AS s_tsun
    FROM per GROUP BY station, start_y, end_y, month
), gated AS (
    SELECT station, start_y, end_y, month,
           CASE WHEN sum(n_tmin) OVER (PARTITION BY station, start_y, end_y) >= 120 AND n_tmin > 0 THEN (sign(s_tmin) * ((2 * abs(s_tmin) + n_tmin) // (2 * n_tmin)) / 10.0)::DECIMAL(4,1) END AS tmin,
           CASE WHEN sum(n_tmax) OVER (PARTITION BY station, start_y, end_y) >= 120 AND n_tmax > 0 THEN (sign(s_tmax) * ((2 * abs(s_tmax) + n_tmax) // (2 * n_tmax)) / 10.0)::DECIMAL(4,1) END AS tmax,
           CASE WHEN sum(n_prcp) OVER (PARTITION BY station, start_y, end_y) >= 120 AND n_prcp > 0 THEN (sign(s_prcp) * ((2 * abs(s_prcp) + n_prcp) // (2 * n_prcp)) / 10.0)::DECIMAL(6,1) END AS prcp,
           CASE WHEN sum(n_wspd) OVER (PARTITION BY station, start_y, end_y) >= 120 AND n_wspd > 0 THEN (sign(s_wspd) * ((2 * abs(s_wspd) + n_wspd) // (2 * n_wspd)) / 10.0)::DECIMAL(4,1) END AS wspd,
           CASE WHEN sum(n_pres) OVER (PARTITION BY station, start_y, end_y) >= 120 AND n_pres > 0 THEN (sign(s_pres) * ((2 * abs(s_pres) + n_pres) // (2 * n_pres)) / 10.0)::DECIMAL(5,1) END AS pres,
           CASE WHEN sum(n_tsun) OVER (PARTITION BY station, start_y, end_y) >= 120 AND n_tsun > 0 THEN (sign(s_tsun) * ((2 * abs(s_tsun) + n_tsun) // (2 * n_tsun)))::INTEGER END AS tsun
    FROM comp
), official AS (
    SELECT station, "start" AS start_y, "end" AS end_y, month,
           any_value(tmin) AS tmin,
           any_value(tmax) AS tmax,
           any_value(prcp) AS prcp,
           any_value(pres) AS pres,
           any_value(tsun) AS tsun
    FROM normals_global GROUP BY station, "start", "end", month
), keys AS (
    SELECT station, start_y, end_y, month FROM gated UNION SELECT station, start_y, end_y, month FROM official
), merged AS (
    SELECT k.station, k.start_y AS start, k.end_y AS "end", k.month,
           coalesce(o.tmin, c.tmin) AS tmin,
           coalesce(o.tmax, c.tmax) AS tmax,
           coalesce(o.prcp, c.prcp) AS prcp,
           c.wspd AS wspd,
           coalesce(o.pres, c.pres) AS pres,
           coalesce(o.tsun, c.tsun) AS tsun
    FROM keys k
    LEFT JOIN gated c USING (station, start_y, end_y, month)
    LEFT JOIN official o USING (station, start_y, end_y, month)
)
SELECT * FROM merged
WHERE tmin IS NOT NULL OR tmax IS NOT NULL OR prcp IS NOT NULL OR wspd IS NOT NULL OR pres IS NOT NULL OR tsun IS NOT NULL
