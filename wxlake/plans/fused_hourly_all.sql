-- Fused hourly product over the whole history (mode "all"), reference time 2024-06-20 00:00.
WITH src AS (
    SELECT station, time, temp, rhum, wdir, wspd, pres, prcp, tsun,
           NULL::INTEGER AS snow, NULL::DECIMAL(4,1) AS wpgt, NULL::INTEGER AS coco, 0 AS rnk
    FROM hourly_national
    UNION ALL
    SELECT station, time, temp, rhum, wdir, wspd, pres, prcp, NULL, NULL, NULL, NULL, 1 FROM hourly_isd
    UNION ALL
    SELECT station, time, temp, rhum, wdir, wspd, pres, prcp, tsun, snow, wpgt, coco, 2 FROM hourly_synop
    UNION ALL
    SELECT station, time, temp, rhum, wdir, wspd, pres, NULL, NULL, NULL, NULL, coco, 3 FROM hourly_metar
    UNION ALL
    SELECT station, time, temp, rhum, wdir, wspd, pres, prcp, NULL, NULL, wpgt, coco, 4 FROM hourly_model
), rows AS (
    SELECT *,
           date_trunc('hour', time) AS h,
           rnk * 3600000000 + (epoch_us(time) - epoch_us(date_trunc('hour', time))) AS ord,
           CASE WHEN temp IS NOT NULL AND rhum > 0 THEN
               round(243.04 * (ln(rhum / 100.0) + 17.625 * temp / (243.04 + temp))
                     / (17.625 - (ln(rhum / 100.0) + 17.625 * temp / (243.04 + temp))), 1)::DECIMAL(4,1)
           END AS dwpt
    FROM src
    WHERE time >= TIMESTAMP '1890-01-01 00:00:00'
      AND time <= TIMESTAMP '2025-12-31 23:59:59'
      AND time <= TIMESTAMP '2024-06-30 00:00:00'
)
SELECT station, h::DATE AS date, hour(h)::INTEGER AS hour,
       arg_min(temp, ord) FILTER (WHERE temp IS NOT NULL) AS temp,
       arg_min(dwpt, ord) FILTER (WHERE dwpt IS NOT NULL) AS dwpt,
       arg_min(rhum, ord) FILTER (WHERE rhum IS NOT NULL) AS rhum,
       arg_min(prcp, ord) FILTER (WHERE prcp IS NOT NULL) AS prcp,
       arg_min(snow, ord) FILTER (WHERE snow IS NOT NULL) AS snow,
       arg_min(wdir, ord) FILTER (WHERE wdir IS NOT NULL) AS wdir,
       arg_min(wspd, ord) FILTER (WHERE wspd IS NOT NULL) AS wspd,
       arg_min(wpgt, ord) FILTER (WHERE wpgt IS NOT NULL) AS wpgt,
       arg_min(pres, ord) FILTER (WHERE pres IS NOT NULL) AS pres,
       arg_min(tsun, ord) FILTER (WHERE tsun IS NOT NULL) AS tsun,
       arg_min(coco, ord) FILTER (WHERE coco IS NOT NULL) AS coco,
       chr(65 + arg_min(rnk, ord) FILTER (WHERE temp IS NOT NULL)) AS temp_flag,
       chr(65 + arg_min(rnk, ord) FILTER (WHERE dwpt IS NOT NULL)) AS dwpt_flag,
       chr(65 + arg_min(rnk, ord) FILTER (WHERE rhum IS NOT NULL)) AS rhum_flag,
       chr(65 + arg_min(rnk, ord) FILTER (WHERE prcp IS NOT NULL)) AS prcp_flag,
       chr(65 + arg_min(rnk, ord) FILTER (WHERE snow IS NOT NULL)) AS snow_flag,
       chr(65 + arg_min(rnk, ord) FILTER (WHERE wdir IS NOT NULL)) AS wdir_flag,
       chr(65 + arg_min(rnk, ord) FILTER (WHERE wspd IS NOT NULL)) AS wspd_flag,
       chr(65 + arg_min(rnk, ord) FILTER (WHERE wpgt IS NOT NULL)) AS wpgt_flag,
       chr(65 + arg_min(rnk, ord) FILTER (WHERE pres IS NOT NULL)) AS pres_flag,
       chr(65 + arg_min(rnk, ord) FILTER (WHERE tsun IS NOT NULL)) AS tsun_flag,
       chr(65 + arg_min(rnk, ord) FILTER (WHERE coco IS NOT NULL)) AS coco_flag
FROM rows
GROUP BY station, h
