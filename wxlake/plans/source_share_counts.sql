-- Fused hourly values per station, measure and supplying source, and the source's share.
WITH h AS ({{fused_hourly_all}}),
l AS (
    SELECT station, 'temp' AS measure, temp_flag AS flag FROM h UNION ALL SELECT station, 'dwpt', dwpt_flag FROM h
    UNION ALL SELECT station, 'rhum', rhum_flag FROM h UNION ALL SELECT station, 'prcp', prcp_flag FROM h
    UNION ALL SELECT station, 'snow', snow_flag FROM h UNION ALL SELECT station, 'wdir', wdir_flag FROM h
    UNION ALL SELECT station, 'wspd', wspd_flag FROM h UNION ALL SELECT station, 'wpgt', wpgt_flag FROM h
    UNION ALL SELECT station, 'pres', pres_flag FROM h UNION ALL SELECT station, 'tsun', tsun_flag FROM h
    UNION ALL SELECT station, 'coco', coco_flag FROM h
), c AS (SELECT station, measure, flag, count(*)::BIGINT AS "values" FROM l WHERE flag IS NOT NULL
         GROUP BY station, measure, flag)
SELECT station, measure, flag, "values", "values" / sum("values") OVER (PARTITION BY station, measure) AS share FROM c
