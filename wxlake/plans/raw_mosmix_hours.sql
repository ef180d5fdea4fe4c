-- Earliest model row per station and UTC hour for stations with a MOSMIX identifier.
SELECT station, time::DATE AS date, hour(time)::INTEGER AS hour,
       arg_min_null(temp, time) AS temp, arg_min_null(rhum, time) AS rhum, arg_min_null(prcp, time) AS prcp,
       arg_min_null(wdir, time) AS wdir, arg_min_null(wspd, time) AS wspd, arg_min_null(wpgt, time) AS wpgt,
       arg_min_null(pres, time) AS pres, arg_min_null(tsun, time) AS tsun, arg_min_null(coco, time) AS coco
FROM hourly_model
WHERE station IN (SELECT id FROM stations WHERE mosmix IS NOT NULL)
GROUP BY station, time::DATE, hour(time)
