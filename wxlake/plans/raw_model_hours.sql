-- Earliest model row per station and UTC hour, future hours included.
SELECT station, year(time)::INTEGER AS year, month(time)::INTEGER AS month, day(time)::INTEGER AS day,
       hour(time)::INTEGER AS hour,
       arg_min_null(temp, time) AS temp, arg_min_null(rhum, time) AS rhum, arg_min_null(prcp, time) AS prcp,
       arg_min_null(wdir, time) AS wdir, arg_min_null(wspd, time) AS wspd, arg_min_null(wpgt, time) AS wpgt,
       arg_min_null(pres, time) AS pres, arg_min_null(tsun, time) AS tsun, arg_min_null(cldc, time) AS cldc,
       arg_min_null(coco, time) AS coco
FROM hourly_model
GROUP BY station, year(time), month(time), day(time), hour(time)
