-- Earliest airport report per station and UTC hour, for stations with an ICAO code.
SELECT station, year(time)::INTEGER AS year, month(time)::INTEGER AS month, day(time)::INTEGER AS day,
       hour(time)::INTEGER AS hour,
       arg_min_null(temp, time) AS temp, arg_min_null(rhum, time) AS rhum, arg_min_null(wdir, time) AS wdir,
       arg_min_null(wspd, time) AS wspd, arg_min_null(pres, time) AS pres, arg_min_null(cldc, time) AS cldc,
       arg_min_null(coco, time) AS coco
FROM hourly_metar
WHERE station IN (SELECT id FROM stations WHERE icao IS NOT NULL)
GROUP BY station, date_trunc('hour', time), year(time), month(time), day(time), hour(time)
