-- The inventory with modes H (observations) and P (model) recomputed from the hourly tables.
WITH computed AS (
    SELECT station, mode, min(time)::DATE AS "start", max(time)::DATE AS "end" FROM (
        SELECT station, time, 'H' AS mode FROM hourly_national
        UNION ALL SELECT station, time, 'H' FROM hourly_isd
        UNION ALL SELECT station, time, 'H' FROM hourly_synop
        UNION ALL SELECT station, time, 'H' FROM hourly_metar
        UNION ALL SELECT station, time, 'P' FROM hourly_model) GROUP BY station, mode
), stored AS (
    SELECT station, mode, min("start") AS "start", max("end") AS "end" FROM inventory GROUP BY station, mode
)
SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM computed c WHERE c.station = s.station AND c.mode = s.mode)
UNION ALL SELECT * FROM computed
