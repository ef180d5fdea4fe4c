-- The inventory with mode D widened by the daily tables' date ranges.
WITH stored AS (
    SELECT station, mode, min("start") AS "start", max("end") AS "end" FROM inventory GROUP BY station, mode
), data AS (
    SELECT station, min(date) AS "start", max(date) AS "end"
    FROM (SELECT station, date FROM daily_national UNION ALL SELECT station, date FROM daily_ghcn) GROUP BY station
), d AS (
    SELECT coalesce(s.station, n.station) AS station, 'D' AS mode,
           least(s."start", n."start") AS "start", greatest(s."end", n."end") AS "end"
    FROM (SELECT * FROM stored WHERE mode = 'D') s FULL JOIN data n ON s.station = n.station
)
SELECT * FROM stored WHERE mode <> 'D' UNION ALL SELECT * FROM d
