-- The first ten stations in id order.
SELECT id, tz FROM stations ORDER BY id LIMIT 10 OFFSET 0
