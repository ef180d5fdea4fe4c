-- Stations with hourly or model coverage up to 2024-06-20 that are not live.
SELECT id FROM stations
WHERE id IN (SELECT station FROM inventory WHERE mode IN ('H', 'P') AND "end" >= DATE '2024-06-20')
  AND id NOT IN (SELECT station FROM inventory WHERE mode = 'H' AND "end" >= DATE '2024-06-18')
