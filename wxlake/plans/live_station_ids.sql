-- Stations with hourly observations up to at least two days before 2024-06-20.
SELECT id FROM stations
WHERE id IN (SELECT station FROM inventory WHERE mode = 'H' AND "end" >= DATE '2024-06-18')
