-- Positioned stations with hourly or daily coverage within 1095 days before 2024-06-20.
SELECT id, latitude, longitude, altitude, mosmix FROM stations
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND altitude IS NOT NULL
  AND id IN (SELECT station FROM inventory WHERE mode IN ('H', 'D')
             AND "end" > (TIMESTAMP '2024-06-20 00:00:00' - INTERVAL 1095 DAY)::DATE)
