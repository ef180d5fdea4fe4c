-- Stations with any coverage or official normals.
SELECT id, latitude, longitude, altitude FROM stations
WHERE id IN (SELECT station FROM inventory UNION SELECT station FROM normals_global)
