-- Stations each product is published for, by the inventory modes it draws on.
WITH pm(product, mode) AS (VALUES
    ('hourly', 'H'), ('hourly', 'P'), ('daily', 'D'), ('daily', 'H'), ('daily', 'P'),
    ('monthly', 'M'), ('monthly', 'D'), ('monthly', 'H'), ('monthly', 'P'),
    ('hourly_obs', 'H'), ('daily_obs', 'D'), ('daily_obs', 'H'), ('monthly_obs', 'M'), ('monthly_obs', 'D'),
    ('monthly_obs', 'H'))
SELECT DISTINCT pm.product, s.id, s.tz
FROM pm JOIN inventory i ON i.mode = pm.mode JOIN stations s ON s.id = i.station
