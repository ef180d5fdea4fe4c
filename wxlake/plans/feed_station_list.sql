-- Stations each feed applies to, with the identifier the feed uses.
SELECT 'mosmix' AS feed, id, mosmix AS identifier FROM stations WHERE mosmix IS NOT NULL
UNION ALL SELECT 'metar', id, icao FROM stations WHERE icao IS NOT NULL
UNION ALL SELECT 'nws', id, icao FROM stations WHERE country = 'US' AND icao IS NOT NULL
UNION ALL SELECT 'eccc', id, national_id FROM stations WHERE country = 'CA' AND national_id IS NOT NULL
