-- Provider identifiers per station; a leading byte-order mark and surrounding blanks are removed.
WITH ids AS (
    SELECT id, 'national' AS kind, national_id AS value FROM stations
    UNION ALL SELECT id, 'wmo', wmo FROM stations
    UNION ALL SELECT id, 'icao', icao FROM stations
    UNION ALL SELECT id, 'iata', iata FROM stations
    UNION ALL SELECT id, 'ghcn', ghcn FROM stations
    UNION ALL SELECT id, 'wban', wban FROM stations
    UNION ALL SELECT id, 'usaf', usaf FROM stations
    UNION ALL SELECT id, 'mosmix', mosmix FROM stations
)
SELECT id AS station, kind, trim(regexp_replace(trim(value), '^' || chr(65279), '')) AS value
FROM ids WHERE value IS NOT NULL
