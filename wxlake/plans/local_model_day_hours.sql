-- Model hours on every station-local calendar day: the UTC time converted
-- with the station's zone gives the date; stations without a zone give none.
SELECT m.station, ((m.time AT TIME ZONE 'UTC') AT TIME ZONE s.tz)::DATE AS date, m.time,
       m.temp, m.prcp, m.wspd, m.pres
FROM hourly_model m JOIN stations s ON s.id = m.station
WHERE s.tz IS NOT NULL
