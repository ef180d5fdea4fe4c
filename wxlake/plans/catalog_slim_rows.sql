-- Flat catalogue of stations with any coverage.
WITH inv AS (
    SELECT station,
           min(CASE WHEN mode = 'P' THEN "start" END) AS p_s, max(CASE WHEN mode = 'P' THEN "end" END) AS p_e,
           min(CASE WHEN mode = 'H' THEN "start" END) AS h_s, max(CASE WHEN mode = 'H' THEN "end" END) AS h_e,
           min(CASE WHEN mode = 'D' THEN "start" END) AS d_s, max(CASE WHEN mode = 'D' THEN "end" END) AS d_e,
           min(CASE WHEN mode = 'M' THEN "start" END) AS m_s, max(CASE WHEN mode = 'M' THEN "end" END) AS m_e,
           min(CASE WHEN mode = 'N' THEN "start" END) AS n_s, max(CASE WHEN mode = 'N' THEN "end" END) AS n_e
    FROM inventory GROUP BY station
)
SELECT s.id, s.name, s.country, s.region, s.wmo, s.icao, s.latitude, s.longitude, s.altitude, s.tz AS timezone,
       i.h_s AS hourly_start, i.h_e AS hourly_end, i.d_s AS daily_start, i.d_e AS daily_end,
       year(i.m_s)::INTEGER AS monthly_start, year(i.m_e)::INTEGER AS monthly_end
FROM stations s JOIN inv i ON i.station = s.id
WHERE coalesce(i.p_e, i.h_e, i.d_e, i.m_e, i.n_e) IS NOT NULL
