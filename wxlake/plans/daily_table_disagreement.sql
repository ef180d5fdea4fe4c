-- Station-days where both daily tables report a measure with different values.
WITH n AS (SELECT DISTINCT * FROM daily_national), g AS (SELECT DISTINCT * FROM daily_ghcn),
j AS (SELECT * FROM n JOIN g USING (station, date)),
l AS (
    SELECT station, date, 'tavg' AS measure, n.tavg::DOUBLE AS national, g.tavg::DOUBLE AS ghcn FROM n JOIN g USING (station, date)
    UNION ALL SELECT station, date, 'tmin', n.tmin, g.tmin FROM n JOIN g USING (station, date)
    UNION ALL SELECT station, date, 'tmax', n.tmax, g.tmax FROM n JOIN g USING (station, date)
    UNION ALL SELECT station, date, 'prcp', n.prcp, g.prcp FROM n JOIN g USING (station, date)
    UNION ALL SELECT station, date, 'snow', n.snow, g.snow FROM n JOIN g USING (station, date)
    UNION ALL SELECT station, date, 'wspd', n.wspd, g.wspd FROM n JOIN g USING (station, date)
    UNION ALL SELECT station, date, 'wpgt', n.wpgt, g.wpgt FROM n JOIN g USING (station, date)
    UNION ALL SELECT station, date, 'tsun', n.tsun, g.tsun FROM n JOIN g USING (station, date)
    UNION ALL SELECT station, date, 'cldc', n.cldc, g.cldc FROM n JOIN g USING (station, date)
)
SELECT station, date, measure, national, ghcn, national - ghcn AS diff
FROM l WHERE national IS NOT NULL AND ghcn IS NOT NULL AND national <> ghcn
