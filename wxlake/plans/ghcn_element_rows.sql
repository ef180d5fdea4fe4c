-- GHCN daily records as distinct long rows (ghcn, date, element, raw value, flags).
WITH l AS (SELECT line FROM feed_lines WHERE feed = 'ghcn'),
d AS (
    SELECT substr(line, 1, 11) AS ghcn, substr(line, 12, 4) AS y, substr(line, 16, 2) AS m,
           substr(line, 18, 4) AS element, k, line,
           22 + 8 * (k - 1) AS pos
    FROM l, range(1, 32) t(k)
)
SELECT DISTINCT ghcn, try_strptime(y || '-' || m || '-' || lpad(k::VARCHAR, 2, '0'), '%Y-%m-%d')::DATE AS date,
       element, TRY_CAST(regexp_replace(substr(line, pos, 5), '\s', '', 'g') AS INTEGER) AS value,
       replace(rpad(substr(line, pos + 5, 3), 3, ' '), ' ', '_') AS flags
FROM d
WHERE length(line) >= pos + 4
  AND try_strptime(y || '-' || m || '-' || lpad(k::VARCHAR, 2, '0'), '%Y-%m-%d') IS NOT NULL
  AND TRY_CAST(regexp_replace(substr(line, pos, 5), '\s', '', 'g') AS INTEGER) IS NOT NULL
  AND TRY_CAST(regexp_replace(substr(line, pos, 5), '\s', '', 'g') AS INTEGER) <> -9999
