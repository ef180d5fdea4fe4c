-- Fused hours per station, UTC month and condition code (whole history).
SELECT station, year(date)::INTEGER AS year, month(date)::INTEGER AS month, coco, count(*)::BIGINT AS hours
FROM ({{fused_hourly_all}}) WHERE coco IS NOT NULL GROUP BY station, year(date), month(date), coco
