-- Record high, record low and wettest day per station of the daily product (earliest date on ties).
SELECT station,
       max(tmax) AS max_tmax, arg_min(date, (-tmax * 10)::BIGINT * 10000000 + (date - DATE '1970-01-01')) FILTER (WHERE tmax IS NOT NULL) AS max_tmax_date,
       min(tmin) AS min_tmin, arg_min(date, (tmin * 10)::BIGINT * 10000000 + (date - DATE '1970-01-01')) FILTER (WHERE tmin IS NOT NULL) AS min_tmin_date,
       max(prcp) AS max_prcp, arg_min(date, (-prcp * 10)::BIGINT * 10000000 + (date - DATE '1970-01-01')) FILTER (WHERE prcp IS NOT NULL) AS max_prcp_date
FROM ({{fused_daily}}) GROUP BY station
