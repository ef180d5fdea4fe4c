-- Days of the daily product carrying each core measure, per station and month.
SELECT station, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
       day(last_day(min(date)))::INTEGER AS days_in_month,
       count(tavg)::INTEGER AS tavg_days, count(tmin)::INTEGER AS tmin_days, count(tmax)::INTEGER AS tmax_days,
       count(prcp)::INTEGER AS prcp_days,
       count(tavg) = day(last_day(min(date))) AND count(tmin) = day(last_day(min(date)))
         AND count(tmax) = day(last_day(min(date))) AND count(prcp) = day(last_day(min(date))) AS complete
FROM ({{fused_daily}}) GROUP BY station, year(date), month(date)
