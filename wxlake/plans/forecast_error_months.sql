-- Monthly model-minus-observation temperature error per station over hours with both.
WITH m AS (SELECT station, date_trunc('hour', time) AS h, arg_min(temp, time) AS fc FROM hourly_model
           WHERE temp IS NOT NULL GROUP BY station, date_trunc('hour', time)),
o AS (SELECT station, date_trunc('hour', time) AS h, arg_min(temp, time) AS obs FROM hourly_national
      WHERE temp IS NOT NULL GROUP BY station, date_trunc('hour', time))
SELECT station, year(h)::INTEGER AS year, month(h)::INTEGER AS month, count(*)::BIGINT AS pairs,
       avg((fc - obs)::DOUBLE) AS bias, avg(abs((fc - obs)::DOUBLE)) AS mae
FROM m JOIN o USING (station, h) GROUP BY station, year(h), month(h)
