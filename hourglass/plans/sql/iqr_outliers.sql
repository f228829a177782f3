-- Quartiles, Tukey fences and values outside them per station and measure.
WITH d AS (SELECT DISTINCT * FROM daily_records),
v AS (UNPIVOT (SELECT station_id, temp, atemp, hum, windspeed, CAST(casual AS DOUBLE) AS casual,
                      CAST(registered AS DOUBLE) AS registered, CAST(cnt AS DOUBLE) AS cnt FROM d)
      ON temp, atemp, hum, windspeed, casual, registered, cnt INTO NAME column_name VALUE value),
q AS (SELECT station_id, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
             min(value) AS min_value, max(value) AS max_value FROM v GROUP BY ALL)
SELECT q.station_id, q.column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       (SELECT count(*) FROM v WHERE v.station_id = q.station_id AND v.column_name = q.column_name
          AND (v.value < q1 - 1.5 * (q3 - q1) OR v.value > q3 + 1.5 * (q3 - q1))) AS n_outliers,
       min_value, max_value
FROM q
