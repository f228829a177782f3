-- Summary of each numeric daily column over its non-null values.
WITH d AS (SELECT DISTINCT * FROM daily_records),
v AS (UNPIVOT (SELECT temp, atemp, hum, windspeed, CAST(casual AS DOUBLE) AS casual, CAST(registered AS DOUBLE) AS registered,
                      CAST(cnt AS DOUBLE) AS cnt, CAST(weathersit AS DOUBLE) AS weathersit FROM d)
      ON temp, atemp, hum, windspeed, casual, registered, cnt, weathersit INTO NAME column_name VALUE value)
SELECT column_name,
       CASE column_name WHEN 'casual' THEN 'bigint' WHEN 'registered' THEN 'bigint' WHEN 'cnt' THEN 'bigint'
                        WHEN 'weathersit' THEN 'int' ELSE 'double' END AS data_type,
       count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value, count(DISTINCT value) AS n_distinct
FROM v GROUP BY column_name
