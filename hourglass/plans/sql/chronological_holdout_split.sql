-- Rows numbered by date per station; the last floor(n/5) are test.
WITH d AS (SELECT DISTINCT * FROM daily_records),
n AS (SELECT station_id, dteday, row_number() OVER (PARTITION BY station_id ORDER BY dteday) AS rn,
             count(*) OVER (PARTITION BY station_id) AS n FROM d)
SELECT station_id, dteday, CAST(rn AS BIGINT) AS row_number,
       CASE WHEN rn > n - floor(n * 0.2) THEN 'test' ELSE 'train' END AS split
FROM n
