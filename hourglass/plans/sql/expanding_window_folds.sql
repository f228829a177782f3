-- Five expanding-window folds over each station's training rows.
WITH d AS (SELECT DISTINCT * FROM daily_records),
n AS (SELECT station_id, dteday, row_number() OVER (PARTITION BY station_id ORDER BY dteday) AS rn,
             count(*) OVER (PARTITION BY station_id) AS n FROM d),
tr AS (SELECT station_id, dteday, rn, n - CAST(floor(n * 0.2) AS BIGINT) AS m FROM n
       WHERE rn <= n - floor(n * 0.2)),
f AS (SELECT tr.*, CAST(floor(m / 6) AS BIGINT) AS t, j FROM tr, (SELECT unnest(range(5)) AS j))
SELECT station_id, CAST(j AS INTEGER) AS fold, dteday,
       CASE WHEN rn <= m - (5 - j) * t THEN 'train' ELSE 'validate' END AS role
FROM f WHERE t > 0 AND rn <= m - (5 - j) * t + t
