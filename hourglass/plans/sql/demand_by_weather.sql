-- Daily rentals by level of season, month, weekday and weather state.
WITH d AS (SELECT DISTINCT * FROM daily_records),
v AS (
  SELECT 'season' AS feature, season AS level, cnt FROM d
  UNION ALL SELECT 'mnth', mnth, cnt FROM d
  UNION ALL SELECT 'weekday', weekday, cnt FROM d
  UNION ALL SELECT 'weathersit', weathersit, cnt FROM d
)
SELECT feature, CAST(level AS INTEGER) AS level, count(*) AS n_days, avg(cnt) AS mean_cnt,
       quantile_cont(cnt, 0.5) AS median_cnt, min(cnt) AS min_cnt, max(cnt) AS max_cnt
FROM v GROUP BY ALL
