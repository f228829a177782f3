-- Crosstab of month and season; whether each month, and all months, map to one season.
WITH d AS (SELECT DISTINCT * FROM daily_records),
c AS (SELECT mnth, season, count(*) AS n_days FROM d GROUP BY ALL),
s AS (SELECT mnth, count(*) = 1 AS single_season FROM c GROUP BY mnth)
SELECT c.mnth, c.season, c.n_days, s.single_season, (SELECT bool_and(single_season) FROM s) AS determined
FROM c JOIN s ON c.mnth IS NOT DISTINCT FROM s.mnth
