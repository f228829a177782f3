-- Daily mean temperatures in twenty equal-width bins, empty bins included.
WITH d AS (SELECT temp FROM (SELECT DISTINCT * FROM daily_records) WHERE temp IS NOT NULL),
r AS (SELECT min(temp) AS lo, max(temp) AS hi, (max(temp) - min(temp)) / 20 AS w FROM d),
b AS (SELECT CASE WHEN r.w = 0 THEN 1 ELSE least(CAST(floor((temp - r.lo) / r.w) AS INTEGER) + 1, 20) END AS bin FROM d, r),
bins AS (SELECT CAST(unnest(range(1, 21)) AS INTEGER) AS bin)
SELECT bins.bin, r.lo + (bins.bin - 1) * r.w AS lower, r.lo + bins.bin * r.w AS upper,
       (SELECT count(*) FROM b WHERE b.bin = bins.bin) AS n_days
FROM bins, r
