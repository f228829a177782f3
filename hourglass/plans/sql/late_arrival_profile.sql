-- Per reading day: rows, rows more than a day late, their share and the longest delay in hours.
SELECT CAST(ts AS DATE) AS dteday, count(*) AS n_rows,
       CAST(sum(CASE WHEN epoch_us(received_at) - epoch_us(ts) > 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       sum(CASE WHEN epoch_us(received_at) - epoch_us(ts) > 86400000000 THEN 1 ELSE 0 END) / count(*) AS late_share,
       max(epoch_us(received_at) - epoch_us(ts)) / 3600000000.0 AS max_delay_hours
FROM hourly_readings WHERE ts IS NOT NULL GROUP BY 1
