-- Zero or missing humidity interpolated by position along each station's days.
WITH d AS (SELECT DISTINCT * FROM daily_records),
p AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY dteday) AS pos,
             (hum IS NULL OR hum = 0) AS miss FROM d),
k AS (SELECT *,
        last_value(CASE WHEN NOT miss THEN hum END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS va,
        last_value(CASE WHEN NOT miss THEN pos END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pa,
        first_value(CASE WHEN NOT miss THEN hum END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS vb,
        first_value(CASE WHEN NOT miss THEN pos END IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY pos
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS pb
      FROM p)
SELECT station_id, dteday, season, yr, mnth, holiday, weekday, workingday, weathersit, temp, atemp,
       CASE WHEN NOT miss THEN hum WHEN va IS NULL THEN NULL WHEN vb IS NULL THEN va
            ELSE va + (vb - va) * (pos - pa) / (pb - pa) END AS hum,
       windspeed, casual, registered, cnt, miss AS hum_was_missing
FROM k
