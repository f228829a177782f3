-- Pearson correlation of every pair of weather measures and rentals.
WITH d AS (SELECT DISTINCT * FROM daily_records),
cols AS (SELECT * FROM (VALUES (1, 'temp'), (2, 'atemp'), (3, 'hum'), (4, 'windspeed'), (5, 'casual'),
                                (6, 'registered'), (7, 'cnt')) t(i, name)),
v AS (UNPIVOT (SELECT row_number() OVER () AS rid, temp, atemp, hum, windspeed, CAST(casual AS DOUBLE) AS casual,
                      CAST(registered AS DOUBLE) AS registered, CAST(cnt AS DOUBLE) AS cnt FROM d)
      ON temp, atemp, hum, windspeed, casual, registered, cnt INTO NAME name VALUE value),
p AS (SELECT a.name AS column_a, b.name AS column_b, va.value AS x, vb.value AS y
      FROM cols a JOIN cols b ON a.i < b.i
      JOIN v va ON va.name = a.name JOIN v vb ON vb.name = b.name AND vb.rid = va.rid)
SELECT column_a, column_b, count(*) AS n,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM p GROUP BY ALL
