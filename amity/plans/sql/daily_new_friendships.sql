WITH u AS (
  SELECT least(src, dst) AS lo, greatest(src, dst) AS hi, recorded_at, loaded_at,
         CAST(timezone('UTC', recorded_at) AS DATE) AS day
  FROM friend_edges WHERE dst IS NOT NULL AND src <> dst
),
c AS (
  SELECT *, loaded_at < timezone('UTC', CAST(day AS TIMESTAMP)) + INTERVAL 3 DAY AS counted FROM u
),
firsts AS (
  SELECT CAST(timezone('UTC', min(recorded_at)) AS DATE) AS day FROM c WHERE counted GROUP BY lo, hi
),
new_per_day AS (SELECT day, count(*) AS n FROM firsts GROUP BY day)
SELECT d.day, coalesce(n.n, 0) AS new_pairs, d.late_rows
FROM (SELECT day, count(*) FILTER (WHERE NOT counted) AS late_rows FROM c GROUP BY day) d
LEFT JOIN new_per_day n ON n.day = d.day
