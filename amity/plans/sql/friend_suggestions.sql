WITH edges AS (
  SELECT DISTINCT src, dst FROM friend_edges WHERE dst IS NOT NULL AND src <> dst
),
links AS (
  SELECT x.src AS u, x.dst AS v
  FROM edges x JOIN edges y ON x.src = y.dst AND x.dst = y.src
),
shared AS (
  SELECT a.u, b.u AS v, count(*) AS n
  FROM links a JOIN links b ON a.v = b.v AND a.u <> b.u
  GROUP BY a.u, b.u
),
ranked AS (
  SELECT u, v, n, row_number() OVER (PARTITION BY u ORDER BY n DESC, v) AS r
  FROM shared s
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.src = s.u AND e.dst = s.v)
    AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.src = s.v AND e.dst = s.u)
)
SELECT u AS user_id, CAST(r AS INTEGER) AS rank, v AS suggested_id, n AS n_shared
FROM ranked WHERE r <= 10
