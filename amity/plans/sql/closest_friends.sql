WITH edges AS (
  SELECT DISTINCT src, dst FROM friend_edges WHERE dst IS NOT NULL AND src <> dst
),
pairs AS (
  SELECT x.src AS user_a, x.dst AS user_b
  FROM edges x JOIN edges y ON x.src = y.dst AND x.dst = y.src
  WHERE x.src < x.dst
),
shared AS (
  SELECT p.user_a, p.user_b, x.dst AS member
  FROM pairs p
  JOIN edges x ON x.src = p.user_a
  JOIN edges y ON y.src = p.user_b AND y.dst = x.dst
),
counts AS (
  SELECT p.user_a, p.user_b, count(s.member) AS n_common
  FROM pairs p LEFT JOIN shared s ON s.user_a = p.user_a AND s.user_b = p.user_b
  GROUP BY p.user_a, p.user_b
)
, both_dirs AS (
  SELECT user_a AS user_id, user_b AS friend_id, n_common FROM counts
  UNION ALL SELECT user_b, user_a, n_common FROM counts
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, friend_id, n_common FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_common DESC, friend_id) AS rank FROM both_dirs
) WHERE rank <= 5
