WITH edges AS (
  SELECT DISTINCT src, dst FROM friend_edges WHERE dst IS NOT NULL AND src <> dst
),
pairs AS (
  SELECT x.src AS user_a, x.dst AS user_b
  FROM edges x JOIN edges y ON x.src = y.dst AND x.dst = y.src
  WHERE x.src < x.dst
),
links AS (
  SELECT user_a AS u, user_b AS v FROM pairs UNION ALL SELECT user_b, user_a FROM pairs
)
SELECT friend_count, count(*) AS n_users
FROM (SELECT u AS user_id, count(*) AS friend_count FROM links GROUP BY u) GROUP BY friend_count
