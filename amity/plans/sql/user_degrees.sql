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
, users AS (SELECT src AS user_id FROM edges UNION SELECT dst FROM edges)
SELECT u.user_id,
       (SELECT count(*) FROM edges e WHERE e.src = u.user_id) AS out_degree,
       (SELECT count(*) FROM edges e WHERE e.dst = u.user_id) AS in_degree,
       (SELECT count(*) FROM links l WHERE l.u = u.user_id) AS friend_count
FROM users u
