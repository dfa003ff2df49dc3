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
),
tri AS (
  SELECT l1.u AS user_id, count(*) / 2 AS triangles
  FROM links l1 JOIN links l2 ON l1.u = l2.u AND l1.v <> l2.v
  JOIN links l3 ON l3.u = l1.v AND l3.v = l2.v
  GROUP BY l1.u
),
deg AS (SELECT u AS user_id, count(*) AS degree FROM links GROUP BY u),
uc AS (
  SELECT d.user_id, d.degree, CAST(coalesce(t.triangles, 0) AS BIGINT) AS triangles,
         CASE WHEN d.degree >= 2 THEN coalesce(t.triangles, 0) / (d.degree * (d.degree - 1) / 2.0) END AS clustering
  FROM deg d LEFT JOIN tri t ON t.user_id = d.user_id
)
SELECT count(*) AS n_users, CAST(sum(degree) / 2 AS BIGINT) AS n_pairs, CAST(sum(triangles) / 3 AS BIGINT) AS n_triangles,
       CASE WHEN sum(degree * (degree - 1) / 2.0) > 0 THEN sum(triangles) / sum(degree * (degree - 1) / 2.0) END AS transitivity,
       avg(clustering) AS avg_clustering
FROM uc
