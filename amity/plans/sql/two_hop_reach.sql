WITH edges AS (
  SELECT DISTINCT src, dst FROM friend_edges WHERE dst IS NOT NULL AND src <> dst
),
links AS (
  SELECT x.src AS u, x.dst AS v
  FROM edges x JOIN edges y ON x.src = y.dst AND x.dst = y.src
),
deg AS (SELECT u, count(*) AS n_friends FROM links GROUP BY u),
reach AS (
  SELECT u, count(DISTINCT w) AS n_reach FROM (
    SELECT u, v AS w FROM links
    UNION ALL
    SELECT l1.u, l2.v FROM links l1 JOIN links l2 ON l2.u = l1.v WHERE l2.v <> l1.u
  ) GROUP BY u
)
SELECT d.u AS user_id, d.n_friends, r.n_reach FROM deg d JOIN reach r ON r.u = d.u
