WITH edges_all AS (
  SELECT DISTINCT src, dst FROM friend_edges WHERE dst IS NOT NULL AND src <> dst 
),
pairs_all AS (
  SELECT x.src AS user_a, x.dst AS user_b FROM edges_all x JOIN edges_all y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst
),
common_all AS (
  SELECT p.user_a, p.user_b,
         coalesce(list_sort(list(x.dst) FILTER (WHERE x.dst IS NOT NULL)), []::BIGINT[]) AS common
  FROM pairs_all p
  LEFT JOIN (edges_all x JOIN edges_all y ON y.dst = x.dst) ON x.src = p.user_a AND y.src = p.user_b
  GROUP BY p.user_a, p.user_b
),
edges_old AS (
  SELECT DISTINCT src, dst FROM friend_edges WHERE dst IS NOT NULL AND src <> dst AND loaded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
),
pairs_old AS (
  SELECT x.src AS user_a, x.dst AS user_b FROM edges_old x JOIN edges_old y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst
),
common_old AS (
  SELECT p.user_a, p.user_b,
         coalesce(list_sort(list(x.dst) FILTER (WHERE x.dst IS NOT NULL)), []::BIGINT[]) AS common
  FROM pairs_old p
  LEFT JOIN (edges_old x JOIN edges_old y ON y.dst = x.dst) ON x.src = p.user_a AND y.src = p.user_b
  GROUP BY p.user_a, p.user_b
)
SELECT a.user_a, a.user_b, a.common
FROM common_all a LEFT JOIN common_old o ON o.user_a = a.user_a AND o.user_b = a.user_b
WHERE o.common IS NULL OR o.common <> a.common
