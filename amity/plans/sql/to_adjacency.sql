WITH edges AS (
  SELECT DISTINCT src, dst FROM friend_edges WHERE dst IS NOT NULL AND src <> dst
)
SELECT src AS user_id, list_sort(list(dst)) AS friends FROM edges GROUP BY src
