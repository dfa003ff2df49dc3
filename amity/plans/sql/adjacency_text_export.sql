WITH edges AS (
  SELECT DISTINCT src, dst FROM friend_edges WHERE dst IS NOT NULL AND src <> dst
)
SELECT src AS user_id, CAST(src AS VARCHAR) || chr(9) || string_agg(CAST(dst AS VARCHAR), ',' ORDER BY dst) AS line
FROM edges GROUP BY src
