WITH text_entries AS (
  SELECT CAST(trim(p[1], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS src, unnest(string_split(p[2], ',')) AS e
  FROM (SELECT string_split(line, chr(9)) AS p FROM adjacency_lines)
  WHERE len(p) = 2 AND regexp_full_match(trim(p[1], ' ' || chr(9) || chr(13) || chr(10)), '[0-9]+')
),
edges AS (
  SELECT DISTINCT src, CAST(trim(e, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS dst
  FROM text_entries
  WHERE regexp_full_match(trim(e, ' ' || chr(9) || chr(13) || chr(10)), '[0-9]+') AND CAST(trim(e, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) <> src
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
common AS (
  SELECT p.user_a, p.user_b,
         coalesce(list_sort(list(s.member) FILTER (WHERE s.member IS NOT NULL)), []::BIGINT[]) AS common
  FROM pairs p LEFT JOIN shared s ON s.user_a = p.user_a AND s.user_b = p.user_b
  GROUP BY p.user_a, p.user_b
)
SELECT user_a, user_b, common FROM common
