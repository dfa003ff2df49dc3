WITH text_entries AS (
  SELECT CAST(trim(p[1], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS src, unnest(string_split(p[2], ',')) AS e
  FROM (SELECT string_split(line, chr(9)) AS p FROM adjacency_lines)
  WHERE len(p) = 2 AND regexp_full_match(trim(p[1], ' ' || chr(9) || chr(13) || chr(10)), '[0-9]+')
),
edges AS (
  SELECT DISTINCT src, CAST(trim(e, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS dst
  FROM text_entries
  WHERE regexp_full_match(trim(e, ' ' || chr(9) || chr(13) || chr(10)), '[0-9]+') AND CAST(trim(e, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) <> src
)
SELECT src AS user_id, list_sort(list(dst)) AS friends FROM edges GROUP BY src
