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
split_lines AS (
  SELECT line_id, file_name, line_no, loaded_at, string_split(line, ',') AS f FROM profile_lines
),
parsed AS (
  SELECT line_id, file_name, line_no, loaded_at,
         CAST(trim(f[1], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS user_id,
         f[2] AS name, f[3] AS field_2, f[4] AS street, f[5] AS city, f[6] AS state,
         f[7] AS field_6, f[8] AS field_7, f[9] AS field_8,
         CASE WHEN regexp_full_match(trim(f[10], ' ' || chr(9) || chr(13) || chr(10)), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   AND CAST(split_part(trim(f[10], ' ' || chr(9) || chr(13) || chr(10)), '/', 3) AS INTEGER) >= 1
              THEN CAST(try_strptime(trim(f[10], ' ' || chr(9) || chr(13) || chr(10)), '%m/%d/%Y') AS DATE) END AS dob
  FROM split_lines
  WHERE len(f) = 10 AND regexp_full_match(trim(f[1], ' ' || chr(9) || chr(13) || chr(10)), '[0-9]+')
),
cur AS (
  SELECT user_id, name, street, city, state, dob, loaded_at AS updated_at
  FROM parsed
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY loaded_at DESC, file_name DESC, line_no DESC) = 1
),
details AS (
  SELECT s.user_a, s.user_b,
         coalesce(list_sort(list({'user_id': c.user_id, 'name': c.name, 'city': c.city})
                  FILTER (WHERE c.user_id IS NOT NULL)), []) AS details
  FROM shared s LEFT JOIN cur c ON c.user_id = s.member
  GROUP BY s.user_a, s.user_b
)
SELECT user_a, user_b, details FROM details
