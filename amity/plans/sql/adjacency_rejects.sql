WITH l AS (
  SELECT line_id, file_name, line_no, line, string_split(line, chr(9)) AS p FROM adjacency_lines
),
ok AS (
  SELECT l.line_id FROM l, unnest(string_split(p[2], ',')) AS t(e)
  WHERE len(p) = 2 AND regexp_full_match(trim(p[1], ' ' || chr(9) || chr(13) || chr(10)), '[0-9]+')
    AND regexp_full_match(trim(e, ' ' || chr(9) || chr(13) || chr(10)), '[0-9]+') AND CAST(trim(e, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) <> CAST(trim(p[1], ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT)
)
SELECT line_id, file_name, line_no,
       CASE WHEN trim(line, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'blank'
            WHEN len(p) >= 3 THEN 'too_many_fields'
            WHEN NOT regexp_full_match(trim(p[1], ' ' || chr(9) || chr(13) || chr(10)), '[0-9]+') THEN 'bad_user'
            ELSE 'no_friends' END AS reason
FROM l WHERE line_id NOT IN (SELECT line_id FROM ok)
