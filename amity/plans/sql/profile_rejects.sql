SELECT line_id, file_name, line_no, reason FROM (
  SELECT line_id, file_name, line_no,
         CASE WHEN trim(line, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'blank'
              WHEN len(string_split(line, ',')) <> 10 THEN 'field_count'
              WHEN NOT regexp_full_match(trim(string_split(line, ',')[1], ' ' || chr(9) || chr(13) || chr(10)), '[0-9]+') THEN 'bad_user' END AS reason
  FROM profile_lines
) WHERE reason IS NOT NULL
