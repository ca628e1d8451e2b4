WITH latest AS (
    SELECT line_no, line, string_split(line, chr(9)) AS f
    FROM catalogue_lines
    WHERE dump_file = (
        SELECT max(dump_file) FROM catalogue_lines
        WHERE regexp_full_match(dump_file, 'catalogue_dump_\d{4}-\d{2}-\d{2}\.txt(\.gz)?')
    )
)
SELECT line_no, line,
       CASE WHEN len(f) < 5 THEN 'too_few_fields' ELSE 'bad_json' END AS reason
FROM latest
WHERE len(f) < 5
   OR NOT coalesce(json_valid(f[5]), false)
   OR coalesce(CASE WHEN json_valid(f[5]) THEN json_type(f[5]) END, '') <> 'OBJECT'
   OR json_extract_string(f[5], '$.type.key') IS NULL
