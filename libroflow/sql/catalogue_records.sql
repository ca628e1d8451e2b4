WITH latest AS (
    SELECT line_no, string_split(line, chr(9)) AS f
    FROM catalogue_lines
    WHERE dump_file = (
        SELECT max(dump_file) FROM catalogue_lines
        WHERE regexp_full_match(dump_file, 'catalogue_dump_\d{4}-\d{2}-\d{2}\.txt(\.gz)?')
    )
), checked AS (
    SELECT line_no, f, f[5] AS j,
           len(f) >= 5 AND coalesce(CASE WHEN json_valid(f[5]) THEN json_type(f[5]) END = 'OBJECT', false) AS obj
    FROM latest
), typed AS (
    SELECT line_no, f, j, CASE WHEN obj THEN json_extract_string(j, '$.type.key') END AS type_key
    FROM checked
)
SELECT line_no,
       regexp_extract(type_key, '[^/]*$') AS record_type,
       regexp_replace(CASE WHEN type_key IS NOT NULL THEN json_extract_string(j, '$.key') END, '[\r\n]', ' ', 'g') AS record_key,
       regexp_replace(CASE WHEN type_key IS NOT NULL THEN json_extract_string(j, '$.title') END, '[\r\n]', ' ', 'g') AS title,
       CAST(len(f) AS INTEGER) AS n_fields
FROM typed
WHERE type_key IS NOT NULL
