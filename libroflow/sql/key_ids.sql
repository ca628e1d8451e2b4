WITH latest AS (
    SELECT line_no, string_split(line, chr(9)) AS f
    FROM catalogue_lines
    WHERE dump_file = (
        SELECT max(dump_file) FROM catalogue_lines
        WHERE regexp_full_match(dump_file, 'catalogue_dump_\d{4}-\d{2}-\d{2}\.txt(\.gz)?')
    )
), checked AS (
    SELECT line_no, f[5] AS j,
           len(f) >= 5 AND coalesce(CASE WHEN json_valid(f[5]) THEN json_type(f[5]) END = 'OBJECT', false) AS obj
    FROM latest
), typed AS (
    SELECT line_no, j, CASE WHEN obj THEN json_extract_string(j, '$.type.key') END AS type_key
    FROM checked
), recs AS (
    SELECT line_no,
           regexp_extract(type_key, '[^/]*$') AS rt,
           regexp_replace(json_extract_string(j, '$.key'), '[\r\n]', ' ', 'g') AS k,
           json_extract_string(j, '$.works[0].key') AS wk
    FROM typed
    WHERE type_key IS NOT NULL
), occ AS (
    SELECT 'work' AS kind, coalesce(wk, k) AS source_key, line_no FROM recs WHERE rt = 'edition'
    UNION ALL
    SELECT 'work' AS kind, k AS source_key, line_no FROM recs WHERE rt = 'work'
    UNION ALL
    SELECT 'author' AS kind, k AS source_key, line_no FROM recs WHERE rt = 'author'
), firsts AS (
    SELECT kind, source_key, min(line_no) AS first_line_no
    FROM occ WHERE source_key IS NOT NULL
    GROUP BY kind, source_key
)
SELECT kind, source_key,
       CAST(row_number() OVER (PARTITION BY kind ORDER BY first_line_no) AS BIGINT) AS id,
       first_line_no
FROM firsts
