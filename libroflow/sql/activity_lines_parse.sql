WITH lines AS (
    SELECT 'rating' AS source, line_no, string_split(line, chr(9)) AS f FROM rating_lines
    UNION ALL
    SELECT 'reading_log' AS source, line_no, string_split(line, chr(9)) AS f FROM reading_log_lines
), p AS (
    SELECT source, line_no, CAST(len(f) AS INTEGER) AS n_fields,
           CASE len(f) WHEN 4 THEN f[1] WHEN 3 THEN f[1] END AS work_key,
           CASE WHEN len(f) = 4 AND f[2] <> '' THEN f[2] END AS edition_key,
           CASE len(f) WHEN 4 THEN f[3] WHEN 3 THEN f[2] END AS value,
           CASE len(f) WHEN 4 THEN f[4] WHEN 3 THEN f[3] END AS date_text
    FROM lines
)
SELECT source, line_no, n_fields, work_key, edition_key, value, date_text,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}')
            THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS date
FROM p
