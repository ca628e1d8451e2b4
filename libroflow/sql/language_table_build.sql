WITH latest AS (
    SELECT lang_code, arg_max(speakers, pos) AS speakers FROM language_speakers GROUP BY lang_code
)
SELECT l.lang_code AS language_id, l.lang_name, CAST(coalesce(s.speakers, 0) AS BIGINT) AS speakers,
       TIMESTAMP '2026-01-01 00:00:00' AS modified_at
FROM language_list l LEFT JOIN latest s USING (lang_code)
