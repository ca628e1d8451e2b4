SELECT CAST(row_number() OVER (ORDER BY first_pos) - 1 AS BIGINT) AS subject_id,
       subject AS subject_name,
       TIMESTAMP '2026-01-01 00:00:00' AS modified_at
FROM (SELECT subject, min(pos) AS first_pos FROM subject_themes GROUP BY subject)
