WITH b AS (
    SELECT gender, first_name, last_name,
           lower(regexp_replace(first_name || '_' || last_name, '\s', '', 'g')) AS base
    FROM reader_names
), n AS (
    SELECT *, row_number() OVER (PARTITION BY base ORDER BY first_name, last_name, gender) AS rn FROM b
)
SELECT base || CASE WHEN rn > 1 THEN CAST(rn - 2 AS VARCHAR) ELSE '' END || '@example.org' AS email,
       gender, first_name, last_name
FROM n
