WITH t AS (
    SELECT line_no,
           trim(regexp_replace(regexp_replace(trim(line), '^[\[,]', ''), '\]$', '')) AS j
    FROM checkout_lines
), o AS (
    SELECT line_no, j,
           starts_with(j, '{') AND coalesce(CASE WHEN json_valid(j) THEN json_type(j) END = 'OBJECT', false) AS ok
    FROM t
), p AS (
    SELECT line_no, ok,
           CASE WHEN ok THEN json_extract_string(j, '$.checkoutmonth') END AS m,
           CASE WHEN ok THEN json_extract_string(j, '$.checkoutyear') END AS y,
           CASE WHEN ok THEN json_extract_string(j, '$.checkouts') END AS c
    FROM o
), v AS (
    SELECT line_no, ok,
           CASE WHEN regexp_full_match(m, '[+-]?\d{1,9}') THEN CAST(m AS INTEGER) END AS month,
           CASE WHEN regexp_full_match(y, '[+-]?\d{1,9}') THEN CAST(y AS INTEGER) END AS year,
           CASE WHEN regexp_full_match(c, '[+-]?\d{1,9}') THEN CAST(c AS INTEGER) END AS cnt
    FROM p
)
SELECT line_no,
       CASE WHEN NOT coalesce(ok, false) THEN 'bad_json'
            WHEN month IS NULL OR month < 1 OR month > 12 THEN 'bad_month'
            WHEN year IS NULL THEN 'bad_year'
            ELSE 'bad_count' END AS reason
FROM v
WHERE NOT coalesce(ok, false) OR month IS NULL OR month < 1 OR month > 12 OR year IS NULL
   OR cnt IS NULL OR cnt <= 0
