WITH t AS (
    SELECT line_no,
           trim(regexp_replace(regexp_replace(trim(line), '^[\[,]', ''), '\]$', '')) AS j
    FROM checkout_lines
), o AS (
    SELECT j, starts_with(j, '{') AND coalesce(CASE WHEN json_valid(j) THEN json_type(j) END = 'OBJECT', false) AS ok
    FROM t
), p AS (
    SELECT CASE WHEN ok THEN json_extract_string(j, '$.materialtype') END AS mt,
           CASE WHEN ok THEN json_extract_string(j, '$.checkoutmonth') END AS m,
           CASE WHEN ok THEN json_extract_string(j, '$.checkoutyear') END AS y,
           CASE WHEN ok THEN json_extract_string(j, '$.checkouts') END AS c,
           CASE WHEN ok THEN json_extract_string(j, '$.isbn') END AS isbn
    FROM o
    WHERE ok
), v AS (
    SELECT CASE WHEN upper(mt) = 'BOOK, ER' THEN 'BOOK' ELSE upper(mt) END AS medium,
           CASE WHEN regexp_full_match(m, '[+-]?\d{1,9}') THEN CAST(m AS INTEGER) END AS month,
           CASE WHEN regexp_full_match(y, '[+-]?\d{1,9}') THEN CAST(y AS INTEGER) END AS year,
           CASE WHEN regexp_full_match(c, '[+-]?\d{1,9}') THEN CAST(c AS INTEGER) END AS cnt
    FROM p
    WHERE isbn IS NOT NULL AND upper(mt) IN ('BOOK', 'BOOK, ER', 'AUDIOBOOK', 'EBOOK')
)
SELECT year, month, medium, count(*) AS n_rows, CAST(sum(cnt) AS BIGINT) AS total_checkouts
FROM v
WHERE month BETWEEN 1 AND 12 AND year IS NOT NULL AND cnt > 0
GROUP BY year, month, medium
