WITH t AS (
    SELECT line_no,
           trim(regexp_replace(regexp_replace(trim(line), '^[\[,]', ''), '\]$', '')) AS j
    FROM checkout_lines
), o AS (
    SELECT line_no, j,
           starts_with(j, '{') AND coalesce(CASE WHEN json_valid(j) THEN json_type(j) END = 'OBJECT', false) AS ok
    FROM t
)
SELECT line_no,
       CASE WHEN ok THEN json_extract_string(j, '$.materialtype') END AS materialtype,
       CASE WHEN ok THEN json_extract_string(j, '$.checkoutyear') END AS checkoutyear,
       CASE WHEN ok THEN json_extract_string(j, '$.checkoutmonth') END AS checkoutmonth,
       CASE WHEN ok THEN json_extract_string(j, '$.checkouts') END AS checkouts,
       CASE WHEN ok THEN json_extract_string(j, '$.title') END AS title,
       CASE WHEN ok THEN json_extract_string(j, '$.isbn') END AS isbn
FROM o
WHERE ok
