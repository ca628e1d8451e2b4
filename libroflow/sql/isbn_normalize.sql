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
), editions AS (
    SELECT line_no, j FROM checked
    WHERE obj AND regexp_extract(json_extract_string(j, '$.type.key'), '[^/]*$') = 'edition'
), lists AS (
    SELECT line_no,
           CASE WHEN coalesce(json_array_length(j, '$.isbn_13'), 0) > 0
                THEN json_transform(json_extract(j, '$.isbn_13'), '["VARCHAR"]')
                ELSE json_transform(json_extract(j, '$.isbn_10'), '["VARCHAR"]') END AS src
    FROM editions
), kept AS (
    SELECT line_no,
           list_filter(
               list_transform(src, lambda x: {'raw': x, 'cleaned': regexp_replace(x, '[- ]', '', 'g')}),
               lambda p: regexp_full_match(p.cleaned, '\d{13}|\d{9}[\dXx]')
           ) AS c
    FROM lists
), exploded AS (
    SELECT line_no, generate_subscripts(c, 1) - 1 AS position, unnest(c) AS p FROM kept
), parts AS (
    SELECT line_no, position, p.raw AS raw, p.cleaned AS cleaned,
           '978' || substr(p.cleaned, 1, 9) AS body
    FROM exploded
)
SELECT line_no,
       CAST(position AS INTEGER) AS position,
       raw,
       CASE WHEN length(cleaned) = 13 THEN cleaned
            ELSE body || CAST((10 - list_sum(list_transform(range(1, 13),
                     lambda i: CAST(substr(body, i, 1) AS INTEGER) * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END)) % 10) % 10 AS VARCHAR)
       END AS isbn,
       CASE WHEN length(cleaned) = 13
            THEN list_sum(list_transform(range(1, 14),
                     lambda i: CAST(substr(cleaned, i, 1) AS INTEGER) * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END)) % 10 = 0
            ELSE (list_sum(list_transform(range(1, 10), lambda i: CAST(substr(cleaned, i, 1) AS INTEGER) * (11 - i)))
                  + CASE WHEN upper(substr(cleaned, 10, 1)) = 'X' THEN 10 ELSE CAST(substr(cleaned, 10, 1) AS INTEGER) END) % 11 = 0
       END AS checksum_valid,
       position = 0 AS is_primary
FROM parts
