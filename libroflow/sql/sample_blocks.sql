SELECT line_no, dump_file, line
FROM catalogue_lines
WHERE dump_file = (
    SELECT max(dump_file) FROM catalogue_lines
    WHERE regexp_full_match(dump_file, 'catalogue_dump_\d{4}-\d{2}-\d{2}\.txt(\.gz)?')
)
