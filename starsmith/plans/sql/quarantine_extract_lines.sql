-- The bad delivered lines.
SELECT file_name, line_no, source_table, line_text, reason, bad_column
FROM $parsed_lines
WHERE reason IS NOT NULL
