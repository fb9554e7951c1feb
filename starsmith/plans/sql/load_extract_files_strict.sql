-- The ledger of delivered files, of which only the flawless are stored.
SELECT source_table, file_name, count(*) FILTER (line_no != 1) AS data_lines,
       count(reason) AS rejected_lines, min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       if(rejected_lines = 0, 'loaded', 'refused') AS status,
       if(rejected_lines = 0, data_lines, 0) AS rows_stored
FROM extract_lines
LEFT JOIN $quarantine_extract_lines USING (source_table, file_name, line_no)
GROUP BY source_table, file_name
