-- Statistics of every raw column. Dates and timestamps sort like their text; integers do not.
WITH frequencies AS (
    SELECT table_name, column_name, is_text, number, text, count(present) AS n,
           if(is_text, text, string_split(text, '.')[1]) AS shown
    FROM $raw_cells
    GROUP BY table_name, column_name, is_text, number, text
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_count,
       count(text) AS distinct_count,
       any_value(shown ORDER BY number, text) AS min_value,
       any_value(shown ORDER BY number DESC, text DESC) AS max_value,
       any_value(shown ORDER BY n DESC, number, text) AS top_value,
       coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count,
       if(is_text, coalesce(sum(n) FILTER (trim(text, ' ') = ''), 0), NULL)::BIGINT AS blank_count,
       if(is_text, coalesce(sum(n) FILTER (length(text) > 50), 0), NULL)::BIGINT AS overlong_count
FROM frequencies
GROUP BY table_name, column_name, is_text
