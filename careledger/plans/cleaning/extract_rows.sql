-- The data rows of the extracts, with their month where they have a real one.
SELECT number AS extract_id, label AS kind, line_no, cells,
    trim(cells[CASE label WHEN 'roster' THEN 'dt_comp' ELSE 'COMPETÊNCIA' END], ' ') AS month_text,
    CASE WHEN regexp_full_match(month_text, '\d\d?/\d{4}') AND month_text NOT LIKE '%/0000'
        THEN try_strptime(month_text, '%m/%Y')::DATE END AS competencia
FROM ${csv_rows}
WHERE source = 'extract'
