SELECT received_at::DATE AS day, coalesce(strftime(competencia, '%Y-%m'), 'unknown') AS month,
    count(*) AS n_lines, count(*) FILTER (NOT is_valid) AS n_invalid,
    count(DISTINCT (batch_id, file_name)) AS n_files,
    coalesce(received_at >= competencia + INTERVAL 3 MONTH, false) AS is_late
FROM ${parse_report_lines} JOIN report_lines USING (batch_id, file_name, line_no)
GROUP BY ALL
