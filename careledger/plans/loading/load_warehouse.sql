SELECT delivery_id, target, outcome, count(line_no) AS n_submitted,
    count(line_no) FILTER (is_inserted) AS n_inserted,
    count(line_no) FILTER (outcome = 'loaded' AND NOT is_inserted) AS n_skipped
FROM ${load_trace}
GROUP BY ALL
