WITH batches AS (
    SELECT batch_id, count(*) AS n_lines, count(*) FILTER (NOT is_valid) AS n_invalid
    FROM ${parse_report_lines}
    GROUP BY ALL
), failed AS (
    SELECT batch_id, list(guard) AS guards FROM ${report_batch_guards} GROUP BY ALL
), totals AS (
    SELECT batch_id, count(*) AS n, sum(qtd_apresentada)::BIGINT AS claimed,
        sum(qtd_aprovada)::BIGINT AS approved
    FROM ${consolidate_reports}
    GROUP BY ALL
)
SELECT batches.*,
    coalesce(list_contains(guards, 'facility_in_many_files'), false) AS doubled_facility,
    coalesce(list_contains(guards, 'mixed_months'), false) AS mixed_months,
    if(guards IS NULL, coalesce(n, 0), NULL) AS n_claims,
    if(guards IS NULL, coalesce(claimed, 0), NULL) AS qtd_apresentada,
    if(guards IS NULL, coalesce(approved, 0), NULL) AS qtd_aprovada
FROM batches LEFT JOIN failed USING (batch_id) LEFT JOIN totals USING (batch_id)
