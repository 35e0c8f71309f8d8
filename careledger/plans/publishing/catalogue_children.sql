WITH entries AS (
    SELECT 'occupation_codes' AS parent_table, cod_cbo AS code,
        unnest(['primary_care_list', 'care_rules', 'roster', 'claims']) AS child_table
    FROM occupation_codes
    UNION ALL
    SELECT 'procedure_codes', cod_proced, unnest(['care_rules', 'claims']) FROM procedure_codes
), pages AS (
    SELECT parent_table, code, child_table, page, list(child_id ORDER BY child_id) AS ids
    FROM (
        SELECT *, ceil(
            row_number() OVER (PARTITION BY parent_table, code, child_table ORDER BY child_id)
            / 1000
        ) AS page
        FROM ${child_links}
    )
    GROUP BY ALL
)
SELECT entries.*, coalesce(page, 1)::INTEGER AS page, coalesce(ids, []) AS child_ids
FROM entries LEFT JOIN pages USING (parent_table, code, child_table)
