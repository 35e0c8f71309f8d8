SELECT p.parent_table, parent_id,
    count(*) FILTER (child_table = 'primary_care_list') AS n_listed,
    count(*) FILTER (child_table = 'care_rules') AS n_rules,
    count(*) FILTER (child_table = 'roster') AS n_roster,
    count(*) FILTER (child_table = 'claims') AS n_claims,
    count(child_id) > 0 AS is_blocked
FROM ${parent_rows} p
LEFT JOIN ${child_links} c
    ON p.parent_table = c.parent_table AND p.code = c.code
    AND p.competencia IS NOT DISTINCT FROM c.competencia
GROUP BY ALL
