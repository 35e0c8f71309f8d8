SELECT c.*
FROM ${child_links} c
ANTI JOIN ${parent_rows} p
    ON p.parent_table = c.parent_table AND p.code = c.code
    AND p.competencia IS NOT DISTINCT FROM c.competencia
