WITH all_snapshots AS (
    SELECT cod_cnes, competencia FROM facilities
    UNION SELECT cod_cnes, competencia FROM ${clean_facility_extract}
), all_names AS (
    SELECT cod_cnes, first(nome_curto ORDER BY id NULLS LAST) AS nome_curto
    FROM (FROM short_names UNION ALL BY NAME FROM ${extract_short_names})
    GROUP BY ALL
), extracts AS ${clean_roster_extract},
unstored_posts AS (
    SELECT * FROM extracts ANTI JOIN roster USING (cod_cnes, competencia, cns, cod_cbo)
), refused_extracts AS (
    SELECT extract_id FROM extracts ANTI JOIN all_snapshots USING (cod_cnes, competencia)
    UNION SELECT extract_id FROM unstored_posts ANTI JOIN occupation_codes USING (cod_cbo)
), all_posts AS (
    SELECT * FROM roster
    UNION ALL BY NAME
    SELECT * FROM unstored_posts ANTI JOIN refused_extracts USING (extract_id)
    QUALIFY row_number() OVER (
        PARTITION BY cod_cnes, competencia, cns, cod_cbo ORDER BY extract_id, line_no
    ) = 1
), staff AS (
    SELECT cod_cnes, competencia, count(*) AS n_posts, count(extract_id) AS n_new_posts,
        sum(ch_ambulatorial_sus) AS hours, list(cod_cbo) AS occupations
    FROM all_posts
    GROUP BY ALL
), billed AS (
    SELECT cod_cnes, competencia, count(*) AS n_claims, count(batch_id) AS n_new_claims,
        count(*) FILTER (list_contains(occupations, cod_cbo) IS NOT TRUE) AS n_unstaffed
    FROM ${claims_after_reports} LEFT JOIN staff USING (cod_cnes, competencia)
    GROUP BY ALL
)
SELECT cod_cnes, competencia, nome_curto, coalesce(n_posts, 0) AS n_posts,
    coalesce(n_new_posts, 0) AS n_new_posts, coalesce(hours, 0)::BIGINT AS outpatient_hours,
    coalesce(n_claims, 0) AS n_claims, coalesce(n_new_claims, 0) AS n_new_claims,
    coalesce(n_unstaffed, 0) AS n_unstaffed
FROM all_snapshots
FULL JOIN staff USING (cod_cnes, competencia)
FULL JOIN billed USING (cod_cnes, competencia)
LEFT JOIN all_names USING (cod_cnes)
