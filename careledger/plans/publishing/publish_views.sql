WITH counts AS (
    SELECT 'facility_directory' AS view_name, unnest(json_keys(to_json(filled))) AS column_name,
        generate_subscripts(json_keys(to_json(filled)), 1) AS position, to_json(filled) AS n_filled
    FROM (SELECT count(COLUMNS(*)) FROM ${facility_directory}) filled
    UNION ALL
    SELECT 'classified_claims', unnest(json_keys(to_json(filled))),
        generate_subscripts(json_keys(to_json(filled)), 1), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM ${classified_claims}) filled
    UNION ALL
    SELECT 'denied_claims', unnest(json_keys(to_json(filled))),
        generate_subscripts(json_keys(to_json(filled)), 1), to_json(filled)
    FROM (SELECT count(COLUMNS(*)) FROM ${denied_claims}) filled
)
-- Every view has cod_cnes, which is never null.
SELECT view_name, column_name, position::INTEGER AS position,
    (n_filled ->> 'cod_cnes')::BIGINT AS n_rows,
    n_rows - (n_filled ->> column_name)::BIGINT AS n_nulls
FROM counts
