WITH valid_lines AS (SELECT * FROM ${parse_report_lines} WHERE is_valid)
SELECT batch_id, 'facility_in_many_files' AS guard, cod_cnes AS offender,
    list(DISTINCT file_name ORDER BY file_name) AS files, count(*) AS n_lines
FROM valid_lines
GROUP BY batch_id, cod_cnes
HAVING count(DISTINCT file_name) > 1
UNION ALL
SELECT batch_id, 'mixed_months', strftime(competencia, '%Y-%m'),
    list(DISTINCT file_name ORDER BY file_name), count(*)
FROM valid_lines
GROUP BY batch_id, competencia
QUALIFY count(*) OVER (PARTITION BY batch_id) > 1
