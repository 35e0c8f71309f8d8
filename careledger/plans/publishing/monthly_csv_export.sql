SELECT strftime(competencia, '%Y-%m') AS month,
    * EXCLUDE (id) REPLACE (coalesce(situacao, '') AS situacao)
FROM claims
