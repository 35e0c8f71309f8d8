WITH approved AS (
    SELECT cod_cnes, year(competencia)::INTEGER AS year, is_glosada, qtd_aprovada AS n,
        nivel_atencao_efetivo AS care
    FROM ${claim_levels}
), cards AS (
    SELECT cod_cnes, year, nome_exibicao, tipo_estabelecimento, sum(n)::BIGINT AS qtd_aprovada,
        sum(if(care = 'APS', n, 0))::BIGINT AS aps,
        sum(if(care = 'ESPECIALIZADA', n, 0))::BIGINT AS especializada,
        sum(if(care = 'URGENCIA', n, 0))::BIGINT AS urgencia,
        sum(if(care = 'HOSPITALAR', n, 0))::BIGINT AS hospitalar,
        sum(if(care = 'APOIO_DIAGNOSTICO', n, 0))::BIGINT AS apoio_diagnostico,
        sum(if(care = 'VIGILANCIA', n, 0))::BIGINT AS vigilancia,
        sum(if(care = 'TFD', n, 0))::BIGINT AS tfd,
        sum(if(care = 'NÃO CLASSIFICADO', n, 0))::BIGINT AS nao_classificado,
        avg(is_glosada::INTEGER) AS denial_rate
    FROM approved JOIN ${facility_directory} USING (cod_cnes)
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY year, tipo_estabelecimento ORDER BY qtd_aprovada DESC)::INTEGER
    AS type_rank
FROM cards
