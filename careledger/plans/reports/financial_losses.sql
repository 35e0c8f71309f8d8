WITH priced AS (
    SELECT *, val_apresentado - val_aprovado AS loss FROM claims
), yearly AS (
    SELECT year(competencia)::INTEGER AS year, cod_cnes, count(*) - count(loss) AS n_unpriced,
        sum(if(loss IS NULL, 0, COLUMNS('^val_')))::DECIMAL(22, 2),
        sum(if(loss > 0, loss, 0))::DECIMAL(22, 2) AS val_lost
    FROM priced
    GROUP BY ALL
)
SELECT *, row_number() OVER by_loss AS position,
    sum(val_lost) OVER by_loss / nullif(sum(val_lost) OVER (PARTITION BY year), 0) AS running_share
FROM yearly
WINDOW by_loss AS (PARTITION BY year ORDER BY val_lost DESC, cod_cnes)
