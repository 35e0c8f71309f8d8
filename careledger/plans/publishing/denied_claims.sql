SELECT * EXCLUDE (is_glosada, tipo_estabelecimento, natureza, especialidade, nivel_atencao_efetivo)
FROM ${classified_claims}
WHERE is_glosada
