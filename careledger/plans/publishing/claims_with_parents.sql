SELECT claims.* EXCLUDE (val_apresentado, val_aprovado),
    if(f.id IS NULL, NULL, f) AS facility,
    if(p.id IS NULL, NULL, p) AS procedure_entry,
    if(o.id IS NULL, NULL, o) AS occupation_entry
FROM claims
LEFT JOIN facilities f USING (cod_cnes, competencia)
LEFT JOIN procedure_codes p USING (cod_proced)
LEFT JOIN occupation_codes o USING (cod_cbo)
