SELECT roster.*, if(f.id IS NULL, NULL, f) AS facility,
    if(o.id IS NULL, NULL, o) AS occupation_entry
FROM roster
LEFT JOIN facilities f USING (cod_cnes, competencia)
LEFT JOIN occupation_codes o USING (cod_cbo)
