-- The kinds of service that a rule may name.
SELECT unnest([
    'Procedimento', 'Exame Laboratorial', 'Exame de Imagem / Diagnóstico', 'Consulta',
    'Testes Rápidos e POCT', 'Procedimento Odontológico', 'Ações Coletivas e Educativas',
    'Ações de Rede e Matriciamento', 'Acolhimento, Visita e Intervenção Territorial',
    'Materiais e OPMEs'
]) AS kind
