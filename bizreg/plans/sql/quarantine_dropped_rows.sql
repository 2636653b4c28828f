-- Raw rows lacking base, state or municipality, with what they lack.
SELECT CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV, IDENTIFICADOR_MATRIZ_FILIAL, NOME_FANTASIA, SITUACAO_CADASTRAL, DATA_SITUACAO_CADASTRAL, MOTIVO_SITUACAO_CADASTRAL, NOME_CIDADE_EXTERIOR, PAIS, DATA_INICIO_ATIVIDADE, CNAE_FISCAL_PRINCIPAL, CNAE_FISCAL_SECUNDARIA, TIPO_LOGRADOURO, LOGRADOURO, NUMERO, COMPLEMENTO, BAIRRO, CEP, UF, MUNICIPIO, DDD_1, TELEFONE_1, DDD_2, TELEFONE_2, DDD_FAX, FAX, CORREIO_ELETRONICO, SITUACAO_ESPECIAL, DATA_SITUACAO_ESPECIAL,
       concat_ws(',', CASE WHEN CNPJ_BASICO IS NULL THEN 'CNPJ_BASICO' END, CASE WHEN UF IS NULL THEN 'UF' END,
                 CASE WHEN MUNICIPIO IS NULL THEN 'MUNICIPIO' END) AS missing
FROM establishments WHERE CNPJ_BASICO IS NULL OR UF IS NULL OR MUNICIPIO IS NULL
