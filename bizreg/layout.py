"""The registry's record layout and the fixed vocabularies of the refresh job.

Everything the operators need to know about the establishment extract lives
here, so the operators themselves stay generic DataFrame functions.
"""

from __future__ import annotations

import datetime as _dt

# The 30 positional columns of the establishment extract, in file order.
ESTABLISHMENT_COLUMNS = (
    "CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV", "IDENTIFICADOR_MATRIZ_FILIAL", "NOME_FANTASIA",
    "SITUACAO_CADASTRAL", "DATA_SITUACAO_CADASTRAL", "MOTIVO_SITUACAO_CADASTRAL",
    "NOME_CIDADE_EXTERIOR", "PAIS", "DATA_INICIO_ATIVIDADE", "CNAE_FISCAL_PRINCIPAL",
    "CNAE_FISCAL_SECUNDARIA", "TIPO_LOGRADOURO", "LOGRADOURO", "NUMERO", "COMPLEMENTO",
    "BAIRRO", "CEP", "UF", "MUNICIPIO", "DDD_1", "TELEFONE_1", "DDD_2", "TELEFONE_2",
    "DDD_FAX", "FAX", "CORREIO_ELETRONICO", "SITUACAO_ESPECIAL", "DATA_SITUACAO_ESPECIAL",
)

# A row without any of these cannot be placed and is dropped by cleaning.
REQUIRED_COLUMNS = ("CNPJ_BASICO", "UF", "MUNICIPIO")

# Text defaults that cleaning puts in place of NULL, per column.
NOT_INFORMED = "NAO_INFORMADO"
FILL_DEFAULTS = {
    "NOME_FANTASIA": "SEM_NOME",
    "CORREIO_ELETRONICO": NOT_INFORMED,
    "DDD_1": NOT_INFORMED,
    "DDD_2": NOT_INFORMED,
    "TELEFONE_2": NOT_INFORMED,
    "DDD_FAX": NOT_INFORMED,
    "FAX": NOT_INFORMED,
    "DATA_SITUACAO_ESPECIAL": NOT_INFORMED,
    "COMPLEMENTO": NOT_INFORMED,
    "NOME_CIDADE_EXTERIOR": NOT_INFORMED,
    "PAIS": "BRASIL",
    "CNAE_FISCAL_SECUNDARIA": NOT_INFORMED,
    "TIPO_LOGRADOURO": NOT_INFORMED,
    "SITUACAO_ESPECIAL": NOT_INFORMED,
    "CEP": NOT_INFORMED,
}

# The four columns enrichment appends, in order.
DERIVED_COLUMNS = ("CNPJ_COMPLETO", "DATA_ABERTURA", "IDADE_EM_ANOS", "ATIVO")
GOLD_COLUMNS = ESTABLISHMENT_COLUMNS + DERIVED_COLUMNS

# The company extract's columns.
COMPANY_COLUMNS = (
    "CNPJ_BASICO", "RAZAO_SOCIAL", "NATUREZA_JURIDICA", "QUALIFICACAO_RESPONSAVEL",
    "CAPITAL_SOCIAL", "PORTE_EMPRESA", "ENTE_FEDERATIVO_RESPONSAVEL",
)

# Registration status codes: '02' marks an active establishment, '08' a closed one.
ACTIVE_STATUS = "02"
CLOSED_STATUS = "08"
STATUS_CODES = ("01", "02", "03", "04", "08")

# The head office carries establishment number '0001'; branches carry matrix flag '2'.
HEAD_OFFICE_ORDER = "0001"
BRANCH_FLAG = "2"

# Compact date layout of the extract.
COMPACT_DATE_FORMAT = "yyyyMMdd"

# Reference date of the published reports.
DEFAULT_AS_OF = _dt.date(2025, 11, 28)

# Days per year in the age formula (whole 365-day years).
DAYS_PER_YEAR = 365

# Modulo-11 weights of the two check digits, over base+order and base+order+first digit.
CHECK_WEIGHTS_FIRST = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
CHECK_WEIGHTS_SECOND = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)

# The refresh job's stages in run order.
STAGES = (
    "extract_bronze",
    "analisar_qualidade",
    "limpar_dados",
    "transformar_dados",
    "gerar_estatisticas",
    "load_database",
)

# Metric keys each stage pushes, with how their text is read.
TIMESTAMP_KEYS = ("start_time", "end_time")
INTEGER_KEYS = ("registros", "num_partitions", "num_cols")
DOUBLE_KEYS = ("duration", "cpu_percent", "memory_mb", "throughput")
METRIC_KEYS = (
    "start_time", "end_time", "duration", "cpu_percent", "memory_mb",
    "registros", "throughput", "num_partitions", "num_cols",
)

# Run log columns and the metric key each one comes from.
RUN_LOG_FIELDS = (
    ("inicio", "start_time"),
    ("fim", "end_time"),
    ("duracao_seg", "duration"),
    ("cpu_percent", "cpu_percent"),
    ("memory_mb", "memory_mb"),
    ("registros_processados", "registros"),
    ("throughput_reg_s", "throughput"),
    ("num_partitions", "num_partitions"),
    ("num_cols", "num_cols"),
)

# Bytes per MiB, for sizes reported in MiB.
BYTES_PER_MIB = 1024 * 1024

# Landed file encoding and delimiter.
LANDING_ENCODING = "ISO-8859-1"
LANDING_DELIMITER = ","
