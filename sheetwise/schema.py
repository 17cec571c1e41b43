"""Schemas and fixed vocabularies of the work-log data model.

Input tables are read with the explicit schemas below, never inferred.  The
work log (``W``) is the typed table every report reads; its column names stay
in Portuguese because they are the data contract shared with the exported CSV
and the SQL table definition.
"""

from __future__ import annotations

from pyspark.sql import types as T

# --------------------------------------------------------------------------
# Input tables
# --------------------------------------------------------------------------

WORKBOOKS_SCHEMA = T.StructType(
    [
        T.StructField("workbook_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("year_label", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("content_hash", T.StringType()),
    ]
)

SHEETS_SCHEMA = T.StructType(
    [
        T.StructField("workbook_id", T.LongType()),
        T.StructField("sheet_pos", T.IntegerType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("hidden", T.BooleanType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
    ]
)

SHEET_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("workbook_id", T.LongType()),
        T.StructField("sheet_pos", T.IntegerType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

WITHDRAWALS_SCHEMA = T.StructType(
    [
        T.StructField("withdrawal_id", T.LongType()),
        T.StructField("workbook_id", T.LongType()),
        T.StructField("withdrawn_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)

# --------------------------------------------------------------------------
# The work log
# --------------------------------------------------------------------------

LAUDAS_TYPE = T.DecimalType(18, 6)

# The eleven fields read from a sheet, in the order of the exported CSV.
SHEET_FIELDS = [
    "data",
    "referencia",
    "tipo_atividade",
    "enviado_por",
    "idioma",
    "arquivos_em",
    "laudas",
    "inicio",
    "termino",
    "num_docs",
    "tipo_documento",
]

# The fourteen standardised columns, in CSV order.
WORKLOG_FIELDS = SHEET_FIELDS + ["ano_planilha", "mes_aba", "mes_num"]

# Column order of the stored table: key, provenance, then the fields.
WORKLOG_COLUMNS = [
    "id",
    "workbook_id",
    "sheet_pos",
    "row_pos",
    "ano_planilha",
    "data",
    "referencia",
    "tipo_atividade",
    "enviado_por",
    "idioma",
    "arquivos_em",
    "laudas",
    "inicio",
    "termino",
    "num_docs",
    "tipo_documento",
    "mes_aba",
    "mes_num",
]

WORKLOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("workbook_id", T.LongType()),
        T.StructField("sheet_pos", T.IntegerType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("ano_planilha", T.IntegerType()),
        T.StructField("data", T.DateType()),
        T.StructField("referencia", T.StringType()),
        T.StructField("tipo_atividade", T.StringType()),
        T.StructField("enviado_por", T.StringType()),
        T.StructField("idioma", T.StringType()),
        T.StructField("arquivos_em", T.StringType()),
        T.StructField("laudas", LAUDAS_TYPE),
        T.StructField("inicio", T.IntegerType()),
        T.StructField("termino", T.IntegerType()),
        T.StructField("num_docs", T.IntegerType()),
        T.StructField("tipo_documento", T.StringType()),
        T.StructField("mes_aba", T.StringType()),
        T.StructField("mes_num", T.IntegerType()),
    ]
)

# --------------------------------------------------------------------------
# Vocabularies
# --------------------------------------------------------------------------

# Accepted header spellings per field, exact in case, accents and spaces
# (the º is U+00BA).  A field name itself is accepted for the fields that
# the CSV export names that way.  When several accepted headers occur in one
# sheet, the leftmost column wins.
HEADER_ALIASES: dict[str, list[str]] = {
    "data": ["Data"],
    "referencia": ["Referência", "referencia"],
    "tipo_atividade": [
        "Referência CQ / REVISÃO",
        "CQ / REVISÃO",
        "CQ/Revisão",
        "tipo_atividade",
    ],
    "enviado_por": ["Enviado por", "Enviado Por", "enviado_por"],
    "idioma": ["Idioma"],
    "arquivos_em": ["Arquivos em", "Arquivos em:", "arquivos_em"],
    "laudas": ["Nº de Laudas", "laudas"],
    "inicio": ["Início"],
    "termino": ["Término"],
    "num_docs": ["Nº de Docs", "num_docs"],
    "tipo_documento": ["Tipo de documento", "Tipo de Documento", "tipo_documento"],
}

# Portuguese month names, January to December.
MONTH_NAMES = [
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
]

# Cell texts that a workbook reader treats as missing values.
PLACEHOLDER_TEXTS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Sheets whose lower-cased name starts with this prefix hold notes, not jobs.
NOTE_SHEET_PREFIX = "observ"

# The two activities the reports count as reviewed work.
REVIEWED_ACTIVITIES = ["CQ", "Revisão"]

# Character limits of the text columns in the table definition.
TEXT_LIMITS: dict[str, int] = {
    "referencia": 50,
    "tipo_atividade": 20,
    "enviado_por": 50,
    "idioma": 30,
    "arquivos_em": 50,
    "tipo_documento": 100,
    "mes_aba": 50,
}

# Header record of the interchange CSV, in field order.
CSV_HEADER = [
    "Data",
    "referencia",
    "tipo_atividade",
    "enviado_por",
    "Idioma",
    "arquivos_em",
    "laudas",
    "Início",
    "Término",
    "num_docs",
    "tipo_documento",
    "ano_planilha",
    "mes_aba",
    "mes_num",
]
