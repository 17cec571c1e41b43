"""Small raw tables built by the tests.

All names, references and values are made up for the tests.  The layout
covers the awkward cases: a re-uploaded file, a late older version, a
repeated upload, an upload without sheets, note / empty / summary sheets,
reversed and repeated headers, placeholder cells, blank rows inside a sheet,
a short row, a fractional document count and overnight jobs.
"""

from __future__ import annotations

import datetime as dt

from sheetwise.schema import EXPORT_LINES_SCHEMA, SHEET_ROWS_SCHEMA, SHEETS_SCHEMA, WORKBOOKS_SCHEMA
from sheetwise.sources.tables import SourceTables

T0 = dt.datetime(2024, 1, 10, 9, 0)

LAYOUT_A = [
    "Data", "Referência", "CQ / REVISÃO", "Enviado por", "Idioma", "Arquivos em",
    "Nº de Laudas", "Início", "Término", "Nº de Docs", "Tipo de documento",
]
LAYOUT_B = [
    "Valor (R$)", "Tipo de Documento", "Nº de Docs", "Término", "Início", "Nº de Laudas",
    "Arquivos em:", "Idioma", "Enviado Por", "CQ/Revisão", "Referência", "Data",
]
LAYOUT_C = [
    "Data", "Referência CQ / REVISÃO", "Idioma", "Nº de Laudas", "Início", "Término",
    "Tipo de documento", "Idioma", None,
]


def _row_a(data, ref, act, sender, lang, where, pages, start, end, docs, doc):
    return [data, ref, act, sender, lang, where, pages, start, end, docs, doc]


def _row_b(data, ref, act, sender, lang, where, pages, start, end, docs, doc, value="10"):
    return [value, doc, docs, end, start, pages, where, lang, sender, act, ref, data]


WORKBOOKS = [
    # id, path, year, owner, version, modified, uploaded, size, hash
    (1, "/w/ana/Controle 2022.xlsx", "2022", "ana", 1, T0, T0, 100, "h1"),
    (2, "/w/ana/Controle 2022.xlsx", "2022", "ana", 2, T0, T0 + dt.timedelta(days=2), 120, "h2"),
    (3, "/w/ana/Controle 2022.xlsx", "2022", "ana", 1, T0, T0 + dt.timedelta(days=5), 100, "h1"),
    (4, "/w/bia/Revisões 2023.xlsx", "2023", "bia", 1, T0, T0 + dt.timedelta(days=1), 90, "h4"),
    (5, "/w/bia/vazio 2024.xlsx", "2024", "bia", 1, T0, T0 + dt.timedelta(days=3), 10, "h5"),
]

SHEETS = [
    (1, 1, "Janeiro", False, LAYOUT_A),
    (2, 1, "Janeiro", False, LAYOUT_A),
    (2, 2, "Fevereiro 2022", True, LAYOUT_B),
    (2, 3, "OBSERVAÇÕES", False, LAYOUT_A),
    (2, 4, "Março", False, LAYOUT_A),
    (4, 1, " Abril", False, LAYOUT_C),
    (4, 2, "Resumo", False, ["Mês", "Total"]),
    (4, 3, "julho", False, LAYOUT_A),
    (4, 4, " Observações", False, LAYOUT_A),
]

SHEET_ROWS = [
    # the old version of file 1: never in the work log
    (1, 1, 1, _row_a("01/01/2022", "OLD-1", "CQ", "x", "Inglês", "Drive", "1", "09:00", "10:00", "1", "Contrato")),
    # current version, January
    (2, 1, 1, _row_a("2022-01-05 00:00:00", "R-1", " cq ", "Equipe", "Inglês", "Drive", "2.5", "09:00:00", "09:30:00", "1", "Certidão")),
    (2, 1, 2, _row_a("5/1/22", "R-1", "REVISÃO", "Equipe", "Espanhol", "E-mail", "10", "0 days 10:00:00", "11:30", "2.0", "Contrato")),
    (2, 1, 3, [None] * 11),
    (2, 1, 4, _row_a("31/02/2022", "R-2", "revisado", "N/A", "Inglês", "Drive", "1,5", "23:30", "00:15", "dois", "Contrato")),
    (2, 1, 5, _row_a("06/01/2022", "R-3", "Revisão", "Equipe", "Inglês", "Drive", "1e2", "14:00:00", "14:10:03", "2.5", "Contrato")),
    (2, 1, 6, ["07.01.2022", "R-4", "Tradução"]),
    # February, reversed layout with an unknown column
    (2, 2, 1, _row_b("08/02/2022", "R-5", "Revisao", "Equipe", "Inglês", "Drive", " 3 ", "9:30", "CANCELADA", "", "Diploma")),
    (2, 2, 2, _row_b("09-02-2022", "R-6", "CQ", "Equipe", "#N/A", "Drive", "-1", "1 days 00:30:00", "10:00:00", "3", "Diploma")),
    # the note sheet and the header-only sheet
    (2, 3, 1, _row_a("10/01/2022", "N-1", "CQ", "x", "Inglês", "Drive", "1", "09:00", "10:00", "1", "Contrato")),
    # 2023, layout C with a repeated Idioma (first copy wins)
    (4, 1, 1, ["2021-04-02", "CQ", "Francês", "4", "08:00:00", "09:00:00", "Contrato", "Italiano", "z"]),
    (4, 1, 2, ["03/04/2023", "Revisão", "Francês", "0.25", "10:00:00", "10:10:03", None, "Italiano", None]),
    # summary sheet: used, every field null
    (4, 2, 1, ["Abril", "12"]),
    # placeholder-only sheet: empty
    (4, 3, 1, ["N/A", "#N/A", "NULL", None, "", "nan", None, None, None, None, None]),
    # leading space: not a note sheet
    (4, 4, 1, _row_a("11/07/2023", "R-9", "CQ", "y", "Inglês", "Drive", "1", "09:00", "09:05", "1", "Contrato")),
]


def source_tables(spark) -> SourceTables:
    return SourceTables(
        workbooks=spark.createDataFrame(WORKBOOKS, WORKBOOKS_SCHEMA),
        sheets=spark.createDataFrame(SHEETS, SHEETS_SCHEMA),
        sheet_rows=spark.createDataFrame(SHEET_ROWS, SHEET_ROWS_SCHEMA),
        export_lines=spark.createDataFrame([], EXPORT_LINES_SCHEMA),
    )
