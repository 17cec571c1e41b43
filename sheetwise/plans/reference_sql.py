"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

These statements are an independent second implementation used by the test
suite: they run in DuckDB over the raw tables registered as views named
``workbooks``, ``sheets``, ``sheet_rows`` and ``export_lines``, and their
results are compared with the Spark jobs.  ``WORKLOG_CTES`` rebuilds the work
log (``worklog``) from the raw tables with the same rules as the Spark
standardisation; every report is then a plain query over it.
"""

from __future__ import annotations

from sheetwise.schema import HEADER_ALIASES, MONTH_NAMES, PLACEHOLDER_TEXTS, SHEET_FIELDS

# Python's white space set, written for RE2.
_WS = r"[\t\n\x0B\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NOT_WS = _WS.replace("[", "[^", 1)


def _sql_list(values) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


PLACEHOLDERS = _sql_list(PLACEHOLDER_TEXTS)
MONTHS = _sql_list(MONTH_NAMES)


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _null_placeholder(x: str) -> str:
    return f"CASE WHEN list_contains({PLACEHOLDERS}, {x}) THEN NULL ELSE {x} END"


def _position(field: str) -> str:
    items = ", ".join(f"list_position(headers, '{a}')" for a in HEADER_ALIASES[field])
    return f"list_min(list_filter([{items}], lambda p: p IS NOT NULL AND p > 0)) AS pos_{field}"


def _date(x: str) -> str:
    t = f"regexp_replace({_trim(x)}, '(?s){_WS}.*$', '')"

    def make(y, m, d):
        return (
            f"CAST(try_strptime(printf('%04d-%02d-%02d', CAST({y} AS INTEGER), CAST({m} AS INTEGER), "
            f"CAST({d} AS INTEGER)), '%Y-%m-%d') AS DATE)"
        )

    return f"""CASE
      WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        THEN {make(f"split_part({t}, '/', 3)", f"split_part({t}, '/', 2)", f"split_part({t}, '/', 1)")}
      WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
        THEN {make(f"split_part({t}, '-', 3)", f"split_part({t}, '-', 2)", f"split_part({t}, '-', 1)")}
      WHEN regexp_full_match({t}, '[0-9]{{1,2}}[.][0-9]{{1,2}}[.][0-9]{{4}}')
        THEN {make(f"split_part({t}, '.', 3)", f"split_part({t}, '.', 2)", f"split_part({t}, '.', 1)")}
      WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
        THEN {make(f"split_part({t}, '-', 1)", f"split_part({t}, '-', 2)", f"split_part({t}, '-', 3)")}
      WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}')
        THEN {make(f"2000 + CAST(split_part({t}, '/', 3) AS INTEGER)", f"split_part({t}, '/', 2)", f"split_part({t}, '/', 1)")}
    END"""


def _clock(x: str) -> str:
    t0 = _trim(f"replace(replace({x}, '0 days ', ''), '1 days ', '24:00:00 ')")
    t = f"(CASE WHEN regexp_full_match({t0}, '[0-9]{{1,2}}:[0-9]{{2}}') THEN {t0} || ':00' ELSE {t0} END)"
    h, m, s = (f"CAST(split_part({t}, ':', {i}) AS INTEGER)" for i in (1, 2, 3))
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') "
        f"AND {h} <= 23 AND {m} <= 59 AND {s} <= 59 THEN {h} * 3600 + {m} * 60 + {s} END"
    )


_NUMBER = r"[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _pages(x: str) -> str:
    t = _trim(x)
    return f"CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DECIMAL(18,6)) END"


def _count_value(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DECIMAL(38,18)) END)"


def _count_readable(x: str) -> str:
    return f"({x} IS NOT NULL AND regexp_full_match({_trim(x)}, '{_NUMBER}'))"


def _count_whole(x: str) -> str:
    v = _count_value(x)
    return f"({v} IS NOT NULL AND {v} = floor({v}) AND {v} BETWEEN -2147483648 AND 2147483647)"


def _activity(x: str) -> str:
    return (
        f"regexp_replace(regexp_replace({_trim(x)}, '(?i)cq', 'CQ', 'g'), "
        f"'(?i)revis(ão|ao)?', 'Revisão', 'g')"
    )


def _month(name: str) -> str:
    return f"list_position({MONTHS}, regexp_extract({name}, '^{_WS}*({_NOT_WS}+)', 1))"


_FIELD_CELLS = ",\n    ".join(
    _null_placeholder(f"r.cells[l.pos_{f}]") + f" AS {f}" for f in SHEET_FIELDS
)

SHEET_STATUS_CTES = f"""
flags AS (
  SELECT workbook_id, sheet_pos,
         bool_or(len(list_filter(cells, lambda c: c IS NOT NULL AND NOT list_contains({PLACEHOLDERS}, c))) > 0) AS has_data,
         count(*) AS nrows
  FROM sheet_rows GROUP BY workbook_id, sheet_pos),
status AS (
  SELECT s.workbook_id, s.sheet_pos, s.sheet_name, s.headers, coalesce(f.nrows, 0) AS nrows,
         CASE WHEN starts_with(lower(s.sheet_name), 'observ') THEN 'note'
              WHEN coalesce(f.has_data, false) THEN 'used' ELSE 'empty' END AS status
  FROM sheets s LEFT JOIN flags f USING (workbook_id, sheet_pos)),
layout AS (
  SELECT workbook_id, sheet_pos, sheet_name,
    {", ".join(_position(f) for f in SHEET_FIELDS)}
  FROM status WHERE status = 'used'),
raw AS (
  SELECT r.workbook_id, r.sheet_pos, r.row_pos, l.sheet_name,
    {_FIELD_CELLS}
  FROM sheet_rows r JOIN layout l USING (workbook_id, sheet_pos))"""

WORKLOG_CTES = f"""WITH
uploads AS (
  SELECT workbook_id, file_path, owner, TRY_CAST(year_label AS INTEGER) AS ano_planilha,
         row_number() OVER (PARTITION BY file_path ORDER BY version DESC, uploaded_at, workbook_id) AS rk
  FROM workbooks),
cur AS (SELECT * FROM uploads WHERE rk = 1),
{SHEET_STATUS_CTES},
typed AS (
  SELECT raw.workbook_id, raw.sheet_pos, raw.row_pos, u.file_path, u.owner, u.ano_planilha,
    {_date('raw.data')} AS data,
    raw.referencia,
    {_activity('raw.tipo_atividade')} AS tipo_atividade,
    raw.enviado_por, raw.idioma, raw.arquivos_em,
    {_pages('raw.laudas')} AS laudas,
    {_clock('raw.inicio')} AS inicio,
    {_clock('raw.termino')} AS termino,
    CASE WHEN NOT {_count_readable('raw.num_docs')} THEN 0
         WHEN {_count_whole('raw.num_docs')} THEN CAST({_count_value('raw.num_docs')} AS INTEGER) END AS num_docs,
    {_count_readable('raw.num_docs')} AND NOT {_count_whole('raw.num_docs')} AS doc_error,
    raw.tipo_documento,
    raw.sheet_name AS mes_aba,
    {_month('raw.sheet_name')} AS mes_num
  FROM raw JOIN cur u USING (workbook_id)),
worklog AS (
  SELECT row_number() OVER (ORDER BY ano_planilha, file_path, sheet_pos, row_pos) AS id, *
  FROM typed WHERE NOT doc_error),
typed_all AS (
  SELECT raw.workbook_id, raw.sheet_pos, raw.row_pos, u.ano_planilha,
    {_date('raw.data')} AS data,
    raw.referencia,
    {_activity('raw.tipo_atividade')} AS tipo_atividade,
    raw.enviado_por, raw.idioma, raw.arquivos_em,
    {_pages('raw.laudas')} AS laudas,
    {_clock('raw.inicio')} AS inicio,
    {_clock('raw.termino')} AS termino,
    CASE WHEN NOT {_count_readable('raw.num_docs')} THEN 0
         WHEN {_count_whole('raw.num_docs')} THEN CAST({_count_value('raw.num_docs')} AS INTEGER) END AS num_docs,
    {_count_readable('raw.num_docs')} AND NOT {_count_whole('raw.num_docs')} AS doc_error,
    raw.tipo_documento,
    raw.sheet_name AS mes_aba,
    {_month('raw.sheet_name')} AS mes_num
  FROM raw JOIN uploads u USING (workbook_id))
"""

WORKLOG_COLUMNS_SQL = (
    "id, workbook_id, sheet_pos, row_pos, ano_planilha, data, referencia, tipo_atividade, "
    "enviado_por, idioma, arquivos_em, laudas, inicio, termino, num_docs, tipo_documento, mes_aba, mes_num"
)


def round2(n: str, d: str) -> str:
    """Half-away-from-zero rounding of n/d to 2 decimals with integer steps."""
    big_n = f"CAST({n} AS HUGEINT)"
    big_d = f"CAST({d} AS HUGEINT)"
    units = f"((200 * abs({big_n}) + abs({big_d})) // (2 * abs({big_d})))"
    return (
        f"CASE WHEN {big_d} <> 0 THEN CAST(sign({big_n}) * sign({big_d}) * {units} / 100.0 "
        f"AS DECIMAL(38,2)) END"
    )


REVIEWED = "tipo_atividade IN ('CQ', 'Revisão')"
TIMED = f"{REVIEWED} AND inicio IS NOT NULL AND termino IS NOT NULL"
MONTH_NAME = f"{MONTHS}[mes_num]"

REPORTS = {
    "record_count": "SELECT count(*) AS total FROM worklog",
    "pages_by_year": """SELECT ano_planilha, CAST(sum(laudas) AS DECIMAL(38,6)) AS total_laudas
        FROM worklog GROUP BY ano_planilha ORDER BY ano_planilha""",
    "top_document_types": """SELECT tipo_documento, count(*) AS total FROM worklog
        GROUP BY tipo_documento ORDER BY total DESC, tipo_documento ASC NULLS LAST LIMIT 5""",
    "language_frequency": """SELECT idioma, count(*) AS total FROM worklog
        GROUP BY idioma ORDER BY total DESC""",
    "activity_totals": f"""SELECT tipo_atividade, count(*) AS total FROM worklog
        WHERE {REVIEWED} GROUP BY tipo_atividade ORDER BY total DESC""",
    "activity_by_year": f"""SELECT ano_planilha, tipo_atividade, count(*) AS total FROM worklog
        WHERE {REVIEWED} GROUP BY ano_planilha, tipo_atividade ORDER BY ano_planilha, tipo_atividade""",
    "activity_by_month": f"""SELECT mes_num, {MONTH_NAME} AS mes, tipo_atividade, count(*) AS total
        FROM worklog WHERE {REVIEWED} GROUP BY mes_num, tipo_atividade
        ORDER BY mes_num NULLS LAST, tipo_atividade""",
    "busiest_month": f"""SELECT mes_num, {MONTH_NAME} AS mes, count(*) AS total FROM worklog
        WHERE {REVIEWED} GROUP BY mes_num ORDER BY total DESC, mes_num ASC NULLS LAST LIMIT 1""",
    "top_language_by_year": f"""SELECT ano_planilha, idioma, total FROM (
          SELECT ano_planilha, idioma, count(*) AS total,
                 rank() OVER (PARTITION BY ano_planilha ORDER BY count(*) DESC) AS rk
          FROM worklog WHERE {REVIEWED} GROUP BY ano_planilha, idioma) WHERE rk = 1
        ORDER BY ano_planilha""",
    "busiest_month_by_year": f"""SELECT ano_planilha, mes_num, {MONTH_NAME} AS mes, total FROM (
          SELECT ano_planilha, mes_num, count(*) AS total,
                 rank() OVER (PARTITION BY ano_planilha ORDER BY count(*) DESC) AS rk
          FROM worklog WHERE {REVIEWED} GROUP BY ano_planilha, mes_num) WHERE rk = 1""",
    "top_language_by_month": f"""SELECT ano_planilha, mes_num, {MONTH_NAME} AS mes, idioma, total FROM (
          SELECT ano_planilha, mes_num, idioma, count(*) AS total,
                 rank() OVER (PARTITION BY ano_planilha, mes_num ORDER BY count(*) DESC) AS rk
          FROM worklog WHERE {REVIEWED} GROUP BY ano_planilha, mes_num, idioma) WHERE rk = 1
        ORDER BY ano_planilha, mes_num""",
    "top_document_by_month": f"""SELECT ano_planilha, mes_num, {MONTH_NAME} AS mes, tipo_documento, total FROM (
          SELECT ano_planilha, mes_num, tipo_documento, count(*) AS total,
                 rank() OVER (PARTITION BY ano_planilha, mes_num ORDER BY count(*) DESC) AS rk
          FROM worklog GROUP BY ano_planilha, mes_num, tipo_documento) WHERE rk = 1""",
    "mean_duration_by_document": f"""SELECT tipo_documento,
          {round2('sum(termino - inicio)', '60 * count(*)')} AS media_minutos,
          count(*) AS total_registros
        FROM worklog WHERE {TIMED} GROUP BY tipo_documento ORDER BY media_minutos DESC""",
    "slowest_documents": f"""SELECT tipo_documento, media_minutos FROM (
          SELECT tipo_documento, {round2('sum(termino - inicio)', '60 * count(*)')} AS media_minutos
          FROM worklog WHERE {TIMED} GROUP BY tipo_documento)
        ORDER BY media_minutos DESC, tipo_documento ASC NULLS LAST LIMIT 10""",
    "duration_per_document": f"""SELECT tipo_documento,
          {round2('sum(termino - inicio)', '60')} AS tempo_total_minutos,
          {round2('sum(termino - inicio)', '60 * sum(num_docs)')} AS tempo_medio_por_doc,
          CAST(sum(num_docs) AS BIGINT) AS total_docs
        FROM worklog WHERE {TIMED} GROUP BY tipo_documento
        ORDER BY tempo_medio_por_doc DESC NULLS FIRST""",
    "duration_by_language": f"""SELECT idioma,
          {round2('sum(termino - inicio)', '60 * count(*)')} AS media_minutos,
          {round2('sum(termino - inicio)', '60')} AS total_minutos,
          count(*) AS total_registros
        FROM worklog WHERE {TIMED} GROUP BY idioma""",
    "duration_by_language_document": f"""SELECT idioma, tipo_documento,
          {round2('sum(termino - inicio)', '60')} AS tempo_total_minutos,
          {round2('sum(termino - inicio)', '60 * sum(num_docs)')} AS tempo_medio_por_doc,
          CAST(sum(num_docs) AS BIGINT) AS total_docs, count(*) AS total_registros
        FROM worklog WHERE {TIMED} GROUP BY idioma, tipo_documento""",
    "pages_per_hour_by_language": f"""SELECT idioma, CAST(sum(laudas) AS DECIMAL(38,6)) AS total_laudas,
          {round2('sum(termino - inicio)', '60')} AS total_minutos,
          CASE WHEN sum(termino - inicio) > 0 THEN
            {round2('sum(laudas) * 1000000 * 3600', 'sum(termino - inicio) * 1000000')} END AS laudas_por_hora
        FROM worklog WHERE {TIMED} AND laudas IS NOT NULL GROUP BY idioma""",
    "pages_by_year_month": """SELECT ano_planilha, mes_num, count(*) AS jobs,
          CAST(sum(laudas) AS DECIMAL(38,6)) AS total_laudas, CAST(sum(num_docs) AS BIGINT) AS total_docs
        FROM worklog GROUP BY ano_planilha, mes_num""",
    "owner_monthly_productivity": f"""SELECT wb.owner, w.ano_planilha, w.mes_num, count(*) AS jobs,
          CAST(sum(w.laudas) AS DECIMAL(38,6)) AS total_laudas,
          {round2('sum(w.termino - w.inicio)', '60')} AS total_minutos
        FROM worklog w JOIN workbooks wb USING (workbook_id)
        WHERE w.{REVIEWED} GROUP BY wb.owner, w.ano_planilha, w.mes_num""",
    "sender_volume_by_year": """SELECT ano_planilha, enviado_por, count(*) AS jobs,
          CAST(sum(laudas) AS DECIMAL(38,6)) AS total_laudas, CAST(sum(num_docs) AS BIGINT) AS total_docs
        FROM worklog GROUP BY ano_planilha, enviado_por""",
    "top_senders": """SELECT enviado_por, count(*) AS total FROM worklog
        GROUP BY enviado_por ORDER BY total DESC, enviado_por ASC NULLS LAST LIMIT 10""",
    "monthly_volume_trend": f"""WITH m AS (SELECT ano_planilha, mes_num, count(*) AS total FROM worklog
          WHERE {REVIEWED} AND mes_num IS NOT NULL GROUP BY ano_planilha, mes_num)
        SELECT a.ano_planilha, a.mes_num, a.total, b.total AS previous_total, a.total - b.total AS change
        FROM m a LEFT JOIN m b ON (a.mes_num > 1 AND b.ano_planilha = a.ano_planilha AND b.mes_num = a.mes_num - 1)
          OR (a.mes_num = 1 AND b.ano_planilha = a.ano_planilha - 1 AND b.mes_num = 12)""",
    "cumulative_pages_by_month": """WITH m AS (SELECT ano_planilha, mes_num,
            CAST(coalesce(sum(laudas), 0) AS DECIMAL(38,6)) AS month_laudas
          FROM worklog WHERE mes_num IS NOT NULL GROUP BY ano_planilha, mes_num)
        SELECT ano_planilha, mes_num, month_laudas,
          CAST(sum(month_laudas) OVER (PARTITION BY ano_planilha ORDER BY mes_num) AS DECIMAL(38,6)) AS cumulative_laudas
        FROM m""",
    "year_over_year_by_language": f"""WITH y AS (SELECT ano_planilha, idioma, count(*) AS total FROM worklog
          WHERE {REVIEWED} GROUP BY ano_planilha, idioma)
        SELECT a.ano_planilha, a.idioma, a.total, b.total AS previous_total,
          {round2('100 * (a.total - b.total)', 'b.total')} AS growth_pct
        FROM y a LEFT JOIN y b ON b.ano_planilha = a.ano_planilha - 1 AND b.idioma IS NOT DISTINCT FROM a.idioma""",
    "language_share_by_year": f"""WITH y AS (SELECT ano_planilha, idioma, count(*) AS total FROM worklog
          WHERE {REVIEWED} GROUP BY ano_planilha, idioma)
        SELECT ano_planilha, idioma, total,
          {round2('100 * total', 'sum(total) OVER (PARTITION BY ano_planilha)')} AS share_pct FROM y""",
    "start_hour_profile": f"""SELECT CAST(inicio // 3600 AS INTEGER) AS hour, count(*) AS jobs,
          count(*) FILTER (WHERE termino IS NOT NULL) AS timed_jobs,
          {round2('sum(termino - inicio)', '60 * count(*) FILTER (WHERE termino IS NOT NULL)')} AS media_minutos
        FROM worklog WHERE {REVIEWED} AND inicio IS NOT NULL GROUP BY 1""",
    "weekday_profile": f"""SELECT CAST(isodow(data) AS INTEGER) AS weekday, count(*) AS jobs,
          count(*) FILTER (WHERE {REVIEWED}) AS reviewed_jobs
        FROM worklog WHERE data IS NOT NULL GROUP BY 1""",
    "daily_workload": f"""SELECT wb.owner, w.data, count(*) AS jobs,
          count(*) FILTER (WHERE w.{TIMED.replace(' AND ', ' AND w.')}) AS timed_jobs,
          {round2(f"sum(CASE WHEN w.{TIMED.replace(' AND ', ' AND w.')} THEN w.termino - w.inicio END)", '60')} AS total_minutos,
          CAST(sum(w.laudas) AS DECIMAL(38,6)) AS total_laudas
        FROM worklog w JOIN workbooks wb USING (workbook_id)
        WHERE w.data IS NOT NULL GROUP BY wb.owner, w.data""",
    "consistency_checks": """SELECT 'end_before_start' AS rule,
          count(*) FILTER (WHERE termino < inicio) AS violations,
          count(*) FILTER (WHERE inicio IS NOT NULL AND termino IS NOT NULL) AS checked FROM worklog
        UNION ALL SELECT 'unknown_activity',
          count(*) FILTER (WHERE tipo_atividade NOT IN ('CQ', 'Revisão')),
          count(*) FILTER (WHERE tipo_atividade IS NOT NULL) FROM worklog
        UNION ALL SELECT 'date_outside_sheet_month',
          count(*) FILTER (WHERE mes_num IS NOT NULL AND (year(data) <> ano_planilha OR month(data) <> mes_num)),
          count(*) FILTER (WHERE data IS NOT NULL AND mes_num IS NOT NULL) FROM worklog""",
    "reference_activity_pairs": """SELECT referencia,
          count(*) FILTER (WHERE tipo_atividade = 'CQ') AS cq_rows,
          count(*) FILTER (WHERE tipo_atividade = 'Revisão') AS revisao_rows,
          min(data) FILTER (WHERE tipo_atividade = 'CQ') AS first_cq_date,
          min(data) FILTER (WHERE tipo_atividade = 'Revisão') AS first_revisao_date,
          CAST(min(data) FILTER (WHERE tipo_atividade = 'Revisão') - min(data) FILTER (WHERE tipo_atividade = 'CQ') AS INTEGER) AS turnaround_days
        FROM worklog WHERE referencia IS NOT NULL AND tipo_atividade IN ('CQ', 'Revisão')
        GROUP BY referencia
        HAVING count(*) FILTER (WHERE tipo_atividade = 'CQ') > 0
           AND count(*) FILTER (WHERE tipo_atividade = 'Revisão') > 0""",
    "duplicate_log_entries": """WITH j AS (SELECT * FROM worklog WHERE NOT (num_docs = 0 AND data IS NULL
            AND referencia IS NULL AND tipo_atividade IS NULL AND enviado_por IS NULL AND idioma IS NULL
            AND arquivos_em IS NULL AND laudas IS NULL AND inicio IS NULL AND termino IS NULL
            AND tipo_documento IS NULL))
        SELECT id, min(id) OVER g AS first_id, count(*) OVER g AS copies FROM j
        WINDOW g AS (PARTITION BY ano_planilha, mes_aba, data, referencia, tipo_atividade, enviado_por,
          idioma, arquivos_em, laudas, inicio, termino, num_docs, tipo_documento)
        QUALIFY count(*) OVER g > 1""",
    "ingest_workbooks": f"SELECT {WORKLOG_COLUMNS_SQL} FROM worklog",
    "rebuild_year": f"SELECT {WORKLOG_COLUMNS_SQL} FROM worklog WHERE ano_planilha = 2024",
    "refresh_worklog_stream": f"SELECT {WORKLOG_COLUMNS_SQL.replace('id, ', '', 1)} FROM worklog",
    "inconsistent_rows": """SELECT id, rule, workbook_id, sheet_pos, row_pos, ano_planilha, mes_num, data,
          inicio, termino, tipo_atividade FROM (
          SELECT *, 'end_before_start' AS rule FROM worklog WHERE termino < inicio
          UNION ALL SELECT *, 'unknown_activity' FROM worklog WHERE tipo_atividade NOT IN ('CQ', 'Revisão')
          UNION ALL SELECT *, 'date_outside_sheet_month' FROM worklog
            WHERE mes_num IS NOT NULL AND (year(data) <> ano_planilha OR month(data) <> mes_num))""",

    "standardize_sheets": """SELECT workbook_id, sheet_pos, row_pos, ano_planilha, data, referencia,
          tipo_atividade, enviado_por, idioma, arquivos_em, laudas, inicio, termino, num_docs,
          tipo_documento, mes_aba, mes_num FROM typed_all WHERE NOT doc_error""",
    "workbook_ingest_summary": """WITH per_sheet AS (
          SELECT workbook_id, count(*) AS sheets,
                 count(*) FILTER (WHERE status = 'note') AS note_sheets,
                 count(*) FILTER (WHERE status = 'empty') AS empty_sheets,
                 count(*) FILTER (WHERE status = 'used') AS used_sheets
          FROM status GROUP BY workbook_id),
        per_row AS (
          SELECT workbook_id, count(*) FILTER (WHERE NOT doc_error) AS rows_out,
                 count(*) FILTER (WHERE doc_error) AS quarantined
          FROM typed_all GROUP BY workbook_id)
        SELECT w.workbook_id, w.file_path, coalesce(s.sheets, 0) AS sheets,
          coalesce(s.note_sheets, 0) AS note_sheets, coalesce(s.empty_sheets, 0) AS empty_sheets,
          coalesce(s.used_sheets, 0) AS used_sheets, coalesce(r.rows_out, 0) AS rows_out,
          coalesce(r.quarantined, 0) AS quarantined, s.sheets IS NULL AS missing
        FROM workbooks w LEFT JOIN per_sheet s USING (workbook_id) LEFT JOIN per_row r USING (workbook_id)""",
    "overlap_counts_by_day": """WITH j AS (SELECT id, workbook_id, data, inicio, termino FROM worklog
          WHERE data IS NOT NULL AND inicio IS NOT NULL AND termino IS NOT NULL AND termino > inicio),
        pairs AS (SELECT a.workbook_id, a.data, count(*) AS overlapping_pairs FROM j a JOIN j b
          ON a.workbook_id = b.workbook_id AND a.data = b.data AND a.id < b.id
          AND greatest(a.inicio, b.inicio) < least(a.termino, b.termino) GROUP BY 1, 2),
        peaks AS (SELECT a.workbook_id, a.data, a.id, count(*) AS open_jobs FROM j a JOIN j b
          ON a.workbook_id = b.workbook_id AND a.data = b.data
          AND b.inicio <= a.inicio AND a.inicio < b.termino GROUP BY 1, 2, 3)
        SELECT j.workbook_id, j.data, count(DISTINCT j.id) AS jobs,
          coalesce(max(p.overlapping_pairs), 0) AS overlapping_pairs,
          CAST(max(k.open_jobs) AS INTEGER) AS max_concurrent
        FROM j LEFT JOIN pairs p USING (workbook_id, data) LEFT JOIN peaks k USING (workbook_id, data)
        GROUP BY j.workbook_id, j.data""",
    "work_sessions": """WITH j AS (SELECT id, workbook_id, data, inicio, termino FROM worklog
          WHERE data IS NOT NULL AND inicio IS NOT NULL AND termino IS NOT NULL AND termino > inicio),
        s AS (SELECT *, max(termino) OVER (PARTITION BY workbook_id, data ORDER BY inicio, termino, id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM j),
        f AS (SELECT *, CASE WHEN prev_end IS NULL OR inicio > prev_end + 900 THEN 1 ELSE 0 END AS new_session,
                greatest(termino - greatest(inicio, coalesce(prev_end, inicio)), 0) AS busy FROM s),
        n AS (SELECT *, sum(new_session) OVER (PARTITION BY workbook_id, data ORDER BY inicio, termino, id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM f)
        SELECT workbook_id, data, min(inicio) AS session_start, max(termino) AS session_end,
          count(*) AS jobs, CAST(sum(busy) AS BIGINT) AS busy_seconds
        FROM n GROUP BY workbook_id, data, session""",
    "session_gaps_by_owner": """WITH j AS (SELECT id, workbook_id, data, inicio, termino FROM worklog
          WHERE data IS NOT NULL AND inicio IS NOT NULL AND termino IS NOT NULL AND termino > inicio),
        s AS (SELECT *, max(termino) OVER (PARTITION BY workbook_id, data ORDER BY inicio, termino, id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM j),
        f AS (SELECT *, CASE WHEN prev_end IS NULL OR inicio > prev_end + 900 THEN 1 ELSE 0 END AS new_session,
                greatest(termino - greatest(inicio, coalesce(prev_end, inicio)), 0) AS busy FROM s),
        n AS (SELECT *, sum(new_session) OVER (PARTITION BY workbook_id, data ORDER BY inicio, termino, id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM f),
        sess AS (SELECT workbook_id, data, min(inicio) AS session_start, max(termino) AS session_end,
          count(*) AS jobs, CAST(sum(busy) AS BIGINT) AS busy_seconds
        FROM n GROUP BY workbook_id, data, session),
        g AS (SELECT *, session_start - lag(session_end) OVER (PARTITION BY workbook_id, data ORDER BY session_start) AS gap
              FROM sess)
        SELECT wb.owner, g.data, count(*) AS sessions, CAST(sum(g.busy_seconds) AS BIGINT) AS busy_seconds,
          CAST(coalesce(sum(g.gap), 0) AS BIGINT) AS idle_seconds, CAST(max(g.gap) AS INTEGER) AS longest_gap_seconds
        FROM g JOIN workbooks wb USING (workbook_id) GROUP BY wb.owner, g.data""",
}


def _csv_text(x: str) -> str:
    return (
        f"coalesce(CASE WHEN regexp_matches({x}, '[,\"\\r\\n]') "
        f"THEN '\"' || replace({x}, '\"', '\"\"') || '\"' ELSE {x} END, '')"
    )


def _csv_clock_text(x: str) -> str:
    return f"coalesce(printf('%02d:%02d:%02d', {x} // 3600, {x} % 3600 // 60, {x} % 60), '')"


_PAGES_TEXT = (
    "coalesce(CASE WHEN ends_with(rtrim(CAST(laudas AS VARCHAR), '0'), '.') "
    "THEN rtrim(CAST(laudas AS VARCHAR), '0') || '0' ELSE rtrim(CAST(laudas AS VARCHAR), '0') END, '')"
)

_RECORD_TEXT = " || ',' || ".join([
    "coalesce(strftime(data, '%d/%m/%Y'), '')",
    _csv_text("referencia"), _csv_text("tipo_atividade"), _csv_text("enviado_por"), _csv_text("idioma"),
    _csv_text("arquivos_em"), _PAGES_TEXT, _csv_clock_text("inicio"), _csv_clock_text("termino"),
    "coalesce(CAST(num_docs AS VARCHAR), '')", _csv_text("tipo_documento"),
    "coalesce(CAST(ano_planilha AS VARCHAR), '')", _csv_text("mes_aba"), "coalesce(CAST(mes_num AS VARCHAR), '')",
])

REPORTS["save_worklog_table"] = f"SELECT {WORKLOG_COLUMNS_SQL} FROM worklog WHERE coalesce(length(referencia) <= 50, true) AND coalesce(length(tipo_atividade) <= 20, true) AND coalesce(length(enviado_por) <= 50, true) AND coalesce(length(idioma) <= 30, true) AND coalesce(length(arquivos_em) <= 50, true) AND coalesce(length(tipo_documento) <= 100, true) AND coalesce(length(mes_aba) <= 50, true)"
REPORTS["export_worklog_csv"] = f"SELECT id, {_RECORD_TEXT} AS line FROM worklog"


REPORTS["duration_outliers"] = f"""WITH t AS (SELECT id, tipo_documento, CAST(termino - inicio AS DOUBLE) AS s
          FROM worklog WHERE {TIMED}),
        m AS (SELECT tipo_documento, median(s) AS med FROM t GROUP BY tipo_documento),
        d AS (SELECT t.*, m.med, abs(t.s - m.med) AS dev FROM t JOIN m
              ON t.tipo_documento IS NOT DISTINCT FROM m.tipo_documento),
        a AS (SELECT tipo_documento, median(dev) AS mad FROM d GROUP BY tipo_documento)
        SELECT d.id, d.tipo_documento, d.s / 60.0 AS minutes, d.med / 60.0 AS median_minutes, a.mad / 60.0 AS mad
        FROM d JOIN a ON d.tipo_documento IS NOT DISTINCT FROM a.tipo_documento
        WHERE a.mad > 0 AND d.dev > 5 * a.mad"""


# Queries over the raw tables that do not need the work log.
RAW_QUERIES = {
    "current_uploads": """SELECT file_path, workbook_id, version, uploaded_at, owner,
          TRY_CAST(year_label AS INTEGER) AS ano_planilha, uploads FROM (
          SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY version DESC, uploaded_at, workbook_id) AS rk,
                 count(*) OVER (PARTITION BY file_path) AS uploads
          FROM workbooks) WHERE rk = 1""",
    "late_uploads": """SELECT u.workbook_id, u.file_path, u.version, u.uploaded_at,
          min(n.uploaded_at) AS newer_uploaded_at
        FROM workbooks u JOIN workbooks n ON n.file_path = u.file_path AND n.version > u.version
        GROUP BY u.workbook_id, u.file_path, u.version, u.uploaded_at
        HAVING min(n.uploaded_at) < u.uploaded_at""",
    "duplicate_uploads": """SELECT workbook_id, file_path, version, first_workbook_id FROM (
          SELECT *, first_value(workbook_id) OVER (PARTITION BY file_path, content_hash
                   ORDER BY uploaded_at, workbook_id) AS first_workbook_id
          FROM workbooks) WHERE workbook_id <> first_workbook_id""",
    "export_duplicate_records": """SELECT line, count(*) AS occurrences, count(DISTINCT export_id) AS exports
        FROM export_lines WHERE line_no >= 1 GROUP BY line HAVING count(*) >= 2""",
    "uploads_per_day_stream": """SELECT CAST(uploaded_at AS DATE) AS day, count(*) AS uploads,
          count(DISTINCT file_path) AS paths, CAST(sum(byte_size) AS BIGINT) AS bytes,
          count(*) FILTER (WHERE version > 1) AS new_versions
        FROM workbooks GROUP BY 1""",
}

# Queries over the sheet decisions.
SHEET_QUERIES = {
    "sheet_rows_with_headers": f"""SELECT r.workbook_id, r.sheet_pos, r.row_pos,
          TRY_CAST(w.year_label AS INTEGER) AS ano_planilha, s.sheet_name, s.headers,
          list_transform(list_resize(r.cells, greatest(len(r.cells), len(s.headers))),
            lambda c: {_null_placeholder('c')}) AS cells
        FROM sheet_rows r JOIN sheets s USING (workbook_id, sheet_pos) JOIN workbooks w USING (workbook_id)""",
    "unmapped_headers": f"""SELECT header, count(*) AS sheets, CAST(sum(nrows) AS BIGINT) AS rows FROM (
          SELECT workbook_id, sheet_pos, nrows, unnest(list_distinct(headers)) AS header
          FROM status WHERE status = 'used')
        WHERE header IS NOT NULL AND NOT list_contains({_sql_list([a for v in HEADER_ALIASES.values() for a in v])}, header)
        GROUP BY header""",
    "invalid_cells_report": f"""SELECT field, raw_value, count(*) AS rows FROM (
          SELECT 'data' AS field, data AS raw_value FROM raw UNION ALL
          SELECT 'inicio', inicio FROM raw UNION ALL SELECT 'termino', termino FROM raw UNION ALL
          SELECT 'laudas', laudas FROM raw UNION ALL SELECT 'num_docs', num_docs FROM raw)
        WHERE raw_value IS NOT NULL AND CASE field
          WHEN 'data' THEN {_date('raw_value')} IS NULL
          WHEN 'inicio' THEN {_clock('raw_value')} IS NULL
          WHEN 'termino' THEN {_clock('raw_value')} IS NULL
          WHEN 'laudas' THEN {_pages('raw_value')} IS NULL
          ELSE NOT {_count_whole('raw_value')} END
        GROUP BY field, raw_value""",
    "usable_sheets": "SELECT workbook_id, sheet_pos, sheet_name, status FROM status",
    "resolve_sheet_headers": "SELECT * EXCLUDE (sheet_name) FROM layout",
    "sheet_month_numbers": f"""SELECT sheet_name, {_month('sheet_name')} AS mes_num, count(*) AS sheets
        FROM status WHERE status = 'used' GROUP BY sheet_name""",
    "sheet_layout_inventory": """SELECT headers, count(*) AS sheets, count(DISTINCT workbook_id) AS uploads,
          CAST(sum(nrows) AS BIGINT) AS rows FROM status WHERE status = 'used' GROUP BY headers""",
    "normalize_activity_values": f"""SELECT tipo_atividade AS raw_value,
          {_activity('tipo_atividade')} AS tipo_atividade, count(*) AS rows FROM raw GROUP BY 1""",
    "parse_sheet_dates": f"""SELECT data AS raw_value, {_date('data')} AS data, count(*) AS rows
        FROM raw GROUP BY 1""",
    "parse_page_counts": f"""SELECT laudas AS raw_value, {_pages('laudas')} AS laudas, count(*) AS rows
        FROM raw GROUP BY 1""",
    "parse_clock_times": f"""SELECT v AS raw_value, {_clock('v')} AS seconds, count(*) AS occurrences
        FROM (SELECT inicio AS v FROM raw UNION ALL SELECT termino FROM raw) GROUP BY 1""",
    "parse_document_counts": f"""SELECT num_docs AS raw_value,
          CASE WHEN NOT {_count_readable('num_docs')} THEN 0
               WHEN {_count_whole('num_docs')} THEN CAST({_count_value('num_docs')} AS INTEGER) END AS num_docs,
          {_count_readable('num_docs')} AND NOT {_count_whole('num_docs')} AS error,
          count(*) AS rows FROM raw GROUP BY 1""",
}


# Earlier CSV exports parsed back into typed records (RE2 has no possessive
# quantifiers; plain alternation is enough for a test oracle).
_CSV_FIELD = r'(?:"(?:[^"]|"")*"|[^,"]*)'
_V = {name: f"vals[{i}]" for i, name in enumerate([
    "data", "referencia", "tipo_atividade", "enviado_por", "idioma", "arquivos_em", "laudas",
    "inicio", "termino", "num_docs", "tipo_documento", "ano_planilha", "mes_aba", "mes_num"], start=1)}


def _csv_clock(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"AND CAST(substring({x}, 1, 2) AS INTEGER) <= 23 AND CAST(substring({x}, 4, 2) AS INTEGER) <= 59 "
        f"AND CAST(substring({x}, 7, 2) AS INTEGER) <= 59 THEN CAST(substring({x}, 1, 2) AS INTEGER) * 3600 "
        f"+ CAST(substring({x}, 4, 2) AS INTEGER) * 60 + CAST(substring({x}, 7, 2) AS INTEGER) END"
    )


def _csv_int_ok(x: str) -> str:
    return f"({x} IS NULL OR (regexp_full_match({x}, '-?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL))"


_CSV_LIMITS = {"referencia": 50, "tipo_atividade": 20, "enviado_por": 50, "idioma": 30,
               "arquivos_em": 50, "tipo_documento": 100, "mes_aba": 50}

EXPORT_RECORDS_CTES = f"""WITH
rec AS (SELECT DISTINCT * FROM export_lines WHERE line_no >= 1),
fields AS (
  SELECT export_id, line_no,
         regexp_full_match(line, '{_CSV_FIELD}(,{_CSV_FIELD})*') AS ok_form,
         regexp_extract_all(',' || line, ',({_CSV_FIELD})', 1) AS raw
  FROM rec),
vals AS (
  SELECT export_id, line_no, ok_form, len(raw) AS n,
         [CASE WHEN x = '' THEN NULL WHEN starts_with(x, '"')
               THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END FOR x IN raw] AS vals
  FROM fields),
parsed AS (
  SELECT export_id, line_no, ok_form, n,
    TRY_CAST({_V['ano_planilha']} AS INTEGER) AS ano_planilha,
    CAST(try_strptime({_V['data']}, '%d/%m/%Y') AS DATE) AS data,
    {_V['referencia']} AS referencia, {_V['tipo_atividade']} AS tipo_atividade,
    {_V['enviado_por']} AS enviado_por, {_V['idioma']} AS idioma, {_V['arquivos_em']} AS arquivos_em,
    CASE WHEN regexp_full_match({_V['laudas']}, '-?[0-9]+([.][0-9]+)?')
         THEN TRY_CAST({_V['laudas']} AS DECIMAL(18,6)) END AS laudas,
    {_csv_clock(_V['inicio'])} AS inicio, {_csv_clock(_V['termino'])} AS termino,
    TRY_CAST({_V['num_docs']} AS INTEGER) AS num_docs, {_V['tipo_documento']} AS tipo_documento,
    {_V['mes_aba']} AS mes_aba, TRY_CAST({_V['mes_num']} AS INTEGER) AS mes_num,
    ok_form AND n = 14
      AND ({_V['data']} IS NULL OR (regexp_full_match({_V['data']}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
           AND try_strptime({_V['data']}, '%d/%m/%Y') IS NOT NULL))
      AND ({_V['laudas']} IS NULL OR (regexp_full_match({_V['laudas']}, '-?[0-9]+([.][0-9]+)?')
           AND TRY_CAST({_V['laudas']} AS DECIMAL(18,6)) IS NOT NULL))
      AND ({_V['inicio']} IS NULL OR {_csv_clock(_V['inicio'])} IS NOT NULL)
      AND ({_V['termino']} IS NULL OR {_csv_clock(_V['termino'])} IS NOT NULL)
      AND {_csv_int_ok(_V['num_docs'])} AND {_csv_int_ok(_V['ano_planilha'])} AND {_csv_int_ok(_V['mes_num'])}
      AND {" AND ".join(f"coalesce(length({_V[c]}) <= {n}, true)" for c, n in _CSV_LIMITS.items())} AS valid
  FROM vals),
loaded AS (
  SELECT export_id, line_no, ano_planilha, data, referencia, tipo_atividade, enviado_por, idioma,
         arquivos_em, laudas, inicio, termino, num_docs, tipo_documento, mes_aba, mes_num
  FROM parsed WHERE valid)
"""

EXPORT_QUERIES = {
    "load_export_csv": "SELECT * FROM loaded",
}


def _merge_with(ctes: str, sql: str) -> str:
    body = sql.lstrip()
    if body.upper().startswith("WITH "):
        return ctes.rstrip() + ",\n" + body[5:]
    return ctes + "\n" + body


def worklog_query(report_sql: str) -> str:
    """A report over ``worklog`` as one statement over the raw tables."""
    return _merge_with(WORKLOG_CTES, report_sql)


def sheet_query(sql: str) -> str:
    return _merge_with("WITH " + SHEET_STATUS_CTES.strip(), sql)


def oracle_queries() -> dict[str, str]:
    """Every reference statement, keyed by job name."""
    out = {name: worklog_query(sql) for name, sql in REPORTS.items()}
    out.update(RAW_QUERIES)
    out.update({name: sheet_query(sql) for name, sql in SHEET_QUERIES.items()})
    out.update({name: EXPORT_RECORDS_CTES + sql for name, sql in EXPORT_QUERIES.items()})
    out["reconcile_exports_with_worklog"] = worklog_query(
        "WITH " + EXPORT_RECORDS_CTES.strip()[5:] + """,
        w AS (SELECT ano_planilha, mes_num, count(*) AS worklog_rows FROM worklog GROUP BY ALL),
        e AS (SELECT ano_planilha, mes_num, count(*) AS export_rows FROM loaded GROUP BY ALL)
        SELECT coalesce(w.ano_planilha, e.ano_planilha) AS ano_planilha,
               CASE WHEN w.ano_planilha IS NOT NULL THEN w.mes_num ELSE e.mes_num END AS mes_num,
               coalesce(w.worklog_rows, 0) AS worklog_rows, coalesce(e.export_rows, 0) AS export_rows,
               coalesce(w.worklog_rows, 0) - coalesce(e.export_rows, 0) AS difference
        FROM w FULL OUTER JOIN e ON w.ano_planilha IS NOT DISTINCT FROM e.ano_planilha
          AND w.mes_num IS NOT DISTINCT FROM e.mes_num"""
    )
    return out
