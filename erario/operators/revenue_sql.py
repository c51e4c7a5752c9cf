"""Check SQL (DuckDB dialect) for the revenue jobs, over a view named ``revenue_rows``.

Used to check the Spark plans: each constant states what one job returns.
"""

# Characters trimmed from text cells: ASCII whitespace, no-break spaces and the BOM.
_EDGE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160) || chr(8199) || chr(8239) || chr(65279)"

_NUM = "'^-?[0-9]+(\\.[0-9]+)?$'"


def _blank_null(c: str) -> str:
    return f"NULLIF(trim({c}, {_EDGE}), '')"


def _amount(c: str) -> str:
    t = f"trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160) || chr(8199) || chr(8239))"
    return f"CASE WHEN regexp_matches({t}, {_NUM}) THEN CAST({t} AS DECIMAL(18,2)) END"


REVENUE_STAGING_SQL = f"""
WITH f AS (
  SELECT *, regexp_extract(string_split(file_path, '/')[-1], '^receita_prev_arrec_([0-9]{{4}})\\.csv$', 1) AS fy
  FROM revenue_rows
)
SELECT file_path,
       CAST(line_no AS INTEGER) AS line_no,
       split_part(file_path, '/', 3) AS ibge_code,
       COALESCE(TRY_CAST(trim(ano) AS INTEGER), CAST(fy AS INTEGER)) AS ano,
       CASE WHEN length({_blank_null('codigo')}) < 2 THEN lpad({_blank_null('codigo')}, 2, '0') ELSE {_blank_null('codigo')} END AS codigo,
       {_blank_null('especificacao')} AS especificacao,
       {_blank_null('subitem')} AS subitem,
       {_amount('previsao')} AS previsao,
       {_amount('arrecadacao')} AS arrecadacao,
       {_amount('para_mais')} AS para_mais,
       {_amount('para_menos')} AS para_menos
FROM f WHERE fy <> ''
"""

_SUMS = ", ".join(f"CAST(SUM({c}) AS DECIMAL(28,2)) AS {c}" for c in ("previsao", "arrecadacao", "para_mais", "para_menos"))

REVENUE_BY_TYPE_SQL = f"""
WITH s AS ({REVENUE_STAGING_SQL})
SELECT ibge_code, ano, codigo, especificacao, {_SUMS}
FROM s WHERE subitem IS NULL AND especificacao IS NOT NULL
GROUP BY ALL
"""

REVENUE_BY_SUBITEM_SQL = f"""
WITH s AS ({REVENUE_STAGING_SQL})
SELECT ibge_code, ano, codigo, COALESCE(especificacao, '') AS especificacao_pai, subitem, {_SUMS}
FROM s WHERE subitem IS NOT NULL
GROUP BY ALL
"""

REVENUE_SUMMARY_SQL = f"""
WITH s AS ({REVENUE_STAGING_SQL})
SELECT ibge_code, ano,
       CAST(SUM(previsao) AS DECIMAL(28,2)) AS previsao_total,
       CAST(SUM(arrecadacao) AS DECIMAL(28,2)) AS arrecadacao_total,
       CAST(SUM(para_mais) AS DECIMAL(28,2)) AS para_mais_total,
       CAST(SUM(para_menos) AS DECIMAL(28,2)) AS para_menos_total
FROM s GROUP BY ibge_code, ano
"""

REVENUE_FACT_SQL = f"""
WITH s AS ({REVENUE_STAGING_SQL})
SELECT ibge_code, ano AS exercicio, codigo, especificacao, subitem,
       CAST(SUM(COALESCE(previsao, 0)) AS DECIMAL(28,2)) AS previsao,
       CAST(SUM(COALESCE(arrecadacao, 0)) AS DECIMAL(28,2)) AS arrecadacao
FROM s GROUP BY ALL
"""

REVENUE_TOTALS_SQL = f"""
WITH f AS ({REVENUE_FACT_SQL})
SELECT ibge_code, exercicio,
       CAST(SUM(previsao) AS DECIMAL(28,2)) AS previsto,
       CAST(SUM(arrecadacao) AS DECIMAL(28,2)) AS arrecadado
FROM f GROUP BY ibge_code, exercicio
"""

REVENUE_FACT_BY_LABEL_SQL = f"""
WITH s AS ({REVENUE_STAGING_SQL})
SELECT ibge_code, ano AS exercicio, especificacao,
       CAST(SUM(COALESCE(previsao, 0)) AS DECIMAL(28,2)) AS previsao,
       CAST(SUM(COALESCE(arrecadacao, 0)) AS DECIMAL(28,2)) AS arrecadacao
FROM s GROUP BY ALL
"""

REVENUE_BY_CODE_SQL = f"""
WITH f AS ({REVENUE_FACT_SQL})
SELECT ibge_code, exercicio AS ano, codigo, MAX(especificacao) AS especificacao,
       CAST(SUM(previsao) AS DECIMAL(28,2)) AS previsao,
       CAST(SUM(arrecadacao) AS DECIMAL(28,2)) AS arrecadacao
FROM f WHERE codigo IS NOT NULL GROUP BY ibge_code, exercicio, codigo
"""

TOTAL_ROWS_SQL = f"""
WITH s AS ({REVENUE_STAGING_SQL})
SELECT file_path, line_no, ibge_code, ano, codigo, especificacao
FROM s WHERE upper(codigo) = 'TOTAL' OR upper(especificacao) = 'TOTAL'
"""

FOLD_LABELS_SQL = f"""
WITH t AS (
  SELECT especificacao AS texto FROM revenue_rows WHERE especificacao IS NOT NULL
  UNION SELECT subitem FROM revenue_rows WHERE subitem IS NOT NULL
),
f AS (SELECT texto, strip_accents(lower(trim(texto, {_EDGE}))) AS folded FROM t)
SELECT texto, folded, trim(regexp_replace(folded, '[^\\p{{L}}\\p{{N}}]+', '_', 'g'), '_') AS chave FROM f
"""
