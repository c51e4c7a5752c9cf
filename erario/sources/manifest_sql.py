"""Check SQL (DuckDB dialect) for the manifest jobs, over views named after the landing tables."""

_PATHS = """
SELECT file_path AS path FROM export_lines
UNION SELECT file_path FROM revenue_rows
UNION SELECT path FROM revenue_pages
UNION SELECT path FROM portal_payloads
"""

_SEG = "CASE WHEN len(string_split({p}, '/')) >= {i} THEN string_split({p}, '/')[{i}] END"


def _seg(p: str, i: int) -> str:
    return _SEG.format(p=p, i=i)


ROUTE_FILES_SQL = f"""
WITH f AS (SELECT DISTINCT file_path, lower(string_split(file_path, '/')[-1]) AS name FROM export_lines)
SELECT file_path,
       {_seg('file_path', 4)} AS folder,
       CASE WHEN {_seg('file_path', 4)} IN ('empenhadas', 'liquidadas', 'pagas') THEN 'stg_despesas_' || {_seg('file_path', 4)}
            ELSE 'stg_outros' END AS target,
       CASE WHEN name LIKE '%empenhad%' THEN 'empenhadas' WHEN name LIKE '%liquidad%' THEN 'liquidadas'
            WHEN name LIKE '%paga%' THEN 'pagas' ELSE 'desconhecido' END AS stage_tag
FROM f
"""

LATEST_FILE_PER_PERIOD_SQL = f"""
WITH f AS (SELECT DISTINCT file_path FROM export_lines),
g AS (
  SELECT file_path, {_seg('file_path', 3)} AS ibge_code, {_seg('file_path', 4)} AS stage,
         regexp_extract(string_split(file_path, '/')[-1], 'ano([0-9]{{4}})', 1) AS y
  FROM f WHERE {_seg('file_path', 2)} = 'despesas'
)
SELECT ibge_code, stage, CAST(y AS INTEGER) AS ano, max(file_path) AS file_path, count(*) AS n_files
FROM g WHERE stage IN ('empenhadas', 'liquidadas', 'pagas') AND y <> ''
GROUP BY ibge_code, stage, y
"""

YEAR_FROM_PATH_SQL = f"""
WITH p AS ({_PATHS}),
n AS (SELECT path, string_split(path, '/')[-1] AS name FROM p),
x AS (
  SELECT path,
         NULLIF(regexp_extract(name, '([0-9]{{4}})', 1), '') AS y_name,
         NULLIF(regexp_extract(name, '([0-9]{{4}})[-_]12[-_]31', 1), '') AS y_dec,
         NULLIF(regexp_extract(name, '((19|20)[0-9]{{2}})', 1), '') AS y_cent,
         try_strptime(regexp_extract(name, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '%Y-%m-%d') AS d,
         CAST(NULLIF(regexp_extract(path, '([0-9]{{4}})', 1), '') AS INTEGER) AS y_head
  FROM n
)
SELECT path,
       CAST(y_name AS INTEGER) AS year_name,
       CAST(COALESCE(y_dec, y_cent) AS INTEGER) AS year_report,
       CASE WHEN d IS NOT NULL THEN CAST(year(d) AS INTEGER)
            WHEN y_head BETWEEN 1900 AND 2100 THEN y_head END AS year_loader
FROM x
"""

DISCOVER_FILES_SQL = f"""
WITH p AS ({_PATHS}),
n AS (SELECT path, string_split(path, '/') AS parts, string_split(path, '/')[-1] AS name FROM p),
x AS (
  SELECT path, parts,
         CASE WHEN contains(name, '.') THEN lower(string_split(name, '.')[-1]) END AS ext,
         list_has_any(list_transform(parts[1:len(parts) - 1], lambda s: lower(s)), ['backup']) AS excluded
  FROM n
)
SELECT path,
       CASE WHEN len(parts) >= 2 THEN parts[2] END AS area,
       CASE WHEN len(parts) >= 3 AND parts[2] IN ('despesas', 'receitas', 'relatorios') THEN parts[3] END AS ibge_code,
       ext
FROM x WHERE ext = 'csv' AND NOT COALESCE(excluded, false)
"""
