"""Straightforward single-process versions of the parsing rules, used only to check the Spark jobs.

They read the Parquet tables with pyarrow and apply each rule line by line
with the standard ``csv`` and ``unicodedata`` modules.
"""

from __future__ import annotations

import csv
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

EDGE = " \t\r\n\x0b\x0c   ﻿"
STAGES = ("empenhadas", "liquidadas", "pagas")
STAGE_COLS = {
    "empenhadas": {"bruto": "empenhado", "estornado": "estornado", "reversao": "reversao", "liquido": "liquido"},
    "liquidadas": {
        "bruto": "liquidado_orcamento",
        "estornado": "estornado_orcamento",
        "restos": "liquidado_restos_a_pagar",
        "estornado_restos": "estornado_restos_a_pagar",
        "liquido": "liquido",
    },
    "pagas": {
        "bruto": "pago_orcamento",
        "estornado": "estornado_orcamento",
        "restos": "pago_restos_a_pagar",
        "estornado_restos": "estornado_restos_a_pagar",
        "liquido": "liquido",
    },
}
AMOUNTS = ("bruto", "estornado", "reversao", "restos", "estornado_restos", "liquido")
CENT = Decimal("0.01")


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def fold(s):
    s = s.strip(EDGE).lower()
    return "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")


def key(s):
    k = re.sub(r"[^0-9a-zÀ-￿]+", "_", fold(s))
    k = "".join(ch if (ch.isalnum()) else "_" for ch in k)
    k = re.sub(r"_+", "_", k)
    return k.strip("_")


def cells_of(line, sep):
    if line == "":
        return []
    row = next(csv.reader([line], delimiter=sep, quotechar='"'))
    out = []
    for c in row:
        c = c.strip(EDGE)
        if len(c) >= 2 and c.startswith('"') and c.endswith('"'):
            c = c[1:-1].replace('""', '"')
        c = c.strip(EDGE)
        out.append(c or None)
    return out


def brl(text):
    if text is None:
        return Decimal("0.00")
    s = text.replace("R$", "")
    s = "".join(ch for ch in s if ch not in EDGE.replace("﻿", ""))
    if s == "":
        return Decimal("0.00")
    neg = len(s) >= 2 and s.startswith("(") and s.endswith(")")
    if neg:
        s = s[1:-1]
    if "," in s:
        s = s.replace(".", "").replace(",", ".")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", s):
        return None
    v = Decimal(s).quantize(CENT, rounding=ROUND_HALF_UP)
    return -v if neg else v


def first4(s):
    m = re.search(r"(\d{4})", s or "")
    return int(m.group(1)) if m else None


def expense_rows(root):
    """Typed expense rows and per-file validity, by the documented rules."""
    files = {}
    for r in table(root, "export_lines"):
        files.setdefault(r["file_path"], []).append(r)
    rows, status = [], {}
    for path, lines in files.items():
        parts = path.split("/")
        if len(parts) < 5 or parts[1] != "despesas" or parts[3] not in STAGES:
            continue
        tipo, ibge = parts[3], parts[2]
        lines.sort(key=lambda r: r["line_no"])
        head = [r for r in lines if r["line_no"] == 1]
        if not head:
            continue
        header = head[0]["line"]
        if header.lstrip(EDGE).startswith("<"):
            status[path] = "html"
            continue
        sep = ";" if header.count(";") >= header.count(",") else ","
        names = [key(c) if c is not None else None for c in cells_of(header, sep)]

        def pos(n):
            return names.index(n) if n in names else None

        p = {"ano": pos("exercicio") if pos("exercicio") is not None else pos("ano"), "entidade": pos("entidade")}
        for d in ("orgao", "unidade", "funcao"):
            p[d] = next((pos(n) for n in (d, f"nome_{d}", f"{d}_nome", f"descricao_{d}") if pos(n) is not None), None)
        for f in AMOUNTS:
            p[f] = pos(STAGE_COLS[tipo][f]) if f in STAGE_COLS[tipo] else None
        if p["ano"] is None or p["entidade"] is None or any(p[f] is None for f in STAGE_COLS[tipo]):
            status[path] = "unbound_header"
            continue
        out = []
        for r in lines:
            if r["line_no"] == 1:
                continue
            c = cells_of(r["line"], sep)
            if all(x is None for x in c):
                continue

            def get(i):
                return c[i] if i is not None and i < len(c) else None

            yc, ent = get(p["ano"]), get(p["entidade"])
            if (yc and "total" in yc.lower()) or (ent and ent.lower() in ("total", "total geral")):
                continue
            out.append((r, c, get))
        if not out:
            status[path] = "no_data"
            continue
        status[path] = None
        name_year = first4(parts[-1])
        for r, c, get in out:
            ano = first4(get(p["ano"])) or name_year
            if ano is None:
                continue
            rec = {
                "file_path": path,
                "line_no": r["line_no"],
                "ibge_code": ibge,
                "tipo": tipo,
                "ano": ano,
                "entidade": get(p["entidade"]),
                "orgao": get(p["orgao"]),
                "unidade": get(p["unidade"]),
                "funcao": get(p["funcao"]),
            }
            for f in AMOUNTS:
                rec[f] = brl(get(p[f])) if p[f] is not None else None
            rows.append(rec)
    return rows, status


def expense_fact(root):
    """Expense fact from the latest valid file of each (municipality, stage, year in name)."""
    rows, status = expense_rows(root)
    latest = {}
    for path, reason in status.items():
        if reason is not None:
            continue
        m = re.search(r"ano(\d{4})", path.split("/")[-1])
        if not m:
            continue
        parts = path.split("/")
        k = (parts[2], parts[3], int(m.group(1)))
        latest[k] = max(latest.get(k, path), path)
    keep = set(latest.values())
    fact = {}
    for r in rows:
        if r["file_path"] not in keep:
            continue
        k = (r["ibge_code"], r["ano"], r["entidade"], r["orgao"], r["unidade"], r["funcao"])
        acc = fact.setdefault(k, [Decimal("0.00")] * 3)
        z = lambda v: v or Decimal("0.00")
        if r["tipo"] == "empenhadas":
            acc[0] += z(r["liquido"])
        else:
            acc[1 if r["tipo"] == "liquidadas" else 2] += z(r["bruto"]) + z(r["restos"])
    return fact


def _plain(v):
    return "" if v is None else f"{v:.2f}"


def row_hash(r):
    import hashlib

    parts = [r["tipo"], r["ibge_code"], str(r["ano"]), r["entidade"], r["orgao"], r["unidade"], r["funcao"]]
    parts = ["" if p is None else p for p in parts] + [_plain(r[f]) for f in AMOUNTS]
    return hashlib.md5("||".join(parts).encode("utf-8")).hexdigest()


def staging(root):
    """Rows kept when files load one batch each in ascending path order, appending unseen hashes."""
    rows, _ = expense_rows(root)
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_path"], []).append(r)
    seen, kept = set(), []
    for path in sorted(by_file):
        batch = [(r, row_hash(r)) for r in by_file[path]]
        kept += [(r, h) for r, h in batch if h not in seen]
        seen |= {h for _, h in batch}
    return kept


def _files(root):
    files = {}
    for r in table(root, "export_lines"):
        files.setdefault(r["file_path"], []).append(r)
    for v in files.values():
        v.sort(key=lambda r: r["line_no"])
    return files


def _expense_file(path):
    parts = path.split("/")
    return len(parts) >= 5 and parts[1] == "despesas" and parts[3] in STAGES


def _raw(line, sep):
    return next(csv.reader([line], delimiter=sep, quotechar='"')) if line else [""]


def normalized_headers(root):
    """Header names as the generic loader normalises them, per non-HTML expense file."""
    out = {}
    for path, lines in _files(root).items():
        if not _expense_file(path) or lines[0]["line_no"] != 1:
            continue
        h = lines[0]["line"]
        if h.lstrip(EDGE).startswith("<"):
            continue
        sep = ";" if h.count(";") >= h.count(",") else ","
        names = []
        for c in _raw(h, sep):
            c = c.replace("﻿", "").strip(EDGE).replace("–", "-").replace("—", "-").lower()
            c = re.sub(r"_+", "_", re.sub(r"[\s\-/]", "_", c))
            names.append(c)
        if "exercicio" not in names:
            names = ["exercicio" if n == "exercício" else n for n in names]
        out[path] = names
    return out


def derived_years(root):
    """(ano_celula, ano_nome, ano, origem) of every non-total data line of valid files."""
    rows, status = expense_rows(root)
    out = {}
    for path, lines in _files(root).items():
        if status.get(path, "x") is not None:
            continue
        h = lines[0]["line"]
        sep = ";" if h.count(";") >= h.count(",") else ","
        names = [key(c) if c is not None else None for c in cells_of(h, sep)]
        yp = names.index("exercicio") if "exercicio" in names else (names.index("ano") if "ano" in names else None)
        ep = names.index("entidade")
        ny = first4(path.split("/")[-1])
        for r in lines[1:]:
            c = cells_of(r["line"], sep)
            if all(x is None for x in c):
                continue
            yc = c[yp] if yp < len(c) else None
            ent = c[ep] if ep < len(c) else None
            if (yc and "total" in yc.lower()) or (ent and ent.lower() in ("total", "total geral")):
                continue
            cy = first4(yc)
            out[(path, r["line_no"])] = (cy, ny, cy or ny, "celula" if cy else ("nome" if ny else "nenhum"))
    return out
