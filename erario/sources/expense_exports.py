"""Expense exports: from landed physical lines to typed rows.

Each export file is one stage and fiscal year of one municipality, landed as
one row per physical line (``file_path, line_no, line``). Files differ in
separator, quoting, header names and column order, so every file's layout is
read from its own first line and bound by name, never by position.

The plan is:

1. ``file_layouts``: one row per file from line 1 -- separator, folded header
   names and the position of every logical field.
2. ``file_status``: validity and quarantine reason per file, from the year and
   entity cells of few lines.
3. ``parse_lines``: the lines of the chosen files joined to their layouts (a
   broadcast when the layouts are provably small), split into cells and typed.

All of it is built from JVM expressions; nothing runs in Python per row.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.amounts import MONEY, with_brl_amounts
from erario.functions.text import (
    cell_at,
    clean_cells,
    file_name,
    is_blank_line,
    label_key,
    path_segment,
    separator_of,
    strip_left,
    trimmed_cells,
)
from erario.functions.years import year_from_name, year_in_text
from erario.operators.joins import join_small, materialize, spread

# Stage folders of the expense exports.
STAGES = ("empenhadas", "liquidadas", "pagas")

# Logical amount fields of an expense row.
AMOUNT_FIELDS = ("bruto", "estornado", "reversao", "restos", "estornado_restos", "liquido")

# Folded header name bound to each amount field, per stage.
STAGE_AMOUNT_COLUMNS = {
    "empenhadas": {
        "bruto": "empenhado",
        "estornado": "estornado",
        "reversao": "reversao",
        "liquido": "liquido",
    },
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

# Optional dimensions, bound to the first present of x, nome_x, x_nome, descricao_x.
DIMENSIONS = ("orgao", "unidade", "funcao")

# Lines of a file that are looked at first for a data line.
FIRST_LINES = 20

# Entity cells that mark a total row (compared lower-cased).
TOTAL_ENTITY_CELLS = ("total", "total geral")

ROW_COLUMNS = (
    "file_path",
    "line_no",
    "ibge_code",
    "tipo",
    "ano",
    "entidade",
    "orgao",
    "unidade",
    "funcao",
    *AMOUNT_FIELDS,
)


def _pos(names: Column, name: str) -> Column:
    """1-based position of the first header named ``name``, NULL when absent."""
    p = F.array_position(names, name).cast("int")
    return F.when(p > 0, p)


def dimension_candidates(dim: str) -> list[str]:
    """Header names accepted for an optional dimension, in order of preference."""
    return [dim, f"nome_{dim}", f"{dim}_nome", f"descricao_{dim}"]


def _stage_pos(names: Column, tipo: Column, field: str) -> Column:
    expr = None
    for stage, cols in STAGE_AMOUNT_COLUMNS.items():
        if field not in cols:
            continue
        cond = tipo == stage
        val = _pos(names, cols[field])
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr if expr is not None else F.lit(None).cast("int")


def _required_bound(tipo: Column) -> Column:
    """True when the year, entity and every amount column of the stage are bound."""
    conds = []
    for stage, cols in STAGE_AMOUNT_COLUMNS.items():
        all_bound = F.lit(True)
        for field in cols:
            all_bound = all_bound & F.col(f"pos_{field}").isNotNull()
        conds.append((tipo == stage) & all_bound)
    stage_ok = conds[0]
    for c in conds[1:]:
        stage_ok = stage_ok | c
    return F.col("pos_ano").isNotNull() & F.col("pos_entidade").isNotNull() & stage_ok


def expense_file_paths(lines: DataFrame) -> DataFrame:
    """Lines of files under ``landing/despesas/<ibge>/<stage>/``, tagged with municipality and stage."""
    path = F.col("file_path")
    found = lines.filter(path.rlike(rf"\A[^/]*+/despesas/[^/]*+/(?:{'|'.join(STAGES)})(?:/|\z)"))
    return found.withColumns({"ibge_code": path_segment(path, 3), "tipo": path_segment(path, 4)})


def file_layouts(lines: DataFrame) -> DataFrame:
    """One row per expense file, read from its first line.

    Columns: file_path, ibge_code, tipo, header (as stored), is_html, sep,
    header_cells (trimmed, unquoted), names (folded), pos_<field> for every
    logical field and ``binds`` (year, entity and all stage amounts found).
    """
    head = lines.filter(F.col("line_no") == 1)
    base = head.select(
        "file_path",
        "ibge_code",
        "tipo",
        F.col("line").alias("header"),
        strip_left(F.col("line")).startswith("<").alias("is_html"),
        separator_of(F.col("line")).alias("sep"),
    )
    with_cells = base.withColumn("header_cells", clean_cells(F.col("header"), F.col("sep"))).withColumn(
        "names", F.transform("header_cells", label_key)
    )
    names = F.col("names")
    tipo = F.col("tipo")
    cols = {
        "pos_ano": F.coalesce(_pos(names, "exercicio"), _pos(names, "ano")),
        "pos_entidade": _pos(names, "entidade"),
    }
    for dim in DIMENSIONS:
        cols[f"pos_{dim}"] = F.coalesce(*[_pos(names, n) for n in dimension_candidates(dim)])
    for field in AMOUNT_FIELDS:
        cols[f"pos_{field}"] = _stage_pos(names, tipo, field)
    out = with_cells.withColumns(cols)
    return out.withColumn("binds", _required_bound(tipo))


LAYOUT_POSITIONS = ("pos_ano", "pos_entidade", *[f"pos_{d}" for d in DIMENSIONS], *[f"pos_{f}" for f in AMOUNT_FIELDS])


def bound_cells(lines: DataFrame, layouts: DataFrame, cells: dict[str, str]) -> DataFrame:
    """Lines of the files in ``layouts`` with the cells of the named logical fields, each cleaned, and what kind of line each is.

    Adds the layout, ``cells`` (unquoted and trimmed, '' when blank), ano_nome and is_header, is_blank and is_total. ``cells`` maps fields to the
    columns that take them; it must hold the year as year_cell and the entity as entidade, which tell total rows.
    """
    layout = layouts.select("file_path", "ibge_code", "tipo", "sep", year_from_name(F.col("file_path")).alias("ano_nome"), *LAYOUT_POSITIONS)
    j = join_small(lines.select("file_path", "line_no", "line"), layout, "file_path")
    # The optimizer pushes filters below a plain column, splitting each line once more for every cell they read. It
    # pushes none that reads what explode makes, so the split is exploded from an array of one.
    j = j.withColumn("cells", F.explode(F.array(trimmed_cells(F.col("line"), F.col("sep")))))
    keep = ["file_path", "line_no", "line", "ibge_code", "tipo", "sep", "ano_nome", "cells", *[f"pos_{f}" for f in AMOUNT_FIELDS]]
    j = j.select(*keep, *[cell_at(F.col("cells"), F.col(f"pos_{k}")).alias(v) for k, v in cells.items()])
    short = F.length("entidade") <= max(map(len, TOTAL_ENTITY_CELLS))  # spares lower-casing long names
    is_total = F.coalesce(F.col("year_cell").rlike("(?i)total"), F.lit(False)) | F.coalesce(
        short & F.lower(F.col("entidade")).isin(*TOTAL_ENTITY_CELLS), F.lit(False)
    )
    return j.withColumns({"is_header": F.col("line_no") == 1, "is_blank": is_blank_line(F.col("line"), F.col("sep")), "is_total": is_total})


def is_data() -> Column:
    """A line that is neither the header nor a blank or total line."""
    return ~F.col("is_header") & ~F.col("is_blank") & ~F.col("is_total")


def parse_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Every line of the files in ``layouts`` with its cells and typed fields.

    Adds to ``bound_cells``: ano_celula, ano, the three dimensions, texto_<field> and the parsed value of
    every amount field (NULL when the file has no such column). Line 1 is kept with ``is_header``.

    Each projection keeps only what later steps read, so every stage stays
    under the whole-stage code generation field limit.
    """
    named = {"ano": "year_cell", "entidade": "entidade", "orgao": "orgao", "unidade": "unidade", "funcao": "funcao"}
    j = bound_cells(spread(lines), layouts, named | {f: f"texto_{f}" for f in AMOUNT_FIELDS})
    j = j.withColumn("ano_celula", year_in_text(F.col("year_cell")))
    j = j.withColumn("ano", F.coalesce(F.col("ano_celula"), F.col("ano_nome")))
    j = with_brl_amounts(j, {f"__v_{f}": F.col(f"texto_{f}") for f in AMOUNT_FIELDS})
    return j.withColumns(
        {f: F.when(F.col(f"pos_{f}").isNotNull(), F.col(f"__v_{f}")).cast(MONEY) for f in AMOUNT_FIELDS}
    ).drop(*[f"__v_{f}" for f in AMOUNT_FIELDS])


def file_status(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """One row per expense file with its validity and, unless it is valid, its line count and quarantine reason.

    reason: 'html' when line 1 starts with '<'; 'unbound_header' when the
    header lacks the year, entity or a stage amount; 'no_data' when no line
    other than blank and total rows remains; NULL for a valid file.

    One data line proves a file valid, and nearly every file has one among its first lines. So those are looked at
    first, by year and entity alone, and only files that they don't prove valid are read whole.
    """

    def data_lines_in(some: DataFrame, files: DataFrame) -> DataFrame:
        cells = bound_cells(some, files, {"ano": "year_cell", "entidade": "entidade"})
        return cells.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(is_data()).alias("n_data"))

    early = data_lines_in(lines.filter(F.col("line_no") <= FIRST_LINES), layouts.filter(F.col("binds") & ~F.col("is_html")))
    proven = materialize(early.filter("n_data > 0").select("file_path", F.lit(True).alias("proven")))
    rest = data_lines_in(lines, layouts.join(proven, "file_path", "left_anti"))
    s = layouts.select("file_path", "ibge_code", "tipo", "header", "is_html", "binds")
    s = s.join(proven, "file_path", "left").join(rest, "file_path", "left")
    reason = (
        F.when(F.col("proven"), F.lit(None).cast("string"))
        .when(F.col("is_html"), F.lit("html"))
        .when(~F.col("binds"), F.lit("unbound_header"))
        .when(F.coalesce(F.col("n_data"), F.lit(0)) == 0, F.lit("no_data"))
    )
    return s.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("proven", "n_data")


class ExpenseExports:
    """Layouts, file status and parsed lines of one ``export_lines`` table.

    The two per-file tables are stored once. Lines are parsed by the query that reads them, so it parses only the
    files and fields it needs, and nothing the size of the line table is cached.
    """

    def __init__(self, lines: DataFrame, tagged: bool = False):
        """``lines`` is an export_lines table, or already tagged with ibge_code and tipo."""
        cols = ["file_path", "line_no", "line"]
        self.lines = lines.select(*cols, "ibge_code", "tipo") if tagged else expense_file_paths(lines.select(*cols))
        self.layouts = materialize(file_layouts(self.lines))

    @cached_property
    def status(self) -> DataFrame:
        return materialize(file_status(self.lines, self.layouts))

    def valid_files(self) -> DataFrame:
        return self.status.filter("valid").select("file_path")

    def parsed(self, files: DataFrame | None = None) -> DataFrame:
        """Parsed lines of these files (``file_path``), of all files by default."""
        return parse_lines(self.lines, self.layouts if files is None else self.layouts.join(files.select("file_path"), "file_path", "left_semi"))

    def data_lines(self, files: DataFrame | None = None) -> DataFrame:
        """Parsed data lines of valid files, or of those ``files`` only, which must be valid."""
        return self.parsed(self.valid_files() if files is None else files).filter(is_data())

    def rows(self, files: DataFrame | None = None) -> DataFrame:
        """Typed expense rows: one per data line of a valid file that has a year. ``files`` as in ``data_lines``."""
        return self.data_lines(files).filter(F.col("ano").isNotNull()).select(*ROW_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Files that cannot be loaded, with the reason, header and line count."""
        return self.status.filter(~F.col("valid")).select(
            "file_path", "reason", "header", F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines")
        )


def file_year_in_name(path: Column) -> Column:
    """The fiscal year a file name carries as 'ano<YYYY>', NULL when absent."""
    m = F.regexp_extract(file_name(path), r"ano(\d{4})", 1)
    return F.when(m != "", m.cast("int"))
