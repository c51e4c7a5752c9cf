"""Header-level operators: normalised names, field binding and money-column detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.text import EDGE_CHARS, csv_cells
from erario.operators.joins import join_small
from erario.sources.expense_exports import (
    AMOUNT_FIELDS,
    DIMENSIONS,
    STAGE_AMOUNT_COLUMNS,
    ExpenseExports,
    dimension_candidates,
)

# A strictly formatted pt-BR amount: optional '-', 1-3 digits, '.'-separated thousands, ',' and two decimals.
STRICT_BRL = r"^-?[0-9]{1,3}(\.[0-9]{3})*,[0-9]{2}$"

# Share of strictly formatted cells from which a column counts as money.
MONEY_SHARE = 0.60


def _loader_name(x: Column) -> Column:
    """One header name as the generic loader normalises it (accents kept)."""
    t = F.btrim(F.replace(x, F.lit("\ufeff"), F.lit("")), F.lit(EDGE_CHARS))
    t = F.lower(F.translate(t, "–—", "--"))
    return F.regexp_replace(F.regexp_replace(t, r"[\s\-/]", "_"), "_+", "_")


def normalized_names(header: Column, sep: Column) -> Column:
    """Header names with BOM removed, lower case, spaces/dashes/slashes as one '_'.

    'exercício' becomes 'exercicio' unless that name is already present.
    """
    plain = F.replace(header, F.lit("\ufeff"), F.lit(""))  # before splitting, or a quoted first name keeps its quotes
    names = F.transform(csv_cells(plain, sep), _loader_name)
    return F.when(F.array_contains(names, "exercicio"), names).otherwise(
        F.transform(names, lambda x: F.when(x == "exercício", F.lit("exercicio")).otherwise(x))
    )


def normalize_headers(exports: ExpenseExports) -> DataFrame:
    """One row per non-HTML expense file: its normalised header names in order."""
    lay = exports.layouts.filter(~F.col("is_html"))
    return lay.select("file_path", normalized_names(F.col("header"), F.col("sep")).alias("columns"))


def _first_index(names: Column, pred) -> Column:
    """1-based index of the first name satisfying ``pred``, NULL when none does."""
    idx = F.filter(F.transform(names, lambda x, i: F.when(pred(x), i + 1)), lambda v: v.isNotNull())
    return F.when(F.size(idx) > 0, F.element_at(idx, 1))


def _exact(names: Column, name: str) -> Column:
    return _first_index(names, lambda x: x == name)


def canonical_positions(lay: DataFrame) -> DataFrame:
    """Position of every logical field in each file's folded header (NULL when unbound)."""
    names = F.col("names")
    tipo = F.col("tipo")
    fields = {
        "ano": F.coalesce(
            _exact(names, "exercicio"),
            _exact(names, "ano"),
            _first_index(names, lambda x: x.startswith("exercicio")),
            _first_index(names, lambda x: x.startswith("ano")),
        ),
        "entidade": F.coalesce(_exact(names, "entidade"), _first_index(names, lambda x: x.startswith("entidade"))),
    }
    for dim in DIMENSIONS:
        fields[dim] = F.coalesce(*[_exact(names, n) for n in dimension_candidates(dim)])
    for field in AMOUNT_FIELDS:
        expr = None
        for stage, cols in STAGE_AMOUNT_COLUMNS.items():
            if field in cols:
                val = _exact(names, cols[field])
                expr = F.when(tipo == stage, val) if expr is None else expr.when(tipo == stage, val)
        fields[field] = expr
    return lay.select("file_path", "header_cells", *[v.cast("int").alias(k) for k, v in fields.items()])


def select_canonical(exports: ExpenseExports) -> DataFrame:
    """One row per bound logical field per non-HTML file: header cell as written and its position."""
    pos = canonical_positions(exports.layouts.filter(~F.col("is_html")))
    names = ["ano", "entidade", *DIMENSIONS, *AMOUNT_FIELDS]
    pairs = F.array(*[F.struct(F.lit(n).alias("campo"), F.col(n).alias("posicao")) for n in names])
    exploded = pos.select("file_path", "header_cells", F.explode(pairs).alias("b")).filter(F.col("b.posicao").isNotNull())
    return exploded.select(
        "file_path",
        F.col("b.campo").alias("campo"),
        F.element_at("header_cells", F.col("b.posicao")).alias("coluna"),
        F.col("b.posicao").alias("posicao"),
    )


def normalize_money_columns(exports: ExpenseExports, share: float = MONEY_SHARE) -> DataFrame:
    """Per valid file and header column: share of strict pt-BR amounts among data cells.

    Data cells are those of lines after the header that are not all blank
    (total rows included); a blank or missing cell is a miss. The lines are
    exploded into (file, position, hit) and aggregated with a map-side partial
    sum, so no file is ever gathered in one place.
    """
    valid = exports.status.filter("valid").select("file_path")
    lay = exports.layouts.select("file_path", "header", "sep", F.size("header_cells").alias("n_cols"))
    lay = lay.join(valid, "file_path", "left_semi")
    body = exports.parsed(valid).filter(~F.col("is_header") & ~F.col("is_blank")).select("file_path", "cells")
    body = join_small(body, lay.select("file_path", "n_cols"), "file_path")
    hits = F.transform(
        F.sequence(F.lit(1), F.col("n_cols")),
        lambda i: F.coalesce(F.try_element_at(F.col("cells"), i).rlike(STRICT_BRL), F.lit(False)),
    )
    cells = body.select("file_path", F.posexplode(hits).alias("i", "hit"))
    agg = cells.groupBy("file_path", "i").agg(F.avg(F.col("hit").cast("double")).alias("share"))
    names = lay.select("file_path", F.posexplode(_names_for(lay)).alias("i", "coluna"))
    out = names.join(agg, ["file_path", "i"], "left").select(
        "file_path",
        (F.col("i") + 1).cast("int").alias("posicao"),
        "coluna",
        F.coalesce(F.col("share"), F.lit(0.0)).alias("share"),
    )
    return out.withColumn("is_money", F.col("share") >= F.lit(share))


def _names_for(lay: DataFrame) -> Column:
    return normalized_names(F.col("header"), F.col("sep"))

