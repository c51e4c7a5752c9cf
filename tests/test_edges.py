"""Rare inputs whose right answers are worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from erario.functions.text import clean_cell, csv_cells
from erario.operators.columns import normalized_names
from erario.sinks.kpi_bundle import write_dataset

HEADER = "CÓDIGO ESPECIFICAÇÃO PREVISÃO ARRECADAÇÃO PARA MAIS PARA MENOS"


def test_long_quoted_cell(spark):
    long = "a" * 1_000_000
    df = spark.createDataFrame([(f'x;"{long}";"b ""c"" ;";;"";',)], "line string")
    assert df.select(csv_cells(F.col("line"), F.lit(";"))).first()[0] == ["x", long, 'b "c" ;', "", "", ""]


def test_quoted_header_after_byte_order_mark(spark):
    df = spark.createDataFrame([('﻿"Exercício";"Nome da Entidade"',)], "h string")
    assert df.select(normalized_names(F.col("h"), F.lit(";"))).first()[0] == ["exercicio", "nome_da_entidade"]


def test_cells_lose_no_break_spaces(spark):
    df = spark.createDataFrame([('" Total "',)], "c string")
    assert df.select(clean_cell(F.col("c"))).first()[0] == "Total"


def test_refresh_empties_lost_municipality_years(spark, tmp_path):
    path = str(tmp_path / "kpi")
    kpi = lambda *rows: spark.createDataFrame(rows, "ibge_code string, ano int, funcao string")
    stored = lambda: {tuple(r) for r in spark.read.option("header", True).schema("funcao string, ibge_code string, ano int").csv(path).select("ibge_code", "ano").collect()}
    write_dataset(kpi(("0100001", 2030, "a"), ("0100001", 2031, "b"), ("0100002", 2031, "c")), path)
    touched = spark.createDataFrame([("0100001", 2031), ("0100002", 2031)], "ibge_code string, ano int")
    write_dataset(kpi(("0100002", 2031, "d")), path, touched)
    assert stored() == {("0100001", 2030), ("0100002", 2031)}
    write_dataset(kpi(("0100002", 2031, "d")), path)
    assert stored() == {("0100002", 2031)}
