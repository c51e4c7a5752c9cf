"""Column functions on small rows built here, odd cases included."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erario.functions import amounts, text, years
from erario.functions.hashing import fingerprint

D = Decimal

BRL_CASES = [
    ("1.234,56", D("1234.56")),
    ("-3.500,00", D("-3500.00")),
    ("1234,56", D("1234.56")),
    ("R$ 1234,56", D("1234.56")),
    ("1234.56", D("1234.56")),
    ("1.234", D("1.23")),
    ("(2.000,00)", D("-2000.00")),
    ("1,234.56", D("1.23")),
    ("1,234,567", None),
    ("-", None),
    ("abc", None),
    ("", D("0.00")),
    (None, D("0.00")),
    ("1 234,56", D("1234.56")),
    (" 7,005 ", D("7.01")),
    ("0,004", D("0.00")),
]


def test_parse_brl_table(spark):
    df = spark.createDataFrame([(t,) for t, _ in BRL_CASES], "t string")
    got = [r[0] for r in df.select(amounts.parse_brl(F.col("t"))).collect()]
    staged = [r[0] for r in amounts.with_brl_amounts(df, {"v": F.col("t")}).select("v").collect()]
    want = [v for _, v in BRL_CASES]
    assert got == want
    assert staged == want


def test_parse_plain(spark):
    cases = [("1234.5", D("1234.50")), ("-2", D("-2.00")), (" 3.14159 ", D("3.14")), ("abc", None), ("-", None), ("", None), ("n/d", None), ("1.234,56", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    assert [r[0] for r in df.select(amounts.parse_plain(F.col("t"))).collect()] == [v for _, v in cases]


def test_format_brl_round_trips(spark):
    vals = [D("1234567.50"), D("-1234.56"), D("0.00"), D("999.99"), D("1000.00")]
    df = spark.createDataFrame([(v,) for v in vals], "v decimal(28,2)")
    out = df.select(amounts.format_brl(F.col("v")).alias("t")).withColumn("back", amounts.parse_brl(F.col("t"))).collect()
    assert [r.t for r in out] == ["1.234.567,50", "-1.234,56", "0,00", "999,99", "1.000,00"]
    assert [r.back for r in out] == vals


def test_fold_and_key(spark):
    df = spark.createDataFrame([("  Deduções de Receita  ",), ("RENÚNCIA",), ("Ação/Ônus - 2ª",), ("renuncia",)], "t string")
    rows = df.select(text.fold(F.col("t")).alias("f"), text.label_key(F.col("t")).alias("k")).collect()
    assert [r.f for r in rows] == ["deducoes de receita", "renuncia", "acao/onus - 2ª", "renuncia"]
    assert [r.k for r in rows] == ["deducoes_de_receita", "renuncia", "acao_onus_2ª", "renuncia"]


@pytest.mark.parametrize(
    "line,sep,cells",
    [
        ('2024;"1.234,56";;x', ";", ["2024", "1.234,56", None, "x"]),
        (';Prefeitura;"a;b"', ";", [None, "Prefeitura", "a;b"]),
        ('a,"he said ""hi""",  c  ', ",", ["a", 'he said "hi"', "c"]),
        ("", ";", [None]),
        (";;", ";", [None, None, None]),
    ],
)
def test_clean_cells(spark, line, sep, cells):
    df = spark.createDataFrame([(line, sep)], "line string, sep string")
    got = df.select(text.clean_cells(F.col("line"), F.col("sep"))).first()[0]
    assert got == cells


def test_years_from_paths(spark):
    paths = [
        ("landing/relatorios/1/2031-12-31_rel.pdf", 2031, 2031, 2031),
        ("landing/relatorios/1/relatorio_2021.pdf", 2021, 2021, 2021),
        ("landing/relatorios/1/rel_final_725112.pdf", 7251, None, None),
        ("x/2020/a_2024-02-30.csv", 2024, 2024, 2020),
        ("landing/despesas/9199990/pagas/despesas_pagas_ano2019_20250106.csv", 2019, 2019, None),
    ]
    df = spark.createDataFrame([(p,) for p, *_ in paths], "p string")
    got = df.select(
        years.year_from_name(F.col("p")), years.year_from_report_name(F.col("p")), years.year_from_loader_path(F.col("p"))
    ).collect()
    assert [tuple(r) for r in got] == [tuple(x[1:]) for x in paths]


def test_fingerprint_keeps_null_positions(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    h = [r[0] for r in df.select(fingerprint(F.col("x"), F.col("y"), F.col("z"))).collect()]
    assert h[0] != h[1]
    import hashlib

    assert h[0] == hashlib.md5(b"a||||b").hexdigest()


def test_trimmed_cells_follow_the_rule_for_single_cells(spark):
    """Random lines, made up for the test, give the same cells as each raw cell cleaned by itself."""
    rng = random.Random(7)
    parts = ["a", "b c", "1.234,56", '"', '""', ";", ";", ",", " ", "\u00a0", '"x"', '";"', ";\"y\";"]
    lines = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(3000)]
    df = spark.createDataFrame([(line, sep) for line in lines for sep in ";,"], "line string, sep string")
    line, sep = F.col("line"), F.col("sep")
    df = df.select("*", text.trimmed_cells(line, sep).alias("got"), F.transform(text.raw_cells(line, sep), text.clean_cell).alias("want"))
    for r in df.collect():
        assert r.got == [c or "" for c in r.want], (r.line, r.sep)
