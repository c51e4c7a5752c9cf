"""Municipalities compared by what they pay for each national government function."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.amounts import MONEY_SUM
from erario.functions.text import fold, repair_encoding
from erario.operators.joins import join_small, materialize

# Municipalities whose profiles one task compares with as many others.
BLOCK_SIZE = 1000


def with_function_code(fact: DataFrame, functions: DataFrame) -> DataFrame:
    """Add ``codigo``: the national code a function text starts with, else the lowest code of that name, else NULL."""
    text = repair_encoding(F.col("funcao"))
    fact = fact.withColumns({"__digits": F.regexp_extract(text, r"^\s*(\d+)", 1), "__name": fold(text)})
    codes = functions.select(F.col("code").alias("__digits"), F.col("code").alias("__by_code")).distinct()
    names = functions.groupBy(fold(repair_encoding(F.col("name"))).alias("__name")).agg(F.min("code").alias("__by_name"))
    found = join_small(join_small(fact, codes, "__digits", "left"), names, "__name", "left")
    return found.withColumn("codigo", F.coalesce("__by_code", "__by_name")).drop("__digits", "__name", "__by_code", "__by_name")


def paid_by_function(fact: DataFrame, functions: DataFrame) -> DataFrame:
    """Paid per municipality, year and national function code; unknown functions form a group of their own."""
    by_text = fact.groupBy("ibge_code", "exercicio", "funcao").agg(F.sum("valor_pago").alias("pago"))
    return with_function_code(by_text, functions).groupBy("ibge_code", "exercicio", "codigo").agg(F.sum("pago").cast(MONEY_SUM).alias("pago"))


def function_spending_peers(fact: DataFrame, municipalities: DataFrame, functions: DataFrame) -> DataFrame:
    """Paid per municipality, year and function, per inhabitant, and its ratio to the median of all municipalities.

    Unknown functions form a group of their own. Without a positive population there is no figure per inhabitant, and
    such municipalities don't count for the median.
    """
    paid = paid_by_function(fact, functions)
    people = municipalities.groupBy("ibge_code").agg(F.min_by("population", "muni_id").alias("__people"))
    paid = join_small(paid, people, "ibge_code", "left")
    paid = paid.withColumn("por_habitante", F.when(F.col("__people") > 0, F.col("pago").cast("double") / F.col("__people")))
    peers = Window.partitionBy("exercicio", "codigo")  # one row for each municipality
    paid = paid.withColumn("mediana", F.median("por_habitante").over(peers))
    ratio = F.when(F.col("mediana") > 0, F.col("por_habitante") / F.col("mediana"))
    return paid.select("ibge_code", "exercicio", "codigo", "pago", "por_habitante", "mediana", ratio.alias("razao"))


def spending_profiles(paid: DataFrame) -> DataFrame:
    """Each function's share (``parte``) of what a municipality pays in a year; negative amounts count as 0.

    A municipality without a positive sum has no profile.
    """
    known = paid.filter("codigo is not null").withColumn("pago", F.greatest("pago", F.lit(0)))
    total = F.sum("pago").over(Window.partitionBy("ibge_code", "exercicio"))
    return known.withColumn("total", total).filter("total > 0").select(
        "ibge_code", "exercicio", "codigo", (F.col("pago").cast("double") / F.col("total").cast("double")).alias("parte")
    )


def most_alike(own: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k profiles of ``others`` most alike to each of ``own``: likeness is the sum of the smaller shares."""
    if own.empty or others.empty:
        return pd.DataFrame(columns=["exercicio", "ibge_code", "vizinho", "semelhanca"])
    a, b = (side.pivot(index="ibge_code", columns="codigo", values="parte").fillna(0.0) for side in (own, others))
    alike = np.zeros((len(a), len(b)))
    for code in a.columns.intersection(b.columns).sort_values():
        alike += np.minimum.outer(a[code].to_numpy(), b[code].to_numpy())
    alike = alike.round(6).clip(0.0, 1.0)
    alike[a.index.to_numpy()[:, None] == b.index.to_numpy()] = -1.0  # nobody is its own neighbour
    best = np.argsort(-alike, axis=1, kind="stable")[:, :k]  # equal ones stay in order of their code
    found = pd.DataFrame({
        "exercicio": own["exercicio"].iloc[0],
        "ibge_code": np.repeat(a.index.to_numpy(), best.shape[1]),
        "vizinho": b.index.to_numpy()[best.ravel()],
        "semelhanca": np.take_along_axis(alike, best, axis=1).ravel(),
    })
    return found[found["semelhanca"] >= 0]


def similar_municipalities(profiles: DataFrame, k: int = 10, block_size: int = BLOCK_SIZE) -> DataFrame:
    """For each municipality and year, the k others that divide their spending most alike over the functions.

    Municipalities are dealt into blocks, and a task compares two blocks of one year and keeps the best k of each row, so
    neither its memory nor what it passes on grows with the square of their number.
    """
    profiles = materialize(profiles)
    blocks = -(-profiles.select("ibge_code").distinct().count() // block_size) or 1
    dealt = profiles.withColumn("bloco", F.pmod(F.xxhash64("ibge_code"), F.lit(blocks)))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))
    own = dealt.select("*", every.alias("outro")).groupBy("exercicio", "bloco", "outro")
    others = dealt.withColumnRenamed("bloco", "outro").select("*", every.alias("bloco")).groupBy("exercicio", "bloco", "outro")
    found = own.cogroup(others).applyInPandas(lambda a, b: most_alike(a, b, k), "exercicio int, ibge_code string, vizinho string, semelhanca double")
    ranked = Window.partitionBy("ibge_code", "exercicio").orderBy(F.desc("semelhanca"), "vizinho")
    return found.withColumn("posicao", F.row_number().over(ranked)).filter(F.col("posicao") <= k).select(
        "ibge_code", "exercicio", "posicao", "vizinho", "semelhanca"
    )
