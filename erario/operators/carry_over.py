"""Unpaid commitments: the year they stem from and the year whose carry-over payments settled them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.amounts import MONEY_SUM, nz


def year_balances(rows: DataFrame) -> DataFrame:
    """Per municipality and year: what it left unpaid (``aberto``) and its carry-over payment (``pagamento``), never negative.

    A year without committed or without paid rows leaves nothing unpaid.
    """
    committed = F.sum(F.when(F.col("tipo") == "empenhadas", nz(F.col("liquido"))))
    paid = F.sum(F.when(F.col("tipo") == "pagas", nz(F.col("bruto")) - nz(F.col("estornado"))))
    carried = F.sum(F.when(F.col("tipo") == "pagas", nz(F.col("restos")) - nz(F.col("estornado_restos"))))
    positive = lambda c: F.greatest(nz(c), F.lit(0)).cast(MONEY_SUM)
    return rows.groupBy("ibge_code", "ano").agg(positive(committed - paid).alias("aberto"), positive(carried).alias("pagamento"))


def age_unpaid(balances: DataFrame) -> DataFrame:
    """Settle what each year left unpaid with the payments of later years, oldest first.

    One row per year of origin and year of payment: without a payment year, the amount is still owed; without an origin, it
    is the part of a payment beyond all that was open.

    All unpaid amounts of a municipality lie end to end on one line, oldest first, and so do the payments that settle
    them. Each stretch between two borders on that line then has one origin and one payment.
    """
    years = Window.partitionBy("ibge_code").orderBy("ano")
    so_far = years.rowsBetween(Window.unboundedPreceding, 0)
    lines = balances.withColumns({"devido_ate": F.sum("aberto").over(so_far), "pago_ate": F.sum("pagamento").over(so_far)})
    # A payment reaches only what earlier years left open; what it could not use then is lost for later years too.
    spare = F.min(F.col("devido_ate") - F.col("aberto") - F.col("pago_ate")).over(so_far)
    lines = lines.withColumn("quitado_ate", F.col("pago_ate") + F.least(spare, F.lit(0)))
    used = F.col("quitado_ate") - F.lag("quitado_ate", 1, 0).over(years)
    lines = lines.withColumn("excesso", F.col("pagamento") - used)

    year, none = F.col("ano"), F.lit(None).cast("int")
    border = lambda at, origin, payment: F.struct(F.col(at).alias("ate"), origin.alias("origem"), payment.alias("pagto"))
    borders = lines.select("ibge_code", "ano", F.inline(F.array(border("devido_ate", year, none), border("quitado_ate", none, year))))
    along = Window.partitionBy("ibge_code").orderBy("ate", "ano")
    onward = along.rowsBetween(0, Window.unboundedFollowing)
    stretches = borders.select(
        "ibge_code",
        F.first("origem", ignorenulls=True).over(onward).alias("ano_origem"),
        F.first("pagto", ignorenulls=True).over(onward).alias("ano_pagamento"),
        (F.col("ate") - F.lag("ate", 1, 0).over(along)).cast(MONEY_SUM).alias("valor"),
    )
    beyond = lines.select("ibge_code", none.alias("ano_origem"), year.alias("ano_pagamento"), F.col("excesso").cast(MONEY_SUM).alias("valor"))
    return stretches.unionByName(beyond).filter("valor > 0")
