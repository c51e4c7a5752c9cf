"""The expense fact over time: every version of each row with the days on which it was current.

No version of the fact is built twice: a file counts from the day it became its period's latest until a later one took its
place, so its amounts enter a row's running totals on the first day and leave them on the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.amounts import MONEY_SUM
from erario.functions.years import fetch_date
from erario.operators.facts import EXPENSE_KEYS, expense_fact
from erario.operators.joins import join_small, materialize
from erario.sources.expense_exports import ExpenseExports, file_year_in_name

AMOUNTS = ("valor_empenhado", "valor_liquidado", "valor_pago")


def current_spans(status: DataFrame) -> DataFrame:
    """Valid files that were ever their period's latest, with the days from ``de`` until before ``ate`` (NULL: still)."""
    day = F.coalesce(fetch_date(F.col("file_path")), F.lit("1900-01-01").cast("date"))
    files = status.filter("valid").select("ibge_code", "tipo", "file_path", file_year_in_name(F.col("file_path")).alias("ano_nome"), day.alias("de"))
    period = ["ibge_code", "tipo", "ano_nome"]
    days = files.filter("ano_nome is not null").groupBy(*period, "de").agg(F.max("file_path").alias("file_path"))
    over_time = Window.partitionBy(*period).orderBy("de")
    latest = F.max("file_path").over(over_time.rowsBetween(Window.unboundedPreceding, 0))
    changed = days.withColumn("latest", latest).filter(F.col("file_path") == F.col("latest"))
    return changed.select("file_path", "de", F.lead("de").over(over_time).alias("ate"))


def expense_fact_history(exports: ExpenseExports) -> DataFrame:
    """One row per fact row and unbroken span of days with the same amounts: the keys, the amounts, valido_de and valido_ate."""
    spans = materialize(current_spans(exports.status))
    rows = exports.rows(spans.select("file_path"))
    # A row of the fact exists while any file holds it, whatever its amounts.
    parts = expense_fact(rows, by=("file_path",))
    parts = join_small(parts, spans, "file_path")
    sign = lambda s: F.struct(F.col("de" if s > 0 else "ate").alias("dia"), F.lit(s).alias("sinal"))
    events = parts.select(*EXPENSE_KEYS, *AMOUNTS, F.explode(F.array(sign(1), sign(-1))).alias("e")).filter("e.dia is not null")
    moves = events.groupBy(*EXPENSE_KEYS, F.col("e.dia").alias("valido_de")).agg(
        F.sum("e.sinal").alias("arquivos"), *[F.sum(F.col(a) * F.col("e.sinal")).cast(MONEY_SUM).alias(a) for a in AMOUNTS]
    )
    over_time = Window.partitionBy(*EXPENSE_KEYS).orderBy("valido_de")
    so_far = over_time.rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.sum(a).over(so_far).cast(MONEY_SUM).alias(a) for a in AMOUNTS]
    states = moves.select(*EXPENSE_KEYS, "valido_de", (F.sum("arquivos").over(so_far) > 0).alias("existe"), *totals)
    state = F.struct("existe", *AMOUNTS)
    changes = states.withColumn("antes", F.lag(state).over(over_time)).filter(~F.col("antes").eqNullSafe(state))
    spans_of_rows = changes.withColumn("valido_ate", F.lead("valido_de").over(over_time)).filter("existe")
    return spans_of_rows.select(*EXPENSE_KEYS, *AMOUNTS, "valido_de", "valido_ate")


def fact_on(history: DataFrame, day: str) -> DataFrame:
    """The expense fact as it was published on a day (``YYYY-MM-DD``)."""
    d = F.lit(day).cast("date")
    valid = (F.col("valido_de") <= d) & F.coalesce(F.col("valido_ate") > d, F.lit(True))
    return history.filter(valid).select(*EXPENSE_KEYS, *AMOUNTS)
