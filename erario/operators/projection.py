"""Year-end totals projected from exports that were fetched while their year was still running."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.years import fetch_date
from erario.sources.expense_exports import file_year_in_name

# Last year's total counts as much as the pace of this many days of the running year.
PRIOR_DAYS = 30


def project_year_end(totals: DataFrame, prior_days: int = PRIOR_DAYS) -> DataFrame:
    """Projected total at the year's end for each export fetched within its year, beside what the year came to.

    ``totals`` has a row per file: file_path, ibge_code, stage and total. The running year's pace, carried on to its last
    day, is weighed by the days gone by against last year's total as it was known on the day of the fetch; without such a
    total the pace stands alone. Nothing fetched later enters a projection.
    """
    path, fetched_in = F.col("file_path"), F.year("dia")
    files = totals.withColumns({"ano": file_year_in_name(path), "dia": fetch_date(path)}).filter(fetched_in >= F.col("ano"))
    # A file fetched after its year ended tells how that year came out, and what the next one starts from.
    role = lambda year, name: F.struct(year.alias("exercicio"), F.lit(name).alias("papel"))
    closed = F.array(role(F.col("ano"), "final"), role(F.col("ano") + 1, "anterior"))
    roles = F.when(fetched_in > F.col("ano"), closed).otherwise(F.array(role(F.col("ano"), "corrente")))
    files = files.select("*", F.inline(roles))
    period = Window.partitionBy("ibge_code", "stage", "exercicio")
    latest = lambda name: F.max(F.when(F.col("papel") == name, F.struct("file_path", "total")))
    files = files.withColumns({"final": latest("final").over(period)["total"], "anterior": latest("anterior").over(period.orderBy("dia"))["total"]})

    day, total = F.dayofyear("dia"), F.col("total").cast("double")
    pace = total * F.dayofyear(F.make_date("ano", F.lit(12), F.lit(31))) / day
    weight = day / (day + F.lit(prior_days))
    blended = weight * pace + (1 - weight) * F.col("anterior").cast("double")
    return files.filter("papel = 'corrente'").select(
        "file_path", "ibge_code", "stage", "ano", "total", F.coalesce(blended, pace).alias("projecao"), F.col("final").alias("total_final")
    )
