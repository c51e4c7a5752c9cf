"""Export jobs: the KPI bundle, pt-BR CSV files and JSON previews, written under a run folder.

Outputs go to a fresh folder under the cluster's shared folder
(``spark.checkpoint.dir``) unless a target folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.operators import kpis, revenue
from erario.operators.joins import materialize
from erario.plans.context import Landing
from erario.session import run_dir
from erario.sinks import kpi_bundle
from erario.sinks.tables import by_folder


def bundle_kpis(L: Landing) -> dict[str, DataFrame]:
    """The nine yearly KPI datasets, each for every municipality and available year."""
    years, e, r = L.available_years, L.expense_totals, L.revenue_totals
    return {
        "execution_global": kpis.execution_global(years, e),
        "execution_by_entity": kpis.execution_by_entity(L.expense_fact),
        "execution_by_function": kpis.execution_by_function(L.expense_fact),
        "execution_by_agency_unit": kpis.execution_by_agency_unit(L.expense_fact),
        "forecast_vs_collected": kpis.forecast_vs_collected(years, r),
        "revenue_by_code": revenue.revenue_by_code(L.revenue_fact),
        "surplus_deficit": kpis.surplus_deficit(years, e, r),
        "validation_totals": kpis.validation_totals(years, e, r),
        "coverage_report": kpis.coverage_report(years, e, r),
    }


def write_kpi_bundle(L: Landing, out: str, only: DataFrame | None = None) -> DataFrame:
    """Write the bundle under ``out``; with ``only`` (ibge_code, ano pairs) just those are rewritten."""
    ks = bundle_kpis(L)
    years = L.available_years
    if only is not None:
        ks = {k: v.join(only, ["ibge_code", "ano"], "left_semi") for k, v in ks.items()}
        years = years.join(only, ["ibge_code", "ano"], "left_semi")
    cov = kpis.coverage_json(ks["coverage_report"])
    return kpi_bundle.write_bundle(ks, years, cov, out, only)


def export_kpi_bundle(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the nine KPI datasets with previews and coverage JSON; one row per written dataset."""
    target = out or run_dir(spark, "kpi-bundle")
    L = Landing(spark, root)
    L.materialize_facts()
    return write_kpi_bundle(L, target)


def write_ptbr_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """pt-BR entity execution CSV per municipality-year; returns its lines."""
    # Header and body, the files and the result all read the KPI, so the exports are parsed for it once.
    lines = kpi_bundle.ptbr_lines(materialize(kpis.execution_by_entity(Landing(spark, root).expense_fact)))
    kpi_bundle.write_ptbr_files(lines, out or run_dir(spark, "ptbr-csv"))
    return lines


def kpi_manifest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """JSON preview of each entity dataset; returns the manifest rows."""
    # Counts and samples, the files and the result all read the KPI, so the exports are parsed for it once.
    m = kpi_bundle.entity_manifest(materialize(kpis.execution_by_entity(Landing(spark, root).expense_fact)))
    docs = kpi_bundle.manifest_json(m)
    by_folder(docs, "ibge_code", "ano").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "ibge_code", "ano"
    ).text(out or run_dir(spark, "kpi-manifest"))
    return m


EXECUTION_GLOBAL_SCHEMA = "empenhado decimal(28,2), liquidado decimal(28,2), pago decimal(28,2), ibge_code string, ano int"


def read_kpi_series(spark: SparkSession, bundle_root: str, kpi: str = "execution_global", schema: str = EXECUTION_GLOBAL_SCHEMA) -> DataFrame:
    """Read one exported KPI across every municipality and year folder with a declared schema.

    The folder's municipality and year (partition columns) override any
    columns of the same name in the files; a missing folder contributes nothing.
    """
    path = f"{bundle_root.rstrip('/')}/{kpi}"
    if kpi_bundle.read_partitions(spark, path) is None:
        df = spark.createDataFrame([], schema)
    else:
        df = spark.read.schema(schema).options(header="true", escape='"').option("basePath", path).csv(path)
    names = [f.split()[0] for f in schema.split(", ")]
    return df.select("ibge_code", "ano", *[n for n in names if n not in ("ibge_code", "ano")])
