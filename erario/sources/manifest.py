"""File manifests over landed paths: discovery, routing, latest file per period, path years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.text import file_name, path_segment
from erario.functions.years import first_int, year_from_loader_path, year_from_name, year_from_report_name
from erario.sources.expense_exports import STAGES

# Areas whose third path segment is a municipality code.
MUNICIPAL_AREAS = ("despesas", "receitas", "relatorios")


def landed_paths(export_lines: DataFrame, revenue_rows: DataFrame, revenue_pages: DataFrame, payloads: DataFrame) -> DataFrame:
    """Distinct paths of every landing table (one aggregation over the path columns only)."""
    return (
        export_lines.select(F.col("file_path").alias("path"))
        .union(revenue_rows.select(F.col("file_path").alias("path")))
        .union(revenue_pages.select("path"))
        .union(payloads.select("path"))
        .distinct()
    )


# Staging tables that expense files go to.
TARGETS = (*[f"stg_despesas_{s}" for s in STAGES], "stg_outros")


def discover_files(paths: DataFrame, extensions=("csv",), exclude_dirs=("backup",)) -> DataFrame:
    """Manifest of listed paths: extension filter (any case), excluded folders skipped (any case)."""
    p = F.col("path")
    name = file_name(p)
    ext = F.when(name.contains("."), F.lower(F.element_at(F.split(name, r"\."), -1)))
    folders = F.slice(F.split(p, "/"), 1, F.size(F.split(p, "/")) - 1)
    excluded = F.arrays_overlap(F.transform(folders, F.lower), F.array(*[F.lit(d.lower()) for d in exclude_dirs]))
    keep = ext.isin(*[e.lower() for e in extensions]) & ~F.coalesce(excluded, F.lit(False))
    area = path_segment(p, 2)
    return paths.filter(keep).select(
        "path",
        area.alias("area"),
        F.when(area.isin(*MUNICIPAL_AREAS), path_segment(p, 3)).alias("ibge_code"),
        ext.alias("ext"),
    )


def route_files(export_lines: DataFrame) -> DataFrame:
    """Staging table from each expense file's folder and the stage tag from its name."""
    files = export_lines.select("file_path").distinct()
    folder = path_segment(F.col("file_path"), 4)
    target = F.when(folder.isin(*STAGES), F.concat(F.lit("stg_despesas_"), folder)).otherwise(F.lit("stg_outros"))
    name = F.lower(file_name(F.col("file_path")))
    tag = (
        F.when(name.contains("empenhad"), F.lit("empenhadas"))
        .when(name.contains("liquidad"), F.lit("liquidadas"))
        .when(name.contains("paga"), F.lit("pagas"))
        .otherwise(F.lit("desconhecido"))
    )
    return files.select("file_path", folder.alias("folder"), F.coalesce(target, F.lit("stg_outros")).alias("target"), tag.alias("stage_tag"))


def year_from_path(paths: DataFrame) -> DataFrame:
    """The year of each path under the three rules the loaders use."""
    p = F.col("path")
    return paths.select(
        "path",
        year_from_name(p).alias("year_name"),
        year_from_report_name(p).alias("year_report"),
        year_from_loader_path(p).alias("year_loader"),
    )


def latest_file_per_period(export_lines: DataFrame) -> DataFrame:
    """Per (municipality, stage, year in the name 'ano<YYYY>'), the greatest path and the file count."""
    files = export_lines.select("file_path").distinct()
    p = F.col("file_path")
    f = files.select(
        "file_path",
        path_segment(p, 3).alias("ibge_code"),
        path_segment(p, 4).alias("stage"),
        first_int(file_name(p), r"ano(\d{4})").alias("ano"),
    ).filter((path_segment(p, 2) == "despesas") & F.col("stage").isin(*STAGES) & F.col("ano").isNotNull())
    return f.groupBy("ibge_code", "stage", "ano").agg(
        F.max("file_path").alias("file_path"), F.count(F.lit(1)).alias("n_files")
    )
