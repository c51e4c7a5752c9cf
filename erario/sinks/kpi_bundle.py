"""The yearly KPI bundle: CSV datasets by municipality and year, JSON previews and coverage JSON.

Each KPI is computed once for every municipality and year and written with
``partitionBy('ibge_code', 'ano')``. A full export replaces everything; a refresh
replaces or empties its municipality-years and leaves all others untouched.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.amounts import format_brl
from erario.sinks.tables import by_folder, empty_partitions

# Column count of each KPI dataset as published (municipality and year included).
KPI_COLUMNS = {
    "execution_global": ["ibge_code", "ano", "empenhado", "liquidado", "pago"],
    "execution_by_entity": ["ibge_code", "ano", "entidade", "empenhado", "liquidado", "pago"],
    "execution_by_function": ["ibge_code", "ano", "funcao", "empenhado", "liquidado", "pago", "pago_share"],
    "execution_by_agency_unit": ["ibge_code", "ano", "orgao", "unidade", "empenhado", "liquidado", "pago"],
    "forecast_vs_collected": ["ibge_code", "ano", "previsto", "arrecadado", "gap"],
    "revenue_by_code": ["ibge_code", "ano", "codigo", "especificacao", "previsao", "arrecadacao"],
    "surplus_deficit": [
        "ibge_code",
        "ano",
        "pago",
        "arrecadado",
        "previsto",
        "resultado",
        "diff_arrecadado_previsto",
        "diff_previsto_arrecadado",
    ],
    "validation_totals": [
        "ibge_code",
        "ano",
        "despesa_empenhado",
        "despesa_liquidado",
        "despesa_pago",
        "receita_previsto",
        "receita_arrecadado",
    ],
    "coverage_report": ["ibge_code", "ano", "checks"],
}

# Datasets that exist only for municipality-years whose fact carries their dimension.
DIMENSION_KPIS = ("execution_by_function", "execution_by_agency_unit")

# Order of the rows shown in each dataset's preview: (column, descending?) pairs.
PREVIEW_ORDER = {
    "execution_by_entity": [("pago", True), ("entidade", False)],
    "execution_by_function": [("pago", True), ("funcao", False)],
    "execution_by_agency_unit": [("pago", True), ("orgao", False), ("unidade", False)],
    "revenue_by_code": [("arrecadacao", True), ("codigo", False)],
}


def _order(kpi: str) -> list:
    spec = PREVIEW_ORDER.get(kpi, [("ano", False)])
    return [F.col(c).desc() if desc else F.col(c).asc_nulls_last() for c, desc in spec]


PREVIEW_ROWS = 5

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _csv_ready(kpi: str, df: DataFrame) -> DataFrame:
    if kpi == "coverage_report":
        return df.withColumn("checks", F.to_json(F.col("checks"), {"ignoreNullFields": "false"}))
    return df


def read_partitions(spark: SparkSession, path: str) -> DataFrame | None:
    """The municipality-years stored under ``path``; None before the first export."""
    try:
        stored = spark.read.schema("ibge_code string, ano int").csv(path)
    except AnalysisException:
        return None
    return stored.select("ibge_code", "ano").distinct()


def write_dataset(df: DataFrame, path: str, only: DataFrame | None = None) -> None:
    """Write one KPI as CSV under ``path/ibge_code=<m>/ano=<y>/``, one file per municipality-year.

    The whole dataset is replaced, or with ``only`` just those municipality-years; those without rows are emptied.
    """
    if only is not None:
        stored = read_partitions(df.sparkSession, path)
        if stored is not None:
            gone = stored.join(only, ["ibge_code", "ano"], "left_semi").join(df, ["ibge_code", "ano"], "left_anti").collect()
            if gone:  # one row for each municipality-year of the refresh that lost this KPI
                empty_partitions(df, path, [r.asDict() for r in gone], "csv")
    (
        by_folder(df, "ibge_code", "ano")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if only is None else "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy("ibge_code", "ano")
        .csv(path)
    )


def dataset_rows(counts: DataFrame, years: DataFrame, names: list[str]) -> DataFrame:
    """One row per written dataset: (kpi, ibge_code, ano, rows, cols).

    ``counts`` holds (kpi, ibge_code, ano, rows). Every available year gets
    each KPI, except that the dimension datasets exist only where their KPI
    has rows.
    """
    ncols = F.create_map(*[x for k in names for x in (F.lit(k), F.lit(len(KPI_COLUMNS[k])))])
    grid = years.select("ibge_code", "ano", F.explode(F.array(*[F.lit(k) for k in names])).alias("kpi"))
    j = grid.join(counts.select("kpi", "ibge_code", "ano", "rows"), ["kpi", "ibge_code", "ano"], "left")
    j = j.filter(~F.col("kpi").isin(*DIMENSION_KPIS) | F.col("rows").isNotNull())
    return j.select(
        "kpi",
        "ibge_code",
        "ano",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.element_at(ncols, F.col("kpi")).cast("int").alias("cols"),
    )


def ranked_rows(kpi: str, df: DataFrame) -> DataFrame:
    """Each row of a KPI as JSON with its preview rank within its municipality-year."""
    body = [c for c in KPI_COLUMNS[kpi] if c != "ibge_code"]
    w = Window.partitionBy("ibge_code", "ano").orderBy(*_order(kpi))
    r = _csv_ready(kpi, df).withColumn("_rank", F.row_number().over(w))
    return r.select(
        F.lit(kpi).alias("kpi"), "ibge_code", "ano", "_rank", F.to_json(F.struct(*body), {"ignoreNullFields": "false"}).alias("j")
    )


def previews_and_counts(kpis: dict[str, DataFrame]) -> DataFrame:
    """Per (kpi, municipality, year): row count and JSON preview ``{kpi, rows, cols, sample}``.

    All KPIs are ranked, unioned and aggregated once; each sample keeps at
    most five rows, so no group is ever gathered whole.
    """
    u = None
    for kpi, df in kpis.items():
        r = ranked_rows(kpi, df)
        u = r if u is None else u.unionByName(r)
    g = u.groupBy("kpi", "ibge_code", "ano").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_list(F.when(F.col("_rank") <= PREVIEW_ROWS, F.struct("_rank", "j")))).alias("s"),
    )
    cols = F.create_map(
        *[x for k in kpis for x in (F.lit(k), F.to_json(F.array(*[F.lit(c) for c in KPI_COLUMNS[k] if c != "ibge_code"])))]
    )
    doc = F.concat(
        F.lit('{"kpi":"'),
        F.col("kpi"),
        F.lit('","rows":'),
        F.col("rows").cast("string"),
        F.lit(',"cols":'),
        F.element_at(cols, F.col("kpi")),
        F.lit(',"sample":['),
        F.array_join(F.transform(F.col("s"), lambda x: x["j"]), ","),
        F.lit("]}"),
    )
    return g.select("kpi", "ibge_code", "ano", "rows", doc.alias("json"))


def write_bundle(
    kpis: dict[str, DataFrame], years: DataFrame, coverage_docs: DataFrame, root: str, only: DataFrame | None = None
) -> DataFrame:
    """Write every KPI, its previews and the coverage JSON under ``root``; return the dataset rows."""
    mode = "static" if only is None else "dynamic"
    for kpi, df in list(kpis.items()):
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        kpis[kpi] = df
        write_dataset(_csv_ready(kpi, df), f"{root}/{kpi}", only)
    pv = previews_and_counts(kpis).persist(StorageLevel.MEMORY_AND_DISK)
    write_previews(pv, f"{root}/_previews", mode)
    write_coverage(coverage_docs, f"{root}/_coverage", mode)
    return dataset_rows(pv, years, list(kpis))


def ptbr_lines(by_entity: DataFrame) -> DataFrame:
    """Lines of the pt-BR entity CSV per municipality-year: BOM header, then rows by paid desc."""

    def cell(c):
        t = c.cast("string")
        quoted = F.concat(F.lit('"'), F.replace(t, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(t.contains(";") | t.contains('"'), quoted).otherwise(t), F.lit(""))

    w = Window.partitionBy("ibge_code", "ano").orderBy(F.col("pago").desc(), F.col("entidade").asc_nulls_last())
    body = by_entity.select(
        "ibge_code",
        "ano",
        (F.row_number().over(w) + 1).cast("int").alias("line_no"),
        F.concat_ws(
            ";",
            cell(F.col("ano")),
            cell(F.col("entidade")),
            *[cell(format_brl(F.col(c))) for c in ("empenhado", "liquidado", "pago")],
        ).alias("line"),
    )
    head = by_entity.select("ibge_code", "ano").distinct().select(
        "ibge_code", "ano", F.lit(1).alias("line_no"), F.lit("\ufeffano;entidade;empenhado;liquidado;pago").alias("line")
    )
    return head.unionByName(body)


def write_ptbr_files(lines: DataFrame, root: str) -> None:
    """One pt-BR CSV file per municipality-year, lines in order."""
    (
        by_folder(lines, "ibge_code", "ano")
        .sortWithinPartitions("ibge_code", "ano", "line_no")
        .select("ibge_code", "ano", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ibge_code", "ano")
        .text(root)
    )


def write_report_csvs(rows: DataFrame, root: str) -> None:
    """One CSV file for each report document, under its municipality and file name."""
    named = rows.withColumn("documento", F.regexp_extract("path", r"([^/]+?)(\.\w+)?$", 1))
    named = by_folder(named, "ibge_code", "documento").sortWithinPartitions("ibge_code", "documento", "codigo", F.col("subitem").asc_nulls_first())
    named.drop("path").write.mode("overwrite").options(**CSV_OPTIONS).partitionBy("ibge_code", "documento").csv(root)


def write_previews(previews: DataFrame, root: str, mode: str = "static") -> None:
    """One file for each municipality and year, with a line of JSON for each of its datasets.

    A file for each dataset would hold a few hundred bytes, and making it takes far longer than writing them.
    """
    (
        by_folder(previews, "ibge_code", "ano")
        .sortWithinPartitions("ibge_code", "ano", "kpi")
        .select("ibge_code", "ano", "json")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy("ibge_code", "ano")
        .text(root)
    )


def write_coverage(docs: DataFrame, root: str, mode: str = "static") -> None:
    """One coverage JSON for each municipality and year."""
    docs = by_folder(docs, "ibge_code", "ano")
    docs.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("ibge_code", "ano").text(root)


def entity_manifest(by_entity: DataFrame) -> DataFrame:
    """Preview of each entity dataset: row count, column names and the first five rows."""
    w = Window.partitionBy("ibge_code", "ano").orderBy(F.col("pago").desc(), F.col("entidade").asc_nulls_last())
    ranked = by_entity.withColumn("_rank", F.row_number().over(w))
    n = ranked.groupBy("ibge_code", "ano").agg(F.count(F.lit(1)).alias("rows"))
    top = ranked.filter(F.col("_rank") <= PREVIEW_ROWS).groupBy("ibge_code", "ano").agg(
        F.array_sort(F.collect_list(F.struct("_rank", "entidade", "empenhado", "liquidado", "pago"))).alias("s")
    )
    sample = F.transform(
        F.col("s"),
        lambda x: F.struct(
            x["entidade"].alias("entidade"), x["empenhado"].alias("empenhado"), x["liquidado"].alias("liquidado"), x["pago"].alias("pago")
        ),
    )
    cols = F.array(*[F.lit(c) for c in ("ano", "entidade", "empenhado", "liquidado", "pago")])
    return n.join(top, ["ibge_code", "ano"], "left").select(
        "ibge_code", "ano", F.col("rows").cast("bigint").alias("rows"), cols.alias("cols"), sample.alias("sample")
    )


def manifest_json(manifest: DataFrame) -> DataFrame:
    """Manifest rows as one JSON document per municipality-year."""
    doc = F.to_json(F.struct("rows", "cols", "sample"), {"ignoreNullFields": "false"})
    return manifest.select("ibge_code", "ano", doc.alias("json"))

