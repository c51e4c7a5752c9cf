"""Expense jobs over a landing root: parsing, binding, staging and the expense fact.

Each function takes ``(spark, root)`` (plus optional parameters) and returns
a DataFrame; nothing is collected to the Spark driver.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from erario.functions.years import fetch_date
from erario.functions.text import clean_cells, is_blank_line, separator_of, strip_left
from erario.operators import carry_over, cleaning, columns, entity_names, history, projection, reconcile, staging
from erario.operators.joins import join_small, materialize
from erario.plans.context import Landing
from erario.session import run_dir
from erario.sinks.evolving import append_evolving, column_fill
from erario.sinks.tables import store_by_year, write_staging
from erario.sources import manifest


def read_expense_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every valid landed expense export."""
    return Landing(spark, root).expense_rows


def quarantine_files(spark: SparkSession, root: str) -> DataFrame:
    """Expense files that cannot be loaded, with the reason (html, unbound_header, no_data)."""
    return Landing(spark, root).exports.quarantine()


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Normalised header names of each expense file."""
    return columns.normalize_headers(Landing(spark, root).exports)


def select_canonical(spark: SparkSession, root: str) -> DataFrame:
    """Logical fields of each expense file bound to its physical columns."""
    return columns.select_canonical(Landing(spark, root).exports)


def normalize_money_columns(spark: SparkSession, root: str, share: float = columns.MONEY_SHARE) -> DataFrame:
    """Columns of each valid expense file that hold pt-BR money, by strict-format share."""
    return columns.normalize_money_columns(Landing(spark, root).exports, share)


def drop_total_rows(spark: SparkSession, root: str) -> DataFrame:
    """Data lines flagged by each total-row rule."""
    return cleaning.drop_total_rows(Landing(spark, root).exports)


def derive_year(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal year of each data line, from the year cell or the file name."""
    return cleaning.derive_year(Landing(spark, root).exports)


def parse_amounts(spark: SparkSession, root: str, counts: Observation | None = None) -> DataFrame:
    """Every bound amount cell with its text and exact decimal value.

    Whatever runs the result also counts the cells and those that hold no number: ``counts.get`` then has ``cells`` and ``unparsed``.
    """
    cells = cleaning.amount_cells(Landing(spark, root).exports)
    return cells.observe(counts or Observation("amounts"), *cleaning.parse_counts())


def conform_staging(spark: SparkSession, root: str) -> DataFrame:
    """Narrow staging form (year, entity, net) of every expense row."""
    return cleaning.conform_staging(Landing(spark, root).expense_rows)


def fingerprint_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every expense row."""
    return staging.fingerprint_rows(Landing(spark, root).expense_rows).select("file_path", "line_no", "id_linha_hash")


def load_expense_staging(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load all files into the staging tables under ``out`` and return them as they are stored.

    Loading again, or after a stop, leaves them as one clean load would. Bad files and the rows added per file are written too.
    """
    L = Landing(spark, root)
    return write_staging(L.stored_rows, L.exports.quarantine(), out or run_dir(spark, "expense-staging"))


DEFAULT_CUTOFF = date(2026, 1, 1)


def split_by_fetch_date(rows: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """(rows of files fetched before ``cutoff``, rows of files fetched on or after it)."""
    fetched = fetch_date(F.col("file_path"))
    before = rows.filter(fetched < F.lit(cutoff))
    after = rows.filter(fetched >= F.lit(cutoff))
    return before, after


def new_rows_only(spark: SparkSession, root: str, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Rows of files fetched on or after ``cutoff`` whose fingerprint the earlier staging lacks."""
    old, new = split_by_fetch_date(staging.fingerprint_rows(Landing(spark, root).expense_rows), cutoff)
    return staging.new_rows_only(new, old).select("file_path", "line_no", "id_linha_hash")


def backfill_expense_fact(spark: SparkSession, root: str, years: list[int] | None = None, out: str | None = None) -> DataFrame:
    """Expense fact (committed, settled, paid) from each period's latest valid file.

    The table at ``out`` is replaced for the chosen years; returned are these years' rows as they are stored.
    """
    return store_by_year(Landing(spark, root, years).expense_fact, out or run_dir(spark, "expense-fact"), years)


def expense_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stage totals per municipality and year of the expense fact."""
    return Landing(spark, root).expense_totals


def route_files(spark: SparkSession, root: str) -> DataFrame:
    """Staging table and stage tag of every landed expense file."""
    from erario.sources.manifest import route_files as route

    return route(Landing(spark, root).table("export_lines"))


def load_evolving_staging(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load every landed export whole, as text, into tables that gain a column whenever a file brings a new one.

    The tables lie under ``out``, and files without rows are listed in ``out``/skipped. Loading again adds only files that
    are new. Returned is each table's every column: its place, the file that brought it and how many rows have a value.
    """
    out = out or run_dir(spark, "text-staging")
    lines = Landing(spark, root).table("export_lines").select("file_path", "line_no", "line")
    head = F.col("line")
    files = lines.filter("line_no = 1").select(
        "file_path",
        separator_of(head).alias("sep"),
        columns.normalized_names(head, separator_of(head)).alias("nomes"),
        strip_left(head).startswith("<").alias("html"),
    )
    files = materialize(files.join(manifest.route_files(lines).select("file_path", "target"), "file_path"))
    body = join_small(lines.filter("line_no > 1"), files.filter("not html"), "file_path").filter(~is_blank_line(head, F.col("sep")))
    # Of a repeated name the first cell counts, so later ones are left out of the map.
    cells = F.zip_with("nomes", F.slice("celulas", F.lit(1), F.size("nomes")), lambda n, c: F.struct(n.alias("n"), c.alias("c")))
    first = F.filter(cells, lambda x, i: (x["n"] != "") & (F.array_position("nomes", x["n"]) == i + 1))
    rows = body.withColumn("celulas", F.explode(F.array(clean_cells(head, F.col("sep")))))
    rows = rows.select("target", "file_path", "line_no", F.map_from_entries(first).alias("celulas"))
    parsed = run_dir(spark, "text-rows")  # split once, then read for each table
    rows.write.partitionBy("target").parquet(parsed)
    rows = spark.read.schema(rows.schema).parquet(parsed)
    files = materialize(files.join(rows.select("file_path").distinct().withColumn("loaded", F.lit(True)), "file_path", "left"))
    files.filter("loaded is null").select("file_path", "target", "html").write.mode("overwrite").parquet(f"{out}/skipped")
    found = []
    for target in manifest.TARGETS:
        headers = files.filter((F.col("target") == target) & F.col("loaded"))
        append_evolving(headers, rows.filter(F.col("target") == target), f"{out}/{target}")
        found.append(column_fill(spark, f"{out}/{target}").select(F.lit(target).alias("tabela"), "*"))
    return reduce(DataFrame.unionByName, found)


def expense_fact_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every version of each expense fact row with the days on which it was current, as written to ``out``."""
    out = out or run_dir(spark, "expense-fact-history")
    rows = history.expense_fact_history(Landing(spark, root).exports)
    rows.write.mode("overwrite").parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def entity_spending_series(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each registered entity's committed, settled and paid amounts by year, whatever the exports called it.

    The names found, with their entity and score, are written to ``out``.
    """
    out = out or run_dir(spark, "entity-names")
    L = Landing(spark, root)
    fact = materialize(L.expense_fact)
    places = L.table("municipalities").select("muni_id", "ibge_code")
    entities = L.table("entities").select("muni_id", "entity_id", "code", "name").join(places, "muni_id")
    names = fact.select("ibge_code", "entidade").filter("entidade is not null").distinct()
    matches = entity_names.match_names(names, entities)
    matches.write.mode("overwrite").parquet(out)
    return entity_names.entity_spending(fact, spark.read.schema(matches.schema).parquet(out))


def age_unpaid_commitments(spark: SparkSession, root: str) -> DataFrame:
    """Each municipality's unpaid commitments by year of origin and by the year whose payments settled them."""
    L = Landing(spark, root)
    return carry_over.age_unpaid(carry_over.year_balances(L.exports.rows(L.latest_files)))


def project_year_end(spark: SparkSession, root: str) -> DataFrame:
    """Year-end totals projected from each export fetched while its year was running, beside what the year came to."""
    return projection.project_year_end(reconcile.snapshot_totals(Landing(spark, root).exports))
