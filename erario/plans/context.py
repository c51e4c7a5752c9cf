"""Shared intermediates of the jobs over one landing root.

``Landing`` builds each intermediate (typed expense rows, staging, facts,
totals, the year spine) once per instance and hands the same DataFrame to
every job that needs it, so a job built from several of them shares their
plans instead of re-deriving them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from erario.operators import facts, revenue, staging
from erario.operators.joins import join_small, materialize
from erario.session import run_dir
from erario.sources.expense_exports import ExpenseExports
from erario.sources.tables import read_table


class Landing:
    """Lazy access to the landing tables under ``root`` and to what is derived from them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        years: list[int] | None = None,
        tables: dict[str, DataFrame] | None = None,
    ):
        """``tables`` replaces named landing tables, e.g. with a filtered subset of files."""
        self.spark = spark
        self.root = root
        self.years = years
        self.tables = dict(tables or {})

    def table(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        return read_table(self.spark, self.root, name)

    @cached_property
    def exports(self) -> ExpenseExports:
        return ExpenseExports(self.table("export_lines"))

    @cached_property
    def expense_rows(self) -> DataFrame:
        return self.exports.rows()

    @cached_property
    def stored_rows(self) -> DataFrame:
        """All expense rows with their fingerprints, parsed once and stored for the jobs that read them several times."""
        path = run_dir(self.spark, "expense-rows")
        staging.fingerprint_rows(self.expense_rows).write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def expense_staging(self) -> DataFrame:
        return staging.staging_rows(self.stored_rows)

    @cached_property
    def latest_files(self) -> DataFrame:
        return facts.latest_files(self.exports.status)

    @cached_property
    def expense_fact(self) -> DataFrame:
        if "stored_rows" in self.__dict__:
            rows = join_small(self.stored_rows, self.latest_files.select("file_path"), "file_path", "left_semi")
        else:
            rows = self.exports.rows(self.latest_files)
        return facts.expense_fact(rows, self.years)

    @cached_property
    def revenue_staging(self) -> DataFrame:
        return revenue.revenue_staging(self.table("revenue_rows"))

    @cached_property
    def revenue_fact(self) -> DataFrame:
        return facts.revenue_fact(self.revenue_staging, self.years)

    @cached_property
    def expense_totals(self) -> DataFrame:
        return facts.expense_totals(self.expense_fact)

    @cached_property
    def revenue_totals(self) -> DataFrame:
        return facts.revenue_totals(self.revenue_fact)

    @cached_property
    def available_years(self) -> DataFrame:
        return facts.available_years(self.expense_fact, self.revenue_fact)

    @cached_property
    def revenue_summary(self) -> DataFrame:
        return revenue.revenue_summary(self.revenue_staging)

    def materialize_facts(self) -> None:
        """Persist both facts, their totals and the year spine (small aggregates).

        Every KPI of a bundle is built from these, so each is computed once.
        """
        self.expense_fact = materialize(self.expense_fact)
        self.revenue_fact = materialize(self.revenue_fact)
        for name in ("expense_totals", "revenue_totals", "available_years"):
            self.__dict__.pop(name, None)
            setattr(self, name, materialize(getattr(self, name)))
