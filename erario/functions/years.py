"""Year extraction from landed paths and year cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions.text import file_name


def first_int(c: Column, pattern: str, group: int = 1) -> Column:
    """Integer of a regex group, NULL when the pattern does not match."""
    return F.regexp_extract(c, pattern, group).try_cast("int")


def year_in_text(c: Column) -> Column:
    """First four consecutive digits of a text (a year cell or a file name)."""
    return first_int(c, r"(\d{4})")


def year_from_name(path: Column) -> Column:
    """First four consecutive digits of the file name (last path segment)."""
    return year_in_text(file_name(path))


def year_from_report_name(path: Column) -> Column:
    """Year of a report: the YYYY of 'YYYY-12-31' (or '_'), else the first 19xx/20xx in the name."""
    name = file_name(path)
    return F.coalesce(first_int(name, r"(\d{4})[-_]12[-_]31"), first_int(name, r"((?:19|20)\d{2})"))


def year_from_loader_path(path: Column) -> Column:
    """Year as the generic loader reads it.

    The first 'YYYY-MM-DD' of the file name if it is a real calendar date,
    else the first four consecutive digits of the whole path when they lie in
    1900-2100.
    """
    date_text = F.regexp_extract(file_name(path), r"(\d{4}-\d{2}-\d{2})", 1)
    as_date = F.try_to_date(date_text, "yyyy-MM-dd")
    head = first_int(path, r"(\d{4})")
    return F.when(as_date.isNotNull(), F.year(as_date)).otherwise(F.when(head.between(1900, 2100), head))


def year_after_ano(path: Column) -> Column:
    """Fiscal year written as 'ano<YYYY>' in the file name."""
    return first_int(file_name(path), r"ano(\d{4})")


def fetch_date(path: Column) -> Column:
    """Fetch date: the first eight consecutive digits (YYYYMMDD) of the file name."""
    digits = F.regexp_extract(file_name(path), r"(\d{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))
