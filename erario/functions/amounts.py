"""Money expressions: pt-BR text to exact decimals and back.

Amounts are ``DecimalType(18, 2)`` cells; sums widen to ``(28, 2)``. Parsing
never raises: text that is not a number becomes NULL so that a bad cell can be
counted instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"

_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"

# Amounts without currency sign, spaces or parentheses: 1.234,56 or 1234.56.
_PLAIN = r"\A-?[0-9](?:[0-9.]*+,[0-9]++|[0-9]*+(?:\.[0-9]++)?+)\z"

# Space characters removed from amounts: ASCII whitespace and no-break spaces.
_SPACES = " \t\r\n\u000b\u000c\u00a0\u2007\u202f"


def parse_brl(text: Column) -> Column:
    """Parse pt-BR money text such as ``R$ 1.234,56`` or ``(2.000,00)``.

    'R$' and all spaces (no-break ones too) are removed; nothing left gives
    0.00; text in parentheses is negative; when a comma is present the dots are
    thousands separators and the comma is the decimal point. What remains must
    be a plain number, which is rounded half up to cents; anything else is NULL.
    """
    s = F.translate(F.replace(text, F.lit("R$"), F.lit("")), _SPACES, "")
    paren = s.startswith("(") & s.endswith(")") & (F.length(s) >= 2)
    inner = F.when(paren, s.substr(F.lit(2), F.length(s) - 2)).otherwise(s)
    dotted = F.when(
        inner.contains(","), F.replace(F.replace(inner, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    ).otherwise(inner)
    num = F.when(dotted.rlike(_NUMBER), dotted.try_cast(MONEY))
    signed = F.when(paren, -num).otherwise(num)
    return F.when(text.isNull() | (s == ""), F.lit(0).cast(MONEY)).otherwise(signed)


def with_brl_amounts(df: DataFrame, texts: dict[str, Column]) -> DataFrame:
    """Add one ``decimal(18,2)`` column per entry of ``texts`` (name -> money text).

    Same rule as ``parse_brl``, which is applied only to rows that hold anything but plain numbers.
    """
    names = list(texts)
    df = df.withColumns({f"__t_{n}": texts[n] for n in names})
    plain = {}
    for n in names:
        t = F.col(f"__t_{n}")
        number = F.when(t.contains(","), F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))).otherwise(t)
        plain[f"__v_{n}"] = F.when(t.rlike(_PLAIN), number.try_cast(MONEY)).when(t.isNull(), F.lit(0).cast(MONEY))
    df = df.withColumns(plain)
    other = F.lit(False)
    for n in names:
        other = other | F.col(f"__v_{n}").isNull()
    df = df.withColumn("__other", F.when(other, F.transform(F.array(*[F.col(f"__t_{n}") for n in names]), parse_brl)))
    df = df.withColumns({n: F.coalesce(F.col(f"__v_{n}"), F.col("__other")[i]) for i, n in enumerate(names)})
    return df.drop("__other", *[f"__{k}_{n}" for n in names for k in "tv"])


def parse_plain(text: Column) -> Column:
    """Parse a dot-decimal number such as ``-1234.5``; anything else, blank included, is NULL."""
    t = F.btrim(text, F.lit(_SPACES))
    return F.when(t.rlike(_NUMBER), t.try_cast(MONEY))


def format_brl(amount: Column) -> Column:
    """Render a number as pt-BR text with two decimals: ``1.234.567,50``.

    ``format_number`` groups with ',' and uses '.' for decimals (half-even
    rounding); swapping the two characters gives the pt-BR form.
    """
    return F.translate(F.format_number(amount, 2), ",.", ".,")


def plain_text(amount: Column) -> Column:
    """Two-decimal plain text of a money value (``-1234.50``), '' when NULL."""
    return F.coalesce(amount.cast(MONEY).cast("string"), F.lit(""))


def nz(amount: Column) -> Column:
    """NULL as 0."""
    return F.coalesce(amount, F.lit(0))


def msum(amount: Column) -> Column:
    """Sum of money with NULL counted as 0, typed ``decimal(28,2)``."""
    return F.sum(nz(amount)).cast(MONEY_SUM)
