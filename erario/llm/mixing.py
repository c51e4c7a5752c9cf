"""Mix sources to target weights by pivotal dependent rounding, in DataFrame operations only.

Every document of a source should occur ``rate`` times, its source's target over its size. The whole part of the rate
is certain; the fraction is a copy probability. Pairs of fractional documents exchange probability at random, weighted
by their sizes so that the expected words stay the same, until one of the pair is settled at zero or one. The other
carries on. Groups of documents fold to one unsettled document each, these fold again, and so on up a tree, until one
document a source is left: the mix is off its target by at most that document.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_words(text: Column) -> Column:
    """Number of runs of anything but blanks, tabs and line ends; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``sizes`` with ``target``: shares of all sizes by weight, no source above ``most`` times its own.

    ``sizes`` has one row a source, with source and source_size. Sources take the weights in turn, by code point, null last.
    What a capped source can't use is shared among the others by weight. Going through the sources by how soon they
    reach their cap, the level of the others follows from running sums.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most))
    soonest = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    return (
        sizes.withColumn("weight", weight)
        .withColumns({"cap": cap, "fills_at": cap / F.col("weight")})
        .withColumns(
            {
                "capped_before": F.coalesce(F.sum("cap").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
                "weight_left": F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing)),
                "all": F.sum("source_size").over(Window.partitionBy()),
            }
        )
        # The level at which the sources still open would stand, were all the earlier ones capped; the first that stays
        # under its cap fixes the level of every later one.
        .withColumn("level", (F.col("all") - F.col("capped_before")) / F.col("weight_left"))
        .withColumn("open", F.col("level") < F.col("fills_at"))
        .withColumn("final", F.min(F.when(F.col("open"), F.struct("fills_at", "level"))).over(Window.partitionBy())["level"])
        .withColumn("target", F.least("cap", F.coalesce(F.col("final") * F.col("weight"), F.col("cap"))))
        .select(*sizes.columns, "target")
    )


def _draw(*cols: Column) -> Column:
    """A number from 0 to below 1 that depends only on the columns."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def _fold(units: Column, seed: int) -> Column:
    """Fold an array of units to struct(carry, settled): one unit still open, and those with ``extra`` decided.

    A unit is struct(__k, __l, size, open, extra): its key, and ``open``, its probability times its size.
    """

    def settle(u: Column, extra: int) -> Column:
        return u.withField("open", F.lit(0.0)).withField("extra", F.lit(extra))

    def step(acc: Column, x: Column) -> Column:
        c = acc["carry"]
        up = F.least(c["size"] - c["open"], x["open"])
        down = F.least(c["open"], x["size"] - x["open"])
        rises = _draw(c["__k"], x["__k"], F.lit(seed)) * (up + down) < down
        carry_on = lambda u, mass: u.withField("open", mass)
        done, carry = (
            F.when(rises & (up >= c["size"] - c["open"]), a).when(rises, b).when(down >= c["open"], e).otherwise(f)
            for a, b, e, f in (
                (settle(c, 1), settle(x, 0), settle(c, 0), settle(x, 1)),
                (carry_on(x, x["open"] - up), carry_on(c, c["open"] + up), carry_on(x, x["open"] + down), carry_on(c, c["open"] - down)),
            )
        )
        return F.struct(carry.alias("carry"), F.concat(acc["settled"], F.array(done)).alias("settled"))

    start = F.struct(F.element_at(units, 1).alias("carry"), F.slice(units, 1, 0).alias("settled"))
    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), start, step)


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3,
    seed: int = 0,
    fan_in: int = 64,
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """``docs`` with size, source_size, target and ``copies``, how often the mix takes the document (0 to ``most``).

    Each source's copies times sizes sum to its target within one document's size; reruns give the same copies. Null
    sources are one source. Documents of size zero are kept once, as they cost nothing. Rows that share source, id and
    size are counted together and differ by one copy at most. An empty table gives an empty result. Existing columns
    with the names of added ones are replaced.
    """
    docs = docs.withColumns({"size": size.cast("long")}).drop("source_size", "target", "copies")
    # Two hashes stand for source, id and size, so that nulls need no care and one exchange serves join and numbering.
    parts = (F.col(source), F.lit(0), F.col(doc_id), F.lit(1), F.col("size"))
    keyed = docs.withColumns({"__k": F.xxhash64(*parts), "__l": F.xxhash64(F.lit(2), *parts)})
    rows = keyed.groupBy("__k", "__l", F.col(source).alias("__source"), F.col("size").alias("__size")).agg(F.count("*").alias("rows")).checkpoint()
    sizes = rows.groupBy(F.col("__source").alias("source")).agg(
        F.sum(F.col("__size") * F.col("rows")).alias("source_size"), F.count("*").alias("units")
    )
    targets = source_targets(sizes, weights, most).checkpoint()
    rate = F.col("target") / F.col("source_size")
    # Equal rows together expect rows * fraction more copies; the whole part of that is certain as well.
    more = F.col("rows") * (rate - F.floor(rate))
    plan = rows.join(targets, F.col("__source").eqNullSafe(F.col("source"))).select(
        "__k", "__l", "__size", "source", "source_size", "units", "target", F.floor(rate).alias("whole"),
        F.floor(more).alias("extra"), ((more - F.floor(more)) * F.col("__size")).alias("open"),
    )
    open_units = plan.where("__size > 0").select(
        "source", "units", F.struct("__k", "__l", F.col("__size").cast("double").alias("size"), "open", F.lit(0).alias("extra")).alias("unit")
    )
    largest = targets.agg(F.max("units")).first()[0] or 0
    settled = []
    for level in range(1, 99):
        groups = F.ceil(F.col("units") / F.lit(float(fan_in**level)))
        folded = (
            open_units.groupBy("source", "units", F.pmod(F.xxhash64("unit.__k", "unit.__l", F.lit(level)), groups).alias("group"))
            .agg(F.sort_array(F.collect_list("unit")).alias("members"))
            .select("source", "units", _fold(F.col("members"), seed).alias("f"))
            .checkpoint()
        )
        settled.append(folded.select(F.explode("f.settled").alias("unit")))
        open_units = folded.select("source", "units", F.col("f.carry").alias("unit"))
        if largest <= fan_in**level:
            break
    drawn = _draw(F.col("unit.__k"), F.lit(seed)) * F.col("unit.size") < F.col("unit.open")
    settled.append(open_units.select(F.col("unit").withField("extra", drawn.cast("int")).alias("unit")))
    decided = reduce(DataFrame.unionByName, settled).select("unit.__k", "unit.__l", F.col("unit.extra").alias("drawn"))
    plan = plan.join(decided, ["__k", "__l"], "left").select(
        "__k", "__l", "source_size", "target", "whole", (F.col("extra") + F.coalesce("drawn", F.lit(0))).alias("extra")
    )
    nth = F.row_number().over(Window.partitionBy("__k", "__l").orderBy("__k"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("whole") + (nth <= F.col("extra")).cast("int"))
    return (
        keyed.join(plan, ["__k", "__l"])
        .withColumn("copies", copies.cast("int"))
        .select(*docs.columns, "source_size", "target", "copies")
    )
