"""Document fingerprints by consistent weighted sampling, in DataFrame operations only.

A text is a set of words, each weighted by the root of how often it occurs. Weights are cut into slices of one, the last
smaller, so that a common word counts as several elements and no single one outweighs the rest. Slices are dealt to
``BINS`` bins by hash, and each bin keeps one sample: the slice with the smallest gamma-based value, and the step its
weight has reached. All random numbers come from the hash, so texts that share words and weights draw the same samples,
and two texts agree in as many bins as their generalised Jaccard similarity says. As every slice is drawn for one bin
only, the work grows with the text and not with the length of the fingerprint.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BIN_BITS, SAMPLE_BITS, TABLE_BITS = 7, 24, 10
BINS = 1 << BIN_BITS


def gamma_quantiles(n: int) -> list[float]:
    """The middles of ``n`` equally likely ranges of a gamma distribution with shape 2 and scale 1."""
    out, x = [], 0.01
    for i in range(n):
        p = (i + 0.5) / n
        for _ in range(50):  # Newton steps on 1 - exp(-x) (1 + x) = p
            x = max(x - (1 - math.exp(-x) * (1 + x) - p) / (x * math.exp(-x)), x / 4)
        out.append(x)
    return out


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _bits(h: Column, at: int, n: int) -> Column:
    return F.shiftrightunsigned(h, at).bitwiseAND((1 << n) - 1)


def fingerprint(text: Column) -> Column:
    """The samples of a text as sorted numbers of bin and sample; bins that no word falls into are left out."""
    gamma = gamma_quantiles(1 << TABLE_BITS)
    shapes, logs = F.lit(gamma), F.lit([math.log(c) for c in gamma])

    def packed(h: Column, r: Column, b: Column, step: Column | None) -> Column:
        """Bin, value and sample of a slice, packed into one number that sorts in this order."""
        value = logs[_bits(h, TABLE_BITS, TABLE_BITS).cast("int")] - r * (1 - b if step is None else step + 1 - b)
        order = ((value + 128) * F.lit(float(1 << 24))).cast("long")
        drawn = _bits(h, 33, SAMPLE_BITS)
        if step is not None:
            drawn = drawn.bitwiseXOR(step.bitwiseAND((1 << SAMPLE_BITS) - 1))
        return F.shiftleft(F.shiftrightunsigned(h, 64 - BIN_BITS), 56).bitwiseOR(F.shiftleft(order, SAMPLE_BITS)).bitwiseOR(drawn)

    def sample(h: Column, weight: Column | None = None) -> Column:
        """With r and c gamma-distributed and b uniform, the weight w has reached step t = floor(ln w / r + b), and the
        value is ln c - r (t - b + 1). A whole slice, with w = 1, is at step 0."""
        r = shapes[_bits(h, 0, TABLE_BITS).cast("int")]
        b = _bits(h, 20, 20) / F.lit(float(1 << 20))
        if weight is None:
            return packed(h, r, b, None)
        return _let(F.floor(F.log(weight) / r + b), lambda t: packed(h, r, b, t))

    def slices(word: Column, root: Column) -> Column:
        whole = F.transform(F.sequence(F.lit(1), F.floor(root).cast("int")), lambda j: sample(F.xxhash64(word, j)))
        rest = root - F.floor(root)
        return F.when(rest == 0, whole).otherwise(F.concat(whole, F.array(sample(F.xxhash64(word, F.ceil(root).cast("int")), rest))))

    def from_words(words: Column) -> Column:
        """Samples of the slices of sorted words; those that occur once, which most do, take the short way."""
        before = lambda x, i: x.eqNullSafe(F.get(words, i - 1))
        behind = lambda x, i: x.eqNullSafe(F.get(words, i + 1))
        single = F.transform(F.filter(words, lambda x, i: ~before(x, i) & ~behind(x, i)), lambda x: sample(F.xxhash64(x, F.lit(1))))
        places = F.transform(words, lambda x, i: F.when(before(x, i) != behind(x, i), i))
        edges = F.filter(places, lambda i: i.isNotNull())  # where each run of a repeated word starts and ends, in turn
        of_run = lambda e: lambda start, k: F.when(
            k % 2 == 0, _let(F.sqrt(F.get(e, k + 1) - start + 1), lambda root: slices(words[start], root))
        ).otherwise(F.slice(words, 1, 0))
        return F.concat(single, F.flatten(_let(edges, lambda e: F.transform(e, of_run(e)))))

    def smallest(samples: Column) -> Column:
        bin_of = lambda x: F.shiftrightunsigned(x, 56)
        first = F.filter(samples, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(samples, i - 1))))
        return F.transform(first, lambda x: F.shiftleft(bin_of(x), SAMPLE_BITS).bitwiseOR(x.bitwiseAND((1 << SAMPLE_BITS) - 1)))

    spaced = F.translate(text, "\t\n\v\f\r", " " * 5)
    words = F.sort_array(F.transform(F.split(spaced, " "), lambda w: F.xxhash64(w)))
    return _let(F.sort_array(_let(words, from_words)), smallest)


def likeness(a: Column, b: Column) -> Column:
    """Share of bins in which two fingerprints agree, of those that either has."""
    bins = lambda x: F.transform(x, lambda v: F.shiftright(v, SAMPLE_BITS))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b)))


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.hex(x)), "-")


def with_next(
    docs: DataFrame, order: str, columns: list[str], added: dict[str, Column], rows_per_part: int = 1000, most_parts: int = 50_000
) -> DataFrame:
    """``docs`` with the columns ``added``, and ``next_<column>`` of the row after it in descending ``order``.

    That holds for ``columns`` and ``added``, which are made from them. After the last row comes the first. ``order`` is
    a whole number; nulls come last, and rows that share it go by the columns. Rows are dealt into ranges of ``order``,
    and each range also gets the first row of the one after it, so no task sees more than a range. The first rows' ids,
    at most ``most_parts``, are sent to all workers.
    """
    seen = docs.agg(F.count("*"), F.min(order), F.max(order)).first()
    parts, low, high = max(1, min(most_parts, seen[0] // rows_per_part)), seen[1] or 0, seen[2] or 0
    width = (high - low) // parts + 1
    docs = docs.withColumn("__part", F.coalesce(F.floor((F.col(order) - F.lit(low)) / F.lit(width)).cast("long"), F.lit(-1)))
    every = Window.orderBy(F.desc("__part"))  # over one row for each range
    turned = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = docs.groupBy("__part").agg(F.max(order).alias("__head"))
    head = F.struct("__part", "__head")
    heads = heads.select(F.col("__part").alias("into"), F.coalesce(F.lead(head).over(every), F.first(head).over(turned)).alias("after"))
    borrowed = (
        docs.join(F.broadcast(heads), (F.col("__part") == F.col("after.__part")) & F.col(order).eqNullSafe(F.col("after.__head")))
        .groupBy("into")
        .agg(F.min(F.struct(*columns)).alias("first"))
        .select(F.col("into").alias("__part"), "first.*", F.lit(True).alias("__borrowed"))
    )
    others = [c for c in docs.columns if c not in columns]
    rows = docs.withColumn("__borrowed", F.lit(False)).unionByName(borrowed, allowMissingColumns=True).withColumns(added)
    rows = rows.select(*others, "__borrowed", F.struct(*columns, *added).alias("__value"))
    in_order = Window.partitionBy("__part").orderBy("__borrowed", F.desc_nulls_last(order), "__value")
    rows = rows.withColumn("__next", F.lead("__value").over(in_order)).where(~F.col("__borrowed"))
    following = [F.col("__next")[c].alias(f"next_{c}") for c in [*columns, *added]]
    return rows.select(*[c for c in others if c != "__part"], "__value.*", *following)
