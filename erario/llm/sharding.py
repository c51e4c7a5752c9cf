"""Deal documents into shards of near-equal bytes by a histogram sort.

Documents are ordered by (hash of the text, hash of the id). The search for the shard borders keeps a slim table of
those two hashes and the sizes, counts the exact bytes below candidate borders across all partitions, and refines the
candidates around each wanted position, ten hash bits at a time, until the bytes below are within the tolerance. Only
then do the documents move, once, straight to their shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes have 60 bits and are refined ten bits at a time.
STEP_BITS, STEPS = 10, 6
HASH_BITS = STEP_BITS * STEPS
CELLS = 1 << STEP_BITS


def _hash(*cols: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*cols), 64 - HASH_BITS)


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def find_borders(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """Borders (group hash, row hash) between shards of near-equal ``size``.

    ``keys`` has the columns g, d (hashes) and size. A border falls between two groups of equal ``g`` where that leaves
    the bytes below it within ``tolerance`` of a shard, or two of the group's texts, from the wanted position, and inside a
    group otherwise.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    borders: dict[int, tuple[int, int]] = {}
    # A search is open in one cell: its step, its group hash once that is fixed, the hash prefix, the bytes below it.
    open_cells = {i: (0, None, 0, 0) for i in range(1, shards)}
    while open_cells:
        found: dict[tuple, list] = {}
        for step, fixed in {(s, g is not None) for s, g, _, _ in open_cells.values()}:
            cells = {(g, p) for s, g, p, _ in open_cells.values() if s == step and (g is not None) == fixed}
            h = F.col("d" if fixed else "g")
            group = F.col("g") if fixed else F.lit(None).cast("long")
            prefix = F.shiftright(h, HASH_BITS - STEP_BITS * step)
            wanted = prefix.isin([p for _, p in cells])
            if fixed:
                wanted &= F.col("g").isin([g for g, _ in cells])
            digit = F.shiftright(h, HASH_BITS - STEP_BITS * (step + 1)).bitwiseAND(CELLS - 1)
            counted = (
                keys.where(wanted)
                .groupBy(group.alias("group"), prefix.alias("prefix"), digit.alias("digit"))
                .agg(F.sum("size").alias("size"), F.min("g").alias("first"), F.max("g").alias("last"), F.max("size").alias("largest"))
            )
            for r in counted.collect():  # at most CELLS rows for each open border
                found.setdefault((step, r["group"], r["prefix"]), []).append(r)
        still_open = {}
        for i, (step, g, prefix, below) in open_cells.items():
            target = total * i / shards
            shift = HASH_BITS - STEP_BITS * (step + 1)
            at, cell = (prefix * CELLS, below), None
            best = at
            for r in sorted(found.get((step, g, prefix), ()), key=lambda r: r["digit"]):
                after = (prefix * CELLS + r["digit"] + 1, at[1] + r["size"])
                if at[1] < target < after[1]:
                    cell = (r, at[1])
                at = after
                best = min(best, at, key=lambda x: abs(x[1] - target))
            if cell is None or abs(best[1] - target) <= slack or (g is not None and step == STEPS - 1):
                borders[i] = (best[0] << shift, 0) if g is None else (g, best[0] << shift)
            elif g is None and cell[0]["first"] == cell[0]["last"]:  # one group of equal texts
                group, start, end = cell[0]["first"], cell[1], cell[1] + cell[0]["size"]
                if min(target - start, end - target) <= max(slack, 2 * cell[0]["largest"]):
                    borders[i] = (group if target - start < end - target else group + 1, 0)
                else:
                    still_open[i] = (0, group, 0, start)  # go on by row hash
            else:
                still_open[i] = (step + 1, g, prefix * CELLS + cell[0]["digit"], cell[1])
        open_cells = still_open
    return sorted(borders.values())


def shard_by_bytes(
    docs: DataFrame,
    shards: int,
    text: str = "text",
    doc_id: str = "doc_id",
    overhead: int = 8,
    tolerance: float = 0.01,
    part_bytes: int = 64 << 20,
) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (numbers each shard's rows from 0 without gaps).

    A document counts as its UTF-8 bytes plus ``overhead``. Equal texts share a shard, unless keeping them together
    would put a border more than ``tolerance`` of a shard, and more than two texts, off; then the group is split by id. Rows equal in both text
    and id stay together. Null texts count as empty and null ids as one id. An empty table gives an empty result.
    Existing columns named shard or slot are replaced. Large shards are numbered in parts of about ``part_bytes``, so
    no task sorts a whole one. The order depends only on texts and ids.
    """
    docs = docs.drop("shard", "slot")
    body = F.coalesce(F.col(text), F.lit(""))
    g, d = _hash(body), _hash(F.col(doc_id), body)
    size = text_bytes(F.col(text)) + overhead
    keys = docs.select(g.alias("g"), d.alias("d"), size.alias("size")).checkpoint()
    borders = find_borders(keys, shards, tolerance)
    total = keys.agg(F.sum("size")).first()[0] or 0
    parts = max(1, -(-total // (shards * part_bytes)))

    def place(g: Column, d: Column) -> tuple[Column, Column]:
        lower = F.array(*[F.struct(F.lit(a).cast("long").alias("g"), F.lit(b).cast("long").alias("d")) for a, b in borders])
        key = F.struct(g.alias("g"), d.alias("d"))
        shard = F.size(F.filter(lower, lambda b: b <= key)) if borders else F.lit(0)
        return shard.cast("int"), F.pmod(d, F.lit(parts)).cast("int")

    shard, part = place(F.col("g"), F.col("d"))
    counts = keys.groupBy(shard.alias("shard"), part.alias("__part")).agg(F.count("*").alias("__n"))
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))

    placed = docs.withColumns({"__g": g, "__d": d})
    shard, part = place(F.col("__g"), F.col("__d"))
    placed = placed.withColumns({"shard": shard, "__part": part})
    numbered = F.row_number().over(Window.partitionBy("shard", "__part").orderBy("__g", "__d"))
    return (
        placed.join(offsets, ["shard", "__part"])
        .withColumn("slot", F.col("__offset") + numbered - 1)
        .select(*docs.columns, "shard", F.col("slot").cast("long").alias("slot"))
    )
