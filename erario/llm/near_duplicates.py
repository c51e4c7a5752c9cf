"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints within ``max_bits`` of each other have a common variant within half that distance of both. So every
fingerprint emits its variants, those that meet are linked, and linked fingerprints form groups. All fingerprints that
meet on one variant link to the smallest of them: links grow with the fingerprints, not with the square of a group.

Nearly all fingerprints have no neighbour, and a cheaper round of the same kind finds them first: of three parts of the
bits, one can be left out so that the rest differs in few bits, which takes few variants. No link is lost by this.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.llm.fingerprints import simhash_column

BITS = 64


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def ball(bits: list[int], radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of these bits."""
    return [_signed(sum(1 << b for b in c)) for n in range(radius + 1) for c in combinations(bits, n)]


def may_have_neighbours(distinct: DataFrame, max_bits: int) -> DataFrame:
    """The fingerprints that could be within ``max_bits`` of another; the rest surely are not.

    Of three parts of the bits, the one with the most differences holds a third of them at least. Without it, at most
    ``max_bits`` less that third are left, and variants within half of those meet.
    """
    left = max_bits - -(-max_bits // 3)
    parts = [range(i * BITS // 3, (i + 1) * BITS // 3) for i in range(3)]
    masks = []
    for part in parts:
        rest = [b for b in range(BITS) if b not in part]
        keep = _signed(sum(1 << b for b in rest))
        masks += [(keep, flip) for flip in ball(rest, -(-left // 2))]
    probes = F.array(*[F.struct(F.lit(k).alias("keep"), F.lit(f).alias("flip")) for k, f in masks])
    emitted = distinct.select("fingerprint", F.explode(probes).alias("m")).select(
        "fingerprint", F.col("fingerprint").bitwiseAND(F.col("m.keep")).bitwiseXOR(F.col("m.flip")).alias("key")
    )
    same_key = Window.partitionBy("key").orderBy("fingerprint")
    others = F.lag("fingerprint").over(same_key).isNotNull() | F.lead("fingerprint").over(same_key).isNotNull()
    return emitted.withColumn("met", others).where("met").select("fingerprint").distinct()


def link_neighbours(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all of these distinct fingerprints within ``max_bits`` of one another, directly or not."""
    flips = F.lit(ball(list(range(BITS)), -(-max_bits // 2)))
    variants = fingerprints.select(F.col("fingerprint").alias("a"), F.explode(flips).alias("flip")).select(
        "a", F.col("a").bitwiseXOR(F.col("flip")).alias("variant")
    )
    met = variants.withColumn("b", F.lag("a").over(Window.partitionBy("variant").orderBy("a"))).where("b is not null")
    links = met.select("a", "b").distinct()
    # Half of an even distance on either side never exceeds it; half of an odd one, rounded up, may.
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links; ``component`` is the smallest node reachable.

    Each round takes the smallest label among a node's neighbours and then that label's own label, so paths shorten by
    half or more. Every round is written to the shared folder.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")).checkpoint()
    while True:
        of_neighbours = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("n")).agg(F.min("component").alias("near"))
        nearer = labels.join(of_neighbours, F.col("node") == F.col("n")).select("node", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("at"), F.col("component").alias("beyond"))
        moved = (
            nearer.join(jump, F.col("next") == F.col("at"))
            .select("node", F.least("next", "beyond").alias("component"), (F.least("next", "beyond") < F.col("component")).alias("moved"))
            .checkpoint()
        )
        labels = moved.select("node", "component")
        if not moved.where("moved").limit(1).count():
            return labels


def group_fingerprints(prints: DataFrame, max_bits: int, doc_id: str = "doc_id") -> DataFrame:
    """(fingerprint, component_id) for each distinct fingerprint; ``component_id`` is the smallest id in its group."""
    distinct = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id")).checkpoint()
    near = may_have_neighbours(distinct.select("fingerprint"), max_bits).checkpoint()
    grouped = components(link_neighbours(near, max_bits))
    linked = distinct.join(grouped, F.col("fingerprint") == F.col("node"))
    first = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(first, "component").select("fingerprint", "component_id")
    alone = distinct.join(grouped, F.col("fingerprint") == F.col("node"), "left_anti").select("fingerprint", F.col("first_id").alias("component_id"))
    return reduce(DataFrame.unionByName, (linked, alone))


def fingerprint_documents(docs: DataFrame, shingle_words: int = 4, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, a signed 64-bit SimHash; texts without words have fingerprint zero."""
    return docs.withColumn("fingerprint", simhash_column(F.col(text), shingle_words))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id; columns stay as they are.

    Null and empty texts form one group. Of rows that repeat the smallest id one stays. A group without any id keeps
    one row as well. An empty table gives an empty result.
    """
    marked = docs.withColumn("__print", simhash_column(F.col(text), shingle_words))
    prints = marked.select(F.col("__print").alias("fingerprint"), F.col(doc_id).alias("__id")).checkpoint()
    groups = group_fingerprints(prints, max_bits, "__id")
    # Of a group, the smallest id's fingerprint with the smallest number stays, and one row of it.
    chosen = (
        prints.join(groups, "fingerprint")
        .where(F.col("__id").eqNullSafe(F.col("component_id")))
        .groupBy("component_id")
        .agg(F.min("fingerprint").alias("__print"))
        .select("__print", F.col("component_id").alias("__first"))
    )
    one = F.row_number().over(Window.partitionBy("__print").orderBy(F.xxhash64(text)))
    kept = marked.join(chosen, "__print").where(F.col(doc_id).eqNullSafe(F.col("__first")))
    return kept.withColumn("__nth", one).where("__nth = 1").select(*docs.columns)
