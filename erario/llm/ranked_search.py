"""The best documents for each of a set of queries, by exact scores behind upper bounds.

A document's sketch keeps, for each slot of a hash, the highest impact among its terms there. The sketch at a query's terms
therefore never scores less than the document. Each task bounds a lot of documents for all queries at once and scores them
exactly from the highest bound down, until no bound reaches the score of its last kept document.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A-Z become a-z; ASCII other than letters and digits parts terms; all else belongs to a term.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
SLOTS = 4096
#: Documents that are bounded together.
LOT = 512
#: Marks the row that counts documents and terms beside those of single terms.
ALL = b""


def split_terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TERMS).split()


def _blocks(queries: DataFrame, most: int, most_bytes: int) -> Iterator[dict]:
    """Queries as {id: terms} in blocks of bounded size; the texts of one id count as one query."""
    block, size = {}, 0
    rows = queries.groupBy("id").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").cast("binary").alias("text"))
    for r in rows.toLocalIterator():
        if block and (len(block) >= most or size + len(r.text) > most_bytes):
            yield block
            block, size = {}, 0
        block[r.id] = sorted(set(split_terms(r.text)))
        size += len(r.text)
    if block:
        yield block


def count_terms(docs: DataFrame, terms: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with any term, all terms with repeats, and how many documents hold each of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, holding, n_docs, n_terms = shared.value, Counter(), 0, 0
        for batch in batches:
            for text in batch["text"]:
                found = split_terms(text)
                n_docs += bool(found)
                n_terms += len(found)
                holding.update(wanted.intersection(found))
        yield pd.DataFrame({"term": [ALL, *holding], "docs": [n_docs, *holding.values()], "terms": [n_terms] + [0] * len(holding)})

    rows = docs.mapInPandas(count, "term binary, docs long, terms long").groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("terms").alias("terms"))
    found = {bytes(r.term): (r.docs, r.terms) for r in rows.collect()}  # no more than the terms of one block
    n_docs, n_terms = found.pop(ALL, (0, 0))
    return n_docs, n_terms, {t: n for t, (n, _) in found.items()}


class QueryBlock:
    """Queries with weighted terms, and the documents kept for each so far."""

    def __init__(self, queries: dict, weights: dict[bytes, int], n_docs: int, n_terms: int, top: int):
        self.n_docs, self.n_terms, self.top = n_docs, n_terms, top
        self.ids = list(queries)
        self.terms = [[(t, weights[t]) for t in queries[i] if t in weights] for i in self.ids]
        self.kept: list[list[tuple[int, int]]] = [[] for _ in self.ids]  # heaps of (score, -doc_id)
        self.lookups = np.zeros((SLOTS, len(self.ids)))  # whole numbers far below 2**53: exact
        for q, terms in enumerate(self.terms):
            for t, w in terms:
                self.lookups[crc32(t) % SLOTS, q] += w

    def impact(self, tf, n: int):
        """What each unit of weight adds for a term with ``tf`` of a document's ``n`` terms."""
        return 1_000_000_000 * tf // (1000 * tf + 20 * (50 + 50 * n * self.n_docs // self.n_terms))

    def add(self, doc_ids: list[int], texts: list[bytes | None]) -> None:
        counts = [Counter(split_terms(t)) for t in texts]
        lengths = [c.total() for c in counts]
        sketches = np.zeros((len(counts), SLOTS))
        for sketch, c, n in zip(sketches, counts, lengths):
            if c:
                slots = np.fromiter(map(crc32, c), dtype="int64", count=len(c)) % SLOTS
                np.maximum.at(sketch, slots, self.impact(np.fromiter(c.values(), dtype="int64", count=len(c)), n))
        bounds = sketches @ self.lookups
        for q, kept in enumerate(self.kept):
            least = kept[0][0] if len(kept) == self.top else 1
            above = np.flatnonzero(bounds[:, q] >= least)
            for d in above[np.argsort(-bounds[above, q], kind="stable")].tolist():
                if len(kept) == self.top and bounds[d, q] < kept[0][0]:
                    break
                c, n = counts[d], lengths[d]
                score = sum(w * self.impact(c[t], n) for t, w in self.terms[q] if t in c)
                if score > 0:
                    (heapq.heappushpop if len(kept) == self.top else heapq.heappush)(kept, (score, -doc_ids[d]))


def search(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    block_queries: int = 500,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """(query_id, rank, doc_id, score): the ``top`` documents with the highest scores above 0 for each query.

    Equal scores rank by ascending ``doc_id``, a whole number; documents without one are left out, repeated rows rank one by one.
    Null and empty texts match nothing. The rows of one ``query_id`` are one query with the terms of all their texts. Other
    columns are ignored. Queries go to the workers in blocks of ``block_queries`` or ``block_bytes``; each block is one more
    pass over the documents.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text"))
    out = f"{query_id} {asked.schema['id'].dataType.simpleString()}, doc_id long, score long"
    found = spark.createDataFrame([], out)
    for block in _blocks(asked, block_queries, block_bytes):
        n_docs, n_terms, holding = count_terms(rows, {t for terms in block.values() for t in terms})
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holding.items()}
        shared = spark.sparkContext.broadcast((block, weights, n_docs, n_terms, top))

        def best(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            asked = QueryBlock(*shared.value)
            for batch in batches:
                for at in range(0, len(batch), LOT):
                    lot = batch.iloc[at : at + LOT]
                    asked.add(lot["doc_id"].tolist(), lot["text"].tolist())
            hits = [(i, -d, score) for i, kept in zip(asked.ids, asked.kept) for score, d in kept]
            yield pd.DataFrame(hits, columns=[query_id, "doc_id", "score"])

        found = found.unionByName(rows.where("doc_id is not null").mapInPandas(best, out))
    # Each task sends its best; they meet by query and share of the ids first, so that many tasks' don't meet in one.
    order = (F.desc("score"), F.asc("doc_id"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    near = found.withColumn("rank", F.row_number().over(Window.partitionBy(query_id, share).orderBy(*order))).where(F.col("rank") <= top)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy(query_id).orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select(query_id, "rank", "doc_id", "score")
