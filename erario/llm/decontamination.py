"""Find benchmark passages in documents with a suffix automaton over the benchmark's words.

One automaton holds every item. A document's words stream through it, and the length of the longest match ending at
each word shows which windows of an item occur. Words that no item has end every match, so only the stretches between
them that could hold a window are streamed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A-Z become a-z; ASCII other than letters and digits parts words; all else belongs to a word.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words as UTF-8; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class ItemAutomaton:
    """Generalised suffix automaton of items, each a sequence of words."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        sequences = []
        for item_id, text in items:
            ids = [self.words.setdefault(w, len(self.words)) for w in split_words(text)]
            if ids:
                sequences.append((item_id, ids))
                last = 0
                for w in ids:
                    last = self._extend(last, w)
        self.shortest = min([window, *(len(ids) for _, ids in sequences)])
        # The state and length that stand for each window, and the items that have it.
        self.owners: dict[tuple[int, int], set] = {}
        for item_id, ids in sequences:
            n = min(window, len(ids))
            for _, state, _ in self._windows(ids, {n}):
                self.owners.setdefault((state, n), set()).add(item_id)
        self.lengths = {n for _, n in self.owners}

    def _extend(self, last: int, w: int) -> int:
        """Add one word after state ``last``; the state of the longer sequence."""
        known = self.next[last].get(w)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, w, known)
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        at = last
        while at >= 0 and w not in self.next[at]:
            self.next[at][w] = new
            at = self.link[at]
        if at >= 0:
            known = self.next[at][w]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, w, known)
        return new

    def _split(self, at: int, w: int, known: int) -> int:
        """A state of its own for those sequences of ``known`` that end in ``at`` and ``w``."""
        copy = len(self.next)
        self.next.append(dict(self.next[known]))
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[known])
        self.link[known] = copy
        while at >= 0 and self.next[at].get(w) == known:
            self.next[at][w] = copy
            at = self.link[at]
        return copy

    def _windows(self, ids: Iterable[int], lengths: set[int]) -> Iterator[tuple[int, int, int]]:
        """(end, state, length) of each matched sequence of one of these lengths, as the words stream by."""
        state = size = 0
        shortest = min(lengths)
        for end, w in enumerate(ids, 1):
            while state and w not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if w in self.next[state]:
                state, size = self.next[state][w], size + 1
            at = state
            while size >= shortest and self.length[at] >= shortest:
                low = self.length[self.link[at]]
                for n in lengths:
                    if low < n <= min(size, self.length[at]):
                        yield end, at, n
                at = self.link[at]

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged (start, end) spans of words inside an occurring window, and the items that own such windows."""
        if not self.owners or len(words) < self.shortest:
            return [], set()
        ids = np.fromiter(map(self.words.get, words, repeat(-1)), dtype=np.int32, count=len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ids >= 0, [False]))))
        starts, ends = edges[::2], edges[1::2]
        long_enough = ends - starts >= self.shortest
        spans: list[tuple[int, int]] = []
        items: set = set()
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            for at, state, n in self._windows(ids[start:end].tolist(), self.lengths):
                owners = self.owners.get((state, n))
                if owners:
                    items |= owners
                    spans.append((start + at - n, start + at))
        merged: list[tuple[int, int]] = []
        for a, b in sorted(spans):
            if merged and a <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
            else:
                merged.append((a, b))
        return merged, items


def _blocks(items: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[list[tuple[str | None, str | None]]]:
    block, size = [], 0
    for r in items.select(F.col(item_id).cast("string"), text).toLocalIterator():
        if block and size + len(r[1] or "") > block_bytes:
            yield block
            block, size = [], 0
        block.append((r[0], r[1]))
        size += len(r[1] or "")
    yield block


def find_items(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    most_share: float = 0.05,
    text: str = "text",
    item_text: str = "text",
    item_id: str = "item_id",
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """``docs`` with n_words, n_hit, item_ids, spans (of hit words) and ``contaminated``.

    A word is hit inside any occurrence of ``window`` consecutive words of an item, or of a whole shorter item. A
    document is contaminated when at least ``most_share`` of its words, and at least one, are hit. Null and empty texts
    have no words and are clean; without items every document is. Repeated items count once by id; items without id
    hit words but aren't listed. Existing columns with the names of added ones are replaced. Only automata of at most
    ``block_bytes`` of item text are sent to the workers; more items take more passes over the documents.
    """
    def matcher(block):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        built = {}

        @F.pandas_udf("n_words long, spans array<struct<start:int,end:int>>, item_ids array<string>")
        def matched(texts: pd.Series) -> pd.DataFrame:
            automaton = built.get("automaton") or built.setdefault("automaton", ItemAutomaton(shared.value, window))
            rows = []
            for t in texts:
                words = split_words(t)
                spans, found = automaton.match(words)
                rows.append((len(words), [{"start": a, "end": b} for a, b in spans], sorted(i for i in found if i is not None)))
            return pd.DataFrame(rows, columns=["n_words", "spans", "item_ids"])

        return matched

    kept = [c for c in docs.columns if c not in ("n_words", "n_hit", "item_ids", "spans", "contaminated")]
    parts = [matcher(b)(F.col(text)) for b in _blocks(items, item_id, item_text, block_bytes)]
    marked = docs.select(*kept, F.array(*parts).alias("__found"))
    if len(parts) == 1:
        spans = F.col("__found")[0]["spans"]
    else:  # join what the passes found where it overlaps

        def join(acc, x):
            last = F.element_at(acc, -1)
            longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
            joins = (F.size(acc) > 0) & (x["start"] <= F.try_element_at(acc, F.lit(-1))["end"])
            return F.when(joins, F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(longer))).otherwise(F.concat(acc, F.array(x)))

        every = F.array_sort(F.flatten(F.transform("__found", lambda f: f["spans"])))
        spans = F.aggregate(every, F.slice(every, 1, 0), join)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (
        marked.withColumns(
            {
                "n_words": F.col("__found")[0]["n_words"],
                "spans": spans,
                "item_ids": F.array_sort(F.array_distinct(F.flatten(F.transform("__found", lambda f: f["item_ids"])))),
            }
        )
        .drop("__found")
        .withColumn("n_hit", hit)
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(Decimal(str(most_share)))))
    )


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of the spans; everything between other words stays."""
    data = text.encode("utf-8", "replace")
    folded = data.translate(_FOLD)
    out, at = [], 0
    starts = np.flatnonzero(np.diff(np.frombuffer(b" " + folded + b" ", np.uint8) != 32))
    begins, ends = starts[::2], starts[1::2]
    for a, b in spans:
        out.append(data[at : begins[a]])
        at = int(ends[b - 1])
    return b"".join([*out, data[at:]]).decode("utf-8", "replace")


def remove_spans(marked: DataFrame, text: str = "text") -> DataFrame:
    """Take the hit spans that ``find_items`` marked out of the texts; texts without any stay as they are."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_spans(t or "", [(s["start"], s["end"]) for s in found]) for t, found in zip(texts, spans)])

    return marked.withColumn(text, F.when(F.size("spans") > 0, cut(F.col(text), F.col("spans"))).otherwise(F.col(text)))


def ids_digest(ids: str = "item_ids") -> Column:
    """SHA-256, in hexadecimal, of the sorted ids joined by commas."""
    return F.sha2(F.array_join(F.array_sort(F.col(ids)), ","), 256)
