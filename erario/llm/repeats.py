"""Remove long passages that repeat across or within documents, by hashes of all strings around the places where text repeats.

Any string of ``length`` bytes holds an anchor: the smallest hash among its short pieces. Equal strings have the same
anchor at the same place, so only the surroundings of anchors that occur again need comparing, and those of one anchor
meet in one task. There the string at each position is hashed by doubling its length, and sorting puts equal hashes side by
side. One hash at several positions is a string that occurs again: all but the first place have an earlier match, and all
but the last a later one.

An anchor that occurs very often, as in a passage that many texts share or a long run of one character, would gather too
much in that task. Each string of ``length`` bytes belongs to one anchor, so those of frequent anchors are compared by
their own hashes. Hashes that are frequent too are known to all workers, and no task gathers their places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 32
#: The bitmap of anchors that occur again has this many bits; more anchors only make it less selective.
BITMAP_BITS = 1 << 28
BYTES_AT_ONCE = 1 << 22
HASHES_AT_ONCE = 1 << 20
ROWS_AT_ONCE = 1 << 17
#: Anchors and strings that occur more often than this are frequent; at 3 KB a place, a task holds some 6 MB of one anchor.
FREQUENT = 2000

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``PIECE`` bytes that start at each position."""
    h = (data.astype(np.uint64) + np.uint64(1)) * _A
    width = 1
    while width < PIECE:
        h = (h[:-width] * _B) + (h[width:] ^ (h[width:] >> np.uint64(31)))
        h *= _A
        width *= 2
    return h ^ (h >> np.uint64(32))


def anchor_of_each(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the anchor of the ``length`` bytes at each position is, and the hashes of all pieces."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = _piece_hashes(np.frombuffer(data, np.uint8))
    low = (h >> np.uint64(32) << np.uint64(32)) | np.arange(len(h), dtype=np.uint64)
    window, width = length - PIECE + 1, 1
    while 2 * width <= window:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < window:
        low = np.minimum(low[: len(low) - (window - width)], low[window - width :])
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64), h


def distinct_anchors(of_each: np.ndarray) -> np.ndarray:
    """Anchors never move back from one position to the next, so equal ones are neighbours."""
    return of_each[np.concatenate(([True], of_each[1:] != of_each[:-1]))] if len(of_each) else of_each


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BITMAP_BITS)).astype(np.int64)


def _among(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are among the sorted known ones, and where."""
    if not len(known):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values, at


@dataclass
class Repeated:
    """Hashes that occur in different texts, or more than once in one.

    ``bitmap`` has the slots of all; ``frequent`` lists those that occur very often, sorted, and ``first`` for each the
    smallest key of a text that has it.
    """

    bitmap: np.ndarray
    frequent: np.ndarray
    first: np.ndarray

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        slot = _slots(hashes)
        return (self.bitmap[slot >> 6] >> (slot & 63)) & 1 == 1


def find_repeated(texts: DataFrame, text: str, hashes_of: Callable[[bytes], np.ndarray]) -> Repeated:
    """The repeated ones among the hashes, as signed numbers, that ``hashes_of`` gives for the bytes of each text."""

    def together(held: list[tuple[np.ndarray, int]]) -> pd.DataFrame:
        h = np.concatenate([x for x, _ in held])
        k = np.repeat(np.array([k for _, k in held], np.int64), [len(x) for x, _ in held])
        order = np.argsort(h)
        h, k = h[order], k[order]
        begin = np.flatnonzero(np.concatenate(([True], h[1:] != h[:-1])))
        a, b, n = np.minimum.reduceat(k, begin), np.maximum.reduceat(k, begin), np.diff(np.append(begin, len(h)))
        return pd.DataFrame({"hash": h[begin], "a": a, "b": b, "n": n, "again": (a == b) & (n > 1)})

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()  # equal texts count once in a task
        held, size = [], 0
        for batch in batches:
            for k, t in zip(batch["k"], batch[text]):
                if k in seen:
                    continue
                seen.add(k)
                hashes = hashes_of(t.encode("utf-8", "replace"))
                if len(hashes):
                    held.append((hashes, k))
                    size += len(hashes)
                if size > HASHES_AT_ONCE:
                    yield together(held)
                    held, size = [], 0
        if held:
            yield together(held)

    seen = texts.select("k", text).mapInPandas(found, "hash long, a long, b long, n long, again boolean").groupBy("hash")
    repeated = seen.agg(F.min("a").alias("a"), F.max("b").alias("b"), F.sum("n").alias("n"), F.max("again").alias("again")).where("again or a <> b")
    slot = F.col("hash").bitwiseAND(BITMAP_BITS - 1)
    often = F.col("n") > FREQUENT
    words = repeated.groupBy(F.shiftright(slot, 6).cast("int").alias("word"), F.when(often, F.col("hash")).alias("frequent")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits"), F.min(F.when(often, F.col("a"))).alias("first")
    )
    rows = words.toArrow()
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    np.bitwise_or.at(bitmap, rows["word"].to_numpy(), rows["bits"].to_numpy())
    rows = rows.select(["frequent", "first"]).drop_null().sort_by("frequent")
    return Repeated(bitmap, rows["frequent"].to_numpy(), rows["first"].to_numpy())


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """A number for the ``length`` bytes at each position, by prefix doubling; equal strings have equal numbers.

    Numbers are 64-bit hashes of the two halves' numbers. They put equal prefixes side by side like ranks in
    alphabetical order would, but need no sorting at each doubling.
    """
    rank, width = (data.astype(np.uint64) + np.uint64(1)) * _A, 1
    while width < length:
        more = min(width, length - width)
        head, tail = rank[:-more], rank[more:]
        rank = (head * _B) ^ (head >> np.uint64(29))
        rank += tail ^ (tail >> np.uint64(31))
        rank *= _A
        width += more
    return rank ^ (rank >> np.uint64(32))


def match_regions(rows: pd.DataFrame, length: int, keep_first: bool) -> pd.DataFrame:
    """Spans (k, l, start, end) of repeated strings in regions, each given by its text (k, l), place and bytes."""
    rows = rows.drop_duplicates(["key", "k", "l", "at"], ignore_index=True)  # equal texts from different tasks
    same = rows.groupby(["key", "left", "region"], sort=False)
    size, nth = same["at"].transform("size").to_numpy(), same.cumcount().to_numpy()
    start = (rows["at"] - rows["left"]).to_numpy()
    lengths = rows["region"].str.len().to_numpy()
    spans = []
    if not keep_first:  # regions that recur as a whole are repeated as a whole
        again = size > 1
        spans.append(rows.loc[again, ["k", "l"]].assign(start=start[again], end=(start + lengths)[again]))
        one = nth == 0
    else:
        one = np.ones(len(rows), bool)
    kept, start, lengths = rows[one], start[one], lengths[one]
    data = np.frombuffer(b"".join(kept["region"]), np.uint8)
    rank = suffix_ranks(data, length)
    begins = np.cumsum(lengths) - lengths
    valid = lengths - length + 1
    region = np.repeat(np.arange(len(kept)), valid)
    offset = np.arange(len(region)) - np.repeat(np.cumsum(valid) - valid, valid)
    rank = rank[begins[region] + offset]
    text = pd.factorize(pd.MultiIndex.from_frame(kept[["k", "l"]]), sort=True)[0].astype(np.int64)
    place = (text[region] << 40) + start[region] + offset
    order = np.argsort(rank)
    rank, place = rank[order], place[order]
    new = np.concatenate(([True], rank[1:] != rank[:-1]))
    of, begin = np.cumsum(new) - 1, np.flatnonzero(new)
    first, last = np.minimum.reduceat(place, begin), np.maximum.reduceat(place, begin)
    repeated = place > first[of]
    if not keep_first:
        repeated |= place < last[of]
    hits = pd.DataFrame({"region": region[order][repeated], "offset": offset[order][repeated]}).groupby("region")["offset"].agg(["min", "max"])
    found = kept.iloc[hits.index][["k", "l"]]
    spans.append(found.assign(start=start[hits.index] + hits["min"].to_numpy(), end=start[hits.index] + hits["max"].to_numpy() + length))
    return pd.concat(spans, ignore_index=True)


def match_strings(rows: pd.DataFrame, length: int, keep_first: bool) -> pd.DataFrame:
    """Spans (k, l, start, end) of strings that occur again, each given by its hash (key), text (k, l) and place."""
    rows = rows.drop_duplicates(["key", "k", "l", "at"]).sort_values(["key", "k", "l", "at"])
    rows = rows[rows.duplicated("key", keep="first" if keep_first else False)]
    return rows[["k", "l"]].assign(start=rows["at"], end=rows["at"] + length)


def _runs(starts: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """(start, end) of the stretches that strings of ``length`` bytes cover together."""
    if len(starts):
        new = np.flatnonzero(np.diff(starts) > length) + 1
        yield from zip(starts[np.append(0, new)].tolist(), (starts[np.append(new - 1, -1)] + length).tolist())


def find_repeats(texts: DataFrame, length: int, text: str, keep_first: bool) -> DataFrame:
    """(k, l, spans) for texts with keys k and l, equal for equal texts: where strings of ``length`` bytes occur again."""
    sc = texts.sparkSession.sparkContext
    repeated = find_repeated(texts, text, lambda data: _slots((found := anchor_of_each(data, length))[1][distinct_anchors(found[0])]))
    any_frequent, shared = len(repeated.frequent) > 0, sc.broadcast(repeated)
    del repeated

    def frequent_strings(data: bytes, of_each: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the strings whose anchor is frequent."""
        at = np.flatnonzero(_among(_slots(hashes[of_each]), shared.value.frequent)[0])
        return at, suffix_ranks(np.frombuffer(data, np.uint8), length)[at].view(np.int64) if len(at) else at

    strings = sc.broadcast(find_repeated(texts, text, lambda data: frequent_strings(data, *anchor_of_each(data, length))[1])) if any_frequent else None

    def compare_strings(k: int, l: int, data: bytes, of_each: np.ndarray, hashes: np.ndarray) -> Iterator[tuple]:
        """Rows for strings with a frequent anchor: stretches known to be repeated, and single strings yet to be compared."""
        at, own = frequent_strings(data, of_each, hashes)
        known, place = _among(own, strings.value.frequent)
        rest = ~known & strings.value.may_have(own.view(np.uint64))
        if keep_first and known.any():
            earliest = np.zeros(len(own), bool)
            earliest[np.unique(own, return_index=True)[1]] = True
            known &= ~(earliest & (strings.value.first[place] == k))
        for start, end in _runs(at[known], length):
            yield k, k, l, start, end - start, b""
        for p, h in zip(at[rest].tolist(), own[rest].tolist()):
            yield h, k, l, p, 0, b""

    def regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()  # a task sends the regions of equal texts once
        for batch in batches:
            rows, size = [], 0
            for k, l, t in zip(batch["k"], batch["l"], batch[text]):
                if (k, l) in seen:
                    continue
                seen.add((k, l))
                data = t.encode("utf-8", "replace")
                of_each, pieces = anchor_of_each(data, length)
                at = distinct_anchors(of_each)
                hashes = pieces[at]
                again = shared.value.may_have(hashes)
                if any_frequent:
                    again &= ~_among(_slots(hashes), shared.value.frequent)[0]
                    rows.extend(compare_strings(k, l, data, of_each, pieces))
                for p, h in zip(at[again].tolist(), hashes[again].view(np.int64).tolist()):
                    left = min(p, length - PIECE)
                    rows.append((h, k, l, p, left, data[p - left : p + length]))
                size += len(data)
                if size > BYTES_AT_ONCE or len(rows) > ROWS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=["key", "k", "l", "at", "left", "region"])
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=["key", "k", "l", "at", "left", "region"])

    def match_rows(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Rows without a region are stretches with ``left`` bytes, all repeated, or single strings, where it is 0."""
        alone = rows["region"].str.len() == 0
        if not alone.all():
            yield match_regions(rows[~alone], length, keep_first)
        if alone.any():
            stretch = rows[alone & (rows["left"] > 0)]
            yield stretch[["k", "l"]].assign(start=stretch["at"], end=stretch["at"] + stretch["left"])
            yield match_strings(rows[alone & (rows["left"] == 0)], length, keep_first)

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by key; a key's regions are matched together."""
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += int(batch["region"].str.len().sum()) + 64 * len(batch)
            if size > BYTES_AT_ONCE:
                rows = pd.concat(held, ignore_index=True)
                open_key = rows["key"] == rows["key"].iloc[-1]
                if not open_key.all():
                    yield from match_rows(rows[~open_key])
                held, size = [rows[open_key]], 0
        if held and len(rows := pd.concat(held, ignore_index=True)):
            yield from match_rows(rows)

    placed = texts.select("k", "l", text).mapInPandas(regions, "key long, k long, l long, at long, left long, region binary")
    spans = placed.repartition("key").sortWithinPartitions("key").mapInPandas(match, "k long, l long, start long, end long")
    return spans.groupBy("k", "l").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))


def cut(data: bytes, spans: list) -> tuple[bytes, int]:
    """The bytes outside the spans, which come sorted, and the number of runs cut out."""
    out, at, runs = [], 0, 0
    end = -1
    for s in spans:
        if s["start"] > end:
            runs += 1
        if s["start"] > at:
            out.append(data[at : s["start"]])
        end = max(end, s["end"])
        at = max(at, s["end"])
    return b"".join([*out, data[at:]]), runs


def remove_repeats(docs: DataFrame, length: int = 200, text: str = "text", doc_id: str = "doc_id", keep_first: bool = False) -> DataFrame:
    """``docs`` with n_bytes, n_removed, n_spans and ``kept``, the UTF-8 bytes left of the text.

    Every byte goes that lies in a string of ``length`` bytes which also starts elsewhere, in the same text or another.
    With ``keep_first`` the first such string stays: of equal texts that with the smallest id, and otherwise that in
    the text with the smallest hash. Null texts count as empty; shorter texts stay whole. Existing columns with the
    names of added ones are replaced.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")
    body = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.withColumns({"k": F.xxhash64(body), "l": F.xxhash64(F.lit(1), body)})
    long_enough = keyed.where(F.octet_length(text) >= length)
    found = find_repeats(long_enough.select("k", "l", text), length, text, keep_first)
    copies = long_enough.groupBy("k", "l").agg(F.count("*").alias("__copies"), F.min(doc_id).alias("__first")).where("__copies > 1")
    marks = found.join(copies, ["k", "l"], "full")
    whole = F.col("__copies").isNotNull()
    if keep_first:
        whole &= ~F.col(doc_id).eqNullSafe(F.col("__first"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def removed(texts: pd.Series, spans: pd.Series, whole: pd.Series) -> pd.DataFrame:
        rows = []
        for t, found, gone in zip(texts, spans, whole):
            data = (t or "").encode("utf-8", "replace")
            kept, runs = (b"", 1) if gone else (data, 0) if found is None else cut(data, found)
            rows.append((len(data), len(data) - len(kept), runs, kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    marked = keyed.join(marks, ["k", "l"], "left").withColumn("__r", removed(F.col(text), F.col("spans"), F.coalesce(whole, F.lit(False))))
    return marked.select(*docs.columns, "__r.*")
