"""Score texts with a bigram model whose counts live in a log-frequency Bloom filter.

Counts are kept on a log scale: an n-gram of level q is stored q times, as (n-gram, 1) to (n-gram, q), and its level is
read back by asking for one after the other until the filter says no. The filter is built in segments, by the hash of
the n-gram, on as many tasks as the corpus needs, and sent to the workers in groups of a bounded size. Usually one group
holds all. Of a larger model a worker loads one group after the other for each lot of texts and fills in the levels that
the group knows, so it never holds more than one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_ENTRY, PROBES = 8, 5
#: Ratio between the counts of neighbouring levels.
LEVEL_BASE = 1.5
#: What each level stands for: the mean of the whole numbers that have it. The first three stand for 1, 2 and 3.
LEVEL_COUNTS = np.array([0.0] + [(math.ceil(LEVEL_BASE ** (q - 1)) + math.ceil(LEVEL_BASE**q) - 1) / 2 for q in range(1, 256)])
TOKENS_AT_ONCE = 1 << 20
#: So many times that are looked up for each loading of a model that comes in several parts.
LOTS_AT_ONCE = 2

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_END = np.uint64(xxhash.xxh64_intdigest(b" "))  # no word has a blank


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's lower-cased words, then of the end."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    out = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    return np.append(out, _END)


def bigrams(hashes: np.ndarray) -> np.ndarray:
    """A hash of each token and the one before it; the end comes before the first. Texts may follow one another."""
    before = np.concatenate(([_END], hashes[:-1]))
    return _mix(before * np.uint64(0x9E3779B97F4A7C15) + hashes)


def _together(texts: Iterable[str | None]) -> Iterator[list[np.ndarray]]:
    held, n = [], 0
    for t in texts:
        held.append(text_hashes(t))
        n += len(held[-1])
        if n >= TOKENS_AT_ONCE:
            yield held
            held, n = [], 0
    if held:
        yield held


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _positions(keys: np.ndarray, level: np.ndarray | int, size: np.ndarray | int, probe: int) -> np.ndarray:
    g = _mix(keys + np.uint64(0x632BE59BD9B4E019) * np.asarray(level, np.uint64))
    return ((g & np.uint64(0xFFFFFFFF)) + np.uint64(probe) * (g >> np.uint64(32) | np.uint64(1))) % np.asarray(size, np.uint64)


def levels_of(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def _total(keys: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their summed counts."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    k, c = np.frombuffer(b"".join(keys), np.uint64), np.frombuffer(b"".join(counts), np.uint32)
    order = np.argsort(k, kind="stable")
    k, c = k[order], c[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], k[1:] != k[:-1])))
    return k[first], np.add.reduceat(c, first)


def build_segment(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The filter of these n-grams, as packed bits; a whole number of bytes, one at least."""
    levels = levels_of(counts)
    entries = np.repeat(keys, levels)
    level = np.arange(len(entries)) - np.repeat(np.cumsum(levels) - levels, levels) + 1
    bits = np.zeros(max(1, len(entries) * BITS_PER_ENTRY // 8) * 8, bool)
    for probe in range(PROBES):
        bits[_positions(entries, level, len(bits), probe)] = True
    return np.packbits(bits, bitorder="little")


@dataclass
class ModelPart:
    """The segments of buckets ``first`` to ``last`` - 1 out of ``buckets``, and the exact counts of their words."""

    first: int
    last: int
    buckets: int
    bits: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level of each distinct n-gram; 0 for those that aren't known here."""
        out = np.zeros(len(keys), np.uint8)
        bucket = _bucket(keys, self.buckets)
        at = np.flatnonzero((bucket >= self.first) & (bucket < self.last))
        for level in range(1, 255):
            if not len(at):
                break
            b = bucket[at] - self.first
            start, size = self.starts[b], (self.starts[b + 1] - self.starts[b]) * 8
            for probe in range(PROBES):
                p = _positions(keys[at], level, size, probe).astype(np.int64)
                hit = (self.bits[start + (p >> 3)] >> (p & 7).astype(np.uint8)) & 1 == 1
                at, start, size = at[hit], start[hit], size[hit]
            out[at] = level
        return out

    def exact(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at], 0)


def log_probabilities(word_levels: np.ndarray, pair_levels: np.ndarray, total: int, distinct: int, prior: float) -> np.ndarray:
    """log10 P(word | word before) for texts that follow one another, each with its end.

    The bigram counts are smoothed by ``prior`` words drawn from the unigrams, and these by adding one to every count.
    """
    words, pairs = LEVEL_COUNTS[word_levels], LEVEL_COUNTS[pair_levels]
    before = np.concatenate(([words[-1]], words[:-1]))  # ahead of the first comes an end, as ahead of every other
    alone = (words + 1) / (total + distinct + 1)
    return np.log10((np.minimum(pairs, before) + prior * alone) / (before + prior))


def count_ngrams(texts: DataFrame, buckets: int, text: str = "text") -> DataFrame:
    """(bucket, pairs, keys, counts): hashes of words and pairs as packed arrays, counted within each batch of texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for held in _together(batch[text]):
                hashes = np.concatenate(held)
                for pairs, found in ((False, hashes), (True, bigrams(hashes))):
                    keys, n = np.unique(found, return_counts=True)
                    cuts = np.searchsorted(_bucket(keys, buckets), np.arange(buckets + 1))
                    rows = [
                        (b, pairs, keys[i:j].tobytes(), n[i:j].astype(np.uint32).tobytes())
                        for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:]))
                        if j > i
                    ]
                    yield pd.DataFrame(rows, columns=["bucket", "pairs", "keys", "counts"])

    return texts.select(text).mapInPandas(count, "bucket int, pairs boolean, keys binary, counts binary")


def train_model(texts: DataFrame, text: str = "text", bucket_bytes: int = 16 << 20, part_bytes: int = 128 << 20) -> tuple[list, int, int]:
    """Model parts as broadcasts of about ``part_bytes`` at most, the number of tokens, and of distinct words."""
    sc = texts.sparkSession.sparkContext
    size = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(1, -(-size // bucket_bytes))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        words, counts = _total(*(list(rows.loc[~rows.pairs, c]) for c in ("keys", "counts")))
        pairs, pair_counts = _total(*(list(rows.loc[rows.pairs, c]) for c in ("keys", "counts")))
        bits = build_segment(np.concatenate((words, pairs)), np.concatenate((counts, pair_counts)))
        return pd.DataFrame([(key[0], bits.tobytes(), words.tobytes(), counts.tobytes())], columns=["bucket", "bits", "words", "counts"])

    built = count_ngrams(texts, buckets, text).groupBy("bucket").applyInPandas(build, "bucket int, bits binary, words binary, counts binary")
    # Held in the shared folder, so that the parts can be fetched one by one in order of their buckets.
    built = built.checkpoint()
    sizes = built.select("bucket", (F.length("bits") + F.length("words") + F.length("counts")).alias("size")).orderBy("bucket").collect()
    groups, held = [], 0
    for r in sizes:
        if not groups or held + r["size"] > part_bytes:
            groups.append([])
            held = 0
        groups[-1].append(r["bucket"])
        held += r["size"]
    parts, total, distinct = [], 0, 0
    for g in groups:
        rows = sorted(built.where(F.col("bucket").between(g[0], g[-1])).toLocalIterator(), key=lambda r: r["bucket"])
        by_bucket = {r["bucket"]: r for r in rows}
        span = range(g[0], g[-1] + 1)
        bits = [np.frombuffer(by_bucket[b]["bits"], np.uint8) if b in by_bucket else np.zeros(1, np.uint8) for b in span]
        words = np.concatenate([np.frombuffer(r["words"], np.uint64) for r in rows])
        counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in rows])
        total, distinct = total + int(counts.sum()), distinct + len(words)
        part = ModelPart(span[0], span[-1] + 1, buckets, np.concatenate(bits), np.cumsum([0, *map(len, bits)]), words, counts)
        parts.append(sc.broadcast(part))
        del rows, by_bucket, bits, part
    return parts, total, distinct


def score_texts(docs: DataFrame, parts: list, total: int, distinct: int, prior: float = 3000.0, text: str = "text") -> DataFrame:
    """``docs`` with n_tokens, n_known, base_score (unigrams, one added to each exact count) and score (the model).

    Null texts count as empty ones: they have one token, the end. Without any training texts no word is known.
    """

    def loaded() -> Iterator[ModelPart]:
        """One part after the other; of several, each leaves memory before the next comes."""
        for shared in parts:
            yield shared.value
            if len(parts) > 1:
                shared.__dict__.pop("_value", None)  # read again from the worker's disk when next needed

    def distinct_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, back = np.unique(hashes, return_inverse=True)
        return keys, back.astype(np.int32)

    def prepared(texts: list[np.ndarray]) -> tuple:
        """Distinct words and pairs of a lot and where they stand, their levels and counts so far, and the texts' sizes."""
        hashes = np.concatenate(texts)
        words, pairs = distinct_of(hashes), distinct_of(bigrams(hashes))
        return words, pairs, [np.zeros(len(keys), np.uint8) for keys, _ in (words, pairs)], np.zeros(len(words[0]), np.int64), [len(t) for t in texts]

    def score(lots: list[tuple]) -> Iterator[pd.DataFrame]:
        for part in loaded():
            for words, pairs, levels, exact, _ in lots:
                exact += part.exact(words[0])
                for level, (keys, _) in zip(levels, (words, pairs)):
                    np.maximum(level, part.levels(keys), out=level)
            del part
        for words, pairs, levels, exact, sizes in lots:
            starts = np.cumsum([0, *sizes[:-1]])
            frame = pd.DataFrame({"n_tokens": sizes})
            frame["n_known"] = np.add.reduceat((exact > 0)[words[1]].astype(np.int64), starts)
            frame["base"] = np.add.reduceat(np.log10(exact + 1)[words[1]], starts) - np.array(sizes) * np.log10(total + distinct + 1)
            filled = [level[back] for level, (_, back) in zip(levels, (words, pairs))]
            frame["score"] = np.add.reduceat(log_probabilities(*filled, total, distinct, prior), starts)
            yield frame

    @F.pandas_udf("n_tokens long, n_known long, base double, score double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        held, most = [], LOTS_AT_ONCE if len(parts) > 1 else 1
        for lot in _together(t for batch in batches for t in batch):
            held.append(prepared(lot))
            del lot
            if len(held) == most:
                yield from score(held)
                held = []
        if held:
            yield from score(held)

    docs = docs.drop("n_tokens", "n_known", "base_score", "score")
    return docs.withColumn("__s", scored(F.col(text))).select(
        *docs.columns, "__s.n_tokens", "__s.n_known", F.col("__s.base").alias("base_score"), "__s.score"
    )
