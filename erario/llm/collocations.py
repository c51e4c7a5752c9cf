"""Phrases whose words occur together far more often than chance would have it.

Each task counts the stretches of words that start at every word and sorts them. Sorted by range over all tasks, they build
an automaton whose states are phrases: the weight of a state is the sum over all stretches that begin with it, and a state
is final once the sorted input has moved past it. So each task holds one path at a time, a phrase that begins a third of all
stretches spans several ranges, and only paths at the ranges' borders are summed up again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.session import run_dir

#: Words hold no space, tab, line end, capital or mark that ends a piece. So control characters can take the place of A-I
#: while phrases are sorted, and a tab between words sorts before all that words hold. A word of one full stop ends a piece.
_CODES = bytes(
    c + 65 if c < 9 else 10 if chr(c) in ".,;:!?\n\v\f\r" else 32 if chr(c) in " \t" else c + 32 if 65 <= c <= 90 else c for c in range(256)
)
_BACK = bytes(c - 65 if 65 <= c < 74 else 32 if c == 9 else c for c in range(256))
END = b"."
#: Hashes that are counted to tell pairs and triples of words that may be frequent: 16 million slots in parts of 4,096.
SLOT_BITS, PART = 24, 4096
#: Counts, and bytes of text, that a task holds before it passes them on.
HELD, LOT_BYTES = 400_000, 1 << 22
COUNTED = "lang string, phrase binary, n long, part int, slots binary"


class Vocabulary(dict):
    """Numbers words as they come, from 1, and keeps a hash of each; 0 is the end of a piece."""

    def __init__(self, lang: str):
        super().__init__({END: 0})
        self.salt, self.hashes = crc32(lang.encode()), [0]

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        self.hashes.append(crc32(word, self.salt) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        return n


def lots(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of texts of one language, some megabytes at a time; every piece ends with ``END``."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            lot, size = [], 0
            for text in texts:
                if text:
                    lot.append(text.translate(_CODES))
                    size += len(text)
                if size >= LOT_BYTES:
                    yield lang, b"\n".join([*lot, b""]).replace(b"\n", b" . ").split()
                    lot, size = [], 0
            yield lang, b"\n".join([*lot, b""]).replace(b"\n", b" . ").split()


def slots(ids: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The slots of the pair and of the triple of words that start at each place; 0 where a piece ends before."""
    h, inside = np.array(vocabulary.hashes, dtype="uint64")[ids], ids > 0
    pairs = (h[:-1] ^ (h[:-1] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + h[1:]
    triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) + h[2:]
    pair = np.where(inside[:-1] & inside[1:], np.maximum(pairs * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - SLOT_BITS), np.uint64(1)), 0)
    triple = np.where((pair[:-1] > 0) & inside[2:], np.maximum(triples * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - SLOT_BITS), np.uint64(1)), 0)
    return pair.astype("int64"), triple.astype("int64")


def count_words(docs: DataFrame, least: int) -> DataFrame:
    """Occurrences of each word (lang, phrase, n), and of the slots of pairs and triples (part, slots).

    A task counts a slot up to ``least``, which is all that matters, so one or four bytes each suffice.
    """
    kind = "uint8" if least < 256 else "uint32"

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, known = np.zeros(1 << SLOT_BITS, dtype=kind), {}

        def words_of(lang: str) -> pd.DataFrame:
            vocabulary, totals = known.pop(lang)
            rows = [(lang, w.translate(_BACK), n) for w, n in zip(vocabulary, totals.tolist()) if w != END]
            return pd.DataFrame(rows, columns=["lang", "phrase", "n"]).assign(part=None, slots=None)

        for lang, words in lots(batches):
            vocabulary, totals = known.get(lang) or (Vocabulary(lang), np.zeros(0, dtype="int64"))
            ids = np.fromiter(map(vocabulary.__getitem__, words), dtype="int64", count=len(words))
            counts = np.bincount(ids, minlength=len(vocabulary))
            counts[: len(totals)] += totals
            known[lang] = vocabulary, counts
            if len(ids) > 2:
                found, n = np.unique(np.concatenate(slots(ids, vocabulary)), return_counts=True)
                held[found] = np.minimum(held[found] + n, least)
            if len(vocabulary) > HELD:
                yield words_of(lang)
        for lang in list(known):
            yield words_of(lang)
        parts = held.reshape(-1, PART)
        for some in np.array_split(np.flatnonzero(parts[:, 1:].any(axis=1)), 16):
            yield pd.DataFrame({"lang": None, "phrase": None, "n": None, "part": some, "slots": [parts[p].tobytes() for p in some]})

    return docs.mapInPandas(count, COUNTED)


def frequent_slots(counted: DataFrame, least: int) -> np.ndarray:
    """A bit for each slot with ``least`` occurrences: 2 MB, whatever the input.

    Pairs and triples without it can't be frequent. In a corpus that fills the slots more phrases pass and are counted for
    nothing; none is lost.
    """
    kind = "uint8" if least < 256 else "uint32"

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, held in zip(batch["part"], batch["slots"]):
                totals[part] = np.minimum(totals.get(part, 0) + np.frombuffer(held, dtype=kind).astype("int64"), least)
        bits = [np.packbits(t >= least, bitorder="little").tobytes() for t in totals.values()]
        yield pd.DataFrame({"part": list(totals), "bits": bits})

    bits = np.zeros((1 << SLOT_BITS) // PART, dtype=f"V{PART // 8}")
    for r in counted.where("part is not null").select("part", "slots").repartition("part").mapInPandas(add, "part int, bits binary").collect():
        bits[r.part] = bytes(r.bits)
    return bits.view("uint8")


def count_stretches(docs: DataFrame, bits: np.ndarray, longest: int) -> DataFrame:
    """(lang, phrase, n): from every word on, the stretch of up to ``longest`` words of which all pairs and triples may be frequent."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, totals, known = shared.value, Counter(), {}

        def sorted_counts() -> pd.DataFrame:
            rows = [(lang, phrase, n) for (lang, phrase), n in sorted(totals.items())]
            totals.clear()
            return pd.DataFrame(rows, columns=["lang", "phrase", "n"])

        for lang, words in lots(batches):
            vocabulary = known.setdefault(lang, Vocabulary(lang))
            ids = np.fromiter(map(vocabulary.__getitem__, words), dtype="int64", count=len(words))
            if len(ids) > 2:
                pair, triple = ((s > 0) & (bits[s >> 3] >> (s & 7) & 1 > 0) for s in slots(ids, vocabulary))
                runs, length = pair, 1 + pair.astype("int64")
                for k in range(3, longest + 1):
                    runs = runs[:-1] & runs[1:]
                    runs = runs & triple if k == 3 else runs
                    length[: len(runs)] += runs
                starts = np.flatnonzero(pair)
                for i, n in zip(starts.tolist(), length[starts].tolist()):
                    totals[lang, b"\t".join(words[i : i + n])] += 1
            if len(totals) > HELD:
                yield sorted_counts()
            if len(vocabulary) > HELD:
                del known[lang]
        yield sorted_counts()

    return docs.mapInPandas(count, "lang string, phrase binary, n long")


class PhraseAutomaton:
    """Phrases as states, built from sorted stretches: states are handed out with their weight once they are complete."""

    def __init__(self, least: int):
        self.least = least
        self.path: list[list] = []  # [word, weight, at the border of the range]
        self.words: list = []
        self.begun = False

    def _leave(self, depth: int, at_end: bool = False) -> Iterator[tuple[str, bytes, int]]:
        while len(self.path) > depth:
            _, weight, border = self.path.pop()
            if len(self.path) > 1 and (border or at_end or weight >= self.least):
                yield self.words[0], b"\t".join(self.words[1:]).translate(_BACK), weight
            self.words.pop()
            if self.path:
                self.path[-1][1] += weight

    def add(self, lang: str, phrase: bytes, n: int) -> Iterator[tuple[str, bytes, int]]:
        """Add a stretch, not before the last one in order; yields what can't grow any more."""
        words = [lang, *phrase.split(b"\t")]
        shared = 0
        for a, b in zip(words, self.words):
            if a != b:
                break
            shared += 1
        yield from self._leave(shared)
        for word in words[shared:]:
            self.path.append([word, 0, not self.begun])
            self.words.append(word)
        self.begun = True
        self.path[-1][1] += n

    def close(self) -> Iterator[tuple[str, bytes, int]]:
        yield from self._leave(0, at_end=True)


def count_phrases(stretches: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, n) of phrases of two or more words that occur ``least`` times; ``stretches`` should be stored."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton, found = PhraseAutomaton(least), []
        for batch in batches:
            for lang, phrase, n in zip(batch["lang"], batch["phrase"], batch["n"]):
                found.extend(automaton.add(lang, phrase, n))
            yield pd.DataFrame(found, columns=["lang", "phrase", "n"])
            found = []
        yield pd.DataFrame([*automaton.close()], columns=["lang", "phrase", "n"])

    ranges = stretches.repartitionByRange("lang", "phrase").sortWithinPartitions("lang", "phrase")
    parts = ranges.mapInPandas(build, "lang string, phrase binary, n long")
    return parts.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def mine_phrases(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their two parts would by chance.

    Of all ways to cut a phrase in two the lowest score counts: 1000 * a * n / (l * r), rounded down, with the occurrences of the
    phrase (a), of all words (n) and of the parts (l, r). Phrases that always stand in the same longer one are left out. Returned
    are lang, rank, phrase, a, l, r, n and score. Texts without a language are ``und``; null and empty texts have no phrases;
    repeated rows count each time; other columns are ignored. An empty table gives no rows.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    counted = stored(count_words(texts, least), "counted")
    words = counted.where("part is null").groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
    words = stored(words, "words")
    frequent = words.where(F.col("n") >= least)
    stretches = stored(count_stretches(texts, frequent_slots(counted, least), longest), "stretches")
    phrases = stored(count_phrases(stretches, least), "phrases")
    parts = frequent.unionByName(phrases)

    of = F.split("phrase", " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(of) - 1))).select(
        "lang",
        "phrase",
        F.col("n").alias("a"),
        "k",
        F.array_join(F.slice(of, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(of, F.col("k") + 1, F.size(of)), " ").alias("rest"),
    )
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cuts = cuts.join(F.broadcast(words.groupBy("lang").agg(F.sum("n").alias("n"))), "lang")  # one row a language
    score = F.expr("(1000 * cast(a as decimal(19,0)) * cast(n as decimal(19,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a", "n")).alias("cut"))

    # A phrase inside a longer one occurs at least as often as any in between, so one word more or less tells.
    longer = phrases.where(F.size(of) > 2)
    inner = F.array(*[F.array_join(F.slice(of, F.lit(begin), F.size(of) - 1), " ") for begin in (1, 2)])
    covered = longer.select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("covered"))
    left = scored.join(covered, ["lang", "phrase"], "left").where(F.coalesce("covered", F.lit(0)) < F.col("cut.a"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), F.asc("phrase"))
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")
