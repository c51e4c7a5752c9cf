"""Ranked search, packing and phrases as their jobs return them, against brute force on small tables made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from erario.llm import collocations, jobs, packing
from erario.llm.collocations import mine_phrases
from erario.llm.packing import pack_documents, sequences
from erario.llm.ranked_search import search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _documents() -> list[tuple]:
    r = random.Random(3)
    words = ["".join(r.choice("abcdEé1") for _ in range(r.randint(1, 4))) for _ in range(60)]
    texts = [" ".join(r.choices(words, weights=range(1, 61), k=r.randint(1, 90))) for _ in range(120)]
    texts = [t.replace(" ", r.choice([", ", "\t", "\n", " "]), 2) for t in texts]
    odd = ["", None, "...", texts[0], texts[0], "ab " * 6000, "x" * 9000, "a\x01b a\x01b\x02 a b", "New York. new york", " " * 3000]
    return [(i * 7 % 1000, t, ["en", "de", None][i % 3], "other", i) for i, t in enumerate([*texts, *odd])]


SCHEMA = "doc_id long, text string, lang string, rank string, n int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def root(spark, docs, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{d}/documents.parquet")
    texts = [t for _, t, *_ in _documents() if t]
    items = [(1, texts[3][:40]), (2, texts[9]), (3, "ab ab unheard"), (4, None), (5, ""), (6, "unheard"), (7, texts[0] + " " + texts[1])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{d}/benchmark.parquet")
    return d


def _best(documents: list[tuple], items: list[tuple], top: int) -> dict:
    terms = {i: TERM.findall((t or "").translate(LOWER)) for i, t, *_ in documents}
    n_docs, n_terms = sum(map(bool, terms.values())), sum(map(len, terms.values()))
    holding = Counter(t for found in terms.values() for t in set(found))
    out = {}
    for item, text in items:
        scores = []
        for d, found in terms.items():
            tf, n = Counter(found), len(found)
            m = 100 - 50 + (50 * n * n_docs) // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (10**9 * tf[t] // (1000 * tf[t] + 20 * m)) for t in set(TERM.findall((text or "").translate(LOWER))) if tf[t])
            if score > 0:
                scores.append((-score, d))
        out |= {(item, rank): (d, -s) for rank, (s, d) in enumerate(sorted(scores)[:top], 1)}
    return out


def test_best_documents_match_scores_of_all(spark, root):
    items = [tuple(r) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in jobs.rank_documents(spark, root).collect()}
    assert got == _best(_documents(), items, 50)


def test_search_in_blocks_keeps_ties_in_order_and_takes_empty_tables(spark, docs, root):
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in search(docs, items, top=3, block_queries=2).collect()}
    assert got == _best(_documents(), [tuple(r) for r in items.collect()], 3)
    assert search(docs.limit(0), items).count() == 0 and search(docs, items.limit(0)).count() == 0


def test_pieces_hold_the_tokenizers_ids_without_gaps(spark, root):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = jobs.pack_sequences(spark, root).toPandas()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in _documents()}
    assert set(pieces.doc_id) == set(ids)
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        assert (own.doc_tokens == len(ids[doc_id])).all() and own.start.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() == len(ids[doc_id])
        for p in own.itertuples():
            assert zlib.crc32(np.array(ids[doc_id][p.start : p.start + p.length], dtype="<u4").tobytes()) == p.ids_crc32
    filled = pieces.groupby("sequence_id").length.sum()
    assert filled.index.tolist() == list(range(len(filled))) and (filled.iloc[:-1] == 2048).all() and filled.iloc[-1] <= 2048
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]]


@pytest.mark.parametrize("blank", [" ", "\n", "\t "])
def test_long_blanks_have_the_ids_of_short_ones(monkeypatch, blank):
    encode = packing.text_encoder(packing.load_ranks())
    texts = [f"a{blank * 25000} b {blank * 25000}", blank * 30000 + "x", f"a{blank * 60000}"]
    want = [encode(t) for t in texts]
    monkeypatch.setattr(packing, "LONG_BLANK", re.compile("(?!)"))
    assert want == [encode(t) for t in texts]
    monkeypatch.undo()
    assert len(encode(" " * 3_000_000 + "end")) > 2


def test_sequences_are_padded(spark, docs):
    pieces = pack_documents(docs, length=64)
    whole = sequences(pieces, length=64, pad_id=7).toPandas().sort_values("sequence_id")
    assert (whole.ids.str.len() == 64 * 4).all() and (whole.n_tokens.iloc[:-1] == 64).all()
    padding = np.frombuffer(whole.ids.iloc[-1], dtype="<u4")[whole.n_tokens.iloc[-1] :]
    assert (padding == 7).all() and whole.n_tokens.sum() == pieces.selectExpr("sum(octet_length(ids)) / 4").first()[0]
    assert pack_documents(docs.limit(0)).count() == 0


def _phrases(documents: list[tuple], least: int, top: int) -> set[tuple]:
    count, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in documents:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                count[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in count.items():
        n, rows = total[lang], []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:j] for q in frequent for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and frequent[q] >= f[q[i:j]]}
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}
    return out


@pytest.mark.parametrize("least,top", [(2, 10**6), (3, 20)])
def test_phrases_match_counts_of_all(docs, least, top, monkeypatch):
    monkeypatch.setattr(collocations, "HELD", 50)
    got = {tuple(r) for r in mine_phrases(docs, least=least, top=top).collect()}
    assert got == _phrases(_documents(), least, top)


def test_phrases_as_the_job_returns_them(spark, root, docs):
    got = {tuple(r) for r in jobs.mine_collocations(spark, root).collect()}
    assert got == _phrases(_documents(), 100, 2000) and got
    assert mine_phrases(docs.limit(0)).count() == 0
