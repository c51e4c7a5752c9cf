"""Corpus operators against brute-force versions on small rows, all made up for the tests."""

from __future__ import annotations

import hashlib
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from erario.llm import language_model, page_text, repeats, warc
from erario.llm.decontamination import find_items, remove_spans
from erario.llm.fingerprints import simhash
from erario.llm.mixing import count_words, mix_sources
from erario.llm.near_duplicates import fingerprint_documents, group_fingerprints, keep_one_of_each
from erario.llm.quality import score_quality
from erario.llm.repeats import remove_repeats
from erario.llm.sharding import shard_by_bytes
from erario.llm.weighted_sampling import fingerprint, likeness, with_next

SCHEMA = "doc_id long, text string, source string, shard string, n_words string"


def _texts(n: int, seed: int = 1) -> list[str | None]:
    """Random sentences, with copies, near copies, repeats, an empty and a null text, and one very long word."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeé") for _ in range(r.randint(2, 7))) for _ in range(400)]
    out: list[str | None] = [" ".join(r.choices(words, k=r.randint(1, 120))) for _ in range(n)]
    return [*out, out[0], out[0], out[1] + " more", "la la " * 90, "", None, "x" * 5000, out[2] + " " + out[3], out[3]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "kept", "kept") for i, t in enumerate(_texts(60))]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", "s1", "kept", None)], SCHEMA).cache()


def test_shards_are_near_equal_and_numbered(docs):
    got = shard_by_bytes(docs, 4).toPandas()
    sizes = got.text.fillna("").str.encode("utf-8").str.len() + 8
    by_shard = sizes.groupby(got.shard).sum()
    assert len(got) == docs.count() and set(by_shard.index) == {0, 1, 2, 3}
    assert by_shard.max() - by_shard.min() <= 2 * sizes.max()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)
    assert shard_by_bytes(docs.limit(0), 4).count() == 0


def test_mix_meets_targets(docs):
    mixed = mix_sources(docs, count_words(F.col("text")), fan_in=4).toPandas()
    assert len(mixed) == docs.count() and mixed.copies.between(0, 3).all()
    for _, s in mixed.groupby("source", dropna=False):
        assert abs((s.copies * s["size"]).sum() - s.target.iloc[0]) <= s["size"].max()
        assert s.target.iloc[0] <= 3 * s["size"].sum() + 1e-6
    assert mixed.groupby("source", dropna=False).target.first().sum() == pytest.approx(mixed["size"].sum())
    assert mix_sources(docs.limit(0), F.lit(1)).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_benchmark_words(spark, block_bytes):
    items = spark.createDataFrame([(1, "One two, THREE four five"), (2, "five six"), (2, "five six"), (3, ""), (4, None)], "item_id int, text string")
    texts = ["zero one two three four five six", "one two three", "Five-six!", "", None, "two THREE four five"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = find_items(rows, items, window=4, block_bytes=block_bytes)
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()}
    assert got == {0: (7, 6, ["1", "2"]), 1: (3, 0, []), 2: (2, 2, ["2"]), 3: (0, 0, []), 4: (0, 0, []), 5: (4, 4, ["1"])}
    assert {r.doc_id: r.text for r in remove_spans(found).collect()}[0].strip() == "zero"


def test_near_duplicate_groups(docs):
    prints = fingerprint_documents(docs, 4).select("doc_id", "fingerprint").toPandas()
    values = sorted({int(v) for v in prints.fingerprint})
    group = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    first = prints.assign(g=prints.fingerprint.map(group)).groupby("g").doc_id.min()
    got = group_fingerprints(fingerprint_documents(docs, 4).select("doc_id", "fingerprint"), 4).toPandas()
    assert {r.fingerprint: r.component_id for r in got.itertuples()} == pytest.approx({v: first[g] for v, g in group.items()}, nan_ok=True)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(first)
    assert simhash(None, 4) == simhash(" \n", 4) == 0


def test_repeats_go_as_in_a_direct_search(docs):
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    starts = Counter(t[p : p + 40] for _, t in texts for p in range(len(t) - 39))
    want = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 39):
            if starts[t[p : p + 40]] > 1:
                gone[p : p + 40] = True
        want.append((str(i), bytes(np.frombuffer(t, np.uint8)[~gone]), int(np.count_nonzero(np.diff(np.append(False, gone).astype(int)) == 1))))
    got = [(str(r.doc_id), bytes(r.kept), r.n_spans) for r in remove_repeats(docs, 40).collect()]
    assert sorted(got) == sorted(want)


def test_frequent_repeats_give_the_same_and_stay_small(spark, docs, monkeypatch):
    kept = lambda first: sorted((str(r.doc_id), bytes(r.kept), r.n_spans) for r in remove_repeats(docs, 40, keep_first=first).collect())
    monkeypatch.setattr(repeats, "FREQUENT", 1 << 40, raising=False)
    want = kept(False), kept(True)
    monkeypatch.setattr(repeats, "FREQUENT", 2, raising=False)
    assert (kept(False), kept(True)) == want
    # Made up for the test: gathering the surroundings of every place would take several GB.
    run = spark.createDataFrame([(1, "a b " + "x" * 3_000_000 + " c d")], "doc_id long, text string")
    assert [bytes(r.kept) for r in remove_repeats(run, 200).collect()] == [b"a b  c d"]


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 50
    rows = [(3, "u3", long), (1, "u1", long), (2, None, ""), (4, "a\nb", None), (5, "u5", "short"), (6, "u6", "short"), (None, "u", "x" * 200000)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(got) == len(rows) and not any(r.problem for r in got.values())
    assert (got["urn:page:3"].record_type, got["urn:page:3"].refers_to, got["urn:page:3"].payload_bytes) == ("revisit", "urn:page:1", 450)
    assert bytes(got["urn:page:1"].payload).decode() == long and got["urn:page:6"].record_type == "response"
    record = warc.encode_record("urn:page:1", "response", "u", None, b"abc", hashlib.sha256(b"abc").hexdigest(), "2030-01-01T00:00:00Z")
    assert warc.decode_record(record)["problem"] is None
    assert warc.decode_record(record.replace(b"abc", b"abd"))["problem"] and warc.decode_record(record[:-3])["problem"] and warc.decode_record(b"")["problem"]


def test_main_text():
    page = (
        "<html><head><title>T</title></head><body><nav><a href='/'>Home</a></nav><article><h1>Head</h1><p>Tea &amp; <b>ca</b>ke<br>now"
        "<script>var x='</p>'</script><aside>Read also</aside><p>End.</article><div class='user comments'><p>Nice one</div><footer>&copy;</footer>"
    )
    weights = page_text.tag_weights([page])
    assert page_text.main_text(page, weights) == "Head Tea & cake now End."
    assert page_text.main_text(None, weights) == page_text.main_text("<p></p>", {}) == ""


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><script>'<div>'</script><meta charset=utf-8><body><p>Tea and cake now.</p></body></html>",
        "<body><svg class='icon'/><p>Tea and cake now.</p><svg><text>No</text></svg></body>",
        "<body><object data='x'><p>Tea and cake now.</p></body>",
        "<body><form id='form1' action='x.aspx'><nav>Home</nav><div><p>Tea and cake now.</p></div></form></body>",
        "<body><p>Tea and cake now.</p><form>Your name</form></body>",
    ],
)
def test_main_text_of_pages_with_open_or_enclosing_elements(page):
    assert page_text.main_text(page, {}, unknown=-0.1) == "Tea and cake now."


def test_model_scores(docs):
    base = docs.where("doc_id % 3 > 0")
    parts, total, distinct = language_model.train_model(base)
    many, *_ = language_model.train_model(base, bucket_bytes=2000, part_bytes=4000)
    got = language_model.score_texts(docs, parts, total, distinct).toPandas()
    split = language_model.score_texts(docs, many, total, distinct).toPandas()
    counts = Counter(w for r in base.collect() for w in [*(r.text or "").split(), "\n"])
    want = [sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*(t or "").split(), "\n"]) for t in got.text]
    assert len(many) > 1 and (total, distinct) == (sum(counts.values()), len(counts))
    assert np.allclose(got.base_score, want) and np.allclose(split.base_score, want)
    assert (split.n_known == got.n_known).all() and np.corrcoef(split.score, got.score)[0, 1] > 0.99


def test_model_parts_share_one_worker(docs, capsys):
    """Each Python step of a plan has a worker of its own, so a step for each part would hold all parts at once."""
    parts, total, distinct = language_model.train_model(docs, bucket_bytes=2000, part_bytes=4000)
    language_model.score_texts(docs, parts, total, distinct).explain()
    assert len(parts) > 1 and capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_fingerprints_estimate_similarity(spark, docs):
    r = random.Random(3)
    words = [f"w{i}" for i in range(1200)]
    pairs = [(" ".join(words[: 300 + k]), " ".join(r.sample(words[k : 300 + 2 * k], 300 + k))) for k in (0, 50, 150, 400)]
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("got"))
    for x in rows.collect():
        a, b = set(x.a.split()), set(x.b.split())
        assert x.got == pytest.approx(len(a & b) / len(a | b), abs=0.17)
    few = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id", ["text"], {}, rows_per_part=9).collect()
    ordered = sorted(few, key=lambda x: (x.doc_id is None, -(x.doc_id or 0), x.text))
    assert [x.next_text for x in ordered] == [x.text for x in [*ordered[1:], ordered[0]]]


def test_quality_without_both_classes(spark, docs):
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    scores = docs.select(score_quality(docs, labels).alias("s")).toPandas().s
    assert scores.between(0.5, 1).all()


def test_small_groups_of_equal_texts_are_not_split(spark):
    texts = [f"text {i // 2} " * 20 for i in range(120)]
    got = shard_by_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 7).toPandas()
    assert (got.groupby("text").shard.nunique() == 1).all()
    sizes = got.groupby("shard").text.apply(lambda t: (t.str.len() + 8).sum())
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 4 * (max(map(len, texts)) + 8)


def test_pairs_seen_more_often_are_likelier(spark):
    """Counts up to three are kept as they are, so scores follow from counting by hand; the filter errs for none of these words."""
    seen = ["one two", "one two", "two three", "five"]
    docs = spark.createDataFrame([(t,) for t in [*seen, "one three"]], "text string")
    parts, total, distinct = language_model.train_model(docs.where("text != 'one three'"))
    got = {r.text: r.score for r in language_model.score_texts(docs, parts, total, distinct, prior=2.0).collect()}
    words = [[*t.split(), "."] for t in seen]
    alone = Counter(w for t in words for w in t)
    pairs = Counter(p for t in words for p in zip([".", *t], t))

    level = lambda n: n if n < 4 else 4.5  # four and five share a level
    words_alone = lambda w: (level(alone[w]) + 1) / (total + distinct + 1)
    want = {}
    for text in got:
        t = [*text.split(), "."]
        want[text] = sum(np.log10((pairs[a, b] + 2 * words_alone(b)) / (level(alone[a]) + 2)) for a, b in zip([".", *t], t))
    assert got == pytest.approx(want) and got["one two"] > got["two three"]


def test_fingerprints_part_words_at_all_white_space(spark):
    words = [f"w{i}" for i in range(90)]
    edited = words[:60] + [f"x{i}" for i in range(30)]
    rows = [(gap.join(words), gap.join(edited)) for gap in (" ", "\n", "\t")]
    near = spark.createDataFrame(rows, "a string, b string").select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("n"))
    found = {r.n for r in near.collect()}
    assert len(found) == 1 and 0.3 < found.pop() < 0.7


@pytest.mark.parametrize("name", ["content with-sidebar", "no-sidebar", "comments-open", "has-header-image", "social-history"])
def test_articles_stay_whatever_else_their_class_names(name):
    page = f"<html><body><div class='{name}'><p>{'word ' * 50}</p></div><div class='comment-list'><p>{'reply ' * 50}</p></div></body></html>"
    assert page_text.main_text(page, page_text.tag_weights([])).split() == ["word"] * 50


@pytest.mark.parametrize("part", ["<a ", "<!", '<a "', "</", "<script "])
def test_broken_pages_take_linear_time(part):
    begun = time.process_time()
    page_text.main_text(part * (1_000_000 // len(part)), {})
    assert time.process_time() - begun < 5
