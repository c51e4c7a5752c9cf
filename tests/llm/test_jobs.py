"""The corpus jobs on small tables made up for the tests, each column against a direct computation in plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

import corpus_pipeline
from erario.llm import jobs

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

ITEM = "which river flows past the old mill before it reaches the wide and quiet northern lake"
PASSAGE = "the council met on the first monday of the month and agreed to repair every bridge " * 4


def _documents() -> list[tuple]:
    r = random.Random(4)
    words = ["".join(r.choice("aeioulmnrst") for _ in range(r.randint(2, 8))) for _ in range(300)]
    prose = lambda n: " ".join(r.choices(words, k=n)).capitalize() + "."
    junk = lambda n: " ".join("".join(r.choice("$%#01389XZ|") for _ in range(6)) for _ in range(n))
    texts = [prose(r.randint(30, 90)) if i % 3 else junk(r.randint(30, 90)) for i in range(150)]
    texts += [texts[1], texts[1], prose(9) + " " + ITEM.upper() + " " + prose(9), ITEM, prose(20) + PASSAGE, PASSAGE + prose(30), "Tab\tand\nline é", "", None]
    sources = ["web", "books", "news", None]
    return [(7 * i + 1, t, ["en", None][i % 2], sources[min(i % 9, 3)], len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = _documents()
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    save(docs, "doc_id long, text string, lang string, source string, n_chars long", "documents")
    save([(d[0], int(i % 3 > 0), 0) for i, d in enumerate(docs[:150])], "doc_id long, quality int, toxic int", "labels")
    save([("q1", ITEM), ("q2", "Quiet northern"), ("q10", "northern LAKE"), ("q3", None)], "item_id string, text string", "benchmark")
    article = "<html><body><nav><a href='/'>Home</a></nav><article><p>" + "Tea &amp; cake. " * 20 + "</p></article></body></html>"
    save([(5, "u5", article), (2, "u2", article), (3, "u3", "<p>x"), (4, "u4", "<p>x"), (6, None, None)], "page_id long, url string, html string", "pages")
    return root


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {d[0]: d[1] or "" for d in _documents()}


def _by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_shards(spark, root, texts):
    got = _by_id(jobs.shard_documents(spark, root))
    assert {i: (r["size"], r.text_crc32, r.law, r.grown_shard) for i, r in got.items()} == {
        i: (len(t.encode()) + 8, zlib.crc32(t.encode()), "bytes", None) for i, t in texts.items()
    }
    slots, sizes = defaultdict(list), Counter()
    for r in got.values():
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in got.values())
    assert len({r.shard for r in got.values() if r.text_crc32 == zlib.crc32(texts[8].encode())}) == 1


def test_probabilities(spark, root, texts):
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    tokens = {i: [*SPACED.findall(t.translate(UPPER)), "\n"] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if not held_out[i] for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for i, r in _by_id(jobs.score_probabilities(spark, root)).items():
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[i], len(tokens[i]), sum(w in counts for w in tokens[i]), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens[i]))
        assert r.score < 0 and (r.held_out or not texts[i] or r.score > r.base_score)


def test_benchmark_passages(spark, root, texts):
    words = lambda t: LETTERS.findall(t.translate(UPPER))
    items = {"q1": words(ITEM), "q2": ["quiet", "northern"], "q10": ["northern", "lake"]}
    got = _by_id(jobs.find_benchmark_passages(spark, root))
    for i, t in texts.items():
        doc, hit, found = words(t), set(), set()
        for name, item in items.items():
            n = min(13, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)}
            for k in range(len(doc) - n + 1):
                if tuple(doc[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found.add(name)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(got[i]) == (i, len(doc), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(doc))


def test_near_duplicates(spark, root, texts):
    def simhash(text: str) -> int:
        words = SPACED.findall(text.translate(UPPER))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]).encode(), 42) for k in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: simhash(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        before = dict(group)
        for a in texts:
            group[a] = min(group[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 4)
        if group == before:
            break
    got = _by_id(jobs.group_near_duplicates(spark, root))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_archives_and_page_texts(spark, root):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    got = _by_id(jobs.archive_pages(spark, root), "page_id")
    assert {i: (r.payload_bytes, r.payload_digest) for i, r in got.items()} == {i: (len(b), hashlib.sha256(b).hexdigest()) for i, b in pages.items()}
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {5: 2} and all(r.refers_to is None for i, r in got.items() if i != 5)
    read = _by_id(jobs.extract_page_texts(spark, root), "page_id")
    article = " ".join(["Tea & cake."] * 20)
    assert (read[5].url, read[5].text, read[5].n_chars) == ("u5", article, len(article)) and (read[6].text, read[6].n_chars) == ("", 0)


def test_mix(spark, root):
    sizes, of_source = {}, Counter()
    for i, text, _, source, _ in _documents():
        sizes[i] = source, len(SPACED.findall(text or ""))
        of_source[source] += sizes[i][1]
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(of_source, key=lambda s: (s is None, s or "")))}
    targets, left = {}, sum(of_source.values())
    while len(targets) < len(weights):
        free = {s: w for s, w in weights.items() if s not in targets}
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        full = {s: 3 * of_source[s] for s in free if share[s] > 3 * of_source[s]} or share
        targets |= full
        left -= sum(full.values())
    got = _by_id(jobs.mix_documents(spark, root))
    taken = Counter()
    for i, r in got.items():
        source, size = sizes[i]
        assert (r["size"], r.source_size) == (size, of_source[source]) and r.target == pytest.approx(targets[source]) and 0 <= r.taken <= 3 * size
        taken[source] += r.taken
    assert all(abs(taken[s] - t) <= 90 for s, t in targets.items())
    assert {i: r.taken for i, r in _by_id(jobs.mix_documents(spark, root)).items()} == {i: r.taken for i, r in got.items()}


def test_edited_texts(spark, root, texts):
    got, order = _by_id(jobs.compare_edited_texts(spark, root)), sorted(texts, reverse=True)
    for i, after in zip(order, [*order[1:], order[0]]):
        third = len(texts[i]) // 3
        edited = texts[i][: len(texts[i]) - third] + texts[after][:third]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(texts[i]), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_edited <= 1 and (got[i].near_next == 1) == (got[i].fingerprint == got[after].fingerprint)
    assert len({got[i].fingerprint for i, t in texts.items() if t == texts[8]}) == 1


def test_quality_of_held_out_documents(spark, root, texts):
    got = _by_id(jobs.score_documents(spark, root))
    assert {i: r.held_out for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    held = [r.predicted == (i // 7 % 3 > 0) for i, r in got.items() if r.held_out and i // 7 < 150]
    assert sum(held) >= 0.9 * len(held)


def test_repeated_passages(spark, root, texts):
    data = {i: t.encode() for i, t in texts.items()}
    starts = Counter(b[p : p + 200] for b in data.values() for p in range(len(b) - 199))
    for i, r in _by_id(jobs.remove_repeated_passages(spark, root)).items():
        gone = bytearray(len(data[i]))
        for p in range(len(gone) - 199):
            if starts[data[i][p : p + 200]] > 1:
                gone[p : p + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(data[i], gone) if not g)
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        assert tuple(r) == (i, len(gone), sum(gone), spans, hashlib.sha256(kept).hexdigest())


def test_pipeline_keeps_clean_documents_once(spark, root, texts):
    kept = corpus_pipeline.run(spark, root)
    assert kept.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"] and {"shard", "slot"} <= set(kept.columns)
    by_text = defaultdict(set)
    for r in kept.collect():
        by_text[r.text].add(r.doc_id)
    assert all(len(ids) == 1 for ids in by_text.values())
    assert not any(ITEM in (t or "").translate(UPPER) for t in by_text)
    junk = [t for t in by_text if t and "$" in t]
    assert len(by_text) > 50 and len(junk) <= 5
