"""Operators that compare or archive whole tables, against brute force. All rows are made up for the tests."""

import base64
import gzip
import hashlib
import random
import time

import numpy as np
import pytest

from clickflow.llm import bitslices, similarity, warc
from clickflow.llm.components import connected_components


def links(texts, words, percent):
    """Smallest reachable id of each text, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    low = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    low[a] = low[b] = min(low[a], low[b])
    return {i: (len(sets[i]), low[i]) for i in texts}


@pytest.mark.parametrize("words,percent,blocks", [(1, 60, None), (2, 80, None), (1, 70, (3, 2))])
def test_similar_documents_equal_brute_force(spark, monkeypatch, words, percent, blocks):
    if blocks:  # families that are searched in several blocks
        monkeypatch.setattr(similarity, "MEMBERS", blocks[0])
        monkeypatch.setattr(similarity, "SOUGHT", blocks[1])
    choose = random.Random(words * percent)
    base = [choose.choices("abcdefghijklmnopqrstuvwxyz", k=12) for _ in range(6)]
    texts = {}
    for i in range(90):
        text = list(choose.choice(base))
        for _ in range(choose.randint(0, 3)):
            text[choose.randrange(12)] = choose.choice("abcXYZ")
        texts[i] = " ".join(text)
    texts |= {100: None, 101: "", 102: " \n", 103: "one", 104: "ONE"}
    rows = [(i, t, 1, "x") for i, t in texts.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n int, shared string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_documents(frame, words=words, percent=percent).collect()}
    want = links(texts, words, percent)
    assert found == want
    kept = similarity.drop_similar(frame, words=words, percent=percent)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, low) in want.items() if i == low}


def test_a_family_of_unlike_documents(spark, monkeypatch):
    """Windows that slide over one text: neighbours are alike, most are unlike the first, and two wide steps cut the chain."""
    monkeypatch.setattr(similarity, "MEMBERS", 12)
    monkeypatch.setattr(similarity, "SOUGHT", 9)
    texts, at = {}, 0
    for i in range(40):
        texts[i] = " ".join(f"w{k}" for k in range(at, at + 30))
        at += 9 if i in (14, 27) else 2
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_documents(frame, words=1).collect()}
    assert found == links(texts, 1, 80)
    assert {low for _, low in found.values()} == {0, 15, 28}


def test_copies_are_searched_for_once(spark, monkeypatch):
    """Copies in several chunks count as one document when near copies are looked for, and still get its component."""
    searched, candidates = [], similarity._candidates

    def count(sets, percent):
        searched.append(sets.count())
        return candidates(sets, percent)

    monkeypatch.setattr(similarity, "_candidates", count)
    monkeypatch.setattr(similarity, "CHUNK_ROWS", 2)
    words = [f"w{k}" for k in range(30)]
    different = [" ".join(words), " ".join(words[:-1]), " ".join(reversed(words))]
    texts = {i: different[i % 3] for i in range(60)}
    # Id 7 has a second row, with a text of its own that is like that of 100 alone.
    rows = [*texts.items(), (7, "a b c d e f g h i j k"), (100, "a b c d e f g h i j k l")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {(r.doc_id, r.n_shingles): r.component_id for r in similarity.similar_documents(frame).collect()}
    low = {0: 0, 1: 0, 2: 2}
    assert {i: found[i, len(t.split()) - 4] for i, t in texts.items()} == {i: low[i % 3] for i in texts}
    assert found[7, 7] == found[100, 8] == 0
    assert searched == [5]


def test_similar_documents_of_odd_tables(spark):
    kind = "doc_id long, text string"
    assert similarity.similar_documents(spark.createDataFrame([], kind)).count() == 0
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b")]
    found = similarity.similar_documents(spark.createDataFrame(rows, kind)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (1, 1), (1, 1), (2, 1)]


@pytest.mark.parametrize("long_,pairs,together", [(1, 5, 2), (4, 50, 3), (64, 4 << 20, 1024)])
def test_common_shingles(monkeypatch, long_, pairs, together):
    for name, value in (("LONG", long_), ("PAIRS", pairs), ("TOGETHER", together)):
        monkeypatch.setattr(similarity, name, value)
    choose = random.Random(9)
    for _ in range(50):
        of = range(choose.choice((10, 40, 300)))
        sought, members = (
            [np.array(sorted({*choose.choices(of, k=20)}), np.uint64) for _ in range(choose.randint(1, 15))] for _ in range(2)
        )
        want = np.array([[len(np.intersect1d(x, y)) for y in members] for x in sought])
        least = np.array([similarity.least_overlap(len(x), 60) for x in sought])
        found, enough = similarity.common_shingles(sought, members, least), want >= least[:, None]
        assert (found[enough] == want[enough]).all() and (found <= want).all()


def test_search_in_a_large_family_of_near_copies():
    """Copies of one text with a few words changed have nearly all their shingles in common with every other."""
    choose = np.random.default_rng(3)
    copies = []
    for i in range(1100):
        words = np.arange(400, dtype=np.uint64)
        words[choose.integers(0, 400, 10)] = choose.integers(1000, 1040, 10)
        shingles = np.unique(sum(words[k : 396 + k] * np.uint64(7919**k) for k in range(5)))
        copies.append((i, len(shingles), shingles, i if i < 200 else ("family",)))
    began = time.process_time()
    found = similarity.links_between(copies[:200], copies[200:], 80)
    assert time.process_time() - began < 10  # one pair of documents after the other takes 40 s
    sets = {i: set(s.tolist()) for i, _, s, _ in copies}
    alike = {i for i in range(200) if any(100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) for j in range(200, 1100))}
    assert {a for a, _ in found} == alike and len(found) == len(alike)


def test_frequent_numbers():
    choose = random.Random(8)
    for _ in range(500):
        lists = [sorted(choose.sample(range(15), choose.randint(1, 15))) for _ in range(choose.randint(1, 8))]
        least = choose.randint(1, 6)
        want = {(n, c) for n in range(15) if (c := sum(n in x for x in lists)) >= least}
        assert set(similarity.occurring(lists, least)) == want


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 102), (102, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(map(tuple, found.collect())) == {**dict.fromkeys(range(1, 61), 1), 100: 100, 102: 100}


@pytest.mark.parametrize("most", [1, 3, 300])
def test_bitmap_arithmetic(most):
    numbers = np.random.default_rng(most)
    for _ in range(100):
        rows, attributes = numbers.integers(1, 150), numbers.integers(1, 6)
        values, query = numbers.integers(-most, most + 1, (rows, attributes)), numbers.integers(-most, most + 1, attributes)
        found = bitslices.scores(bitslices.slices_of(values), query)
        assert (bitslices.score_of(found, np.arange(rows)) == values @ query).all()


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(bitslices, "BLOCK_ROWS", 60)
    monkeypatch.setattr(bitslices, "BLOCK_QUERIES", 7)
    numbers = np.random.default_rng(3)
    vectors = {i: np.round(numbers.normal(size=4), 1).tolist() for i in range(200)}  # coarse, so there are ties
    odd = [(900, None, 1), (901, [1.0, None, 1.0, 1.0], 1), (902, [float("nan")] * 4, 1), (903, [float("inf")] * 4, 1), (None, [9.0] * 4, 1)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in vectors.items()] + odd, "vec_id long, embedding array<double>, score int")
    found = bitslices.search(frame, frame.where("vec_id % 10 = 0"), k=3)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items()}
    want = set()
    for q in range(0, 200, 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:3]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert set(map(tuple, found.collect())) == want
    assert bitslices.search(frame.limit(0), frame, k=3).count() == 0


def test_archives_round_trip(spark):
    rows = [(5, "http://a/\r\nx", "same"), (3, None, "same"), (9, "", "same"), (4, "u", None), (6, "u", ""), (7, "u", "é\r\n\r\nWARC/1.1\r\n\r\n"), (8, "u", "z" * 3_000_000)]
    pages = spark.createDataFrame([(i, u, h, "x") for i, u, h in rows], "page_id long, url string, html string, digest string")
    found = {}
    for r in warc.read_records(warc.archive_pages(pages)).collect():
        found[r.record_id] = (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload))
    page = lambda i: f"<{warc.RECORD_ID}{i}>"
    for i, _, html in rows:
        data = (html or "").encode()
        first = {5: 3, 9: 3, 6: 4}.get(i)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        kind = ("revisit", page(first)) if first else ("response", None)
        assert found[page(i)] == (*kind, len(data), digest, None if first else data)
    least = warc.read_records(warc.archive_pages(pages, least_bytes=1), payloads=False)
    assert least.where("record_type = 'revisit'").count() == 2
    assert warc.read_records(warc.archive_pages(pages.limit(0))).count() == 0


def test_archives_keep_every_record_whatever_their_names(spark, tmp_path):
    def record(kind, name, block):
        head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\nContent-Length: {len(block)}\r\n\r\n"
        return head.encode() + block + b"\r\n\r\n"

    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    names = ["a/crawl.2024-01.warc.gz", "a/crawl.2024-02.warc.gz", "b/crawl.2024-01.warc.gz", "b/crawl.gz"]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        about = record("warcinfo", f"about {name}", b"software: x\r\n")
        (tmp_path / name).write_bytes(gzip.compress(about + record("response", name, page + name.encode())))
    index = warc.normalise_archives(spark, f"{tmp_path}/*", f"{tmp_path}/out/records")
    rows = {r.record_id: r for r in warc.read_records(index).collect()}
    assert len(rows) == index.count() == 8
    assert all(bytes(rows[f"<{name}>"].payload) == name.encode() for name in names)
    info = rows["<about b/crawl.gz>"]
    assert (info.record_type, info.payload, info.payload_digest, info.payload_bytes) == ("warcinfo", None, None, None)
