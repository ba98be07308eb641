"""Toxic passages, periodic runs and aligned tokens, against brute force and held-out texts.

All texts and their toxic words are made up for the tests.
"""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickflow.llm import alignment, periodicity, toxicity

COLUMNS = "doc_id long, text string, id long, word string, part long, runs int, score int"


def docs(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, i, "x", 1, 2, 3) for i, text in texts], COLUMNS)


# Toxic passages


def plain_segments(gains: list[float]) -> list[tuple[float, int, int]]:
    """The stretch of greatest sum (the shortest of several), then the same before and after it."""
    best = (0.0, 0, 0)
    for a in range(len(gains)):
        for b in range(a + 1, len(gains) + 1):
            if (total := sum(gains[a:b])) > best[0] or total == best[0] > 0 and b - a < best[2] - best[1]:
                best = (total, a, b)
    if not best[0]:
        return []
    total, a, b = best
    later = [(s, x + b, y + b) for s, x, y in plain_segments(gains[b:])]
    return [*plain_segments(gains[:a]), best, *later]


# Distinct powers of two give no two stretches the same sum.
@given(st.lists(st.sampled_from([-1, 1]), max_size=12), st.randoms())
@settings(max_examples=300, deadline=None)
def test_segments_have_the_greatest_sums(signs, choose):
    sizes = [2.0**k for k in range(len(signs))]
    choose.shuffle(sizes)
    gains = [s * size for s, size in zip(signs, sizes)]
    steps, loss = [], 0.0
    for at, gain in enumerate(gains):
        if gain > 0:
            steps.append((loss, gain, at, at + 1))
            loss = 0.0
        else:
            loss -= gain
    assert toxicity.maximal_segments(steps) == plain_segments(gains)


def made_up_texts(n, seed):
    choose = random.Random(seed)
    words = ["".join(choose.choice("abcdefgh") for _ in range(choose.randint(2, 5))) for _ in range(400)]
    for i in range(n):
        text = [choose.choice(words) for _ in range(choose.randint(5, 300))]
        toxic = choose.random() < 0.2
        for _ in range(choose.randint(1, 4) if toxic else 0):
            text.insert(choose.randrange(len(text)), choose.choice(["Zorgle", "zibbit,", "ZUNK!"]))
        yield i, " ".join(text), int(toxic)


def test_toxic_texts_and_their_passages_are_found(spark):
    rows = list(made_up_texts(800, 3))
    labels = spark.createDataFrame([(i, y, "x") for i, _, y in rows if i % 4], "doc_id long, toxic int, text string")
    odd = [(900, None), (900, None), (901, ""), (None, "zorgle zunk"), (902, "ab " * 60_000 + "you zunk, zorgle zibbit")]
    documents = docs(spark, [*((i, text) for i, text, _ in rows), *odd])
    model = toxicity.learn_toxicity(documents, labels)
    assert set(model.odds) == {"zorgle", "zibbit", "zunk"}
    found = toxicity.score_toxicity(documents, model).collect()
    assert len(found) == len(rows) + len(odd)
    predicted = {r.doc_id: r.score >= toxicity.TOXIC for r in found}
    assert all(predicted[i] == bool(y) for i, _, y in rows if i % 4 == 0)
    assert predicted[None] and predicted[902] and not predicted[900] and not predicted[901]
    (long,) = [r for r in found if r.doc_id == 902]
    assert [(p.start, p.end) for p in long.passages] == [(180_004, 180_023)]
    assert [r.passages for r in found if r.doc_id in (900, 901)] == [[], [], []]


@pytest.mark.parametrize("labels,score", [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1), (2, 1), (None, 1), (3, None)], 2 / 3)])
def test_without_both_labels_all_get_the_share_of_toxic_ones(spark, labels, score):
    documents = docs(spark, [(1, "a b"), (2, None), (3, "c")])
    model = toxicity.learn_toxicity(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = [r.score for r in toxicity.score_toxicity(documents, model).collect()]
    assert scores == pytest.approx([score] * 3, abs=1e-6)
    assert toxicity.score_toxicity(documents.limit(0), model).count() == 0


# Periodic runs


def plain_runs(words) -> list[tuple[int, int, int]]:
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                runs.setdefault((start, end + period), period)
            start = end + 1
    return sorted((a, b, p) for (a, b), p in runs.items())


@given(
    st.one_of(
        st.lists(st.integers(0, 1), max_size=120),
        # Repeats of repeats, with single changes.
        st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 30)), max_size=6).map(
            lambda parts: [x for part, times in parts for x in part * times] * 3
        ),
        st.tuples(st.lists(st.integers(0, 9), min_size=1, max_size=70), st.integers(2, 5), st.integers(0, 200)).map(
            lambda t: [99 if k == t[2] else x for k, x in enumerate(t[0] * t[1])]
        ),
    )
)
@settings(max_examples=400, deadline=None)
def test_runs_equal_a_search_of_every_period(words):
    assert periodicity.find_runs(np.array(words, np.int64)) == plain_runs(words)


def test_runs_of_odd_documents(spark):
    line = "one two three four five"
    texts = [
        (1, None), (1, None), (2, ""), (3, " \t"), (None, f"x {line}\n{line}  {line} y"), (4, "a " * 11), (5, "a " * 12),
        (6, " ".join(map(str, range(70_000))) + " end" * 40), (7, "é\u00a0é " * 12),  # not white space in ASCII
    ]
    found = {r.doc_id: r for r in periodicity.collapse_runs(docs(spark, texts)).collect()}
    assert periodicity.collapse_runs(docs(spark, texts)).count() == len(texts)
    runs = {i: [tuple(run) for run in r.runs] for i, r in found.items()}
    assert runs == {
        1: [], 2: [], 3: [], None: [(1, 15, 5)], 4: [], 5: [(0, 12, 1)], 6: [(70_000, 40, 1)], 7: [(0, 12, 1)]
    }
    assert found[None].collapsed == f"x {line} y" and found[5].collapsed == "a" and found[4].collapsed == "a " * 10 + "a"
    assert found[1].collapsed == found[3].collapsed == "" and found[6].collapsed.endswith("69999 end")
    assert periodicity.collapse_runs(docs(spark, [])).count() == 0


# Aligned tokens


def plain_alignment(pair, text):
    """Groups and links of a whole text, encoded at once and merged token by token."""
    a, b = pair.a.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)
    bytes_a, bytes_b = [pair.bytes_a[i] for i in a], [pair.bytes_b[i] for i in b]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return [], [], "", []
    spans = []
    for spelled in (bytes_a, bytes_b):
        ends = np.cumsum([len(s) for s in spelled]).tolist()
        spans.append(list(zip([0, *ends], ends)))
    links = [(a[i], b[j]) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
    cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
    groups = [
        "|".join(",".join(str(i) for i, (s, e) in zip(ids, of) if low < e <= high) for ids, of in zip((a, b), spans))
        for low, high in zip([0, *cuts], cuts)
    ]
    return a, b, ";".join(groups), links


def test_alignment_equals_whole_texts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    choose = random.Random(8)
    parts = ["the", "Übergrößen", " ", " ", " ", "  ", "\n", "\t", "\u00a0", "don't", "x1", "<s>", "<|endoftext|>", "日本", "🙂", ".,", "▁", "\x00"]
    texts = [(i, "".join(choose.choice(parts[: 18 - i % 3]) for _ in range(choose.randint(0, 25)))) for i in range(400)]
    texts += [(500, None), (501, ""), (502, "x"), (502, "x"), (None, "same words, same words"), (503, "ab " * 40_000)]
    pair = alignment.TokenizerPair(open(paths[0], encoding="utf-8").read(), open(paths[1], "rb").read())
    want = [(i, *plain_alignment(pair, text or "")) for i, text in texts if i != 503]
    long_a, long_b, _, _ = plain_alignment(pair, "ab " * 40)
    documents = docs(spark, texts).repartition(5)
    aligned = alignment.align_tokens(documents, *paths)
    got = Counter((r.doc_id, r.n_a, r.n_b, r.n_links, r.groups) for r in aligned.where("doc_id IS NULL OR doc_id <> 503").collect())
    assert got == Counter((i, len(a), len(b), len(links), groups) for i, a, b, groups, links in want)

    held = Counter(link for *_, links in want for link in set(links))
    rated = alignment.rate_links(alignment.align_tokens(documents.where("doc_id IS NULL OR doc_id <> 503"), *paths))
    best = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    assert Counter((r.doc_id, r.n_best, r.count_sum) for r in rated.collect()) == Counter(
        (i, sum(held[link] == best[link[0]] for link in links), sum(held[link] for link in links)) for i, *_, links in want
    )
    (long,) = aligned.where("doc_id = 503").select("n_a", "n_b", F.length("groups").alias("n")).collect()
    assert long.n_a == len(long_a) + 39_960 and long.n_b == len(long_b) + 39_960 and long.n > 80_000
    assert alignment.rate_links(alignment.align_tokens(documents.limit(0), *paths)).count() == 0
