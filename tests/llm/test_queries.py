"""The corpus jobs over whole tables, each against a plain version, and the pipeline."""

import base64
import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from clickflow.llm import mixing, personal_data, quality, queries, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def crc(doc_id) -> int:
    return zlib.crc32(str(doc_id).encode())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def rows(tables_dir, columns, name="documents"):
    return duckdb.sql(f"SELECT {columns} FROM '{tables_dir}/{name}.parquet'").fetchall()


def bag(frame, *columns):
    return Counter(tuple(r) for r in frame.select(*columns).collect())


def patterned(text, patterns):
    """Counts by kind and the digest of the matches that ``fits`` accepts; positions are code points."""
    spans, counts = [], []
    for order, (pattern, fits) in enumerate(patterns.items()):
        kind, expression = pattern
        found = [m.span() for m in re.finditer(expression, text) if fits(m)]
        counts.append(len(found))
        spans += [(start, order, f"{kind}:{start}:{end}") for start, end in found]
    return *counts, sha(",".join(s for *_, s in sorted(spans)))


def digits(match) -> str:
    return re.sub("[^0-9]", "", match[0])


PERSONAL = {
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"): lambda m: True,
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"): lambda m: all(int(p) <= 255 for p in m[0].split(".")),
    ("card", r"[0-9]([\x20-]?[0-9])+"): lambda m: 14 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"): lambda m: 10 <= len(digits(m)) <= 15,
}
NAMES = "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in "(password|passwd|secret|token|api_?key)")
SECRET = {
    ("assign", NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""): lambda m: len(m[2]) >= 8,
    ("access", "AKIA[A-Z0-9]+"): lambda m: len(m[0]) >= 16,
    ("hex", "[0-9a-f]+"): lambda m: len(m[0]) >= 32,
}


@pytest.mark.parametrize(
    "job,patterns", [(queries.personal_data_spans, PERSONAL), (queries.secret_spans, SECRET)], ids=["personal_data", "secrets"]
)
def test_patterned_spans(spark, tables_dir, job, patterns):
    want = Counter((i, *patterned(text or "", patterns)) for i, text in rows(tables_dir, "doc_id, text"))
    assert bag(job(spark, tables_dir), "doc_id", *[f"n_{kind}" for kind, _ in patterns], "base_sha256") == want


def test_benchmark_overlap(spark, tables_dir):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in rows(tables_dir, "item_id, text", "benchmark"):
        words = word.findall((text or "").translate(LOWER))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add(str(item))
    sizes, want = {len(w) for w in windows}, Counter()
    for i, text in rows(tables_dir, "doc_id, text"):
        words, hit, items = word.findall((text or "").translate(LOWER)), set(), set()
        for n in sizes:
            for k in range(len(words) - n + 1):
                if found := windows.get(tuple(words[k : k + n])):
                    hit.update(range(k, k + n))
                    items |= found
        want[i, len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)] += 1
    assert bag(queries.benchmark_overlap(spark, tables_dir), "*") == want


def test_archived_pages(spark, tables_dir):
    pages = [(i, (html or "").encode()) for i, html in rows(tables_dir, "page_id, html", "pages")]
    first = {}
    for i, payload in pages:
        first[payload] = min(i, first.get(payload, i))
    want = Counter()
    for i, payload in pages:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        again = first[payload] != i
        want[i, len(payload), digest, "revisit" if again else "response", first[payload] if again else None] += 1
    assert bag(queries.archived_pages(spark, tables_dir), "*") == want


def test_nearest_vectors(spark, tables_dir):
    name = next(c for c in spark.read.parquet(f"{tables_dir}/embeddings.parquet").columns if c != "vec_id")
    vectors = {
        i: np.floor(256 * np.array(v, float)).astype(np.int64)
        for i, v in rows(tables_dir, f'vec_id, "{name}"', "embeddings")
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    want = Counter()
    for i in (i for i in vectors if i % 50 == 0):
        found = sorted((-int(vectors[i] @ v), k) for k, v in vectors.items() if k != i)[:5]
        want.update((i, rank, k, -score) for rank, (score, k) in enumerate(found, 1))
    assert bag(queries.nearest_vectors(spark, tables_dir), "query_id", "rank", "vec_id", "score") == want


def test_similar_components(spark, tables_dir):
    sets, component = {}, {}
    for i, text in rows(tables_dir, "doc_id, text"):
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        component[i] = i
    for a in sorted(sets):
        for b in (b for b in sets if b > a and 0.8 * len(sets[a]) <= len(sets[b]) <= len(sets[a]) / 0.8):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {k: low if v == high else v for k, v in component.items()}
    want = Counter((i, len(s), component[i]) for i, s in sets.items())
    assert bag(queries.similar_components(spark, tables_dir), "doc_id", "n_shingles", "component_id") == want


def test_token_checksums(spark, tables_dir):
    from tokenizers import Tokenizer

    tokenizer, start, want = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0, Counter()
    for i, text in sorted(rows(tables_dir, "doc_id, text")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want[i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
        start += len(ids)
    assert bag(queries.token_checksums(spark, tables_dir), "*") == want


def test_source_mix(spark, tables_dir):
    source = dict(rows(tables_dir, "doc_id, source"))
    size = {i: len(WORD.findall(text or "")) for i, text in rows(tables_dir, "doc_id, text")}
    of_source, taken, target = Counter(), Counter(), {}
    for i, n in size.items():
        of_source[source[i]] += n
    for r in queries.source_mix(spark, tables_dir).collect():
        assert r["size"] == size[r.doc_id] and r.source_size == of_source[source[r.doc_id]] and 0 <= r.taken <= 2 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(mixing.SHARE * sum(size.values()))
    longest = {name: max(n for i, n in size.items() if source[i] == name) for name in target}
    assert all(abs(taken[name] - goal) <= longest[name] for name, goal in target.items())


def test_text_likelihoods(spark, tables_dir):
    texts = [(i, [*WORD.findall((text or "").translate(LOWER)), ""]) for i, text in rows(tables_dir, "doc_id, text")]
    counts = Counter(token for i, tokens in texts if crc(i) % 7 != 2 for token in tokens)
    total = sum(counts.values())
    spread = total + len(counts) + 1
    want = {i: (crc(i) % 7 == 2, len(t), sum(counts[w] > 0 for w in t), total, sum(math.log10((counts[w] + 1) / spread) for w in t)) for i, t in texts}
    found = queries.text_likelihoods(spark, tables_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:4]
        assert r.base_score == pytest.approx(want[r.doc_id][4]) and r.score < 0


@pytest.mark.parametrize(
    "job,least", [(queries.quality_scores, quality.GOOD), (queries.toxicity_scores, toxicity.TOXIC)], ids=["quality", "toxicity"]
)
def test_scores_from_labels(spark, tables_dir, job, least):
    found = job(spark, tables_dir).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for (i,) in rows(tables_dir, "doc_id"))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= least) and r.held_out == (crc(r.doc_id) % 4 == 2) for r in found)


def test_pipeline_keeps_columns_and_writes_tokens(spark, tables_dir):
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = docs, stage(spark, docs, tables_dir)
        assert kept.columns == docs.columns, name
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        assert 0 < docs.select("doc_id").distinct().count() <= before.select("doc_id").distinct().count(), name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tables_dir).count() == docs.count()


def test_pipeline_on_empty_tables(spark, data_root, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
