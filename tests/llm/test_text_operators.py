"""Text operators against brute-force versions, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kursmart.llm import language_id, license_scan, packing, queries, simhash_dedup
from kursmart.llm.components import connected_components
from kursmart.llm.language_model import score_documents
from kursmart.llm.mixture import mix_sources
from kursmart.llm.nearest import nearest_neighbours
from kursmart.llm.quality_rules import judge_documents
from kursmart.llm.substring_dedup import remove_repeated_passages
from kursmart.llm.web_archive import ZipPackage, package, read_archives, write_archives
from kursmart.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, word int, score string, starts int"
SYLLABLES = {"en": "the ing tion and sh er on".split(), "de": "sch ung keit der ein ich au".split()}


def made_up(n: int, seed: int, lang: str = "en") -> str:
    """Invented words, so that no test text is real prose."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


PASSAGE = made_up(60, 1000)
TEXTS = [
    (1, made_up(120, 1), "en", "a"),
    (2, made_up(80, 2) + " " + PASSAGE + "\n" + made_up(30, 3), "en", "a"),
    (3, PASSAGE + " Ünd " + made_up(90, 4, "de"), "de", "b"),
    (4, made_up(120, 1), "en", "b"),  # a copy of 1
    (5, None, None, None),
    (6, "", "en", "c"),
    (7, " \t\n ", "de", "c"),
    (8, "12 34 !!", None, "a"),
    (9, made_up(9000, 5), "en", "a"),  # much longer than the rest
    (10, made_up(49, 6, "de"), "de", None),
    (11, "one", "en", "b"),
    (11, "one", "en", "b"),  # a repeated row
    (None, made_up(70, 7, "de"), "de", "b"),
    (13, made_up(100, 8, "de") + " x # $ |", "de", "a"),
    (14, "same line\nsame line\nother\n\nsame line", "en", "d"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with further columns whose names operators use inside."""
    rows = [(i, t, lang, s, None, "x", 1, "y", 2) for i, t, lang, s in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().split()]


def low(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(1)
    p, t = rng.random((7, 3)), rng.normal(size=(3, 3))
    starts = np.array([1, 0, 0, 1, 0, 0, 0], dtype=bool)
    want = np.zeros((7, 3))
    for y in itertools.product(range(3), repeat=7):
        weight = math.prod(p[i, y[i]] * (1 if starts[i] else math.exp(t[y[i - 1], y[i]])) for i in range(7))
        for i in range(7):
            want[i, y[i]] += weight
    got = language_id.marginals(*language_id.forward_backward(p, starts, t))
    assert np.allclose(got, want / want.sum(axis=1, keepdims=True))


def test_languages_of_odd_rows(spark, docs, nothing):
    model = language_id.fit([made_up(200, i, lang) for i in range(20) for lang in SYLLABLES], ["en", "de"] * 20, passes=3)
    got = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert [got[i].lang_pred for i in (1, 9, 10, 13)] == ["en", "en", "de", "de"]
    assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in (5, 6, 7, 8))
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language_id.identify_languages(nothing, model).count() == 0
    blank = language_id.learn_languages(nothing.select(F.col("doc_id").alias("id"), "text", "lang"))
    assert {r.lang_pred for r in language_id.identify_languages(docs, blank).collect()} == {"und"}


def test_language_accuracy_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder).join(truth, "doc_id").filter("held_out and lang is not null and lang_pred != 'und'").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)


def test_archives_round_trip(spark):
    pages = [(1, "http://a", "<p>x</p>"), (2, "http://b\n", "<p>x</p>"), (3, None, None), (4, "u", ""), (5, "u", "ß" * 70000), (6, "u", "<p>x</p>"), (None, "u", "only")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("sha", F.lit(1))
    folder = work_dir(spark, "archive-test")
    write_archives(frame, folder, package_bytes=2000)
    same = defaultdict(list)
    for i, _, html in pages:
        same[(html or "").encode()].append(i)
    want = set()
    for i, _, html in pages:
        payload = (html or "").encode()
        top = max(same[payload], key=lambda x: -1 if x is None else x)
        want.add((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if i == top else "revisit", None if i == top else top))
    got = read_archives(spark, folder).collect()
    assert len(got) == len(pages)
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == want
    empty = work_dir(spark, "archive-test")
    write_archives(frame.limit(0), empty)
    assert read_archives(spark, empty).count() == 0


def test_zip64_directory_is_read(monkeypatch):
    import zipfile

    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    content = package([b"first", b"second!"], [{}, {}])
    assert b"PK\x06\x06" in content
    archive = ZipPackage(lambda at, n: content[at : at + n], len(content))
    assert archive.read(*archive.place("archive/data.warc.gz")) == b"firstsecond!"


def test_packing_keeps_every_id_once(spark, docs, nothing):
    path = queries.word_tokenizer_path()
    whole = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, capacity=512, group_windows=4).collect()
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        windows[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id, r.doc_tokens].append((r.start, bytes(r.ids)))
    for parts in windows.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 512
    for i, text, _, _ in TEXTS:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = b"".join(p for _, p in sorted(pieces[i, len(ids)]))
        assert own == ids.tobytes() * (2 if i == 11 else 1)
    assert packing.pack_documents(nothing, path).count() == 0


def test_differencing_fills_windows():
    rng = random.Random(4)
    sizes = [rng.randint(1, 4096) for _ in range(300)]
    parts = packing.pack(sizes, 4096)
    assert sorted(i for p in parts for i in p) == list(range(300))
    assert max(sum(sizes[i] for i in p) for p in parts) <= 4096
    assert len(parts) * 4096 < 1.08 * sum(sizes)


def test_model_scores_and_word_base(spark, docs, nothing):
    got = score_documents(docs, queries.word_tokenizer_path(), "id % 4 != 0", frequent_words=20).collect()
    tokens = lambda t: [*words(low(t)), None]
    counts = Counter(w for i, t, _, _ in TEXTS if i is not None and i % 4 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    want = sorted(
        (str(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens(t)), 6))
        for i, t, _, _ in TEXTS
    )
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 and r.train_tokens == total for r in got)
    assert score_documents(nothing, queries.word_tokenizer_path(), "true").count() == 0


def test_model_learns_from_context():
    from kursmart.llm.attention import train, windows as cut

    ids = np.tile([1, 2, 3, 4, 5, 6], 400)
    bounds = np.array([0, 100, 101, 1200, 2400])
    assert cut(ids, bounds)[2].sum() == 2400 - 4  # each id after a first one is predicted once
    model = train(ids, bounds, 8, passes=12)
    assert model.score(ids, bounds, model.tables()).sum() / 2396 > -0.5


def test_later_ids_are_predicted_from_enough_before_them():
    from kursmart.llm.attention import classes_of, windows as cut

    counted = cut(np.arange(1000), np.array([0, 1000]))[2]
    assert counted.shape[1] == 64 and counted[1:].argmax(axis=1).min() >= 16
    assert classes_of(np.random.default_rng(1).integers(0, 2000, 40_000), 2000)[0].max() >= 128 + 95


def test_model_learns_from_texts_outside_its_first_sample(spark):
    from kursmart.llm.attention import begin
    from kursmart.llm.language_model import learn_model

    path = queries.word_tokenizer_path()
    rng = random.Random(9)  # random letters, for many different ids
    texts = [" ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 5))) for _ in range(300)) for _ in range(12)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    model = learn_model(rows, path, sample=1)
    tokenizer = Tokenizer.from_file(path)
    counts = Counter(t for text in texts for t in tokenizer.encode(text, add_special_tokens=False).ids)
    fresh = begin(tokenizer.get_vocab_size(), (model.label, model.share))[0].embedding
    assert all((model.embedding[t] != fresh[t]).any() for t in counts)
    frequent = [t for t, _ in counts.most_common(100)]
    assert len(frequent) == 100 and len({model.label[t] for t in frequent}) == 100


def test_scores_equal_a_direct_calculation_for_any_size_of_weights():
    from kursmart.llm.attention import begin

    rng = np.random.default_rng(5)
    label = np.arange(50) % 20
    share = np.log(1 / np.bincount(label)[label]).astype(np.float32)
    ids = rng.integers(0, 50, 60)
    for factor in (1, 200):  # exponentials of the larger scores do not fit single precision
        m, _ = begin(50, (label, share))
        m.output *= factor
        e = m.embedding[ids].astype(float)
        want = 0
        for i in range(59):
            weight = np.exp((e[i] @ m.query) @ (e[: i + 1] @ m.key).T / np.sqrt(e.shape[1]))
            logits = (e[i] + weight @ (e[: i + 1] @ m.value) / weight.sum()) @ m.output
            want += logits[label[ids[i + 1]]] - np.logaddexp.reduce(logits) + share[ids[i + 1]]
        assert np.isclose(m.score(ids, np.array([0, 60]), m.tables())[0], want, rtol=1e-4)


def test_learning_finds_the_ids_of_each_text_once(spark):
    from kursmart.llm.language_model import learn_model

    reads = spark.sparkContext.accumulator(0)

    def text(i):
        reads.add(1)
        return f"some words and {i} " * 5

    rows = spark.range(30).select("id", F.udf(text, "string").asNondeterministic()("id").alias("text"))
    learn_model(rows, queries.word_tokenizer_path())
    assert reads.value <= 3 * 30  # for the ids, and to choose and cut the first sample


def test_scoring_uses_the_ids_that_learning_used(spark):
    reads = spark.sparkContext.accumulator(0)

    def text(i):
        reads.add(1)
        return f"some words and {i} " * 5

    rows = spark.range(30).select(F.col("id").alias("doc_id"), F.udf(text, "string").asNondeterministic()("id").alias("text"))
    assert score_documents(rows, queries.word_tokenizer_path(), "true").count() == 30
    assert reads.value <= 4 * 30  # for the words, for the ids, and to choose and cut the first sample


def test_quality_measures(spark, docs, nothing):
    def measure(text):
        w, seen, covered = words(text), defaultdict(list), set()
        for i in range(len(w) - 2):
            seen[tuple(w[i : i + 3])].append(i)
        for at in seen.values():
            covered |= {i + k for i in at for k in range(3) if len(at) > 1}
        lines = [line for line in (text or "").split("\n") if words(line)]
        return len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = judge_documents(docs).collect()
    assert sorted((str(r.doc_id), *(r[n] for n in names)) for r in got) == sorted((str(i), *measure(t)) for i, t, _, _ in TEXTS)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in got)
    assert not any(r.kept and r.base_failed for r in got)
    assert judge_documents(nothing).count() == 0


def test_bad_hosts_are_rejected_and_small_ones_spared(spark):
    good, bad = made_up(80, 1), "# " * 60 + made_up(60, 2)
    rows = [(i, good, f"good{i % 8}") for i in range(80)] + [(100 + i, bad, "bad") for i in range(30)] + [(200, good, "bad"), (201, bad, "small"), (202, good, "small")]
    kept = {r.doc_id: r.kept for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not kept[200] and kept[202] and kept[0]


def test_licenses(spark, docs, nothing):
    scan = lambda t: license_scan.scan(t.encode())
    assert scan("x MIT License, mit-license")["places"] == [1, 3]
    assert scan("GNU Lesser General Public License v2.1")["labels"] == ["gpl", "lgpl"]
    assert scan("Licensed under CC BY-NC 4.0.")["labels"] == ["cc-by-nc"]
    assert scan("SPDX-License-Identifier: Apache-2.0")["spans"] == [(0, 6, "apache")]
    assert scan("submit license")["labels"] == []
    long = "MIT License, x " * 20_000 + "Apache License"
    said = words(low(long).replace(",", " "))
    assert scan(long)["places"] == [i for i, pair in enumerate(zip(said, said[1:])) if pair in {("mit", "license"), ("apache", "license")}]
    rows = license_scan.scan_licenses(docs).collect()
    assert len(rows) == len(TEXTS) and all(r.labels == [] and r.places == [] for r in rows)
    assert license_scan.scan_licenses(nothing).count() == 0


def test_repeated_passages(spark, docs, nothing):
    first = {}
    rows = sorted({(i, t) for i, t, _, _ in TEXTS if i is not None}, key=lambda r: r[0])
    want = {}
    for i, text in rows:
        w = words(text)
        gone = {k for s in range(len(w) - 49) if first.setdefault(tuple(w[s : s + 50]), i) < i for k in range(s, s + 50)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = remove_repeated_passages(docs).collect()
    assert len(got) == len(TEXTS) and want[3][1] == 60 and want[4][1] == 120
    assert all((r.n_words, r.n_removed, r.kept_text) == want[r.doc_id] for r in got if r.doc_id is not None)
    assert [r.n_removed for r in got if r.doc_id is None] == [0]
    assert remove_repeated_passages(nothing).count() == 0


def test_mixture_meets_targets(spark, docs, nothing):
    rows = [(i, made_up(1 + i % 40, i), f"s{i % 5}" if i % 7 else None) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(frame).collect()
    assert sorted(got) == sorted(mix_sources(frame.repartition(5)).collect())
    total, target, limit = 0, {}, {}
    for s in {r.source for r in got}:
        own = [r for r in got if r.source == s]
        target[s], limit[s] = own[0].target, 2 * own[0].source_size
        assert abs(sum(r.copies * r.size for r in own) - target[s]) <= 20 and max(r.copies for r in own) <= 2
        total += own[0].source_size
    assert sum(target.values()) == pytest.approx(1.5 * total)
    order = sorted(target, key=lambda s: (s is None, s))
    level = {round(target[s] / (3, 1, 2)[i % 3], 6) for i, s in enumerate(order) if target[s] < limit[s]}
    assert len(level) == 1 and all(target[s] <= limit[s] for s in order)
    assert mix_sources(docs).count() == len(TEXTS) and mix_sources(nothing).count() == 0


def test_longer_documents_are_likelier_in_the_mix(spark):
    rows = [(i, "w " * (10 if i % 2 else 100), "s") for i in range(4000)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.5).collect()
    long, short = (sum(r.copies for r in got if r.size == size) for size in (100, 10))
    assert abs(sum(r.copies * r.size for r in got) - got[0].target) <= 50
    assert long > 2 * short > 0


def simhash_by_hand(text: str | None) -> int:
    w = words(low(text))
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(prints: list[int], bits: int = 2) -> dict[int, int]:
    """Each value's smallest reachable value."""
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(sorted(root), 2):
        if (a ^ b).bit_count() <= bits:
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {p: find(p) for p in root}


def test_near_duplicates(spark, docs, nothing):
    prints = [(i, simhash_by_hand(t)) for i, t, _, _ in TEXTS]
    root = groups_by_hand([p for _, p in prints])
    want = {(i, p, min(j for j, q in prints if j is not None and root[q] == root[p])) for i, p in prints if i is not None}
    got = simhash_dedup.near_duplicate_groups(docs).collect()
    assert len(got) == len(TEXTS)
    assert {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got if r.doc_id is not None} == want
    assert simhash_dedup.near_duplicate_groups(nothing).count() == 0


def test_crowded_blocks_lose_no_link(spark):
    rng = random.Random(1)
    prints = [rng.getrandbits(62)]
    for _ in range(300):
        value = rng.choice(prints)
        for b in rng.sample(range(62), rng.choice([1, 2, 2, 3])):
            value ^= 1 << b
        prints.append(value)
    frame = spark.createDataFrame([(p,) for p in set(prints)], "fp long")
    got = connected_components(simhash_dedup.close_pairs(frame, dense_block=8))
    want = groups_by_hand(prints)
    linked = Counter(want.values())
    assert {(r.node, r.component) for r in got.collect()} == {(p, r) for p, r in want.items() if linked[r] > 1}


def test_neighbours_have_high_recall_and_odd_vectors_stay_out(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 24)) * rng.uniform(0.5, 2, size=(600, 1))
    vectors[100:140] = vectors[100]  # copies: ties go to smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(600, None), (620, [0.0] * 24), (640, [None] + [1.0] * 23), (660, [float("nan")] * 24), (680, [float("inf")] * 24), (None, [1.0] * 24), (700, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit(0))
    got = defaultdict(list)
    for r in nearest_neighbours(frame, "id % 20 = 0", k=5, shard_rows=200, query_rows=20).collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    hits = 0
    for q in range(0, 600, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        want = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:5]
        near = sorted(got.pop(q))
        assert [r for r, _, _ in near] == [1, 2, 3, 4, 5] and all(abs(scores[i] - s) < 1e-9 for _, i, s in near)
        hits += len({i for _, i in want} & {i for _, i, _ in near})
    assert not got and hits >= 0.95 * 150
    assert nearest_neighbours(frame.limit(0), "true").count() == 0


def test_pipeline_stages_take_odd_rows(spark, docs, nothing):
    columns = corpus_pipeline.COLUMNS
    for start in (docs.select(*columns), nothing.select(*columns)):
        rows = start
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, start, "").count()  # every stage stands alone
            rows = stage(spark, rows, "").cache()
            if number < len(corpus_pipeline.STAGES) - 1:
                assert rows.columns == columns


def test_pipeline_keeps_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert known.count() >= 0.95 * docs.filter("text rlike '[a-z]'").count()
    assert corpus_pipeline.run(spark, folder).count() > 0
