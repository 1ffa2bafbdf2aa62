"""Operators against brute force, library results, exact round trips and held-out labels.

All rows are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import (
    byte_bpe,
    common,
    jaccard_join,
    language_id,
    main_text,
    packing,
    quality_classifier,
    quality_rules,
    token_records,
    top_k_search,
    warc,
)
from fleetlens.llm.chunk_codec import SPLIT_PATTERN
from fleetlens.llm.token_codec import load_codec
from fleetlens.sources.tables import scratch_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD_TEXTS = [None, "", " ", "  a  b", "a\n b \n", "one", "aaaa aaaa", "it's  we'll\t x", "日本語 x", "\0 \x1c y", "x" * 5000, "x" * 5000]


def made_up(rng, n):
    return " ".join("".join(rng.choices("abcdeinorst", k=rng.randint(1, 8))) for _ in range(n))


def documents(spark, texts, **more):
    rows = [(i, t, *(more[c][i] for c in more)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} string" for c in more)]))


@pytest.fixture(scope="module")
def reference_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_codec_equals_library(reference_ids):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choices("ab '\n\t sé.1  ", k=rng.randint(0, 30))) for _ in range(3000)]
    for ids, text in zip(load_codec(VOCABULARY).encode(pa.array(texts)), texts):
        assert np.frombuffer(ids, "<u4").tolist() == reference_ids(text)


def test_merge_replay_equals_tiktoken(spark):
    import tiktoken

    with open(RANKS, "rb") as f:
        ranks = byte_bpe.parse_ranks(f.read())
    encoding = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    texts = ODD_TEXTS + ["".join(rng.choices("abctheing ", k=rng.randint(0, 40))) for _ in range(2000)]
    for r in byte_bpe.encode_and_decode(documents(spark, texts), RANKS).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_token_records_round_trip(spark, reference_ids):
    docs = documents(spark, ODD_TEXTS).repartition(3)
    folder = scratch_dir(spark, "test")
    got = token_records.write_and_read(spark, docs, VOCABULARY, folder, end_id=2).orderBy("doc_id").collect()
    start = 0
    for r, text in zip(got, ODD_TEXTS, strict=True):
        ids = [*reference_ids(text), 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    shard = spark.read.parquet(f"{folder}/manifest").orderBy(F.desc("n_records")).first()
    keys = [key for key, _ in token_records.read_at(shard.path, list(range(shard.n_records)))]
    assert [k for k, _ in token_records.read_at(shard.path, list(reversed(range(shard.n_records))))] == keys[::-1]


def test_damaged_record_raises():
    record = bytearray(token_records.frame(7, np.arange(5, dtype=np.uint32)))
    record[20] ^= 1
    with pytest.raises(ValueError):
        token_records.read_record(pa.BufferReader(bytes(record)))


def test_packing_covers_every_token_once(spark, reference_ids):
    rng = random.Random(3)
    texts = ODD_TEXTS + [made_up(rng, rng.randint(1, 900)) for _ in range(60)]
    pieces = packing.pack_documents(documents(spark, texts), VOCABULARY, 0, 1024).collect()
    filled = {}
    for p in pieces:
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
        ids = [*reference_ids(texts[p.doc_id]), 0][p.start : p.start + p.length]
        assert len(ids) == p.length and p.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024 and (at & (at - 1) == 0)
    assert sum(p.length for p in pieces) == sum(len(reference_ids(t)) + 1 for t in texts)


def test_archives_round_trip_in_any_range(spark):
    html = ["<p>" + "word " * 40, None, "", "short", "short", "<p>" + "word " * 40, "é" * 60, "\r\n\r\nWARC/1.1\r\n" * 20]
    pages = spark.createDataFrame([(i, f"http://x/{i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    folder = scratch_dir(spark, "test")
    warc.write(warc.with_responses(pages.repartition(2)), f"{folder}/a").write.parquet(f"{folder}/m")
    archives = spark.read.parquet(f"{folder}/m")
    for range_bytes in (50, 1 << 20):
        got = warc.read(archives, range_bytes).orderBy("page_id").collect()
        assert [r.page_id for r in got] == list(range(len(html)))
        for r in got:
            payload = (html[r.page_id] or "").encode()
            assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
            assert (r.record_type, r.refers_to) == (("revisit", 0) if r.page_id == 5 else ("response", None))
            assert r.refers_to is not None or bytes(r.payload) == payload


@pytest.mark.parametrize("block_members", [jaccard_join.BLOCK_MEMBERS, 8])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block_members):
    monkeypatch.setattr(jaccard_join, "BLOCK_MEMBERS", block_members)
    rng = random.Random(4)
    texts = ODD_TEXTS + ["A b C", "a B c"]
    passage = made_up(rng, 60)
    for _ in range(25):
        words = made_up(rng, rng.randint(5, 200)).split()
        texts.append(" ".join(words))
        for _ in range(4):
            words = list(words)
            for _ in range(max(1, len(words) // 60)):
                words[rng.randrange(len(words))] = "changed"
            texts.append("\n".join(words).upper())
        texts.append(passage + " " + made_up(rng, 30))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    changed = True
    links = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != component[b]
            component[a] = component[b] = low
    got = jaccard_join.near_duplicate_groups(spark, documents(spark, texts), scratch_dir(spark, "test")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [(i, len(s), component[i]) for i, s in enumerate(sets)]


def test_large_cells_are_searched_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_MEMBERS", 20)
    rng = random.Random(9)
    rows = [(1, 1000, i, 0 if i < 700 else i, rng.choice((50, 60, 90, 200))) for i in range(1000)] + [(2, 2, 1, 0, 50), (2, 2, 999, 999, 50)]
    members = spark.createDataFrame(rows, "cell long, n_in_cell long, doc_id long, group long, n_shingles long")
    together, held = set(), {}
    for r in jaccard_join.parts_of_cells(members).collect():
        held.setdefault(r.part, []).append(r)
    assert max(map(len, held.values())) < 100
    for part in held.values():
        one_block = len({r.block for r in part}) == 1
        pairs = [(a.cell, a.doc_id, b.doc_id) for a in part for b in part if a.doc_id < b.doc_id and (one_block or a.block != b.block)]
        assert together.isdisjoint(pairs)
        together.update(pairs)
    for i, a in enumerate(rows):
        for b in rows[i + 1 :]:
            if a[0] == b[0] and a[3] != b[3] and 4 * max(a[4], b[4]) <= 5 * min(a[4], b[4]):
                assert (a[0], a[2], b[2]) in together


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 501), (501, 500), (7, 7)], "a long, b long")
    common_ids = {r.node: r.component for r in common.component_ids(links).collect()}
    assert common_ids == {i: 1 for i in range(1, 201)} | {500: 500, 501: 500}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-40, 40, (300, 6)) / 256
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [float("nan")] * 6), (302, [None] * 6), (0, vectors[0].tolist())]
    df = spark.createDataFrame(rows, "id long, v array<double>").select("id", top_k_search.scaled(F.col("v")).alias("vector"))
    whole = np.floor(vectors * 256).astype(int)
    got = top_k_search.top_k(df, df.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        want += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(best)]
    assert [(r.query_id, r.rank, r.id, r.score) for r in got] == want


def test_repeated_vectors_take_one_place(spark):
    rows = [(0, [1, 1])] * 2 + [(1, [9, 9])] * 5 + [(i, [10 - i, 1]) for i in range(2, 9)]
    df = spark.createDataFrame(rows, "id long, vector array<long>").coalesce(1)
    got = top_k_search.top_k(df, df.where("id = 0"), 5).orderBy("rank").collect()
    assert [(r.rank, r.id, r.score) for r in got] == [(1, 1, 18), (2, 2, 9), (3, 3, 8), (4, 4, 7), (5, 5, 6)]


@pytest.mark.parametrize("n", [1, 2, 4, 40])
@pytest.mark.parametrize("equal", [False, True])
def test_search_of_small_and_uniform_shards(n, equal):
    rng = np.random.default_rng(n)
    shard = np.ones((n, 6), np.int64) if equal else rng.integers(-40, 40, (n, 6))
    ids = np.arange(n)
    queries = np.array([shard[0], np.zeros(6, np.int64), -shard[0]])
    for (_, found, scores), query_id, query in zip(top_k_search.search_shard(ids, shard, np.array([0, 90, 91]), queries, 5), (0, 90, 91), queries):
        want = sorted((-int(v @ query), i) for i, v in enumerate(shard) if i != query_id)[:5]
        assert list(zip((-scores).tolist(), found.tolist())) == want


def test_search_of_scores_beyond_doubles():
    rng = np.random.default_rng(2)
    shard = rng.integers(-(1 << 28), 1 << 28, (50, 4))
    (_, found, scores), = top_k_search.search_shard(np.arange(50), shard, np.array([99]), shard[:1], 3)
    want = sorted((-sum(int(a) * int(b) for a, b in zip(v, shard[0])), i) for i, v in enumerate(shard))[:3]
    assert list(zip((-scores).tolist(), found.tolist())) == want


def test_main_text_of_unseen_layouts(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><header>Site</header><nav><a href=x>Home</a></nav>"
        "<div class=cookie-banner>We use cookies</div><main><h1>Title</h1><p>Hello <b>big</b>\n world &amp; all<br>of it.<p>Ok.</main>"
        "<aside>More</aside><section class='comments'><p>Nice post, thanks a lot. Really.</p></section><footer>(c)</footer></body></html>"
    )
    pages = spark.createDataFrame([(0, page), (1, None), (2, ""), (3, "a < b"), (0, page)], "page_id long, html string")
    got = main_text.main_texts(pages).collect()
    article = "Title\n\nHello big world & all of it.\n\nOk."
    assert sorted((r.page_id, r.text) for r in got) == [(0, article), (0, article), (1, ""), (2, ""), (3, "a < b")]
    assert all(r.n_chars == len(r.text) for r in got)


@pytest.mark.parametrize(
    "tag",
    ["<p title=it's>", '<p class="x>', "<p data-a='>' title=\"a > b\">", "<p title = 'x'>", "<p x=>", "<p a=b/>", "<p don't>", '<p ="a>'],
)
def test_main_text_reads_odd_tags(tag):
    # made-up page with stray quotes in a tag of the article
    line = "This is a part of the story. " * 12
    page = f"<nav><a href=/a>Home</a> <a href=/b>News</a></nav><article><h1>T</h1>{tag}{line}</p><p>{line}</p></article><footer>Imprint</footer>"
    assert main_text.extract([page], main_text.load_model()) == [f"T\n\n{line.strip()}\n\n{line.strip()}"]


def test_main_text_keeps_bare_text_and_formulas():
    line = "The first part goes on for a while. It has two sentences."
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x = 2</annotation></semantics></math>"
    pages = [
        "<body><h1>T</h1>First part<br>more<div class=footer>(c)</div></body>",
        f"<body><a href=a>Home</a> | <a href=b>News</a><article><h1>T</h1><p>{line}</p><p>Let {formula} be.</p></article></body>",
    ]
    assert main_text.extract(pages, main_text.load_model()) == ["T\n\nFirst part more", f"T\n\n{line}\n\nLet x=2 be."]


def test_rule_measures_equal_brute_force(spark):
    rng = random.Random(6)
    texts = ODD_TEXTS + ["\n".join(made_up(rng, 12) for _ in range(3)) * rng.randint(1, 3) + "\n#$ x\n#$ x" for _ in range(40)]
    entries = quality_rules.ledger(documents(spark, texts))
    for r in entries.collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.n_symbols) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated), sum(map(text.count, "#*$%&|<>"))
        )
    rules = quality_rules.POLICIES["v2"]
    rejected = entries.where(~quality_rules.passes(rules)).count()
    alone = quality_rules.ablation(entries, rules).agg(F.sum("n_rejected_alone"), F.max("n_failed")).first()
    assert alone[0] <= rejected and alone[1] <= rejected


def test_quality_is_learned(spark):
    rng = random.Random(7)
    texts = [made_up(rng, 80).capitalize() + "." if i % 3 else "$$$ ".join(made_up(rng, 80).split()) for i in range(400)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)], "doc_id long, quality int")
    scored = quality_classifier.score(docs, quality_classifier.fit(docs, labels)).where(common.held_out(F.col("doc_id"))).collect()
    right = [(r.score >= 0.3) == (r.doc_id % 3 > 0) for r in scored if r.doc_id < 400]
    assert np.mean(right) > 0.95 and all(0 <= r.score <= 1 for r in scored)
    nothing = quality_classifier.fit(docs, labels.limit(0))
    assert {r.score for r in quality_classifier.score(docs, nothing).collect()} == {0.5}


def test_language_is_learned(spark):
    rng = random.Random(8)
    syllables = {"xa": ("tha", "ing", "er", "on"), "xb": ("eau", "ou", "que", "ai")}  # made-up languages
    texts, langs = [], []
    for i in range(300):
        langs.append(lang := ("xa", "xb")[i % 2])
        texts.append(" ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(20)).upper())
    docs = documents(spark, [*texts, None, "12 !"], lang=[*langs, "xa", None])
    samples = language_id.learn(docs)
    got = {r.doc_id: r for r in language_id.identify(docs, samples).collect()}
    assert np.mean([got[i].lang_pred == langs[i] for i in range(300)]) > 0.98
    assert [(got[i].lang_pred, got[i].score) for i in (300, 301)] == [("und", 0.0)] * 2
    assert {r.lang_pred for r in language_id.identify(docs, ()).collect()} == {"und"}


def test_repeated_and_missing_ids_keep_samples_small(spark):
    rng = random.Random(10)
    docs = documents(spark, [made_up(rng, 30) for _ in range(2000)], lang=["xa", "xb"] * 1000)
    often = docs.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(5)))).drop("n")
    assert language_id.learn(often) == language_id.learn(docs)
    without_ids = often.withColumn("doc_id", F.lit(None).cast("long"))
    per_language = language_id.sample(without_ids).groupBy("lang").count().collect()
    assert len(per_language) == 2 and all(r["count"] < 2 * language_id.SAMPLE_DOCS for r in per_language)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    assert quality_classifier.fit(often, labels.union(labels)) == quality_classifier.fit(docs, labels)


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "id long, vector array<long>")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for out in (
        byte_bpe.digests(docs, RANKS),
        token_records.write_and_read(spark, docs, VOCABULARY, scratch_dir(spark, "test"), 2),
        packing.pack_documents(docs, VOCABULARY, 0),
        warc.write_and_read(spark, pages, scratch_dir(spark, "test")),
        jaccard_join.near_duplicate_groups(spark, docs, scratch_dir(spark, "test")),
        top_k_search.top_k(vectors, vectors, 5),
        main_text.main_texts(pages),
        quality_rules.ledger(docs),
        quality_classifier.score(docs, quality_classifier.fit(docs, labels)),
        language_id.identify(docs, language_id.learn(docs.withColumn("lang", F.lit("xa")))),
    ):
        assert out.count() == 0


def test_marks_without_letters_have_no_language(spark):
    samples = (("aa", "one two three four"), ("bb", "eins zwei drei vier"))
    texts = ["12 \u2764\ufe0f", "1\ufe0f\u20e3", None, "two e\u0301"]
    found = {r.doc_id: r.lang_pred for r in language_id.identify(documents(spark, texts), samples).collect()}
    assert found == {0: "und", 1: "und", 2: "und", 3: "aa"}
