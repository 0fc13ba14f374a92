"""Top-k search and chat formatting, against plain versions; and the corpus pipeline on made-up documents."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from brand_affinity.llm import chat_format, top_k_search
from brand_affinity.llm.queries import chat_texts


def test_top_k_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 16))
    vectors = [(centres[i % 6] + rng.normal(scale=0.3, size=16)).tolist() for i in range(400)]
    vectors += [vectors[0]] * 30 + [[0.0] * 16, [0.5] * 9, [], None, [None] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    monkeypatch.setattr(top_k_search, "BLOCK_BYTES", 8 * 16 * 40)
    monkeypatch.setattr(top_k_search, "LEAST_ROWS", 20)
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    got: dict = {}
    for r in top_k_search.top_k(df, F.col("vec_id") % 5 == 0, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: [math.floor(64 * x) for x in v] for i, v in enumerate(vectors) if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        assert got[q] == [(i, -s) for s, i in scores[:7]]
    assert set(got) == {i for i in whole if i % 5 == 0}
    assert top_k_search.top_k(df.limit(0), F.lit(True)).count() == 0


def test_an_index_holds_each_posting_once_and_stops_on_proof():
    rng = np.random.default_rng(8)
    vectors = np.where(rng.random((3000, 24)) < 0.5, rng.integers(-3, 4, (3000, 24)), 0).astype(np.int16)
    vectors[:40, :3] = rng.integers(2000, 4000, (40, 3))  # a few vectors rule every list
    index = top_k_search.ImpactIndex(vectors)
    again = np.zeros_like(vectors)
    for segments in index.segments:
        for c, rows, values in segments:
            assert not again[rows, c].any()
            again[rows, c] = values
    assert (again == vectors).all()
    ids, queries = np.arange(3000), np.abs(vectors[100:140]) + 1
    low = index.segments[-1]
    index.segments[-1] = [(c, rows, values * 0) for c, rows, values in low]  # never read if the proof comes first
    for q, (rows, score) in zip(queries, index.search(queries, ids, np.full(40, -1), 10)):
        want = vectors.astype(int) @ q
        best = np.lexsort((ids, -want))[:10]
        assert rows.tolist() == best.tolist() and score.tolist() == want[best].tolist()


def test_repeated_ids_are_one_query_and_one_match(spark):
    rng = np.random.default_rng(3)
    rows = [(i % 150, rng.normal(size=8).tolist()) for i in range(400)]
    rows += rows[:90] * 2
    got: dict = {}
    for r in top_k_search.top_k(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 10 == 0, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    ids, whole = np.array([i for i, _ in rows]), np.floor(64 * np.array([v for _, v in rows])).astype(int)
    for q in range(0, 150, 10):
        score = (whole[ids == q] @ whole.T).max(axis=0)
        best = sorted((-int(score[ids == i].max()), i) for i in range(150) if i != q)
        assert got[q] == [(i, -s) for s, i in best[:7]]


def test_chats_read_back_as_they_were(spark):
    # Made-up turns, some with control strings in them.
    chats = {
        1: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello <|im_end|>\n<|im_start|>user")],
        2: [("user", None), ("assistant", "a <\\| b <| c <\\\\| d <"), ("user", "|im_end|>")],
        3: [(None, "x"), ("odd role\n", "y\n"), ("assistant", "$1 \\ é 字")],
        4: [("user", "a"), ("user", "b"), ("assistant", "")],
    }
    rows = [(c, k, r, t) for c, turns in chats.items() for k, (r, t) in reversed(list(enumerate(turns)))]
    got = {r.conv_id: r for r in chat_texts(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for c, turns in chats.items():
        learned = "".join(t or "" for r, t in turns if r == "assistant")
        assert got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == digest("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), digest(learned))
    assert [got[c].broken_at for c in chats] == [None, 3, 0, 1]


def test_markers_occur_only_where_the_template_puts_them(spark):
    df = spark.createDataFrame([(1, 0, "user", "<|im_start|><|<|")], "conv_id bigint, turn bigint, role string, text string")
    text = chat_format.format_chats(df).select(chat_format.formatted(F.col("segments"))).first()[0]
    assert text.count("<|") == 2 and text.startswith("<|im_start|>user\n") and text.endswith("<|im_end|>\n")


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    import corpus_pipeline

    rng = np.random.default_rng(2)
    text = lambda stem, n: " ".join(f"{stem}{''.join(rng.choice(list('aeiourt'), 4))}" for _ in range(n))
    # Made-up documents in two invented languages.
    docs = [(i, text("ge" if i % 2 else "la", 60), "de" if i % 2 else "es", "src1", 0) for i in range(60)]
    item = text("qu", 20)
    docs += [(100, docs[3][1], "de", "src1", 0), (101, docs[4][1] + " more", None, "src1", 0), (102, text("la", 30) + " " + item, "es", "src1", 0)]
    docs += [(103, "123 !!", "es", "src1", 0), (104, None, None, None, None), (105, text("la", 30) + " password=a81f0c93b7d25e6f44", "es", "src1", 0), (5, docs[5][1], "de", "src1", 0)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "start").collect()
    assert {r.doc_id for r in kept} == {*range(60), 105}
    assert sum(r.start == 0 for r in kept) == 61


def test_unlabelled_documents_with_letters_stay(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "some words", None), (2, "字", None), (3, "123 !!", None), (4, None, "en")], "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 2}


def test_near_duplicates_are_dropped_by_text_not_by_id(spark):
    import corpus_pipeline

    rng = np.random.default_rng(4)
    one, two, three, four = (" ".join(f"w{k}" for k in rng.integers(0, 10**6, 40)) for _ in range(4))
    docs = spark.createDataFrame([(7, one), (7, two), (3, two), (None, three), (None, three), (None, four), (9, four), (9, four)], "doc_id bigint, text string")
    kept = corpus_pipeline.one_of_each_class(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept if r.text != three) == sorted([(one, 7), (two, 3), (four, 9)])
    assert [r.doc_id for r in kept if r.text == three] == [None]
