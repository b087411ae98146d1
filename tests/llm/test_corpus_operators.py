"""Training-data operators against brute force, round trips and held-out labels, on made-up texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from kestrel.llm import compression_quality, contamination, sampled_pieces, shingle_join, vector_codes, warc


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, group string")


def words(rng, n, pool=4000):
    return [f"w{rng.randrange(pool)}" for _ in range(n)]


def groups(n, linked):
    own = list(range(n))
    for _ in range(n):
        for a in range(n):
            for b in range(n):
                if linked(a, b):
                    own[a] = own[b] = min(own[a], own[b])
    return own


def test_shingle_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "One two", "one TWO", "one two three"]
    for size in (8, 20, 60):
        base = words(rng, size)
        texts += [" ".join(base if rng.random() < 0.2 else [w if rng.random() > 0.03 else "new" for w in base])
                  for _ in range(12)]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set())
    near = lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in shingle_join.link_documents(documents(spark, texts), 85, 4).collect()}
    own = groups(len(texts), near)
    assert got == {i: (len(sets[i]), own[i]) for i in range(len(texts))}


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(5, 16))
    vectors = [(base[i % 5] + rng.normal(size=16) * 0.12).tolist() for i in range(60)]
    vectors += [vectors[0], None, [0.0] * 16, [float("nan")] * 16, []]
    labels = [i % 2 for i in range(60)] + [0, 0, 0, 0, 0]
    frame = spark.createDataFrame([(i, v, k) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))],
                                  "vec_id bigint, embedding array<float>, label int")
    unit = np.array([np.float32(v) for v in vectors[:61]], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = lambda a, b: a != b and max(a, b) < 61 and labels[a] == labels[b] and unit[a] @ unit[b] >= 0.93
    own = groups(len(vectors), near)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_codes.link_vectors(frame).collect()}
    assert got == {i: (sum(near(i, j) for j in range(len(vectors))), own[i]) for i in range(len(vectors))}


def test_vectors_without_own_ids_link_as_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK", 2)  # so that vectors of several blocks meet
    near, far = [1.0, 0.02, 0.0], [0.0, 0.0, 1.0]
    rows = [(7, near, 1), (7, far, 1), (None, [1.0, 0.0, 0.0], 1), (9, [1.0, 0.01, 0.0], 1), (3, near, None),
            (None, [0.0, 1.0, 0.0], 1), (8, near, 2)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    got = sorted(((r.vec_id, r.n_links, r.component_id, r.kept) for r in vector_codes.link_vectors(frame).collect()), key=str)
    assert got == sorted([(7, 2, 7, True), (7, 0, 7, True), (None, 2, 7, False), (9, 2, 7, False), (3, 0, 3, True),
                          (None, 0, None, True), (8, 0, 8, True)], key=str)
    assert vector_codes.link_vectors(frame.limit(0)).count() == 0


def test_benchmark_scores_do_not_depend_on_the_split(spark):
    rng = random.Random(9)
    items = [" ".join(words(rng, rng.randrange(8, 60), 900)) for _ in range(40)] + [None, "", " ?"]
    texts = [" ".join(words(rng, 120, 900) + [items[k % 40]] + words(rng, 40, 900)) for k in range(60)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    whole, split = ({(r.doc_id, r.item_id): r.score for r in contamination.find_contamination(
        documents(spark, texts), benchmark, most_item_bytes=size).collect()} for size in (1 << 19, 2000))
    assert len(whole) >= 60 and split == pytest.approx(whole, abs=1e-12)
    assert contamination.find_contamination(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_planted_benchmark_items_are_found(spark):
    rng = random.Random(4)
    items = [" ".join(words(rng, n)) for n in (15, 30, 50)] + [None, ""]
    texts = [None, "", "w1 w2"] + [" ".join(words(rng, 300)) for _ in range(20)]
    texts += [" ".join(words(rng, k) + [items[k % 3]] + words(rng, 90)) for k in range(0, 120, 7)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.find_contamination(documents(spark, texts), benchmark).collect()}
    assert got == {(23 + i, k % 3) for i, k in enumerate(range(0, 120, 7))}


def test_quality_learns_from_labels(spark):
    rng = random.Random(6)
    good = [" ".join(words(rng, 80)) + "." for _ in range(150)]
    bad = [" | ".join(words(rng, 80)).upper() for _ in range(150)]
    frame = documents(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id bigint, quality int")
    model = compression_quality.fit_quality(frame, labels)
    scores = {r.doc_id: r.s for r in frame.select(
        "doc_id", compression_quality.quality_score(frame.text, model).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i < 150) for i in range(300)) and 0 <= scores[300] == scores[301] <= 1


def test_pages_come_back_from_their_archives(spark, scratch):
    pages = [(3, "http://a", "same"), (1, None, "same"), (1, "http://b", "same"), (2, "u\nv", None), (5, "c", ""),
             (6, "d", "WARC/1.1\r\n\r\n\r\n\r\né"), (None, "e", "same")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    warc.write_archives(warc.resolve_revisits(frame), os.path.join(scratch, "w"), file_bytes=300)
    found = warc.with_original_payloads(warc.read_archives(spark, os.path.join(scratch, "w"))).collect()
    got = sorted(((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in found), key=str)
    assert got == sorted([(3, "revisit", 1, 4), (1, "response", None, 4), (1, "revisit", 1, 4), (2, "response", None, 0),
                          (5, "revisit", 2, 0), (6, "response", None, 18), (0, "revisit", 1, 4)], key=str)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder with tokenizer files")
def test_pieces_are_reproducible_and_lossless(spark):
    texts = [None, "", " ", "  a  b ", "the cat\n\tsat ▁ x", "日本 𝒳é", "x" * 3000, "the cat sat on the mat"]
    frame = documents(spark, texts)
    first = {r.doc_id: r for r in sampled_pieces.encode_documents(frame).collect()}
    again = {r.doc_id: r for r in sampled_pieces.encode_documents(frame.repartition(5)).collect()}
    other = {r.doc_id: r for r in sampled_pieces.encode_documents(frame, seed=1).collect()}
    assert first == again != other
    assert [first[i].lossless for i in range(len(texts))] == [None] + [True] * 7
    decoded = sampled_pieces.decode_documents(sampled_pieces.encode_documents(frame)).collect()
    assert {r.doc_id: r.text for r in decoded} == dict(enumerate(texts))


def test_workers_get_long_texts_a_few_at_a_time(spark):
    frame = spark.range(0, 40, 1, 1).selectExpr("id AS doc_id", "repeat('word ', 100000) AS text")
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["size"]) for b in batches)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    assert shingle_join.link_documents(frame).count() == 40
    assert max(r.size for r in frame.mapInArrow(sizes, "size bigint").collect()) < 6_000_000
