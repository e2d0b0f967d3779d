"""Similar documents, repeated passages and the pipeline, against plain Python versions."""

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hirelake.llm import passages, similar
from hirelake.llm.common import chosen, written
from hirelake.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


def expected_groups(rows):
    """Smallest doc_id of each row's group, by comparing all pairs that share a shingle."""
    sets, holders, above = [], defaultdict(set), list(range(len(rows)))
    for i, r in enumerate(rows):
        w = WORD.findall((r.text or "").translate(LOWER))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
        for g in sets[i]:
            holders[g].add(i)

    def top(i):
        while above[i] != i:
            i = above[i]
        return i

    for i, s in enumerate(sets):
        for j, n in Counter(j for g in s for j in holders[g] if j < i).items():
            if 100 * n >= 80 * (len(s) + len(sets[j]) - n):
                above[top(i)] = top(j)
    ids = defaultdict(list)
    for i, r in enumerate(rows):
        ids[top(i)].append(r.doc_id)
    smallest = {t: min((x for x in found if x is not None), default=None) for t, found in ids.items()}
    return Counter((r.doc_id, len(sets[i]), smallest[top(i)]) for i, r in enumerate(rows))


def test_similar_groups(spark, documents, odd_docs, no_docs):
    # Made up: a chain whose ends are linked only through its middle, and near copies of one text.
    words = [f"c{i}" for i in range(200)]
    chain = [(1000 + k, " ".join(words[4 * k:] + [f"n{k}x{i}" for i in range(4 * k)])) for k in range(8)]
    copies = [(2000 + k, " ".join(words[:9 * k] + ["new"] + words[9 * k + 1:])) for k in range(20)]
    made = spark.createDataFrame(chain + copies, "doc_id long, text string")
    for docs in (documents.select("doc_id", "text").union(made), odd_docs):
        got = similar.similar_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
        assert Counter(map(tuple, got)) == expected_groups(docs.collect())
    assert similar.similar_groups(no_docs).count() == 0


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}


def expected_rest(rows):
    """Words left of each row when 50-word windows of documents with smaller ids go."""
    first = {}
    key = lambda r: (r.doc_id is None, r.doc_id or 0)
    found = []
    for r in sorted(rows, key=key):
        w = WORD.findall(r.text or "")
        gone = set()
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k:k + 50]), key(r)) < key(r):
                gone.update(range(k, k + 50))
        found.append((r.doc_id, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return Counter(found)


def test_repeated_passages(spark, documents, odd_docs, no_docs):
    # Made up: one passage of exactly 50 words at every offset, one of 49, and an id with two texts.
    passage = [f"p{i}" for i in range(50)]
    texts = [[f"a{k}x{i}" for i in range(k)] + passage[k == 5:] + [f"b{k}x{i}" for i in range(70)] for k in range(32)]
    made = spark.createDataFrame([(500 + k // 2 if k > 20 else 500 + k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    for docs in (documents.select("doc_id", "text"), made, odd_docs):
        got = passages.remove_repeats(docs).select("rest.doc_id", "n_words", "n_removed", "text").collect()
        assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(WORD.findall(r.text))) for r in got) == expected_rest(docs.collect())
    assert passages.remove_repeats(no_docs).count() == 0


def test_pipeline(spark, odd_docs, no_docs, documents):
    import corpus_pipeline

    for docs in (odd_docs.withColumn("n_chars", F.lit(0)), no_docs, documents):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, "")
            assert kept.columns == docs.columns
            assert {r.doc_id for r in kept.select("doc_id").collect()} <= {r.doc_id for r in docs.select("doc_id").collect()}
        corpus_pipeline.packed_sequences(spark, docs, "").count()


def test_chosen_rows(spark):
    schema = "doc_id long, text string, `page-url` string"
    docs = spark.createDataFrame([(None, "a", "x"), (0, "a", "y"), (1, None, "z"), (1, None, "z"), (1, "b", "w")], schema)
    keys = docs.where("text = 'a' AND doc_id IS NULL OR doc_id = 1 AND text IS NULL").select("doc_id", F.xxhash64("text").alias("digest"))
    assert sorted(r["page-url"] for r in chosen(docs, keys).select("doc.*").collect()) == ["x", "z"]


def test_written_tables(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    counts = written(spark.range(100).groupBy((F.col("id") % 3).alias("rest")).count())
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, counts.collect())) == [(0, 34), (1, 33), (2, 33)]
    assert written(counts.where("rest > 5")).count() == 0
    assert spark.conf.get(setting) == before


def test_anchors_are_gone_before_texts_are_cut(spark, documents):
    plan = passages.remove_repeats(documents)._jdf.queryExecution().optimizedPlan().toString()
    assert "window" in plan and "anchor" not in plan
