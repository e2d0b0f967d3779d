"""Quality rules, fingerprints, token files and packing, against plain Python versions."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hirelake.llm import fingerprints, packing, passages, quality, token_files
from hirelake.llm.codec import Block, Frequencies, decode, encode

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def counts(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    threes = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if threes[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts(odd_docs, no_docs):
    got = quality.judge(odd_docs)
    want = Counter((r.doc_id, *counts(r.text)) for r in odd_docs.collect())
    assert Counter(tuple(r) for r in got.select("doc_id", *quality._COUNTS).collect()) == want
    for r in got.collect():
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.kept and r.base_failed)
    assert quality.judge(no_docs).count() == 0


def test_quality_removes_host_lines(spark):
    """Made up: every page of host a has the same long line; some pages have little else."""
    furniture = " ".join(f"menu{i}" for i in range(40))
    own = lambda i, n: " ".join(f"d{i}w{j}" for j in range(n))
    rows = [(i, "a", f"{own(i, 15)}\n{furniture if i % 2 else furniture.upper()}\n{own(i + 1000, 100 if i < 15 else 5)}") for i in range(30)]
    rows += [(i, "b", f"{own(i, 60)}\n{furniture}") for i in range(30, 33)] + [(i, "c", f"{own(7, 60)}\n{own(8, 60)}") for i in range(33, 60)]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert [i for i in got if not got[i].kept] == [i for i in got if 15 <= i < 30]
    assert all(got[i].host_words == (40 if i < 30 else 0) for i in got)


def own_words(i, n):
    return " ".join(f"d{i}w{j}" for j in range(n))


def judged(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    return {r.doc_id: r for r in quality.judge(docs).collect()}


def test_quality_finds_menus_of_several_lines(spark):
    """Made up: every page begins with the same 30 lines and ends with the same three."""
    menu, footer = ("\n".join(f"{name}{i} to{i} here{i}" for i in range(n)) for name, n in (("menu", 30), ("foot", 3)))
    got = judged(spark, [(i, "a", f"{menu}\n{own_words(i, 60 if i % 2 else 200)}\n{footer}") for i in range(20)])
    assert all(r.host_words == 99 and r.kept == (i % 2 == 0) for i, r in got.items())


def test_quality_counts_copies_once_for_the_limit(spark):
    """Made up: 400 of a host's 420 pages are copies of one text; the others share a line."""
    shared = "\n" + own_words(0, 40)
    rows = [(i, "a", own_words(1, 60)) for i in range(400)] + [(i, "a", own_words(i, 60) + shared) for i in range(400, 420)]
    assert all(r.host_words == (40 if i >= 400 else 0) for i, r in judged(spark, rows).items())


def test_quality_cuts_host_lines_from_texts(spark):
    """Made up: a menu above, a notice within and a footer below every text."""
    page = "Home  News\r\n{}\n\nnotice for all\n{}\n Notice for ALL\nfooter"
    texts = {i: (own_words(i, 40), f"{own_words(i + 100, 40)} é") for i in range(12)}
    docs = spark.createDataFrame([(i, "a", page.format(*t), 7) for i, t in texts.items()], "doc_id long, source string, text string, n_chars int")
    assert {r.doc_id: r.text for r in quality.judge(docs).collect()} == {i: "\n\n".join(t) for i, t in texts.items()}
    kept = corpus_pipeline.quality_rules(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == 12
    assert all(r.n_chars == len(r.text) and "footer" not in r.text for r in kept.collect())


def test_quality_stage_keeps_repeated_rows(spark):
    """Made up: equal texts with equal or without ids, which are rows of their own."""
    text = own_words(0, 60)
    rows = [(1, "a", text, "x"), (1, "a", text, "x"), (None, "a", text, "x"), (None, "b", text, "y"), (2, "a", "short", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, lang string")
    assert Counter(map(tuple, corpus_pipeline.quality_rules(spark, docs, "").collect())) == Counter(rows[:4])


def jaccard(a, b):
    a, b = (Counter(w.lower() for w in WORD.findall(t)) for t in (a, b))
    weigh = lambda c, w: 1 + np.log(c[w]) if c[w] else 0.0
    both = [(weigh(a, w), weigh(b, w)) for w in a | b]
    return sum(map(min, both)) / sum(map(max, both)) if both else 1.0


def test_fingerprints_estimate_similarity():
    rng = np.random.default_rng(1)
    words = np.array([f"w{i}" for i in range(400)])
    base = rng.choice(words, 300)
    texts = [" ".join(np.where(rng.random(300) < p, rng.choice(words, 300), base)) for p in np.linspace(0, 1, 40)]
    prints = fingerprints.fingerprints(texts, samples=2048)
    for i in range(1, 40):
        got = fingerprints.likeness(prints[:1], prints[i:i + 1])[0]
        assert abs(got - jaccard(texts[0], texts[i])) < 0.06


def test_edited_texts(spark, odd_docs, no_docs):
    many = spark.range(500).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.transform(
        F.sequence(F.lit(0), F.col("id") % 40), lambda i: F.concat(F.lit("é"), F.col("id") * i))).alias("text"))
    texts = [r.text for r in many.orderBy(F.desc("doc_id")).collect()]
    got = fingerprints.compare_with_edits(many).orderBy(F.desc("doc_id")).collect()
    want = [fingerprints.edited(t, n) for t, n in zip(texts, texts[1:] + texts[:1])]
    assert [r.edited_text for r in got] == want
    assert [r.fingerprint for r in got[1:]] == [x for x in fingerprints._hex(fingerprints.fingerprints(texts))][1:]
    odd = fingerprints.compare_with_edits(odd_docs).collect()
    assert Counter(r.doc_id for r in odd) == Counter(r.doc_id for r in odd_docs.collect())
    assert fingerprints.compare_with_edits(no_docs).count() == 0
    alone = fingerprints.compare_with_edits(odd_docs.where("doc_id = 10")).first()
    assert alone.near_next == 1.0


def test_edited_texts_follow_exact_ids(spark):
    ids = [*range((1 << 60) + 1, (1 << 60) + 40), -(1 << 63), (1 << 63) - 1, 0]
    docs = spark.createDataFrame([(i, f"text of {i}") for i in ids], "doc_id long, text string")
    down = sorted(ids, reverse=True)
    want = {i: fingerprints.edited(f"text of {i}", f"text of {n}") for i, n in zip(down, down[1:] + down[:1])}
    assert {r.doc_id: r.edited_text for r in fingerprints.compare_with_edits(docs).collect()} == want


def test_columns_whose_names_need_quotes(spark):
    docs = spark.createDataFrame([(1, "a", own_words(0, 60), "x"), (2, "a", own_words(0, 60), "y")], "doc_id long, source string, text string, `page-url` string")
    assert sorted(r["page-url"] for r in quality.judge(docs).select("rest.*").collect()) == ["x", "y"]
    assert sorted((r.rest["page-url"], r.n_removed) for r in passages.remove_repeats(docs).collect()) == [("x", 0), ("y", 60)]


def expected_ids(rows):
    made = Tokenizer.from_file(VOCABULARY).encode_batch([r.text or "" for r in rows], add_special_tokens=False)
    return [(r.doc_id, np.array([*x.ids, 1], dtype="<u4")) for r, x in zip(rows, made)]


def test_token_files_round_trip(spark, odd_docs, no_docs, tmp_path):
    token_files.write_tokens(odd_docs, str(tmp_path / "a"), VOCABULARY, 1, block_tokens=3000)
    got = token_files.read_tokens(spark, str(tmp_path / "a")).orderBy("start").collect()
    want = expected_ids(odd_docs.collect())
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == Counter((i, x.tobytes()) for i, x in want)
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    assert [r.start for r in got] == [0, *np.cumsum([len(r.ids) // 4 for r in got])[:-1]]
    token_files.write_tokens(no_docs, str(tmp_path / "b"), VOCABULARY, 1)
    assert token_files.read_tokens(spark, str(tmp_path / "b")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 64, 5000, 700_000])
def test_codec(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 49_000).astype(np.uint32)
    table = Frequencies(np.bincount(ids, minlength=2))
    block = encode(ids, table)
    assert (decode(block, table) == ids).all()
    assert (decode(block, table, n // 2, n // 2 + 99) == ids[n // 2:n // 2 + 99]).all()
    if n >= 5000:
        share = np.bincount(ids)[np.unique(ids)] / n
        assert len(block.words) < 1.02 * n * -(share * np.log2(share)).sum() / 8
        damaged = bytearray(block.words)
        damaged[40] ^= 1
        with pytest.raises(ValueError):
            decode(block._replace(words=bytes(damaged)), table)


def check_packing(pieces, want, limits, most_padding=None):
    sequences, of_example = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
    for s in sequences.values():
        s.sort(key=lambda p: p.offset)
        lengths = [len(p.ids) // 4 for p in s]
        assert [p.offset for p in s] == [0, *np.cumsum(lengths)[:-1]]
        assert sum(lengths) <= limits.tokens and len(s) <= limits.segments
        assert sum(p.loss_tokens for p in s) <= limits.loss_tokens
    used = sum(len(p.ids) // 4 for p in pieces)
    assert used == sum(len(x) for _, x in want)
    texts = Counter((i, x.tobytes()) for i, x in want)
    for p in pieces:
        of_example[p.doc_id, p.doc_tokens].append(p)
    for (doc_id, n), parts in of_example.items():
        same = [b for (i, b), k in texts.items() for _ in range(k) if i == doc_id and len(b) == 4 * n]
        assert sum(len(p.ids) for p in parts) == sum(map(len, same))
        assert all(any(b[4 * p.start:4 * p.start + len(p.ids)] == bytes(p.ids) for b in same) for p in parts)
    if most_padding:
        assert 1 - used / limits.tokens / len(sequences) < most_padding


def test_packing(spark, odd_docs, no_docs):
    limits = packing.Limits(256, 5, 200)
    half = F.length("text") / 10
    check_packing(packing.pack_documents(odd_docs, VOCABULARY, 1, limits, half).collect(), expected_ids(odd_docs.collect()), limits)
    assert packing.pack_documents(no_docs, VOCABULARY, 1).count() == 0
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    check_packing(packing.pack_documents(docs, VOCABULARY, 1).collect(), expected_ids(docs.collect()), packing.Limits(), 0.02)
