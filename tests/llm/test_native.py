"""Mixing and sharding, against plain Python versions."""

import re
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from hirelake.llm import mixing, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_targets(sizes):
    """Fill by weight, step by step, until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        share = sum(weight[s] for s in names if s not in full)
        found = {s: 3 * sizes[s] if s in full else left * weight[s] / share for s in names}
        over = {s for s in names if s not in full and found[s] > 3 * sizes[s]}
        if not over:
            return found
        full |= over


def check_mix(docs):
    rows = docs.collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += len(WORD.findall(r.text or ""))
    want = expected_targets(sizes)
    pieces = mixing.mix(mixing.sized(docs), block_words=64)
    got = mixing.words_taken(pieces.drop("source")).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.size) for r in got) == sorted(
        (r.doc_id is None, r.doc_id or 0, len(WORD.findall(r.text or ""))) for r in rows)
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    taken = {r.source: r.n for r in pieces.groupBy("source").agg(F.sum("words").alias("n")).collect()}
    for source, target in want.items():
        assert abs(taken[source] - target) <= 1
    assert sorted(map(str, got)) == sorted(map(str, mixing.words_taken(mixing.mix(mixing.sized(docs), block_words=64)).collect()))
    return pieces


def test_mix_odd_rows(odd_docs, no_docs):
    check_mix(odd_docs)
    assert mixing.words_taken(mixing.mix(mixing.sized(no_docs))).count() == 0


def test_mix_holds_proportions_all_along(spark):
    docs = spark.range(900).select(F.col("id").alias("doc_id"), F.format_string("s%d", F.col("id") % 3).alias("source"),
                                   F.repeat(F.lit("w "), (F.col("id") % 90 + 40).cast("int")).alias("text"))
    pieces = check_mix(docs)
    first = pieces.where("slot < 300").groupBy("source").agg(F.sum("words").alias("n")).collect()
    total = sum(r.n for r in first)
    for r in first:
        assert abs(r.n / total - {"s0": 1, "s1": 2, "s2": 3}[r.source] / 6) < 0.03
    slots = pieces.where("slot IS NOT NULL").groupBy("slot").agg(F.sum("words").alias("n"))
    assert slots.where("n > 64").count() == 0 and slots.where("n < 64").count() <= 3


def test_shards(spark, odd_docs, no_docs):
    many = spark.range(2000).select(F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(7).alias("doc_id"),
                                    F.repeat(F.lit("é"), (F.col("id") * 7 % 300).cast("int")).alias("text"))
    for docs, n in ((many, 10), (odd_docs, 4)):
        rows = sharding.shard_by_bytes(sharding.measured(docs), n).collect()
        texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
        key = lambda r: (r[0] is not None, *r)
        assert sorted(((r.doc_id, r["size"], r.text_crc32) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:])) == sorted(
            ((i, len(t) + 16, zlib.crc32(t)) for i, t in texts), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
        total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
        by_shard = defaultdict(list)
        for r in rows:
            by_shard[r.shard].append(r)
        assert set(by_shard) <= set(range(n))
        for part in by_shard.values():
            assert sorted(r.slot for r in part) == list(range(len(part)))
            assert sum(r["size"] for r in part) <= total / n + largest
        ordered = [r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
        assert ordered == sorted(ordered, key=lambda i: (i is not None, i or 0))
    assert sharding.shard_by_bytes(sharding.measured(no_docs), 4).count() == 0
