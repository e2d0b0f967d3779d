"""The operations with production settings: on the tables of a data folder, or on conversations and vectors given."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import warehouse_root
from ..sources.tables import table_path
from . import (chat, extraction, fingerprints, mixing, negatives, packing, passages, quality, reputation, sharding, similar,
               token_files, whitening)

SHARDS = 40
TEXT_END = 1
URL_RULES = (
    reputation.Rule("allow", "com", "/"),
    reputation.Rule("block", "example.com", "/en/"),
    reputation.Rule("allow", "www.example.com", "/en/"),
    reputation.Rule("block", "net", "/es/"),
    reputation.Rule("block", "net", "/fr/"),
)


def tokenizer_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2 and 3 in turn, takes of each document."""
    return mixing.words_taken(mixing.mix(mixing.sized(_table(spark, data_dir, "documents"))))


def host_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all page addresses: explicit rules first, then the reputation of the host.

    The number in a page's path is that of the document made from it, whose label is the page's
    outcome: bad if toxic or of low quality.
    """
    pages = _table(spark, data_dir, "pages")
    host, path = reputation.address(F.col("url"))
    number = F.expr("try_cast(regexp_extract(path, '/([0-9]+)(?:[.][a-z]+)?/?$', 1) as bigint)")
    labels = _table(spark, data_dir, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    outcomes = pages.select(host.alias("host"), path.alias("path")).select("host", number.alias("doc_id")).join(labels, "doc_id")
    return reputation.judge(pages, outcomes, URL_RULES)


def coded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as compressed files and check what comes back."""
    path = f"{warehouse_root(spark)}/tokens/{uuid.uuid4().hex}"
    token_files.write_tokens(_table(spark, data_dir, "documents"), path, tokenizer_file(), TEXT_END)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: where each piece lies."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file(), TEXT_END)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extraction.extract(_table(spark, data_dir, "pages"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 contiguous shards of nearly equal bytes."""
    rows = sharding.measured(_table(spark, data_dir, "documents"))
    return sharding.shard_by_bytes(rows, SHARDS).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how near they are."""
    found = fingerprints.compare_with_edits(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines common to its host, with counts and verdict of the quality rules."""
    return quality.judge(_table(spark, data_dir, "documents")).drop("rest")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with a shingle similarity of 0.8 or more, over all documents."""
    return similar.similar_groups(_table(spark, data_dir, "documents")).drop("digest", "component")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    found = passages.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return found.select("rest.doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations for training, read them back and digest their turns and the texts that count for the loss."""
    read = chat.format_chats(turns).select(
        "conv_id", "fault", chat.formatted("segments").alias("text"), F.array_join(chat.learned("segments"), "").alias("learned"))
    said = read.withColumn("turns", chat.read_turns(F.col("text")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return said.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"), "fault")


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every vector whose ``vec_id`` is divisible by 50, among all vectors."""
    rows = negatives.quantized(embeddings, 256).withColumn("anchor", F.col("vec_id") % 50 == 0)
    return negatives.mine(rows).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def whitened_vectors(vectors: DataFrame, most: int = 8) -> DataFrame:
    """Whiten ``vector``, an array of whole numbers, of all rows: one row for each of the first components.

    ``deviation`` is the squared distance from the mean times the squared number of rows, null where
    that exceeds a long. ``whitened`` and ``explained`` are null where the vectors don't vary.
    """
    found = whitening.fit(vectors)
    out, error = whitening.whitened_with_error(vectors.select("vec_id", "vector"), found, most)
    total = found.variances.sum()
    shares = F.lit([float(v / total) if total > 0 else None for v in found.variances[:most]]).cast("array<double>")
    apart = F.zip_with("vector", F.lit([int(s) for s in found.sums]).cast("array<long>"), lambda x, s: x * found.rows - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda sum_, x: F.try_add(sum_, F.try_multiply(x, x)))
    out = out.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return out.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.rows).cast("long").alias("n"), "deviation",
        F.nanvl("whitened", F.lit(None)).alias("whitened"), F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))
