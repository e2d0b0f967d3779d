"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before has kept. Stages are written as Parquet in the
session's shared folder, so a later one never repeats the work of an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import mixing, packing, passages, quality, similar
from hirelake.llm.common import chosen
from hirelake.llm.queries import TEXT_END, tokenizer_file
from hirelake.session import warehouse_root
from hirelake.sources.tables import table_path


def _with_texts(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``found`` (``rest`` and a new ``text``) with the columns of ``docs`` and the length of the new text."""
    found = found.select("rest.*", "text")
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row that the quality rules keep, without the lines common to its host."""
    return _with_texts(docs, quality.judge(docs).where("kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group with alike shingles.

    Documents without words belong to no group and stay; repeated rows become one.
    """
    groups = similar.similar_groups(docs).select("doc_id", "digest", "component")
    first = groups.where("component IS NOT NULL").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("one")).select("one.doc_id", "one.digest")
    alone = groups.where("component IS NULL").select("doc_id", "digest")
    return chosen(docs, first.union(alone)).select("doc.*")


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those of which nothing is left go."""
    return _with_texts(docs, passages.remove_repeats(docs).where("n_removed = 0 OR n_removed < n_words"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order of the mix, as often as it passes their beginning.

    A document that the mix takes only in part stays whole, so a source's words may exceed its
    target by those of one document.
    """
    sizes = mixing.sized(docs, F.xxhash64("text").alias("digest"))
    slots = (mixing.mix(sizes).where("words > 0 AND first_word = 0")
                   .groupBy("doc_id", "digest").agg(F.collect_list("slot").alias("slots")))
    return (chosen(docs, slots).withColumn("slot", F.explode("slots"))
                               .repartitionByRange("slot", "doc.doc_id").sortWithinPartitions("slot", "doc.doc_id").select("doc.*"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file(), TEXT_END)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = f"{warehouse_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
