"""Prepares ``documents`` for training: filter, deduplicate, decontaminate, tokenize."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import bpe, decontamination, jaccard, lines, quality
from rowtide.session import job_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality discriminant accepts."""
    score = quality.score(quality.fit_from(spark, sf_dir), F.col("text"))
    return docs.where(score >= quality.THRESHOLD)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier passage; those that lose all their text go."""
    left = lines.drop_repeated_lines(docs, count="n_removed")
    return left.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group, and those without an id."""
    copies = jaccard.near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that give no benchmark item away."""
    found = decontamination.leaking_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.alias("docs").join(found.alias("found"), F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id")), "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of each document."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_leaked_benchmarks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``. Each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = job_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
