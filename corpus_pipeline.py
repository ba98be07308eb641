"""From raw documents to a training corpus in token files.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the same columns; the last one writes them as token ids and
returns the place of each. Stages are written as Parquet in between, so a lost
executor or a restart never goes back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.llm import mixing, overlap, quality, queries, similarity
from clickflow.session import work_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.keep_good(docs, queries.quality_model(spark, docs, tables_dir))


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similarity.drop_similar(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark text out of documents, and drop those that are mostly that."""
    benchmark = queries.table(spark, tables_dir, "benchmark")
    return overlap.remove_benchmark_text(docs, benchmark, length_col="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixing.take_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the corpus as token files."""
    return queries.written_tokens(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_similar),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(path := work_path(spark, name.replace(" ", "-")))
        docs = spark.read.parquet(path)
    return docs
