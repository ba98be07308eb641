"""The corpus jobs over a folder of tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import alignment, bitslices, credentials, hidden_markov, mixing, overlap, periodicity
from clickflow.llm import personal_data, quality, similarity, token_files, toxicity, warc


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def crc32_of_id(id_col: str = "doc_id") -> Column:
    return F.crc32(F.col(id_col).cast("string").cast("binary"))


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts by kind, a digest of the spans of ``kinds``, and all spans as text."""

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of(*wanted: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*wanted))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed(of(*kinds)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, cards and phone numbers in every document, and other personal data beside them."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents"))
    return _span_report(found, personal_data.WELL_FORMED)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assigned passwords and tokens, access keys and hex keys in every document, and other credentials beside them."""
    return _span_report(credentials.find_secrets(table(spark, tables_dir, "documents")), credentials.PATTERNED)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it holds."""
    documents, benchmark = (table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = overlap.match_benchmark(documents, benchmark, ["doc_id"])
    n_hit = overlap.hit_words(F.col("hits"))
    return found.select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixing.mix_sources(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def quality_model(spark: SparkSession, documents: DataFrame, tables_dir: str) -> quality.RuleModel:
    """Rules learned from three quarters of the labels; the rest is held out."""
    labels = table(spark, tables_dir, "labels")
    return quality.learn_quality(documents, labels.where(crc32_of_id() % 4 != 2))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels."""
    documents = table(spark, tables_dir, "documents")
    model = quality_model(spark, documents, tables_dir)
    return quality.score_quality(documents, model, ["doc_id"]).select(
        "row.doc_id",
        (crc32_of_id("row.doc_id") % 4 == 2).alias("held_out"),
        "score",
        (F.col("score") >= quality.GOOD).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, and its toxic passages, learned from three quarters of the labels."""
    documents, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = toxicity.learn_toxicity(documents, labels.where(crc32_of_id() % 4 != 2))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        (crc32_of_id() % 4 == 2).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"),
        "passages",
    )


def run_report(documents: DataFrame) -> DataFrame:
    """The longest periodic run of each text, and digests of all runs and of the text without the repeats."""
    # The greatest struct: the longest run, of those the first, of those the one with the shortest period.
    order = F.transform(
        "runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))
    )
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodicity.collapse_runs(documents).withColumn("top", F.array_max(order))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length DIV -top.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", listed).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer, by default the byte-level one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are in all of them."""
    documents = table(spark, tables_dir, "documents")
    aligned = alignment.align_tokens(documents, tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", *alignment.COUNTS, "n_best", "count_sum", "groups_sha256"
    )


def written_tokens(documents: DataFrame) -> DataFrame:
    """Writes the token ids of ``documents`` and returns each one's place and checksum, read from the files."""
    return token_files.read_tokens(token_files.write_tokens(documents, tokenizer_path())).select(
        "doc_id",
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def token_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place and checksum of every document in token files of the whole table."""
    return written_tokens(table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every page to web archives and returns what their records say."""
    pages = table(spark, tables_dir, "pages")
    kind = pages.schema["page_id"].dataType
    return warc.read_records(warc.archive_pages(pages), payloads=False).select(
        warc.page_id_of(F.col("record_id"), kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_id_of(F.col("refers_to"), kind).alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors closest to every fiftieth one, by the inner product of their quantised components."""
    vectors = table(spark, tables_dir, "embeddings")
    return bitslices.search(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def similar_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return similarity.similar_documents(table(spark, tables_dir, "documents"))


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each text is in a language model of six sevenths of the documents."""
    held_out = crc32_of_id() % 7 == 2
    scored = hidden_markov.score_texts(table(spark, tables_dir, "documents"), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
