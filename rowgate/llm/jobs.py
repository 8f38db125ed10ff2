"""Jobs that apply the training-data operators to whole stored tables.

Each takes (spark, tables_dir), reads ``<name>.parquet`` there and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm import decontamination, jaccard_join, minhash_groups, personal_data, repeated_text, sentencepiece_text, token_counts, token_files, toxicity, url_filter, vector_search
from rowgate.llm.tagger import Tagger
from rowgate.session import new_work_dir
from rowgate.sources.tables import read_table


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and return where each lies and a checksum, as read back."""
    folder = new_work_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write(_documents(spark, tables_dir), folder, tokenizer, end_id=2)
    return token_files.read(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    return token_counts.count_tokens(_documents(spark, tables_dir))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    ids = F.col("piece_ids")
    return sentencepiece_text.encode_texts(_documents(spark, tables_dir), decoded_as="decoded").select(
        "doc_id", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside passages of benchmark items, and which items occur."""
    found = decontamination.find_passages(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


#: Which hosts and paths may be used: (host, path, verdict).
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every stored page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, spark.createDataFrame(URL_RULES, "host string, path string, verdict string")).drop("url")


def held_out(doc_id: Column | str) -> Column:
    """Rows whose labels are only for testing: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """Fit on the documents whose labels may be learned from."""
    labels = read_table(spark, tables_dir, "labels").where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(~held_out("doc_id"))
    share = labels.agg(F.avg("toxic")).first()[0] or 0.0
    texts = docs.where(~held_out("doc_id")).select(F.col("doc_id").alias("id"), "text")
    return toxicity.train(texts, labels.where("toxic = 1").select(F.col("doc_id").alias("id")), share)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out from training."""
    docs = _documents(spark, tables_dir)
    scored = toxicity.scores(docs, toxicity_model(spark, docs, tables_dir), name="score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all stored vectors for every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies and number of similar documents for every document."""
    return jaccard_join.near_copies(_documents(spark, tables_dir))


def personal_data_tagger(docs: DataFrame) -> Tagger | None:
    """A tagger trained on what patterns find in the texts themselves."""
    return personal_data.train(personal_data.find(docs.select("text").where(F.col("text").rlike("[0-9@]")), None))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of what patterns find, and all spans."""
    docs = _documents(spark, tables_dir)
    found = personal_data.find(docs, personal_data_tagger(docs))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(line("pattern_spans").cast("binary"), 256).alias("base_sha256"), line("spans").alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when passages of earlier documents are removed, and a digest of the rest."""
    return repeated_text.without_repeats(_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies of every document, and whether it is the one that stays."""
    return minhash_groups.near_copy_groups(_documents(spark, tables_dir))
