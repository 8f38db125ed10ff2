"""Turn stored documents into token ids for training, in five stages.

Toxic documents go, one document of each class of near copies stays, passages of benchmark items are cut
out, personal data is masked, and what is left is encoded with begin and end ids. Each stage's result is
written as Parquet to the shared folder and read again by the next, so a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm import decontamination, jaccard_join, jobs, personal_data, sentencepiece_text, toxicity
from rowgate.session import new_work_dir
from rowgate.sources.tables import read_table


def _resized(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars as long as the changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under a half for toxicity."""
    model = jobs.toxicity_model(spark, docs, sf_dir)
    return toxicity.scores(docs, model, name="_toxicity").where("_toxicity < 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each class of near copies."""
    return jaccard_join.one_of_each(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages they share with benchmark items."""
    return _resized(decontamination.remove_passages(docs, read_table(spark, sf_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _resized(personal_data.mask(docs, jobs.personal_data_tagger(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, with the bytes each piece covers."""
    return sentencepiece_text.encode_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", cut_benchmark_passages),
    ("personal data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_work_dir(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
