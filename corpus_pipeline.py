"""From crawled documents to training sequences, in five stages.

Every stage is a function of ``(spark, docs, tables_dir)``.  :func:`run`
writes each result as Parquet below the cluster's shared folder and reads it
again as the documents of the next stage, so a lost executor costs at most a
part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import jobs, language_id, mixing, packing, quality_classifier, simhash
from tillcast.session import run_dir
from tillcast.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without a letter, and those for which no language is likelier than not.

    If no document has a language to learn from, all are kept.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs
    found = language_id.identify(docs, model)
    return found.filter((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= 0.5)).drop("lang_pred", "score")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose probability of good quality is below 0.7.

    If the documents' labels are not of both kinds, there is nothing to tell apart and all are kept.
    """
    labels = read_table(spark, tables_dir, "labels")
    known = labels.filter(F.col("quality").isin(0, 1)).join(docs.select("doc_id"), "doc_id", "left_semi")
    if known.select("quality").distinct().count() < 2:
        return docs
    model = quality_classifier.train(docs, labels)
    return quality_classifier.score_quality(docs, model).filter("score >= 0.7").drop("score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints are linked by at most 3 differing bits.

    Null and empty texts are one group.  Of rows that repeat a key one stays; rows without a key all stay.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources' words come near their target weights.

    Documents without a source are a source of their own.
    """
    return mixing.repeat_copies(mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document with their places in sequences of 2048 tokens.

    A null or empty text is one token, the end mark; repeated rows are packed each on their own.
    """
    pieces = packing.tokenized_pieces(docs, jobs.vocabulary(), capacity=2048, id_bytes=2)
    return packing.pack(pieces, capacity=2048, tasks=packing.tasks_for(docs))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the packed pieces."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
