"""The text operators applied to the tables of a data folder.

Each job takes ``(spark, tables_dir)``, or the DataFrame that it works on.  The vocabulary of the token counts is
``byte_bpe_50k.json`` in the folder named by the environment variable
``TOKENIZER_DIR``, which every executor needs too.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import (chat_windows, decision_rules, exact_search, html_templates, language_id, mixing, packing,
                          quality_classifier, secret_ledger, simhash, toxicity, treap_search, whitening)
from tillcast.llm.text import bucket_of
from tillcast.session import cut_lineage, run_dir
from tillcast.sources.tables import read_table


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates, at most 3 bits apart."""
    docs = read_table(spark, tables_dir, "documents")
    found = simhash.near_duplicates(docs, shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = bucket_of(F.col("doc_id"), 4) == 2
    model = language_id.train(docs.filter(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    texts = html_templates.extract_main_text(read_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a document is toxic, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = bucket_of(F.col("doc_id"), 5) == 0
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    found = toxicity.score_toxicity(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def rule_checked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document, and whether fixed limits and learned rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    statistics = cut_lineage(decision_rules.text_statistics(docs))
    rules = decision_rules.learn_rules(statistics, read_table(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return statistics.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                             failed.alias("base_failed"), (~failed & rules.keeps()).alias("kept"),
                             rules.deciding_rule().alias("rule"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every 50th vector."""
    vectors = exact_search.integer_vectors(read_table(spark, tables_dir, "embeddings"))
    return exact_search.top_k(vectors, F.col("id") % 50 == 0, k=5)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of a document lies in training sequences of 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.tokenized_pieces(docs, vocabulary(), capacity=2048)
    pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack(pieces, capacity=2048, tasks=packing.tasks_for(docs))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture of the sources takes."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def chat_window_digests(turns: DataFrame) -> DataFrame:
    """Conversations read back from their formatted windows, as counts and SHA-256 digests."""
    return digest_windows(chat_windows.format_conversations(turns, vocabulary()))


def digest_windows(windows: DataFrame) -> DataFrame:
    """Reads every conversation's turns and loss texts back from its windows.

    Windows come as the operator leaves them, in order.  A task keeps the
    running digests of one conversation, not its texts.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state, done = None, []

        def row():
            return (state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5])

        for batch in batches:
            for key, number, text, repeated, spans in zip(batch["conversation"], batch["window"], batch["formatted"],
                                                          batch["n_repeated"], batch["loss_spans"]):
                if number == 0:
                    if state:
                        done.append(row())
                    state = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in chat_windows.read_turns(text)[repeated:]:
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                for span in spans:
                    learned = chat_windows.unescape(text[span["start"]:span["end"]])
                    state[3] += len(learned)
                    state[4].update(learned.encode("utf-8", "surrogatepass"))
                state[5] += len(text)
            yield pd.DataFrame(done, columns=names)
            done = []
        if state:
            yield pd.DataFrame([row()], columns=names)

    kind = windows.schema["conversation"].dataType.simpleString()
    # Keys travel as text: pandas would round large numbers beside nulls.
    digests = windows.withColumn("conversation", F.col("conversation").cast("string")).mapInPandas(
        digest, "conv_id string, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                "formatted_chars bigint")
    return digests.withColumn("conv_id", F.col("conv_id").cast(kind))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a document is of good quality, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = bucket_of(F.col("doc_id"), 4) == 2
    model = quality_classifier.train(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    found = quality_classifier.score_quality(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    docs, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return treap_search.top_documents(docs, items, k=50)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 16 whitened components of each embedding."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"), components=16)


def document_secrets(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """The secrets in each document, as counts, places and a digest of those of the three basic kinds.

    ``ledger`` is the folder that remembers scanned contents; a run of its own by default.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_ledger.find_secrets(docs, ledger or f"{run_dir(spark, 'secrets')}/ledger", path="doc_id")
    basic = ("assign", "access", "hex")

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = found.withColumn("_basic", F.filter("spans", lambda s: s["kind"].isin(*basic)))
    kinds = F.transform("_basic", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in basic]
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(listed("_basic").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
