"""Very long runs, sources without words and clashing column names.

All texts here are made up for the tests.
"""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillcast.llm import chat_windows, mixing, packing, quality_classifier, text, toxicity

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_long_white_space_has_the_same_ids():
    encoder, expected = packing.byte_level_encoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    for gap in (" " * 20_000, "\n" * 15_000, " \n\t" * 5_000, " " * 12_000):
        for written in (gap, f"a{gap}b", f"a {gap}\n{gap}", f"{gap}<|endoftext|>{gap}.", f"{gap}'s{gap[:50]}9"):
            assert packing.token_ids(encoder, written).tolist() == expected.encode(written, add_special_tokens=False).ids


def test_two_million_spaces_are_packed_and_formatted(spark):
    wide = "a" + " " * 2_000_000 + "b"
    docs = spark.createDataFrame([(1, wide), (2, "c")], "doc_id bigint, text string")
    pieces = packing.tokenized_pieces(docs, VOCABULARY).groupBy("doc_id").agg(F.sum("length").alias("n"))
    assert {r["doc_id"]: r["n"] for r in pieces.collect()} == {1: 2_000_002, 2: 2}
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", wide)],
                                  "conv_id bigint, turn int, role string, text string")
    assert chat_windows.format_conversations(turns, VOCABULARY).count() >= 1


def test_sources_without_words_get_nothing(spark):
    rows = [(i, "one two three " * 30, "full") for i in range(20)] + [(50, "", "empty"), (51, None, "empty"), (52, " ", None)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert len(mixed) == 23
    assert all(r["target"] == r["source_size"] == 0 for r in mixed if r["doc_id"] >= 50)
    assert sum(r["copies"] * r["size"] for r in mixed) == 20 * 90


def test_every_part_of_a_long_run_counts():
    run = "".join(chr(0x4E00 + i) for i in range(500))
    pieces = [p for part in text.word_lists(f"one {run} two") for p in part]
    assert pieces[0] == "one" and pieces[-1] == "two" and {run[i:i + 6] for i in range(495)} == set(pieces[1:-1])
    lexicon = {run[400:404] + "*": toxicity.STRONG}
    codes = text.WordCodes(lambda word: toxicity.word_code(word, lexicon))
    found = [toxicity.densities(text.coded_words(t, codes)) for t in (run, run[:400] + run[404:])]
    assert found[0][0] == 1 and found[1][0] == 0
    assert quality_classifier.word_form("nation") != quality_classifier.word_form("zzztion")


def test_toxicity_accepts_any_column_name(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(rng.choices(words, k=30)) + (" vile rot" * 3 if i % 3 == 0 else ""), "x", 1.0) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _raw string, _score double")
    docs = docs.withColumns({"_features": F.lit(1), "_chance": F.lit(2), "score": F.lit("old"), "_row": F.lit(3)})
    model = toxicity.train(docs, docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")))
    scored = toxicity.score_toxicity(docs, model)
    assert set(scored.columns) == set(docs.columns)
    scores = np.array([(r["doc_id"] % 3 == 0, r["score"]) for r in scored.collect()])
    assert scores[scores[:, 0] == 1, 1].min() > scores[scores[:, 0] == 0, 1].max()
    assert {r["_raw"] for r in scored.collect()} == {"x"}
    assert scores[:, 1].mean() == pytest.approx(1 / 3, abs=0.1)
