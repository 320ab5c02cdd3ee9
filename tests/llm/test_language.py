"""Tests for language identification on held-out texts, and code lengths against a reference PPM."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ebbwatch.llm import tables
from ebbwatch.llm.language import (
    LanguageModel,
    identify_language,
    filter_identified_documents,
)
from ebbwatch.llm.queries import predicted_languages
from ebbwatch.sources.tables import create_small_df
from tests.comparing import assert_same_rows, assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    make_dirty_df,
)

# Two synthetic languages.
SYLLABLES = {"aa": "la on e two wor ds", "bb": "zü qi ßy uu fj"}
EXAMPLES = [
    (lang, random_text(random.Random(n), 200, SYLLABLES[lang]))
    for lang in SYLLABLES
    for n in (1, 2)
]


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, "lang string, text string")


def reference_surprisal_bits(training_texts: list[str], text: str, order: int) -> float:
    context_counts = defaultdict(Counter)
    for data in (b"\xff" * order + example.encode() for example in training_texts):
        for pos in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[pos - length : pos]][data[pos]] += 1

    def byte_probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob, excluded = escape_prob * len(counts) / total, excluded | set(
                counts
            )
        return escape_prob / (256 - len(excluded))

    data = b"\xff" * order + text.encode()
    probabilities = (
        byte_probability(data[pos - order : pos], data[pos])
        for pos in range(order, len(data))
    )
    return -sum(map(math.log2, probabilities))


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        make_labelled_df(spark, [*EXAMPLES, (None, "xx"), ("cc", None), ("dd", "")])
    )


def test_accuracy_on_held_out_sample_documents(spark, small_dir):
    labels = tables.read_documents(spark, small_dir).select("doc_id", "lang")
    rows = (
        predicted_languages(spark, small_dir)
        .join(labels, "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert len(rows) == labels.count() and rows.score.between(0, 1).all()
    assert rows.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in rows.doc_id
    ]
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.97


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(spark, order):
    texts = ["", "l", "latwo worz", "züqi 漢 \x00 la", EXAMPLES[0][1], EXAMPLES[3][1]]
    actual = LanguageModel.fit(make_labelled_df(spark, EXAMPLES), order).code_lengths(
        pa.array(texts)
    )
    for column, lang in enumerate(SYLLABLES):
        training_texts = [text for label, text in EXAMPLES if label == lang]
        assert actual[:, column] == pytest.approx(
            [reference_surprisal_bits(training_texts, t, order) for t in texts]
        )


def test_pruned_model_respects_max_grams_and_stays_normalized(spark):
    pruned = LanguageModel.fit(make_labelled_df(spark, EXAMPLES), max_grams=150)
    assert 100 < sum(len(tree.grams) for tree in pruned.trees.values()) <= 150
    assert pruned.code_lengths(pa.array(["twola", "qizü"])).argmin(axis=1).tolist() == [
        0,
        1,
    ]
    for context in (b"two", b" la", b"xxo", b"xxx", b"\xff\xff\xff"):
        grams = int.from_bytes(b"\x01" + context + b"\x00", "big") + np.arange(256)
        assert np.exp2(-pruned.trees["aa"].code_lengths(grams)).sum() == pytest.approx(
            1
        )


def test_pruned_counts_are_added_to_escape_count(spark):
    training_texts = ["ab"] * 20 + [f"a{char}" for char in "cdefghijkl"]
    examples = make_labelled_df(spark, [("aa", text) for text in training_texts])
    pruned = LanguageModel.fit(examples, order=1, max_grams=4)
    prefix_bits, common_bits, rare_bits = pruned.code_lengths(
        pa.array(["a", "ab", "ac"])
    )[:, 0]
    assert len(pruned.trees["aa"].grams) == 4
    assert common_bits == pytest.approx(
        reference_surprisal_bits(training_texts, "ab", 1)
    )
    # Context "a" has 30 observations of 11 distinct bytes, 10 of them pruned. The empty context
    # has 12 distinct bytes and 40 observations after excluding "b".
    assert 2 ** (prefix_bits - rare_bits) == pytest.approx(
        (11 + 10) / 41 * (12 + 10) / 52 / 254
    )


@pytest.mark.parametrize("order, max_grams", [(3, 150), (6, 1)])
def test_scoring_uses_full_counts_when_trees_are_pruned(spark, order, max_grams):
    texts = ["l", "latwo worz", "züqi 漢 \x00 la", EXAMPLES[0][1], EXAMPLES[3][1]]
    pruned = LanguageModel.fit(make_labelled_df(spark, EXAMPLES), order, max_grams)
    docs = make_dirty_df(make_documents_df(spark, [None, "17", *texts]))
    rows = identify_language(docs, pruned).collect()

    expected = dict.fromkeys([None, "17"], ("und", 0.0, None))
    training_corpora = [
        [text for label, text in EXAMPLES if label == lang] for lang in SYLLABLES
    ]
    for text in texts:
        bits = np.array(
            [
                reference_surprisal_bits(corpus, text, order)
                for corpus in training_corpora
            ]
        )
        score = 1 / np.exp2(bits.min() - bits).sum()
        expected[text] = (
            list(SYLLABLES)[bits.argmin()],
            score,
            bits.min() / len(text.encode()),
        )
    assert len(rows) == docs.count()
    for row in rows:
        assert (row.lang_pred, row.score, row.bits_per_byte) == pytest.approx(
            expected[row.text]
        )


def test_pruned_model_filters_out_all_documents_without_letters(spark):
    pruned = LanguageModel.fit(make_labelled_df(spark, EXAMPLES), order=0, max_grams=1)
    docs = make_documents_df(spark, [None, "17"])
    filtered = filter_identified_documents(docs, pruned)
    assert filtered.columns == docs.columns and filtered.count() == 0


def test_dirty_input_gets_one_prediction_per_row(spark, model):
    mixed_language_text = EXAMPLES[0][1] * 20 + EXAMPLES[2][1] * 60
    docs = make_dirty_df(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, mixed_language_text])
    )
    result = identify_language(docs, model)
    assert list(model.trees) == ["aa", "bb"]
    assert_same_table(
        result.drop("lang_pred", "score", "bits_per_byte"), docs.drop("score")
    )
    predictions = {
        row.text: (row.lang_pred, round(row.score, 2)) for row in result.collect()
    }
    assert {predictions[text] for text in (None, "", "1234 !!! ...", "\n" * 5000)} == {
        ("und", 0)
    }
    assert (predictions["two  words"], predictions[mixed_language_text]) == (
        ("aa", 1),
        ("bb", 1),
    )
    assert identify_language(docs.limit(0), model).count() == 0


def test_unknown_languages_are_filtered_out(spark, model):
    docs = make_dirty_df(
        make_documents_df(
            spark, ["latwo on words", "qizü fjuu", "漢字仮名交じり", "17", None]
        )
    )
    is_known_language = F.col("text").isin("latwo on words", "qizü fjuu")
    assert_same_table(
        filter_identified_documents(docs, model), docs.where(is_known_language)
    )


def test_tied_prediction_resolves_alphabetically_and_is_filtered_out(spark):
    tied_model = LanguageModel.fit(
        make_labelled_df(spark, [("zz", "same"), ("yy", "same")])
    )
    docs = make_documents_df(spark, ["same"])
    assert_same_rows(
        identify_language(docs, tied_model).select("lang_pred", "score"), [("yy", 0.5)]
    )
    assert filter_identified_documents(docs, tied_model).count() == 0


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = LanguageModel.fit(make_labelled_df(spark, []))
    docs = make_documents_df(spark, ["word", "17"])
    assert_same_rows(
        identify_language(docs, empty_model).drop(*docs.columns),
        [("und", 0.0, None)] * 2,
    )
    assert_same_rows(filter_identified_documents(docs, empty_model), [(0, "word")])
