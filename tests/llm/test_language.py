import math
import re
from collections import Counter

import numpy as np
import pytest

from peerlens.llm import language
from peerlens.llm.language import LanguageModel, identify_languages, filter_by_language
from peerlens.runtime import create_small_df
from tests.helpers import to_pandas
from tests.llm.helpers import documents, random_text, with_conflicting_columns

LETTERS = {"aa": "abcdefgh", "bb": "defghéñk", "cc": "αβγδεζ"}
LABELLED = [
    (lang, random_text(i, 30, LETTERS[lang]))
    for i, lang in enumerate(["aa", *LETTERS] * 3)
]


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        make_labelled_df(spark, [*LABELLED, (None, "zzz"), ("dd", None)])
    )


def reference_buckets(text):
    buckets = Counter()
    for word in (f"\0{word}\0" for word in re.findall(r"[^\W\d_]+", text.lower())):
        ngrams = [
            word[i : i + n] for n in (1, 2, 3, 4) for i in range(len(word) - n + 1)
        ]
        for ngram in (ngram for ngram in ngrams if ngram != "\0"):
            hash_value = 0
            for character in ngram:
                hash_value = (hash_value ^ ord(character) + 1) * 0x9E3779B1 % 2**32
            buckets[hash_value >> 32 - language.BUCKET_BITS] += 1
    return buckets


def test_scores_match_naive_bayes_posteriors(spark, model):
    texts = ["De", "fed, HG 12 ed", "d-é", "gh\nα", "zq"]
    log_scores = np.zeros((len(texts), len(LETTERS)))
    for column, lang in enumerate(LETTERS):
        lang_texts = [text for label, text in LABELLED if label == lang]
        counts = reference_buckets(" ".join(lang_texts))
        total = counts.total() + 0.1 * language.N_BUCKETS
        for row, text in enumerate(texts):
            doc_counts = reference_buckets(text).items()
            log_likelihoods = (
                n * math.log((counts[bucket] + 0.1) / total) for bucket, n in doc_counts
            )
            log_scores[row, column] = math.log(len(lang_texts)) + sum(log_likelihoods)
    posteriors = np.exp(log_scores) / np.exp(log_scores).sum(axis=1, keepdims=True)
    predictions = to_pandas(
        identify_languages(documents(spark, texts), model), "doc_id"
    )
    assert predictions.lang_pred.tolist() == [
        list(LETTERS)[lang_index] for lang_index in posteriors.argmax(axis=1)
    ]
    np.testing.assert_allclose(predictions.score, posteriors.max(axis=1), rtol=1e-4)


def test_fit_counts_all_ngrams_of_long_text_across_blocks(spark):
    text = random_text(1, 40_000)
    fitted_model = LanguageModel.fit(make_labelled_df(spark, [("aa", text)]))
    counts = np.full(language.N_BUCKETS, 0.1)
    for bucket, n in reference_buckets(text).items():
        counts[bucket] += n
    np.testing.assert_allclose(
        np.exp(fitted_model.log_probabilities[0]), counts / counts.sum(), 1e-4
    )


@pytest.mark.parametrize(("wanted", "kept"), [({"aa", "cc", "und"}, [0, 2]), ((), [])])
def test_filter_keeps_only_requested_languages(spark, model, wanted, kept):
    docs = documents(
        spark, [*(random_text(7, 30, letters) for letters in LETTERS.values()), "12"]
    )
    assert (
        to_pandas(
            filter_by_language(docs, model, wanted=wanted), "doc_id"
        ).doc_id.tolist()
        == kept
    )


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    mixed_text = random_text(1, 5_000, LETTERS["aa"]) + random_text(
        2, 100_000, LETTERS["cc"]
    )
    docs = documents(
        spark,
        [None, "", "12 ,; 😀", mixed_text],
        (None, "abc cab"),
        (4, "éñ"),
        (4, "éñ"),
    )
    predictions = to_pandas(identify_languages(docs, model), "doc_id")
    assert predictions.lang_pred.tolist() == [
        "und",
        "und",
        "und",
        "cc",
        "bb",
        "bb",
        "aa",
    ]
    assert predictions.score[:3].tolist() == [0, 0, 0]
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {3: 1, 4: 2, None: 1}
    assert identify_languages(docs.limit(0), model).isEmpty()


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    tied_model = LanguageModel.fit(
        make_labelled_df(spark, [("zz", "same"), ("yy", "same")])
    )
    assert identify_languages(documents(spark, ["same"]), tied_model).collect() == [
        (0, "yy", 0.5)
    ]
    assert filter_by_language(documents(spark, ["same"]), tied_model).isEmpty()


def test_empty_model_drops_only_texts_without_letters(spark):
    empty_model = LanguageModel.fit(make_labelled_df(spark, []))
    docs = documents(spark, ["word", "12", None])
    assert {
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert [row.text for row in filter_by_language(docs, empty_model).collect()] == [
        "word"
    ]


def test_fit_respects_max_bytes_with_hundreds_of_languages(spark):
    alphabets = {
        f"l{n:03}": "".join(chr(0x4E00 + 5 * n + i) for i in range(5))
        for n in range(300)
    }
    rows = [
        (lang, random_text(lang, 40, letters)) for lang, letters in alphabets.items()
    ]
    fitted_model = LanguageModel.fit(make_labelled_df(spark, rows), max_bytes=2**24)
    assert fitted_model.log_probabilities.shape == (300, 2**13)
    docs = documents(
        spark, [random_text(0, 10, letters) for letters in alphabets.values()]
    )
    assert to_pandas(
        identify_languages(docs, fitted_model), "doc_id"
    ).lang_pred.tolist() == list(alphabets)
