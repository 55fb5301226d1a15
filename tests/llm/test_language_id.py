"""Language identification tests using synthetic languages generated from syllables."""

import math
import random
from collections import Counter
from dataclasses import replace

import pytest

from rinkcast.llm.language_id import FEATURE_BITS, LanguageModel
from tests.llm.corpus import documents, ids_and_texts, random_text
from tests.support import assert_rows

RNG = random.Random(7)

# "bb" is written in two scripts, so a single centroid cannot represent it.
STYLES = [
    ("aa", "ka lo mi ne su ta ri on"),
    ("bb", "sch ung ei ver ach en ü ta"),
    ("bb", "ка ло ми не су та ри он"),
    ("cc", "eau oi que é ment on le ri"),
]


def examples(count):
    return [
        (random_text(RNG, RNG.randint(8, 200), syllables), lang)
        for lang, syllables in STYLES * count
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "aa"),
        ("", "dd"),
        ("12", "dd"),
        ("unlabelled", None),
        *[("ka lo", "aa")] * 200,
    ]
    rows = [(None, *example) for example in examples(100) + edge_cases]
    return LanguageModel.fit(documents(spark, rows, lang=True), sample_per_language=60)


def test_held_out_texts_are_classified_correctly_and_accepted(spark, model):
    held_out = [*examples(40), (random_text(RNG, 200_000, STYLES[3][1]).upper(), "cc")]
    rows = [(doc_id, text, "wrong") for doc_id, (text, _) in enumerate(held_out)]
    predictions = (
        model.predict(documents(spark, rows, lang=True)).orderBy("doc_id").collect()
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert [row.lang_pred for row in predictions] == [lang for _, lang in held_out]
    assert all(0.3 < row.score <= 1 and not row.rejected for row in predictions)


def reference_cosine_scores(text, idf, centroids):
    normalized = " ".join(
        "".join(c if c.isalpha() else " " for c in text.lower()).split()
    )
    normalized, counts = f" {normalized} ", Counter()
    for size in (1, 2, 3):
        for ngram in (
            normalized[i : i + size] for i in range(len(normalized) - size + 1)
        ):
            ngram_hash = 1
            for char in ngram:
                ngram_hash = (ngram_hash + ord(char)) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 32 - FEATURE_BITS] += ngram != " "
    weights = {
        feature: (1 + math.log(n)) * idf[feature] for feature, n in counts.items() if n
    }
    norm = math.hypot(*weights.values())
    return sum(
        weight / norm * centroids[feature] for feature, weight in weights.items()
    )


def test_scores_match_reference_and_ties_resolve_to_first_language(spark, model):
    texts = [text for text, _ in examples(5)] + ["Ka, LO! 7 eau"]
    arrays = model.centroids.value
    docs = documents(spark, enumerate(texts))
    for row in model.predict(docs).collect():
        scores = reference_cosine_scores(
            texts[row.doc_id], arrays["idf"], arrays["centroids"]
        )
        assert row.score == pytest.approx(scores.max(), rel=1e-4)
        assert row.lang_pred == model.languages[arrays["languages"][scores.argmax()]]
    zero_centroids = spark.sparkContext.broadcast(
        arrays | {"centroids": 0 * arrays["centroids"]}
    )
    tied_df = replace(model, centroids=zero_centroids).predict(docs)
    assert {row.lang_pred for row in tied_df.collect()} == {"aa"}


def test_unknown_languages_and_texts_without_letters_are_rejected(spark, model):
    unknown_texts = [
        random_text(RNG, 100, syllables)
        for syllables in ("zy wq px dj fy ba", "中 文 字 語")
    ]
    known_rows = [(None, random_text(RNG, 50, STYLES[0][1]))] * 2
    docs = documents(
        spark, [*enumerate([None, "", "1 + 2 😀", *unknown_texts]), *known_rows]
    )
    predictions = {row.doc_id: row for row in model.predict(docs).collect()}
    assert [predictions[doc_id][1:] for doc_id in range(3)] == [("und", 0.0, True)] * 3
    assert all(
        predictions[n].rejected and predictions[n].lang_pred in model.languages
        for n in (3, 4)
    )
    assert_rows(ids_and_texts(model.drop_rejected(docs), docs), known_rows)
    assert model.predict(documents(spark, [])).collect() == []


def test_model_without_training_examples_rejects_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "text", None), (2, None, "aa")], lang=True)
    predictions = LanguageModel.fit(docs).predict(docs)
    assert_rows(predictions, [(1, "und", 0.0, False), (2, "und", 0.0, True)])


def test_fit_raises_when_centroids_exceed_broadcast_limit(spark):
    with pytest.raises(ValueError):
        LanguageModel.fit(
            documents(spark, [(n, "a", str(n)) for n in range(3)], lang=True), 512
        )
