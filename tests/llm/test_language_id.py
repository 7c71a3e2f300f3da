import pytest

from shoptide.llm.language_id import identify_languages, train_language_model
from shoptide.llm.reports import document_languages
from shoptide.sources.tables import load_with_inferred_schema
from tests.llm.corpus import collect_by_doc_id, make_documents, documents_from_texts

EXAMPLES = [
    (1, "the children were thinking and walking through the town", "en"),
    (2, "die Kinder lesen die Zeitung in der schönen Wohnung", "de"),
    (3, "дети читают газету в красивом доме", "ru"),
    (4, "the the the", None),
    (5, None, "xx"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_documents(spark, EXAMPLES))


def test_predicts_from_known_words_and_backs_off_to_ngrams_for_unseen_words(
    spark, model
):
    expected = {
        "THE town": "en",
        "die Kinder": "de",
        "Leitung": "de",
        "talking": "en",
        "ГАЗЕТЫ": "ru",
        "ö": "de",
    }
    results = collect_by_doc_id(
        identify_languages(documents_from_texts(spark, list(expected)), model)
    ).values()
    assert model.languages == ("de", "en", "ru")
    assert {row["text"]: row["lang_pred"] for row in results} == expected


def test_texts_without_letters_are_undetermined_and_unknown_scripts_tie(spark, model):
    results = collect_by_doc_id(
        identify_languages(
            documents_from_texts(spark, [None, "", "12 — € 😀 ́", "学校"]), model
        )
    )
    assert [(row["lang_pred"], row["score"]) for row in results.values()] == [
        ("und", 0)
    ] * 3 + [("de", 1 / 3)]


def test_held_out_accuracy(spark, medium_tables):
    labels_df = load_with_inferred_schema(spark, medium_tables, "documents").select(
        "doc_id", "lang"
    )
    held_out = (
        document_languages(spark, medium_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        sum(row.lang == row.lang_pred for row in held_out) >= 0.98 * len(held_out) > 0
    )
