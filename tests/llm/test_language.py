"""Languages whose words hardly repeat. All texts are made up for the tests."""

from __future__ import annotations

from tripgrid.llm.language import learn_languages, predict_languages, without_unknown_language


def test_languages_without_repeated_words_are_known(spark):
    english = [("en", f"the cat and the dog went to the house number {k} and slept") for k in range(30)]
    rare = [("zh", "今天天气很好我们去公园散步"), ("ja", "わたしはきのうともだちとえいがをみました"), ("cy", "mae'r tywydd yn braf heddiw")]
    # So many copies of one text count once.
    copies = [("th", "วันนี้อากาศดีมาก")] * 5000
    model = learn_languages(spark.createDataFrame(english + rare + copies, "lang string, text string"))
    assert model.languages == ["cy", "en", "ja", "th", "zh"]
    docs = [(1, "我们今天去公园"), (2, "ともだちとえいがをみました"), (3, "อากาศดี"), (4, "tywydd braf"), (5, "the dog slept and the cat went to a houseboat")]
    found = predict_languages(spark.createDataFrame(docs, "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "zh", 2: "ja", 3: "th", 4: "cy", 5: "en"}


def test_texts_without_letters_go_without_labels_too(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "12 !?", None), (3, "é", None), (4, "a1", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in without_unknown_language(docs).collect()) == [3, 4]
