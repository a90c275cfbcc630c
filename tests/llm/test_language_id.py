"""Training on long texts, and corpora without labels."""

import random

import corpus_pipeline
from farebox.llm import language_id

WORDS = {"en": "the of and that with from have this", "de": "der die und nicht mit ein sich auch"}


def text(lang, size):
    return " ".join(random.choices(WORDS[lang].split(), k=size))


def test_a_language_of_long_texts_is_learned(spark):
    random.seed(2)
    rows = [(i, text("en", 60), "en") for i in range(30)]
    # Letters are rare in some of the long texts.
    rows += [(i, text("de", 9000), "de") for i in range(30, 50)]
    rows += [(i, "1234567890 " * 5000 + text("de", 60), "de") for i in range(50, 60)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en"]
    assert model.predict([text("de", 80), text("en", 80)])[0] == ["de", "en"]


def test_excerpts_are_bounded_and_spread(spark):
    long = "".join(chr(0x4E00 + i // 10) for i in range(50_000))
    frame = spark.createDataFrame([(1, long), (2, "1, 2 and 3")], "key long, text string")
    found = dict(frame.select("key", language_id.excerpt(frame["text"], frame["key"])).collect())
    pieces = found[1].split(" ")
    assert [len(piece) for piece in pieces] == [2000] * 10 and found[2] == "1, 2 and 3"
    assert all(piece in long[5000 * n:5000 * (n + 1)] for n, piece in enumerate(pieces))


def test_documents_stay_where_no_language_was_learned(spark):
    rows = [(1, "some text", None), (2, "12 %", None), (3, None, None), (4, "noch einer", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, documents, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_texts_without_a_letter_have_no_language():
    random.seed(3)
    texts = [text(lang, 60) for lang in ("de", "en") for _ in range(20)]
    model = language_id.fit(texts, ["de"] * 20 + ["en"] * 20)
    # Made-up texts of digits, and of accents without a letter below them.
    names, scores = model.predict([None, "", "12 %", "\u0301\u0302 \u0e31", "\u0301 der die und nicht"])
    assert names == ["und"] * 4 + ["de"] and scores[:4] == [0.0] * 4
