import random

from pyspark.sql import functions as F

from voxelmill.llm.language import fit_language_model, language_column

# Invented vocabularies of two made-up languages.
ONE = "the sun and water with over ships morning under hill".split()
TWO = "der und wasser mit über schiffe morgen unter hügel sonne".split()


def texts_of(words, n, seed):
    pick = random.Random(seed)
    return [" ".join(pick.choices(words, k=pick.randint(3, 40))) for _ in range(n)]


def predict(docs, model):
    return {r.doc_id: r.found for r in docs.select("doc_id", language_column(model)("text").alias("found")).collect()}


def test_held_out_texts_and_unseen_words(make_docs, odd_texts):
    train = [(i, t, "one", "s") for i, t in enumerate(texts_of(ONE, 80, 1))] + [(100 + i, t, "two", "s") for i, t in enumerate(texts_of(TWO, 80, 2))]
    model = fit_language_model(make_docs(train + [(900, None, "one", "s"), (901, "sun", None, None)]))
    assert model.languages == ["one", "two"]
    held_out = texts_of(ONE, 50, 3) + texts_of(TWO, 50, 4) + ["SHIPWATERS MORNINGS", "wasserschiff hügeln"]
    found = predict(make_docs(list(enumerate(held_out))), model)
    assert [found[i].lang_pred for i in range(102)] == ["one"] * 50 + ["two"] * 50 + ["one", "two"]
    assert all(0.5 < row.score <= 1 for row in found.values())
    odd = predict(make_docs(list(enumerate(odd_texts + ["12 345 ²", "x²y"]))), model)
    assert [i for i, row in odd.items() if row.lang_pred == "und"] == [0, 1, 2, 9]
    assert all(0 <= row.score <= 1 for row in odd.values())


def test_without_labels_nothing_is_determined(make_docs):
    docs = make_docs([(1, "sun", None, None), (2, None, "one", None)])
    assert predict(docs, fit_language_model(docs.filter("doc_id = 1")))[1].lang_pred == "und"
    assert fit_language_model(docs.filter(F.lit(False))).languages == []
    assert predict(docs, fit_language_model(docs))[1].lang_pred == "one"
