import numpy as np

from sonarch.llm.hyper_language import predict_language, train_languages
from sonarch.llm.quality_trees import FEATURES, MONOTONE, fit_trees, judge_quality, train_quality
from sonarch.llm.toxicity import offending_sentences, score_toxicity, train_toxicity

ODD = [(900, None, "a"), (901, "", "a"), (902, "12 !?", None)]


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(1)
    parts = {"a": ["the", "ing", "ou", "er"], "b": ["sch", "ei", "un", "gt"]}
    rows = [(k, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(20)), lang) for k in range(80) for lang in [("a", "b")[k % 2]]]
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in predict_language(docs, train_languages(docs.where("doc_id < 40"))).collect()}
    assert sum(found[k].lang_pred == lang for k, _, lang in rows[40:]) >= 39
    assert {(found[k].lang_pred, found[k].score) for k, _, _ in ODD} == {("und", 0.0)}
    assert predict_language(docs.limit(0), train_languages(docs.limit(0))).count() == 0


def test_trees_never_rise_with_a_monotone_feature():
    rng = np.random.default_rng(2)
    x = rng.random((600, 3))
    trees = fit_trees(x, (x[:, 0] + 0.3 * np.sin(20 * x[:, 1]) > 0.5).astype(float), monotone=(1,))
    assert np.mean((trees.score(x) > 0.5) == (x[:, 0] + 0.3 * np.sin(20 * x[:, 1]) > 0.5)) > 0.8
    grid = np.repeat(rng.random((50, 3))[:, None], 40, 1)
    grid[:, :, 1] = np.linspace(0, 1, 40)
    assert (np.diff(trees.score(grid.reshape(-1, 3)).reshape(50, 40), axis=1) <= 1e-12).all()


def test_quality_counts_and_verdict(spark, prose):
    rows = [(k, prose(60) if k % 3 else " ".join(w + "$$$" for w in prose(60).split())) for k in range(120)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "a b c d e f a b c d e\na\n\na\n#|é"), (902, "x " * 30)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(60)], "doc_id long, quality int")
    found = {r.doc_id: r for r in judge_quality(docs, train_quality(docs, labels)).collect()}
    assert all(found[k].kept == (k % 3 > 0) for k in range(120))
    assert tuple(found[901])[1:7] == (14, 16, 2, 1, 10, True)
    assert tuple(found[900])[1:8] == (0, 0, 0, 0, 0, True, False) and found[902].n_repeat_words == 30 and not found[902].kept
    assert set(MONOTONE) <= set(FEATURES)


def test_toxic_sentence_is_found(spark, prose):
    # "grumblefoot" stands for an insult; it is made up for this test
    rows = [(k, f"{prose(12)}. {prose(4)} {'grumblefoot' if k % 4 == 0 else 'kan'} {prose(3)}. {prose(9)}") for k in range(200)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(120)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    score = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert all((score[k] >= 0.3) == (k % 4 == 0) for k in range(200)) and 0 <= score[900] == score[901] < 0.3
    found = offending_sentences(docs, model).collect()
    assert {r.doc_id for r in found} == set(range(0, 200, 4)) and all("grumblefoot" in r.sentence for r in found)
