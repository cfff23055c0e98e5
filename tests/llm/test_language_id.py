"""Language identification: exact gradients, held-out accuracy on invented languages, odd rows."""

from __future__ import annotations

import random

import numpy as np

from meridian.llm.language_id import LanguageModel, held_out, identify, learned, softmax, with_known_language

# Two invented languages that share letters but not syllables.
SYLLABLES = {"aa": ["ka", "mo", "tir", "é", "lu"], "bb": ["ak", "om", "rit", "ü", "ul"]}


def invented(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_backpropagation_matches_numeric_gradients():
    rng = np.random.default_rng(0)
    model = LanguageModel.fresh(["a", "b", "c"], hidden=4)
    for part in (model.forward, model.backward, model):
        for name, value in vars(part).items():
            if isinstance(value, np.ndarray):
                setattr(part, name, value.astype(float))
    data, label = rng.integers(0, 5, (6, 3)).astype(np.uint8), np.array([0, 1, 2])

    def loss():
        ahead = np.stack(list(model.forward.states(data)))
        behind = np.stack(list(model.backward.states(data[::-1])))[::-1]
        shares = softmax(np.concatenate([ahead, behind], 2) @ model.out + model.bias)
        return -np.log(shares[:, np.arange(3), label]).mean()

    for weight, gradient in zip(model.weights(), model.gradients(data, label), strict=True):
        for _ in range(4):
            at = tuple(rng.integers(0, min(n, 5)) for n in weight.shape)
            kept = weight[at]
            weight[at] = kept + 1e-3
            above = loss()
            weight[at] = kept - 1e-3
            numeric = (above - loss()) / 2e-3
            weight[at] = kept
            assert abs(numeric - gradient[at]) < 1e-4


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, invented(rng, lang, rng.randint(3, 60)), lang, 1.0) for i in range(600) for lang in [rng.choice("ab") * 2]]
    rows += [(900, None, "aa", 1.0), (901, "", None, 1.0), (902, "12 + 3!", "bb", 1.0), (None, invented(rng, "aa", 5000), None, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double").repartition(3)
    found = identify(docs.withColumn("held", held_out(docs.doc_id)), learned(docs)).collect()
    tested = [r for r in found if r.held and r.lang and r.lang_pred != "und"]
    assert len(tested) > 80 and np.mean([r.lang == r.lang_pred for r in tested]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {900, 901, 902}
    kept = with_known_language(docs)
    assert kept.columns == docs.columns and kept.count() >= 0.98 * (len(rows) - 3)


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in identify(docs, learned(docs)).collect()] == ["und"]
    assert with_known_language(docs.limit(0)).count() == 0
