"""The recurrent language model against a computation word by word."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlayers.llm import recurrent_lm as lm


def word_by_word(weights: lm.Weights, text: np.ndarray) -> float:
    """Natural log probability of one text: a gated unit and two plain softmaxes, a word at a time."""
    w = {k: v.astype(np.float64) for k, v in weights.items()}
    hidden, classes = w["classes"].shape
    state, before, total = np.zeros(hidden), lm.END, 0.0
    for entry in text.tolist():
        read, own = w["inputs"][before], state @ w["state"]
        keep, use = (1 / (1 + np.exp(-(read[part] + own[part]))) for part in (slice(hidden), slice(hidden, 2 * hidden)))
        state = keep * state + (1 - keep) * np.tanh(read[2 * hidden:] + use * own[2 * hidden:])
        k, i = divmod(entry, classes)
        for logits, chosen in ((state @ w["classes"] + w["class_bias"], k), (state @ w["words"][k] + w["word_bias"][k], i)):
            total += logits[chosen] - np.log(np.exp(logits).sum())
        before = entry
    return total


@pytest.mark.parametrize("classes", [32, 45])
def test_scores_equal_a_walk_over_the_words(classes):
    rng = np.random.default_rng(classes)
    texts = [np.append(rng.zipf(1.3, n) % (classes ** 2 - 1) + 1, lm.END).astype(np.int16) for n in (0, 1, 15, 16, 17, 700, 40, 3)]
    counts = np.bincount(np.concatenate(texts), minlength=classes ** 2) + 0.1
    weights = lm.learn(lm.fresh_weights(counts), texts)
    assert np.allclose(lm.log_likelihoods(weights, texts), [word_by_word(weights, x) for x in texts], rtol=1e-4)
    again = lm.unpacked(lm.packed(weights), classes)
    assert all((again[k] == weights[k]).all() for k in weights)


def test_slopes_equal_small_differences():
    """One window of learning moves every kind of weight the way that makes its words more likely."""
    rng = np.random.default_rng(1)
    classes, texts = 32, [np.append(rng.integers(1, 1024, 15), lm.END).astype(np.int16)]
    weights = {k: v.astype(np.float64) for k, v in lm.fresh_weights(np.ones(classes ** 2)).items()}
    wanted = texts[0][:, None]
    before = np.vstack(([[lm.END]], wanted[:-1]))
    state = np.zeros((len(weights["state"]), 1))
    gradient = {k: np.zeros_like(v) for k, v in weights.items() if k != "inputs"}
    states, kept = lm.run_states(weights, before, state)
    slope = lm.predict(weights, lm._columns(states), wanted.reshape(-1), gradient)[1]
    read = lm._slopes(weights, before, kept, slope.reshape(len(state), *wanted.shape).transpose(1, 0, 2), gradient)
    full = np.zeros_like(weights["inputs"])
    full[read] = gradient["inputs"]
    gradient["inputs"] = full
    for name, slopes in gradient.items():
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        ends = []
        for step in (-1e-5, 1e-5):
            moved = weights | {name: weights[name].copy()}
            moved[name][at] += step
            ends.append(word_by_word(moved, texts[0]))
        assert slopes[at] == pytest.approx((ends[1] - ends[0]) / 2e-5, rel=1e-3), name


def test_the_vocabulary_grows_with_the_distinct_words():
    sizes = [lm.classes_for(kinds) for kinds in (0, 10_000, 400_000, 2_000_000, 10 ** 12)]
    assert sizes == sorted(sizes) and sizes[0] == lm.CLASSES[0] < sizes[2] < sizes[3] < sizes[-1] == lm.CLASSES[1]
    assert lm.CLASSES[1] ** 2 < 1 << 15


def test_nothing_to_score_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b a"), (1, "a b a"), (None, None)], "doc_id long, text string")
    assert lm.score_texts(docs.limit(0), F.lit(False)).count() == 0
    rows = lm.score_texts(docs, F.lit(True)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 0, 0), (4, 0, 0), (4, 0, 0)]
    assert all(np.isfinite(r.score) and r.score <= 0 for r in rows)


def test_a_long_text_is_scored_in_few_windows():
    entries = np.full((4000, 64), -1, np.int16)
    entries[:20] = entries[:, 0] = 2
    sizes = [wanted.shape for _, wanted in lm._windows(entries, 2000)]
    assert sum(steps for steps, _ in sizes) == 4000 and len(sizes) == 3


def test_large_logits():
    weights, texts = lm.fresh_weights(np.ones(1024)), [np.array([5, 900, 7, lm.END], np.int16)]
    want = lm.log_likelihoods(weights, texts)
    weights["word_bias"] += 200  # the same for all words, so it changes no probability
    assert lm.log_likelihoods(weights, texts) == pytest.approx(want, abs=1e-3)
