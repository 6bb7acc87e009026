import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from faresight.llm.language_id import identify, learn_languages, predict_languages
from faresight.llm.lattice import Lattice
from faresight.llm.lm_scoring import score_texts
from tests.llm.texts import ODD, documents, empty, lower_ascii, sentence

PIECES = [b"a", b"b", b" ", b" a", b"ab", b"ba", b" ab", b"c"]


def test_lattice_sums_over_all_segmentations():
    log_p = np.log(np.array([[0.1, 0.2], [0.2, 0.1], [0.1, 0.1], [0.1, 0.2], [0.2, 0.1], [0.1, 0.1], [0.1, 0.1], [0.1, 0.1]]))

    def total(text, column, uses=None):
        if not text:
            return 1.0
        return sum(math.exp(log_p[k, column]) * total(text[len(p) :], column) for k, p in enumerate(PIECES) if text.startswith(p))

    lattice, words = Lattice(PIECES), [b"ab", b"aba", b"c", b"bababa", b""]
    assert np.allclose(np.exp(lattice.forward(words, log_p)), [[total(b" " + w, c) for c in (0, 1)] for w in words])
    # each byte of " aba" and " ab" lies in exactly one piece of a segmentation
    expected = lattice.expected([b"aba", b"ab"], np.array([2.0, 1.0]), log_p[:, :1])
    assert np.isclose(sum(n * len(p) for n, p in zip(expected, PIECES, strict=True)), 2 * 4 + 3)


def test_language_on_held_out_documents(spark):
    rng = random.Random(5)
    texts = [sentence(rng, 40, "aeioulmn" if k % 2 else "kprstxyz") for k in range(120)]
    rows = [(k, t, "soft" if k % 2 else "hard") for k, t in enumerate(texts)] + [(200 + k, t, None) for k, t in enumerate(ODD)] + [(None, "12 34", "soft")]
    found = {r["doc_id"]: r for r in identify(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert len(found) == len(rows)
    for k in range(120):
        assert found[k]["held_out"] == (zlib.crc32(str(k).encode()) % 3 == 1)
        assert found[k]["lang_pred"] == ("soft" if k % 2 else "hard") and 0.5 <= found[k]["score"] <= 1
    assert [found[k]["lang_pred"] for k in (200, 201, 203, None)] == ["und"] * 4
    assert identify(empty(spark).withColumnRenamed("id", "lang")).count() == 0


def test_a_language_of_few_often_copied_texts_is_learnt(spark):
    rng = random.Random(12)
    soft = [sentence(rng, 40, "aeioulmn") for _ in range(3)]
    hard = [sentence(rng, 40, "kprstxyz") for _ in range(60)]
    labelled = spark.createDataFrame([(t, "soft") for t in soft * 400] + [(t, "hard") for t in hard], "text string, lang string")
    asked = documents(spark, [sentence(rng, 40, "aeioulmn") for _ in range(5)] + [sentence(rng, 40, "kprstxyz") for _ in range(5)])
    found = {r["doc_id"]: r["lang_pred"] for r in predict_languages(asked, learn_languages(labelled, sample=10)).collect()}
    assert found == {k: "soft" if k < 5 else "hard" for k in range(10)}


def test_word_model_equals_its_formula(spark):
    texts = ODD + [sentence(random.Random(k), 50, "abc") for k in range(30)]
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(t or "")), None] for t in texts]
    held = [zlib.crc32(str(k).encode()) % 5 == 1 for k in range(len(texts))]
    count = Counter(w for words, out in zip(tokens, held, strict=True) if not out for w in words)
    n, v = sum(count.values()), len(count)
    found = {r["doc_id"]: r for r in score_texts(documents(spark, texts)).collect()}
    for k, words in enumerate(tokens):
        r = found[k]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[k], len(words), sum(count[w] > 0 for w in words), n)
        assert math.isclose(r["base_score"], sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words), rel_tol=1e-9)
        assert r["score"] < 0 and math.isfinite(r["score"])
    assert score_texts(empty(spark)).count() == 0
