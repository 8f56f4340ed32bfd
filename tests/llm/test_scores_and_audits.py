"""Whitening, filter audit and toxicity against plain versions. All vectors, texts and labels are made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tillroll.llm.filter_audit import audit_filters, merged_sizes
from tillroll.llm.toxicity import score_toxicity, subwords, train
from tillroll.llm.whitening import leading_directions, whiten

VECTORS = "vec_id long, embedding array<float>, component string, id int, n long"


def _checked(spark, vectors, width, components=3):
    """Compare the whitened rows of ``vectors`` with numpy's eigenvectors of the distinct whole-number vectors."""
    rows = [(k, vector, "x", 1, 2) for k, vector in enumerate(vectors)]
    got = whiten(spark.createDataFrame(rows, VECTORS), components=components).collect()
    fine = [k for k, v in enumerate(vectors) if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    whole = {k: [int(np.floor(256 * float(np.float32(c)))) for c in vectors[k]] + [0] * (width - len(vectors[k])) for k in fine}
    fitted = np.unique(np.array(list(whole.values())), axis=0)
    n, sums, mean = len(fitted), fitted.sum(axis=0), fitted.mean(axis=0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True).reshape(width, width))
    values, directions = values[::-1], directions[:, ::-1]
    assert Counter((r.vec_id, r.component) for r in got) == Counter((k, c + 1) for k in fine for c in range(min(components, width)))
    signs = {}
    for row in got:
        x, k = np.array(whole[row.vec_id]), row.component - 1
        assert (row.n, row.deviation) == (n, sum(int(d) ** 2 for d in n * x - sums))
        assert row.identity_error < 1e-9 and row.explained == pytest.approx(values[k] / values.sum(), abs=1e-9)
        expected = (x - mean) @ directions[:, k] / np.sqrt(values[k]) if values[k] > 1e-9 else 0.0
        if abs(expected) > 1e-6:
            assert signs.setdefault(k, np.sign(expected * row.whitened)) == np.sign(expected * row.whitened)
        assert abs(row.whitened) == pytest.approx(abs(expected), abs=1e-7)


def test_whitening_equals_the_eigenvectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((300, 30)) * np.linspace(0.1, 1, 30)).tolist()
    odd = [None, [None] + [0.0] * 29, [float("nan")] * 30, [float("inf")] * 30]
    _checked(spark, vectors + vectors[:40] + [vectors[7]] * 200 + odd, 30)


def test_whitening_of_few_and_short_vectors(spark):
    _checked(spark, [[0.5, 1.0], [-0.0, 2.0], [1.0, -3.0], [2.5, 0.25]], 2)
    _checked(spark, [[0.0, 1.0], [0.0, 3.0], [0.0, 4.0]], 2)
    assert whiten(spark.createDataFrame([], VECTORS)).count() == 0
    alone = whiten(spark.createDataFrame([(None, [1.0, 2.0], "x", 1, 1), (4, [], "x", 1, 1)], VECTORS).limit(1)).collect()
    assert [(r.vec_id, r.whitened, r.explained, r.deviation) for r in alone] == [(None, 0.0, 0.0, 0)] * 2


@pytest.mark.parametrize("values", [[5.0] * 40, [9.0, 8.0] + [1.0] * 38, list(np.geomspace(1e9, 1e-3, 40)), [0.0] * 40])
def test_leading_directions_of_hard_spectra(values):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((40, 40)))[0]
    matrix = turn * values @ turn.T
    found, basis, image = leading_directions(lambda q: matrix @ q, 40, 3)
    assert found == pytest.approx(values[:3], rel=1e-9)
    assert np.abs(basis.T @ basis - np.eye(3)).max() < 1e-12
    assert np.abs(matrix @ basis - basis * found).max() <= 1e-11 * max(values[0], 1)


def test_merged_lists_count_every_combination():
    rng = random.Random(4)
    for _ in range(200):
        lists = [sorted(rng.sample(range(60), rng.choice((0, 1, 5, 40)))) for _ in range(4)]
        expected = Counter(sum(1 << k for k in range(4) if x in lists[k]) for x in range(60) if any(x in row for row in lists))
        assert {mask: size for mask, size in enumerate(merged_sizes(lists)) if size} == expected


def _texts():
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 7)))
    texts = [" ".join(word() for _ in range(rng.choice((20, 199, 200, 400)))) for _ in range(30)]
    texts += [texts[0].upper(), "a b " * 300, f"{texts[1]} 5 % & more", None, "", " \n", "é|ü", word() * 50_000]
    return texts + [texts[2]] * 20 + [texts[5]] * 2


def test_audit_equals_filtering_in_every_order(spark):
    rng = random.Random(8)
    docs = [(k, text, rng.choice(["a", "b", "", None]), "x", 1) for k, text in enumerate(_texts())]
    docs += [docs[3], (None, "no id", "a", None, None), (None, None, "c", None, None)]
    rng.shuffle(docs)
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for k in range(0, 60, 2)] + [(2, 1, 1), (None, 1, 1)]
    got = audit_filters(
        spark.createDataFrame(docs, "doc_id long, text string, source string, part string, row int").repartition(5),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    ).collect()

    smallest = {}
    for k, text, *_ in docs:
        if k is not None:
            smallest[text or ""] = min(k, smallest.get(text or "", k))
    parts = {}
    for k, text, source, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": k is not None and smallest[text] < k,
        }
        good, toxic = (any(row[0] == k and k is not None and row[i] == 1 for row in labels) for i in (1, 2))
        parts.setdefault(source or "", []).append((fails, good, toxic))
    expected = {}
    for part, rows in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if r[0][name]], [r for r in left if not r[0][name]]
                shapley[name] += len(gone)
                failing = [r for r in rows if r[0][name]]
                expected[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(sum(r[0].values()) == 1 for r in failing),
                    sum(r[1] for r in gone), sum(r[2] for r in gone),
                ]
        for order, step in [(o, s) for p, o, s in expected if p == part]:
            expected[part, order, step].append(shapley[order[step - 1]])
    assert len(got) == len(expected)
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == expected


def test_audit_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_subwords_cover_words_of_any_length():
    plain = lambda text: sum(max(0, len(w) + 3 - n) for w in re.findall("[a-z0-9]+", f" {text} ".lower()) for n in (3, 4, 5))
    for text in ("", "a", "One, two; THREE!", "x" * 3_000_000, "some words " * 200_000):
        pieces = subwords(text)
        assert abs(sum(len(buckets) for buckets, _ in pieces) - plain(text)) <= 12 * (len(text) >> 20)
        assert all(starts[0] == 0 and (np.diff(starts) > 0).all() for _, starts in pieces)


def _posts(n=400):
    """Made-up posts, of which a third hold an insult in a long clean text."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices(["ka", "lo", "mi", "ter", "un", "so"], k=rng.randint(1, 4)))
    posts = []
    for k in range(n):
        words = [word() for _ in range(rng.randint(5, 300))]
        if k % 3 == 0:
            words[rng.randrange(len(words))] = rng.choice(["blockhead", "numbskull", "dimwit"])
        posts.append((" ".join(words), k % 3 == 0))
    return posts


def test_toxicity_finds_misspelt_insults():
    model = train(*map(list, zip(*_posts())))
    assert min(model.score(f"kalo miter {word} unso lo") for word in ("blockhaed", "nummbskull", "dimwits", "BLOCKHEAD!")) > 0.5
    assert max(model.score(text) for text in (None, "", "?!", "kalo miter lo unso lo", "mi " * 100_000)) < 0.5


def test_toxicity_scores_of_held_out_documents(spark):
    posts = _posts(900)
    docs = [(k, text, "en", "a", 0.3) for k, (text, _) in enumerate(posts)] + [(None, None, None, None, None), (5, "", None, None, None)]
    labels = spark.createDataFrame([(k, int(toxic)) for k, (_, toxic) in enumerate(posts)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    schema = "doc_id long, text string, lang string, id string, score double"
    rows = score_toxicity(spark.createDataFrame(docs, schema), labels).collect()
    assert Counter(r.doc_id for r in rows) == Counter(row[0] for row in docs)
    held = [r for r in rows if r.held_out]
    assert 100 < len(held) < 260 and all(r.predicted == (r.score >= 0.5) for r in rows)
    assert np.mean([r.predicted == posts[r.doc_id][1] for r in held]) > 0.95
    assert score_toxicity(spark.createDataFrame([], schema), labels).count() == 0
    assert {r.predicted for r in score_toxicity(spark.createDataFrame(docs[:5], schema), labels.limit(0)).collect()} == {0}
