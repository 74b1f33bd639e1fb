import random

import duckdb
import numpy as np
import pytest

from ridelens.llm import lexical, quality, whitening


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, rank string")


def test_ranked_search_equals_scoring_every_document(spark):
    draw = random.Random(5)
    words = [f"{c}{k}" for k in range(40) for c in ("ab", "Zé", "9x")]
    rows = [(k, " ".join(draw.choices(words, k=draw.randrange(1, 60))), "x") for k in range(700)]
    rows += [(k, rows[k % 9][1].upper(), None) for k in range(700, 900)]  # groups of copies, for equal scores
    rows += [(900, None, "x"), (901, "", "x"), (902, " .. \n", "x"), (900, "ab1 ab2 '", "x"), (None, "ab1", "x"), (903, "ab3 " * 300_000, "x")]
    asked = [(k, " ".join(draw.choices(words, k=12))) for k in range(20)] + [(3, "ab1"), (3, "ab1"), (30, None), (31, "nowhere"), (32, "")]
    docs, queries = documents(spark, rows), spark.createDataFrame(asked, "item_id long, text string")
    found = [tuple(r) for r in lexical.ranked_search(docs.repartition(3), queries).collect()]
    con = duckdb.connect()
    con.register("documents", docs.toPandas().astype({"doc_id": "Int64"}))
    con.register("benchmark", queries.toPandas())
    assert sorted(found) == sorted(con.execute(lexical.BENCHMARK_MATCHES_SQL).fetchall())
    assert len(found) == 20 * 50
    assert lexical.ranked_search(docs.limit(0), queries).count() == 0
    assert lexical.ranked_search(docs, queries.limit(0)).count() == 0


def test_queries_are_split_into_blocks(spark, monkeypatch):
    docs = documents(spark, [(k, f"w{k % 7} w{k % 5}", "") for k in range(50)])
    queries = spark.createDataFrame([(k, f"w{k} w{k + 1}") for k in range(6)], "item_id long, text string")
    whole = sorted(lexical.ranked_search(docs, queries, 5).collect())
    monkeypatch.setattr(lexical, "BLOCK_TERMS", 3)
    assert len(list(lexical.query_blocks(queries))) > 2
    assert sorted(lexical.ranked_search(docs, queries, 5).collect()) == whole


def test_no_ball_holds_a_higher_product_than_it_says():
    draw = np.random.default_rng(1)
    points = draw.integers(0, 1_000_000, (500, 30)) * (draw.random((500, 30)) < 0.2) * 1.0
    points[100:200] = points[7]
    asked = draw.random((40, 30))
    tree = lexical.BallTree(points, 16)
    assert sorted(tree.order) == list(range(500))
    highest = tree.highest(asked)
    for (begin, end), bound in zip(tree.runs, highest, strict=True):
        assert ((points[tree.order[begin:end]] @ asked.T).max(axis=0) <= bound).all()


def test_whitened_vectors_match_a_dense_decomposition(spark):
    draw = np.random.default_rng(3)
    turn = np.linalg.qr(draw.normal(size=(70, 70)))[0]
    data = (draw.normal(size=(900, 70)) * np.linspace(6, 1, 70)) @ turn
    rows = [(k, [float(x) for x in v], k) for k, v in enumerate(data)] + [(0, [float(x) for x in data[0]], 0)]
    odd = [(-1, None, 1), (-2, [], 1), (-3, [float("nan")] * 70, 1), (-4, [1.0] * 69 + [None], 1), (-5, [1.0, 2.0], 1), (-6, [1e300] * 70, 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n long")
    found = whitening.whitened(vectors.repartition(4), 10).toPandas()
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, turn = np.linalg.eigh(np.cov((x - sums / n).T, bias=True))
    expected = (x - sums / n) @ turn[:, ::-1][:, :10] / np.sqrt(values[::-1][:10])
    assert len(found) == 10 * n and (found.n == n).all() and found.identity_error.max() < 1e-9
    one = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((one * expected[:-1]).sum(axis=0))
    assert np.abs(one * signs - expected[:-1]).max() < 1e-8
    assert found.groupby("component").explained.first().to_numpy() == pytest.approx(values[::-1][:10] / values.sum(), rel=1e-10)
    deviation = dict(zip(found.vec_id, found.deviation, strict=True))
    assert all(deviation[k] == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[k], sums, strict=True)) for k in range(20))


def test_whitening_of_few_or_equal_vectors(spark):
    def count(rows):
        return whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count()

    assert count([]) == 0
    assert count([(1, [1.0, 2.0])]) == 0
    assert count([(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == 0
    assert count([(1, [1.0, 2.0]), (2, [3.0, 2.0]), (3, [3.0, 2.0])]) == 3


def made_up_texts(count: int, poor: bool, seed: int) -> list[str]:
    """Texts made up for the test: sentences, or words with marks behind them, some behind a clean beginning."""
    draw = random.Random(seed)
    words = ["river", "stone", "walks", "under", "a", "the", "cloud", "étude", "seven"]
    texts = []
    for _ in range(count):
        text = " ".join(draw.choices(words, k=draw.randrange(5, 300)))
        if poor:
            text = text[: draw.randrange(0, 600)] + " " + "### ".join(draw.choices(words, k=draw.randrange(5, 300))) + "###"
        texts.append(text)
    return texts


def test_quality_of_held_out_texts(spark):
    good, poor = made_up_texts(260, False, 1), made_up_texts(260, True, 2)
    rows = [(k, t, "x") for k, t in enumerate(good + poor)]
    labels = spark.createDataFrame([(k, int(k < 260)) for k in range(520) if k % 4] + [(0, None)], "doc_id long, quality int")
    odd = [(1000, None, None), (1001, "", "x"), (1001, "", "x"), (1002, "river " * 200_000 + "stone### " * 60, "x")]
    docs = documents(spark, rows + odd)
    scored = quality.score_quality(docs.withColumnRenamed("rank", "score"), quality.fit_quality(docs, labels))
    scores = {r.doc_id: r.score for r in scored.collect()}
    held_out = [k for k in range(520) if k % 4 == 0]
    assert sum((scores[k] >= 0.5) == (k < 260) for k in held_out) >= 0.95 * len(held_out)
    assert scores[1000] == scores[1001] and all(0 <= s <= 1 for s in scores.values())
    assert scores[1002] < 0.5  # what makes it poor stands at the very end
    alike = quality.fit_quality(docs, labels.where("quality = 1"))
    assert alike.score(b"river") > 0.99
    assert quality.fit_quality(docs, labels.limit(0)).score(b"river") == 0.5
    assert quality.score_quality(docs.limit(0), alike).count() == 0


def test_slopes_match_small_changes_of_the_loss():
    network = quality.ByteNetwork(filters=4, hidden=3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    texts, poor = [b"some words and more " * 30, b"x", b"### ### ###" * 9], np.array([0.0, 0.0, 1.0])
    pairs = [quality.byte_pairs(t) for t in texts]

    def loss() -> float:
        network.__dict__.pop("ready", None)
        good = np.array([network.score(t) for t in texts])
        return -np.log(np.where(poor == 1, 1 - good, good)).mean()

    slopes = network.slopes(pairs, [len(t) for t in texts], poor, np.ones(3))
    for name in ("shift", "inner", "inner_shift", "outer", "outer_shift", "filters"):
        place = np.unravel_index(np.abs(slopes[name]).argmax(), slopes[name].shape)
        before = network.weights[name][place]
        network.weights[name][place] = before + 1e-5
        higher = loss()
        network.weights[name][place] = before - 1e-5
        change = (higher - loss()) / 2e-5
        network.weights[name][place] = before
        assert change == pytest.approx(slopes[name][place], rel=0.02, abs=1e-4)
