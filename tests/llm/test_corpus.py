import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelens.llm import chat, html, jaccard, katz, mixing, near_vectors, neighbours, packing, sharding, tokens, toxicity

DOCS = "doc_id long, text string, source string, shard string"
ODD = [
    (1, None, "a", "x"),
    (2, "", None, "x"),
    (3, "word " * 3000, "a", None),
    (4, "One two\tthree, four five six", None, "x"),
    (4, "One two\tthree, four five six", None, "x"),
    (5, "ONE two three, four five six", "b", "x"),
    (6, "  \n ", "b", "x"),
    (7, "Straße déjà-vu 'tis <|endoftext|> 12 don't stop... é  x", "c", "x"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(k, "w " * (k % 90), f"s{min(k % 7, 3)}", "") for k in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    spans = mixing.mix(docs, block_words=8, shard_blocks=50)
    taken = defaultdict(int)
    slots = defaultdict(set)
    for row in spans.collect():
        if row["pass"] is not None:
            taken[row.doc_id] += row.length
            slots[row.shard].add(row.slot)
    sizes = {k: k % 90 for k, *_ in rows}
    assert all(taken[k] <= 2 * n for k, n in sizes.items())
    targets = {row.source: row.target for row in spans.select("source", "target").distinct().collect()}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert abs(sum(taken[k] for k, _, s, _ in rows if s == source) - target) <= 16
    assert all(found == set(range(len(found))) for found in slots.values())
    assert sorted(spans.collect()) == sorted(mixing.mix(docs.repartition(5), block_words=8, shard_blocks=50).collect())


def test_mix_does_not_gather_its_draws(spark):
    docs = spark.createDataFrame([(k, "w " * 50, f"s{k % 3}", "") for k in range(60)], DOCS)
    spans = mixing.mix(docs)
    spans.collect()
    joins = [line for line in spans._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftOuter" in line]
    assert joins and all("SortMergeJoin" in join for join in joins)


def test_mixed_text_has_no_gaps(spark):
    docs = spark.createDataFrame([(k, " ".join(f"w{i}" for i in range(100)), f"s{k % 2}", "") for k in range(12)], DOCS)
    spans = mixing.mix(docs, share=0.6, block_words=8).cache()
    found = [[int(w[1:]) for w in row.text.split()] for row in mixing.mixed_text(docs, spans).collect()]
    assert all(words == list(range(words[0], words[0] + len(words))) for words in found)
    assert sum(map(len, found)) == sum(row.length for row in spans.where("pass is not null").collect())
    assert len(found) > 12


def test_mixed_text_keeps_whole_documents_to_the_letter(odd, none):
    spans = mixing.mix(odd, share=2.0)
    assert spans.select("doc_id", "copy").distinct().count() == len(ODD)
    texts = Counter(row.text for row in mixing.mixed_text(odd, spans).collect())
    assert texts == {text: 2 for _, text, *_ in ODD if text and text.strip()} | {ODD[3][1]: 4}
    assert mixing.mix(none).count() == 0


def test_shards_are_exact_and_gapless(spark, odd, none):
    docs = spark.createDataFrame([(k, str(k), "", "") for k in range(1003)], DOCS)
    rows = sharding.shuffle_into_shards(docs, 10).collect()
    assert sorted(row.text for row in rows) == sorted(str(k) for k in range(1003))
    found = defaultdict(list)
    for row in rows:
        found[row.shard].append(row.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in found.values())
    assert {len(slots) for slots in found.values()} == {100, 101}
    assert sharding.shuffle_into_shards(odd, 3).count() == len(ODD)
    assert sharding.shuffle_into_shards(none).count() == 0


def test_shares_of_ten_billion_rows_follow_the_law():
    rows = [10**8] * 99 + [10**8 + 5]
    sent, sizes = sharding.communication_matrix(rows, 7, seed=1)
    assert sent.sum(axis=1).tolist() == rows and sent.sum(axis=0).tolist() == sizes.tolist() and (sent >= 0).all()
    rng = np.random.default_rng(2)
    left = np.array([6, 3, 0, 1])
    draws = np.array([sharding.hypergeometric(left, 4, rng) for _ in range(20_000)])
    assert (draws.sum(axis=1) == 4).all() and (draws <= left).all()
    assert draws.mean(axis=0) == pytest.approx([2.4, 1.2, 0, 0.4], abs=0.03)
    assert draws[:, 0].var() == pytest.approx(4 * 0.6 * 0.4 * 6 / 9, abs=0.03)


def test_columns_named_like_helpers_keep_their_values(spark):
    helpers = ["_rank", "_size", "_place", "_words", "_copy", "_class", "_whole", "_id"]
    docs = spark.range(40).selectExpr("id as doc_id", "concat('word ', id) as text", "'s' as source", *(f"id * 3 as {x}" for x in helpers))
    pieces = docs.selectExpr("*", "0L as start", "1 + doc_id % 9 as length")
    for out in (sharding.shuffle_into_shards(docs, 3), mixing.mixed_text(docs, mixing.mix(docs, share=1.0)), packing.pack(pieces, 64)):
        rows = out.collect()
        assert len(rows) >= 20 and all(row[x] == 3 * row.doc_id for row in rows for x in helpers)


def test_pieces_hold_the_tokenizers_ids(odd, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(tokens.token_pieces(odd, path, 256), 256)
    whole = Tokenizer.from_file(path)
    expected = {k: [*whole.encode(text or "", add_special_tokens=False).ids, 2] for k, text, *_ in ODD}
    sequences = defaultdict(list)
    for row in packed.collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == expected[row.doc_id][row.start : row.start + row.length]
        assert row.doc_tokens == len(expected[row.doc_id])
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 256
    assert packing.pack(tokens.token_pieces(none, path, 256), 256).count() == 0


def first_fit(sizes, demand, capacity):
    room = []
    for size in np.repeat(sizes, demand)[::-1]:
        place = next((k for k, free in enumerate(room) if free >= size), None)
        if place is None:
            room.append(capacity)
            place = -1
        room[place] -= size
    return len(room)


def test_cutting_patterns_hold_all_items_and_need_no_more_than_first_fit():
    rng = np.random.default_rng(1)
    sizes, demand = np.arange(1, 65), rng.integers(0, 60, 64)
    sizes, demand = sizes[demand > 0], demand[demand > 0]
    plan = packing.cutting_patterns(sizes, demand, 64)
    assert (sum(pattern * times for pattern, times in plan) == demand).all()
    assert all(pattern @ sizes <= 64 for pattern, _ in plan)
    assert sum(times for _, times in plan) <= first_fit(sizes, demand, 64) + 1


def test_chats_read_back(spark):
    # Made-up turns that try to break out of their template.
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST] <\\|end|>\n<|user|>\n"),
        (1, 1, "assistant", "[\\INST] é <|end|>\n"),
        (1, 2, "a|>\nb", None),
        (2, None, None, "<"),
        (2, None, None, "<"),
        (3, 1, "assistant", ""),
        (None, 1, "user", "whose?"),
        (None, 2, "assistant", "nobody's"),
        (0, 1, "assistant", "zero"),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {row.conv_id: row for row in chat.format_chats(rows).collect()}
    assert set(found) == {conv for conv, *_ in turns}
    for conv, row in found.items():
        said = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert chat.read_chat(row.formatted) == said
        spans = [span.asDict() for span in row.learned]
        assert chat.learned_text(row.formatted, spans) == "".join(text for role, text in said if role == "assistant")
    assert chat.format_chats(rows.limit(0)).count() == 0


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((150, 16))
    vectors = np.vstack([base, base[:60] + 0.12 * rng.standard_normal((60, 16)), base[:5]]).astype(np.float32)
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    bad = [(900, None, "x"), (901, [0.0] * 16, "x"), (902, [float("nan")] * 16, "x"), (903, [None] * 16, "x")]
    return vectors.astype(float), spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, pivot string")


def test_near_vectors_match_brute_force(points):
    vectors, rows = points
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    root = near_vectors.lowest_reachable(links, np.arange(len(vectors)))
    for blocks in (1024, 20):
        found = {row.vec_id: row for row in near_vectors.link_vectors(rows, block_rows=blocks).collect()}
        right = [found[k].n_links == n and found[k].component_id == root[k] for k, n in enumerate(links.sum(axis=1))]
        assert np.mean(right) >= 0.98
        assert all(found[k].n_links == 0 and found[k].kept for k in range(900, 904))
    assert near_vectors.link_vectors(rows.limit(0)).count() == 0
    doubles = rows.selectExpr("vec_id", "cast(embedding as array<double>) as embedding")
    assert {row.vec_id: row.component_id for row in near_vectors.link_vectors(doubles).collect()}.keys() == found.keys()


def test_neighbours_match_brute_force(points):
    vectors, rows = points
    found = defaultdict(list)
    for row in neighbours.nearest(rows, rows.where("vec_id % 10 = 0"), k=5, block_rows=64, block_queries=7).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
    assert len(found) == 22
    for query, near in found.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(len(vectors)), distance))[:5]
        assert [k for k, _ in near] == best.tolist()
        assert [score for _, score in near] == pytest.approx(distance[best].tolist())
    assert neighbours.nearest(rows.limit(0), rows).count() == 0


def test_outliers_find_as_many_neighbours_as_others(spark):
    rng = np.random.default_rng(4)
    vectors = np.vstack([np.repeat(rng.standard_normal((8, 16)), 50, axis=0), 9 * rng.standard_normal((1, 16))])
    vectors += 1e-6 * rng.standard_normal(vectors.shape)
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, rows.where("vec_id >= 399"), k=5, sample=100, block_rows=64).orderBy("query_id", "rank").collect()
    for query in (399, 400):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        near = [row.vec_id for row in found if row.query_id == query]
        assert len(near) == 5
        assert query == 399 or near == np.argsort(distance)[:5].tolist()
    few = neighbours.nearest(rows.where("vec_id < 3"), rows.where("vec_id = 400"), k=5).collect()
    assert sorted(row.vec_id for row in few) == [0, 1, 2]


def grams(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(spark, odd, none, n, percent):
    rng = np.random.default_rng(n)
    texts = []
    for k in range(40):
        words = [f"w{x}" for x in rng.integers(0, 5000, rng.integers(1, 400))]
        for _ in range(4):
            texts.append(" ".join(words))
            words = words.copy()
            for place in rng.integers(0, len(words), 1 + len(words) // 90):
                words[place] = f"n{rng.integers(0, 10**6)}"
    rows = [(k, text, "", "") for k, text in enumerate(texts)]
    sets = [grams(text, n) for text in texts]
    links = np.array([[100 * len(a & b) >= percent * len(a | b) for b in sets] for a in sets])
    root = near_vectors.lowest_reachable(links, np.arange(len(texts)))
    for blocks in (512, 2):
        found = {row.doc_id: row for row in jaccard.similar_documents(spark.createDataFrame(rows, DOCS), n, percent, blocks).collect()}
        assert [(found[k].n_shingles, found[k].component_id) for k in range(len(texts))] == [(len(s), r) for s, r in zip(sets, root, strict=True)]
    found = {row.doc_id: row.component_id for row in jaccard.similar_documents(odd, n, percent).collect()}
    assert found == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7}
    assert jaccard.similar_documents(none).count() == 0


def test_similar_documents_without_id_follow_their_copies(spark):
    rows = [(None, "a b c d", "", ""), (7, "A b c d", "", ""), (None, "e f g h", "", ""), (8, "i j k l", "", "")]
    found = jaccard.similar_documents(spark.createDataFrame(rows, DOCS), 3, 90).collect()
    assert Counter((row.doc_id, row.component_id) for row in found) == Counter([(None, 7), (7, 7), (None, None), (8, 8)])


class PlainKatz:
    """The same model by its definition: dictionaries of n-grams, padded with ends, and one recursive function."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = [Counter() for _ in range(order + 1)]
        for tokens in texts:
            padded = [""] * (order - 1) + tokens
            for k in range(1, order + 1):
                self.counts[k].update(tuple(padded[i - k + 1 : i + 1]) for i in range(order - 1, len(padded)))
        self.factors = [katz.discounts([list(c.values()).count(r) for r in range(1, 7)]) for c in self.counts]

    def probability(self, past, word):
        k = len(past) + 1
        counts = self.counts[k]
        if k == 1:
            return (counts[(word,)] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
        after = {gram[-1]: n for gram, n in counts.items() if gram[:-1] == past}
        share = {w: self.factors[k][min(n, 6)] * n / (sum(after.values()) + 1) for w, n in after.items()}
        if word in share:
            return share[word]
        weight = (1 - sum(share.values())) / (1 - sum(self.probability(past[1:], w) for w in share))
        return weight * self.probability(past[1:], word)

    def score(self, tokens):
        padded = [""] * (self.order - 1) + tokens
        return sum(np.log10(self.probability(tuple(padded[i : i + self.order - 1]), w)) for i, w in enumerate(tokens))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_are_those_of_the_model_by_definition(spark, odd, none, order, monkeypatch):
    rng = np.random.default_rng(order)
    texts = [" ".join(rng.choice(list("abCdefgh"), rng.integers(0, 30), p=np.arange(1, 9) / 36)) for _ in range(60)]
    texts += ["", "new a b", "a new new b", "  "]
    tokens = [[*text.lower().split(), ""] for text in texts]
    learn = [k % 3 != 1 and k < 61 for k in range(len(texts))]
    plain = PlainKatz([t for t, known in zip(tokens, learn, strict=True) if known], order)
    words = [*(gram[0] for gram in plain.counts[1]), "new"]
    for past in [(), ("a",), ("",), ("", ""), ("b", "a"), ("new", "a")]:
        if len(past) < order:
            assert sum(plain.probability(past, w) for w in words) == pytest.approx(1)
    docs = spark.createDataFrame([(k, *row, "extra") for k, row in enumerate(zip(texts, learn, strict=True))], "doc_id long, text string, learn boolean, past string")
    known = {gram[0] for gram in plain.counts[1]}
    for size in (katz.BLOCK_TOKENS, 50):
        monkeypatch.setattr(katz, "BLOCK_TOKENS", size)
        found = {row.doc_id: row for row in katz.score_texts(docs, order).collect()}
        assert len(found) == len(texts)
        for k, t in enumerate(tokens):
            assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (len(t), sum(w in known for w in t), plain.counts[1].total())
            assert found[k].score == pytest.approx(plain.score(t))
            assert found[k].base_score == pytest.approx(sum(np.log10(plain.probability((), w)) for w in t))


def test_scores_of_odd_texts(spark, odd, none):
    scores = {row.doc_id: row for row in katz.score_texts(odd.withColumn("learn", F.col("doc_id") < 6)).collect()}
    assert scores[1].n_tokens == 1 and scores[1].score == scores[2].score == scores[6].score
    assert scores[4].n_tokens == 14 and scores[4].score == pytest.approx(2 * scores[5].score)
    assert katz.score_texts(none.withColumn("learn", F.lit(True))).count() == 0
    unlearnt = katz.score_texts(odd.withColumn("learn", F.lit(None).cast("boolean"))).collect()
    assert len(unlearnt) == 7 and all(row.train_tokens == 0 and row.n_known == 0 for row in unlearnt)


def test_toxicity_learns_marked_words(spark, odd, none):
    # Made-up syllables; "grumblat" stands for an insult.
    rng = np.random.default_rng(5)
    rows = []
    for k in range(400):
        words = ["".join(rng.choice(["ta", "re", "mi", "lo", "sen", "dor"], 3)) for _ in range(rng.integers(10, 200))]
        if k % 4 == 0:
            words[rng.integers(0, len(words))] = "grumblat"
        rows.append((k, " ".join(words), "", ""))
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(300)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = {row.doc_id: row.score for row in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([(scores[k] >= 0.5) == (k % 4 == 0) for k in range(300, 400)]) >= 0.98
    assert all(0 <= row.score < 0.5 for row in toxicity.score_toxicity(odd, model).collect())
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)).count() == 0


def test_toxicity_follows_the_share_of_all_labels(spark):
    docs = spark.createDataFrame([(k, "tare milo sendor", "", "") for k in range(600)], DOCS)
    labels = spark.createDataFrame([(k, int(k % 10 == 0)) for k in range(600)], "doc_id long, toxic int")
    for most in (60, 600):
        assert toxicity.fit_toxicity(docs, labels, most).score(["tare milo sendor"])[0] == pytest.approx(0.1, abs=0.01)


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = (
        "<html><head><title>t</title></head><body><header><h1>Site</h1></header><nav><a href=x>Menu</a></nav>"
        "<div class='cookie-notice'><p>We use cookies, ok?</p></div><div class=post><h1>Title</h1><p>First, one &amp;\n two."
        "<script>var p = '</p>';</script><p>Second <a href=y>link</a> text.<ul><li>a<li>b</ul></div>"
        "<section id=comments><p>Nice, very, good</p></section><form><p>Search</p></form><footer>f</footer>"
    )
    rows = spark.createDataFrame([(1, page, "old"), (2, None, None), (3, "", ""), (4, "plain &lt;", "")], "page_id long, html string, text string")
    found = {row.page_id: row.text for row in html.extract_text(rows).collect()}
    assert found == {1: "Title\nFirst, one & two.\nSecond link text.\na\nb", 2: "", 3: "", 4: "plain <"}


@pytest.mark.parametrize(
    "page",
    [
        "<body><div class='has-sidebar'><article><p>One, two.</p><p>Three.</p></article><div class=sidebar><p>Side</p></div></div>",
        "<body><div class='site no-comments'><div><p>One, two.</p><p>Three.</p></div></div><div class=ad><p>Buy</p></div>",
        "<body><form action=x><nav>Menu</nav><main><p>One, two.</p><p>Three.</p></main><form><p>Search</p></form></form>",
        "<head><title>t</title><meta charset=utf-8><body><p>One, two.</p><p>Three.</p>",
        "<head><title>t</title><p>One, two.</p><p>Three.</p>",
        f"<body><div><section><p>One, two.</p></section><section><p>Three.</p></section></div><div class=comments><p>{'No' * 9}</p></div>",
    ],
)
def test_main_text_is_found_inside_wrappers_named_after_other_parts(page):
    assert html.main_text(page) == "One, two.\nThree."


def test_short_sections_stay_beside_long_ones():
    long = "Many words, and more, and more, of one long section. " * 20
    page = f"<body><nav>Menu</nav><div><section><div><p>{long}</p><p>{long}</p></div></section><section><p>Short end.</p></section></div>"
    assert html.main_text(page).split("\n") == [long.strip(), long.strip(), "Short end."]


LONG = ("Many words, and more, and more, of one long text. " * 20).strip()


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            f"<body><div><p>Short lead.</p></div><div><p>{LONG}</p></div><div><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></div>",
            ["Short lead.", LONG],
        ),
        (
            f"<body><article><p>{LONG}</p><div class=related-work><p>Prior work.</p></div><div class='wide social-history'><p>Smoker.</p></div>"
            "<div class=related-posts><p>More</p></div><div id=share-buttons><p>Send</p></div></article>",
            [LONG, "Prior work.", "Smoker."],
        ),
        (f"<body><main><p>Lead.</p><article><p>{LONG}</p></article></main><div class=global-promo><p>{LONG}</p></div>", ["Lead.", LONG]),
        (f"<body><div><article><p>{LONG}</p></article><article><p>Brief.</p></article></div>", [LONG, "Brief."]),
        ("<a href=x>only a link</a>", [""]),
        ("<body>" + "<div><p>Deep, deeper.</p>" * 5000, ["Deep, deeper."] * 5000),
    ],
)
def test_no_part_of_an_article_is_dropped(page, text):
    assert html.main_text(page).split("\n") == text
