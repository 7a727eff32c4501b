"""Joins and searches against brute force over small tables."""

import random

import numpy as np
from pyspark.sql import functions as F

from sparkcare.llm import decontamination
from sparkcare.operators.components import connected_components
from sparkcare.llm.embedding_forest import link_embeddings
from sparkcare.llm.ngram_join import _not_too_far, link_documents


def components_of(nodes, linked):
    """The least node reachable from each, by repeated passes."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == components_of({n for link in links for n in link}, links)


def similar_texts(seed=3):
    """Groups of texts with a few words changed, exact copies, and one line that all share."""
    rng = random.Random(seed)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(60)]
        for _ in range(12):
            changed = words.copy()
            for _ in range(rng.randrange(5)):
                changed[rng.randrange(60)] = f"n{rng.randrange(10**6)}"
            texts.append("one line that all of these texts share " + " ".join(changed))
    return texts + texts[:10] + ["", None, "two words", "Two  WORDS", "alone"]


def test_join_equals_brute_force(spark):
    texts = dict(enumerate(similar_texts()))
    sets = {}
    for i, t in texts.items():
        words = (t or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components_of(sets, linked)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").withColumn("n", F.lit("clash"))
    for common in (1, 1000):
        rows = link_documents(docs, common_ngrams=common).collect()
        assert {r.doc_id: r.component_id for r in rows} == expected
        assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}


def test_join_with_repeated_and_missing_ids(spark):
    long = " ".join(f"w{i}" for i in range(30))
    rows = [(5, long), (5, "another text of the same id here"), (3, long), (None, long), (8, "another text of the same id here"), (9, None)]
    found = link_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 3), (3, 3), (5, 3), (5, 3), (8, 3), (9, 9)]
    assert link_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_parities_rule_out_pairs_before_their_texts_are_moved(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    texts = {0: words} | {i: [w if rng.random() > i / 200 else f"n{rng.randrange(10**6)}" for w in words] for i in range(1, 21)}
    sets = {i: {tuple(t[k:k + 5]) for k in range(len(t) - 4)} for i, t in texts.items()}
    shared = {i: len(sets[0] & s) / len(sets[0] | s) for i, s in sets.items() if i}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id bigint, text string")
    pairs = spark.createDataFrame([(0, i) for i in shared], "a bigint, b bigint")
    left = {r.b for r in _not_too_far(pairs, docs, 5, 80).collect()}
    assert {i for i in shared if shared[i] >= 0.8} <= left
    assert not {i for i in shared if shared[i] < 0.7} & left


def test_forest_finds_the_links(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = np.concatenate([centres, *(centres + rng.normal(size=centres.shape) * s for s in (0.03, 0.1, 0.2))])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)] + [(500, vectors[0].tolist(), 0)]
    odd = [(600, None, 1), (601, [], 1), (602, [0.0] * 16, 1), (603, [float("nan")] * 16, 1), (604, [None, 1.0], 1),
           (605, vectors[1].tolist(), None), (606, [1.0, 2.0], 1), (None, vectors[1].tolist(), 1), rows[2]]
    units = {i: (np.array(v) / np.linalg.norm(v), y) for i, v, y in rows}
    linked = [(a, b) for a in units for b in units if a < b and units[a][1] == units[b][1] and units[a][0] @ units[b][0] >= 0.98]
    degree = {i: sum(i in link for link in linked) for i in units}
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    found = link_embeddings(table).collect()
    assert len(found) == len(rows) + len(odd)
    got = {r.vec_id: (r.n_links, r.component_id) for r in found}
    assert {i: got[i] for i in units} == {i: (degree[i], c) for i, c in components_of(units, linked).items()}
    assert all(got[i] == (0, i) for i in range(600, 607))
    assert link_embeddings(table.limit(0)).count() == 0


def test_passages_equal_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    words = lambda n: [rng.choice("abcdefghij") + str(rng.randrange(6)) for _ in range(n)]
    items = [words(n) for n in (40, 13, 5, 2, 1, 20)]
    docs = [words(30) + rng.choice(items)[:rng.randrange(1, 41)] + words(10) + rng.choice(items) for _ in range(60)]
    table = spark.createDataFrame([(i, ", ".join(d).upper()) for i, d in enumerate(docs)] + [(900, None), (901, "")],
                                  "doc_id bigint, text string").withColumn("passages", F.lit("clash"))
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(7, None), (8, "!"), (0, " ".join(items[0]))],
                                  "item_id bigint, text string")
    expected = {900: (0, 0, []), 901: (0, 0, [])}
    for i, d in enumerate(docs):
        hit, named = set(), set()
        for k, item in enumerate(items):
            size = min(13, len(item))
            windows = {tuple(item[s:s + size]) for s in range(len(item) - size + 1)}
            for s in range(len(d) - size + 1):
                if tuple(d[s:s + size]) in windows:
                    hit |= set(range(s, s + size))
                    named.add(k)
        expected[i] = (len(d), len(hit), sorted(named))
    for block_words in (10**6, 25):  # in one pass, and in several
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
        rows = decontamination.find_passages(table, bench).collect()
        assert {r.doc_id: (r.passages.n_words, sum(s.stop - s.start for s in r.passages.spans), r.passages["items"])
                for r in rows} == expected
