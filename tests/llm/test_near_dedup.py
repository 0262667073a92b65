import random

import pytest

from equimetrics.llm import near_dedup


def corpus():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    texts = [None, "", " \n", "one", "ONE", "one two", "two one", "É x y", "é x y"]
    for size in (40, 200, 400):
        base = [word() for _ in range(size)]
        for _ in range(30):
            copy = list(base)
            for _ in range(rng.randint(0, size // 25)):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
        texts.append(" ".join(base).upper())
    return texts + [" ".join(word() for _ in range(60)) for _ in range(40)] + ["w " * 50_000]


def expected(texts, width, percent):
    sets = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    component = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return {i: (len(sets[i]), component[i], component[i] == i) for i in range(len(texts))}


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.85), (5, 0.8)])
def test_components_equal_brute_force(spark, width, threshold):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, keys string")
    rows = near_dedup.label_near_copies(docs, width=width, threshold=threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == expected(texts, width, round(100 * threshold))


def test_one_document_of_each_group_stays(spark):
    text = "a b c d e f g h i j"
    rows = [(5, text, 1), (3, text, 2), (3, text, 2), (None, text, 3), (9, None, 4), (8, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cell int")
    left = near_dedup.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.cell for r in left.collect()) == [2, 2, 3, 4, 5]
    assert near_dedup.label_near_copies(docs.limit(0)).count() == 0


def test_more_collections_for_lower_thresholds():
    assert near_dedup.collections_for(0.95) < near_dedup.collections_for(0.85) < near_dedup.collections_for(0.7)
