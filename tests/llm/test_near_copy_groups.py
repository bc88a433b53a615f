"""Near copies in a large group of variants, against a comparison of all pairs."""

import random

from cauce.llm import near_copies


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + near_copies.WORDS]) for i in range(len(words) - near_copies.WORDS + 1)}


def test_variants_around_the_threshold_keep_every_link(spark):
    # Made-up variants of one text: chains of edits, each step near, so that many lie just beside the threshold.
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [pick.choice(vocabulary) for _ in range(220)]
    texts = []
    for _ in range(110):
        words = list(pick.choice(texts[-25:]).split()) if texts and pick.random() < 0.3 else list(base)
        for place in pick.sample(range(len(words)), pick.randint(3, 7)):
            words[place] = pick.choice(vocabulary[:20])
        texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    expected = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= near_copies.SIMILARITY:
                old, new = max(expected[i], expected[j]), min(expected[i], expected[j])
                expected = [new if c == old else c for c in expected]
    assert 1 < len(set(expected)) < len(texts)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_copies.classify(docs).collect()}
    assert [classes[i] for i in range(len(texts))] == expected


def test_a_text_that_repeats_a_passage_meets_its_plain_copy(spark):
    # Made-up texts: each pair has nearly the same shingles, but one text holds a passage fifty times.
    pick = random.Random(9)
    texts = []
    for pair in range(10):
        words = [f"p{pair}w{pick.randrange(10**6)}" for _ in range(200)]
        texts += [" ".join(words), " ".join(words[:20] * 49 + words)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) >= near_copies.SIMILARITY for a, b in zip(texts[::2], texts[1::2], strict=True))
    assert {r.doc_id: r.class_id for r in near_copies.classify(docs).collect()} == {i: i - i % 2 for i in range(len(texts))}
