"""Spelling variants against plain Python."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from cauce.llm import spelling


def count_words(rows):
    counts = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{word}".encode())
            if h % 31 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def edits(word):
    """Every word without one letter; two near words have one of these, or the shorter word, in common at one place."""
    return {(i, word[:i] + word[i + 1 :]) for i in range(len(word))}


def variants(counts):
    near, replaced = defaultdict(set), defaultdict(set)
    for word in counts:
        for place, rest in edits(word):
            replaced[place, rest].add(word)
            if rest in counts:
                near[word].add(rest)
                near[rest].add(word)
    for group in replaced.values():
        for word in group:
            near[word] |= group - {word}
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
    out = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return out


@pytest.fixture(scope="module")
def counts():
    # Made-up words: slips of common words, anagrams, runs of one letter, and words too long for the byte table.
    pick = random.Random(6)
    out = {}
    for base in ["elephant", "étagères", "straßenbahn", "aaaaaaaaaa", "onereth", "erethon", "x" * 40, "langwort" * 9, "ÿÿÿÿÿÿÿÿ"]:
        out[base] = pick.choice([5000, 400, 400])
        for _ in range(60):
            word = pick.choice([w for w in out if abs(len(w) - len(base)) < 3])
            at, letter = pick.randrange(len(word)), pick.choice("aetxéÿ")
            word = pick.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
            out.setdefault(word, pick.choice([2, 3, 40]))
    return out


@pytest.mark.parametrize("branch_words", [spelling.BRANCH_WORDS, 10])
def test_variants_match_a_search_over_all_edits(spark, counts, branch_words, monkeypatch):
    monkeypatch.setattr(spelling, "BRANCH_WORDS", branch_words)
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert {tuple(r) for r in spelling.group_variants(words).collect()} == variants(counts)


def test_words_are_counted_as_plain_python_does(spark):
    # Made-up texts; "Ā" and "ǃ" are letters outside the range, "×" and "÷" lie inside it.
    texts = [None, "", " ", "ÉLÉPHANT Elephant elephant's", "motor×boat÷Yard Ātlantic", "日本語mountain" * 2, "w" * 300 + " " + "é" * 100, "Lighthouse " * 2000, "q" * 70 + " zz"]
    rows = [(i, t) for i in range(0, 120, len(texts)) for i, t in enumerate(texts, i)]
    docs = spark.createDataFrame([(*r, "n") for r in rows], "doc_id long, text string, word string").repartition(3)
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == count_words(rows)


def test_one_edit():
    assert all(spelling.one_edit(a, b) for a, b in [("ab", "abc"), ("ab", "aab"), ("ab", "xab"), ("ab", "ax"), ("", "a")])
    assert not any(spelling.one_edit(a, b) for a, b in [("ab", "ab"), ("ab", "ba"), ("ab", "axyb"), ("abc", "axcb")])


def test_checksums_of_joined_strings():
    heads, words = [b"12:", b"99999:", b"-1:"], [b"", b"a", "é".encode() * 32]
    np = spelling.np
    first, second = (np.array([zlib.crc32(x) for x in part], np.uint32) for part in (heads, words))
    assert spelling.joined_crc(first, second, np.array([len(w) for w in words])).tolist() == [zlib.crc32(a + b) for a, b in zip(heads, words, strict=True)]


def test_letters_take_one_byte_each():
    data, offsets = spelling.letters(pa.array(["aé", "", "ÿz"]))
    assert data.tobytes() == "aéÿz".encode("latin-1") and offsets.tolist() == [0, 2, 2, 4]


def test_no_documents(spark):
    assert spelling.group_variants(spelling.word_counts(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def test_whole_table_matches_plain_python(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    assert {tuple(r) for r in spelling.document_variants(spark, base).collect()} == variants(count_words(rows))
