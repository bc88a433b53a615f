"""Rare words beside the frequent words that they misspell.

1. Words are counted over all documents, letters only.
2. Each word has a vector: how often it holds a letter of each group in
   ``LETTER_GROUPS``. One inserted, deleted or replaced letter adds at most one to a
   single count and takes at most one from another.
3. In order of their vectors, words are the leaves of a trie with one level per
   group. Its upper branches are dealt out to tasks, as deep as it takes to keep each
   within ``BRANCH_WORDS``. A word also visits the branches that a single letter can
   lead it to.
4. A depth-first search from there spends what is left of a surplus and a deficit of
   one each, for all words that share a node at once. In the leaves that it
   reaches, one half of the word must be the same; the rest is compared letter by letter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.llm.batches import mix, save, substring_hashes, text_bytes, text_slices, word_codes
from cauce.sources.tables import read_table

SLICE_BYTES = 4 << 20
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A frequent word is so many times as common as its variant.
FREQUENT = 10
#: One occurrence in so many loses a letter.
SLIP_RATE = 31
CRC_POLYNOMIAL = 0xEDB88320
#: Longer words get their checksum, and their comparison, one by one.
TABLE_BYTES = 64
#: Letters that count as one, the most telling first; all others are a last group.
LETTER_GROUPS = ["e", "t", "a", "n", "i", "o", "r", "s", "hl", "dcu", "mfpg"]
LEVELS = len(LETTER_GROUPS) + 1
BITS = 5
MOST = (1 << BITS) - 1
BRANCH_WORDS = 1 << 15
LEAST_LEVELS = 3
#: Rows that are searched together, and nodes that the search takes on at once.
SEARCH_ROWS, SEARCH_NODES = 200_000, 1 << 18
SURPLUS, DEFICIT = 1, 2


def letters_only(texts: pa.Array) -> pa.Array:
    """The texts with A-Z in lower case and a space for every byte outside a-z and U+00C0 to U+00FF."""
    data, offsets = text_bytes(texts)
    accented = data == 0xC3  # the first byte of those characters, and of no others
    accented[1:] |= accented[:-1].copy()
    lower = data | 0x20
    plain = (lower >= ord("a")) & (lower <= ord("z"))
    out = np.where(plain, lower, np.where(accented, data, 0x20)).astype(np.uint8)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(out))


@cache
def _crc_shifts() -> np.ndarray:
    """``[n, k, b]``: what byte ``b`` at place ``k`` of a CRC-32 becomes when ``n`` more bytes follow."""
    bits = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        bits = np.where(bits & 1, (bits >> 1) ^ np.uint32(CRC_POLYNOMIAL), bits >> 1)
    tables = [np.arange(256, dtype=np.uint32)[None] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(TABLE_BYTES):
        tables.append(bits[tables[-1] & 0xFF] ^ (tables[-1] >> 8))
    return np.array(tables)


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings in a row from those of each; ``length`` is the second's, up to ``TABLE_BYTES``."""
    shifts, out = _crc_shifts(), second.copy()
    for k in range(4):
        out ^= shifts[length, k, (first >> np.uint32(8 * k)) & np.uint32(0xFF)]
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text", SLICE_BYTES):
        codes, offsets, words = word_codes(letters_only(part.column("text")))
        known = words.to_pylist()
        size = pc.binary_length(words).to_numpy().astype(np.int64)
        letters = pc.utf8_length(words).to_numpy().astype(np.int64)
        own = np.array([zlib.crc32(w.encode()) for w in known], np.uint32)
        heads = [f"{i}:".encode() for i in part.column("doc_id").to_pylist()]
        head = np.array([zlib.crc32(h) for h in heads], np.uint32)
        document = np.repeat(np.arange(len(heads)), np.diff(offsets))
        crc = joined_crc(head[document], own[codes], np.minimum(size[codes], TABLE_BYTES))
        for i in np.flatnonzero(size[codes] > TABLE_BYTES):
            crc[i] = zlib.crc32(heads[document[i]] + known[codes[i]].encode())
        slip = crc % SLIP_RATE == 0
        counts = np.bincount(codes[~slip], minlength=len(known))
        kept = (counts > 0) & (letters >= LEAST_LETTERS)
        slipped = codes[slip]
        places, times = np.unique(np.stack([slipped, crc[slip] % letters[slipped]]), axis=1, return_counts=True)
        cut = [(w[:at] + w[at + 1 :], n) for c, at, n in zip(*places.tolist(), times.tolist(), strict=True) if len(w := known[c]) > LEAST_LETTERS]
        yield pa.RecordBatch.from_arrays([pa.concat_arrays([words.filter(pa.array(kept)).cast(pa.string()), pa.array([w for w, _ in cut], pa.string())]), pa.array(np.append(counts[kept], [n for _, n in cut]).astype(np.int64))], ["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)`` of words with enough letters and occurrences. Null texts hold no words."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One byte per letter of all words, and the words' offsets; every letter is below U+0100."""
    data, offsets = text_bytes(words)
    lead = data == 0xC3
    kept = np.concatenate([[0], np.cumsum(~lead)])
    out = data.copy()
    out[1:][lead[:-1]] += 0x40
    return out[~lead], kept[offsets]


def letter_vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The letter counts of each word as digits of one number, the first group in the highest."""
    group = np.full(256, LEVELS - 1)
    for i, members in enumerate(LETTER_GROUPS):
        group[[ord(c) for c in members]] = i
    word = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    counts = np.bincount(word * LEVELS + group[data], minlength=(len(offsets) - 1) * LEVELS).reshape(-1, LEVELS)
    return (np.minimum(counts, MOST) << (BITS * np.arange(LEVELS)[::-1])).sum(axis=1)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("vector", pa.array(letter_vectors(*letters(batch.column("word")))))


def branch_levels(words: DataFrame) -> int:
    """Levels of the trie that branches are cut at: as few as keep them within ``BRANCH_WORDS``, if any do."""
    for levels in range(LEAST_LEVELS, LEVELS):
        branch = F.shiftright("vector", BITS * (LEVELS - levels))
        largest = words.groupBy(branch.alias("branch")).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= BRANCH_WORDS:
            return levels
    return LEVELS


def _visits(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """Every word in its own branch, and in those where it has one letter more in a group, or also one less in a later group.

    Of two words that differ by one letter, exactly one visits the other's branch,
    or both have the same.
    """
    one = 1 << (BITS * np.arange(levels)[::-1])
    for batch in batches:
        own = batch.column("vector").to_numpy() >> (BITS * (LEVELS - levels))
        digits = own[:, None] // one & MOST
        for more in range(-1, levels):
            for less in range(more, levels) if more >= 0 else [-1]:
                there = np.ones(len(own), bool)
                branch, spent = own, 0
                if more >= 0:
                    there, branch, spent = digits[:, more] < MOST, own + one[more], SURPLUS
                if less > more:
                    there, branch, spent = there & (digits[:, less] > 0), branch - one[less], SURPLUS | DEFICIT
                columns = [pa.array(branch), pa.array(np.full(len(own), spent, np.int32)), batch.column("word"), batch.column("n")]
                yield pa.RecordBatch.from_arrays(columns, ["branch", "spent", "word", "n"]).filter(pa.array(there))


def search_trie(vector: np.ndarray, branch: np.ndarray, spent: np.ndarray, leaves: np.ndarray, levels: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Which of the ``leaves``, sorted vectors, each row reaches within its budget; rows are in order of branch and vector."""
    starts, homes = {}, {}
    for level in range(levels, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        new = np.append(True, (branch[1:] != branch[:-1]) | (vector[1:] >> shift != vector[:-1] >> shift))
        starts[level] = np.append(np.flatnonzero(new), len(vector))
        homes[level] = np.unique(leaves >> shift)
    first = starts[levels][:-1]
    there = np.isin(branch[first], homes[levels])
    stack = [(levels, np.flatnonzero(there), branch[first][there], spent[first][there])]
    while stack:
        level, node, target, used = stack.pop()
        if len(node) > SEARCH_NODES:
            half = len(node) // 2
            stack += [(level, node[half:], target[half:], used[half:]), (level, node[:half], target[:half], used[:half])]
            continue
        begin, end = starts[level][node], starts[level][node + 1]
        if level == LEVELS:
            row = np.repeat(begin - np.append(0, np.cumsum(end - begin)[:-1]), end - begin) + np.arange((end - begin).sum())
            yield row, np.repeat(target, end - begin)
            continue
        below = starts[level + 1]
        child, stop = np.searchsorted(below, begin), np.searchsorted(below, end)
        n = stop - child
        child = np.repeat(child - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
        target, used = np.repeat(target, n) << BITS, np.repeat(used, n)
        digit = vector[below[child]] >> (BITS * (LEVELS - level - 1)) & MOST
        found = []
        for step, cost in ((0, 0), (1, SURPLUS), (-1, DEFICIT)):
            able = np.flatnonzero((used & cost == 0) & (digit + step >= 0) & (digit + step <= MOST))
            wanted = target[able] + digit[able] + step
            place = np.minimum(np.searchsorted(homes[level + 1], wanted), len(homes[level + 1]) - 1)
            able = able[homes[level + 1][place] == wanted]
            found.append((child[able], target[able] + digit[able] + step, used[able] | cost))
        stack.append((level + 1, *(np.concatenate(c) for c in zip(*found, strict=True))))


def half_keys(data: np.ndarray, offsets: np.ndarray, longer: int) -> np.ndarray:
    """Keys of the first and the second half of each word.

    Two words that differ by one letter have a half in common. With ``longer`` 1 the
    halves are those of a word that lacks one letter.
    """
    size = np.diff(offsets) - longer
    cut = size // 2
    halves = substring_hashes(data, offsets[:-1], offsets[:-1] + cut), substring_hashes(data, offsets[1:] - (size - cut), offsets[1:])
    return np.array([mix(h + mix(size.astype(np.uint64) * np.uint64(2) + np.uint64(side))) for side, h in enumerate(halves)])


def one_edit(a: str, b: str) -> bool:
    """Whether ``b`` is ``a`` with one character replaced or inserted."""
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


class WordTable:
    """Words as rows of bytes, to compare many pairs at once."""

    def __init__(self, words: pa.Array, data: np.ndarray, offsets: np.ndarray):
        self.words, self.size = words, np.diff(offsets)
        width = int(min(self.size.max(initial=0), TABLE_BYTES)) + 1
        self.table = np.zeros((len(words), width), np.uint8)
        row = np.repeat(np.arange(len(words)), self.size)
        column = np.arange(len(data)) - offsets[row]
        short = column < width
        self.table[row[short], column[short]] = data[short]

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each word ``b`` is ``a`` with one letter replaced or inserted."""
        out = np.empty(len(a), bool)
        for start in range(0, len(a), SEARCH_NODES):
            part = slice(start, start + SEARCH_NODES)
            x, y = self.table[a[part]], self.table[b[part]]
            differ = x != y
            apart = np.logical_or.accumulate(differ, axis=1)
            inserted = ~((x[:, :-1] != y[:, 1:]) & apart[:, :-1]).any(axis=1)
            out[part] = np.where(self.size[a[part]] == self.size[b[part]], differ.sum(axis=1) == 1, inserted)
        for i in np.flatnonzero(np.maximum(self.size[a], self.size[b]) >= self.table.shape[1]):
            out[i] = one_edit(self.words[a[i]].as_py(), self.words[b[i]].as_py())
        return out


def near_words(rows: pa.RecordBatch, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows ``(a, b)`` whose words differ by one letter; ``b`` is at home in the branch and no shorter."""
    data, offsets = letters(rows.column("word"))
    vector, branch, spent = letter_vectors(data, offsets), rows.column("branch").to_numpy(), rows.column("spent").to_numpy()
    home = np.flatnonzero(spent == 0)
    same, longer = half_keys(data, offsets, 0), half_keys(data, offsets, 1)
    index = []
    for keys in (same, longer):
        for side in (0, 1):
            key = mix(keys[side][home] + mix(vector[home].astype(np.uint64)))
            order = np.argsort(key)
            index.append((keys, side, key[order], home[order]))
    order = np.lexsort((vector, branch))
    table, pairs = WordTable(rows.column("word"), data, offsets), []
    for row, target in search_trie(vector[order], branch[order], spent[order], np.unique(vector[home]), levels):
        row, target = order[row], mix(target.astype(np.uint64))
        for keys, side, known, member in index:
            wanted = mix(same[side][row] + target)
            first, stop = np.searchsorted(known, wanted), np.searchsorted(known, wanted, "right")
            hit = np.flatnonzero(stop > first)
            n = (stop - first)[hit]
            a = np.repeat(row[hit], n)
            b = member[np.repeat(first[hit] - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())]
            new = (keys[0][b] != same[0][a]) if side else np.ones(len(a), bool)
            # Words of one branch and one length meet twice.
            new &= (spent[a] > 0) | (keys is longer) | (a < b)
            a, b = a[new], b[new]
            good = table.near(a, b)
            pairs.append((a[good], b[good]))
    return tuple(np.concatenate(x) for x in zip(*pairs, strict=True)) if pairs else (np.zeros(0, int),) * 2


def _search(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """For every row with near words: how many, and the most frequent of them (the first in order of code points among equals)."""

    def found(rows: pa.RecordBatch) -> pa.RecordBatch:
        a, b = near_words(rows, levels)
        word, n = rows.column("word"), rows.column("n").to_numpy()
        rank = np.empty(len(word), np.int64)
        rank[pc.sort_indices(word).to_numpy()] = np.arange(len(word))
        who, near = np.append(a, b), np.append(b, a)
        order = np.lexsort((rank[near], -n[near], who))
        who, near = who[order], near[order]
        first = np.flatnonzero(np.diff(who, prepend=-1))
        best = near[first]
        return pa.RecordBatch.from_arrays([word.take(pa.array(who[first])), pa.array(np.diff(np.append(first, len(who)))), pa.array(n[best]), word.take(pa.array(best))], ["word", "n_near", "near_n", "near_word"])

    held, size = [], 0
    for batch in batches:
        # Only whole branches are searched; the last one may go on in the next batch.
        branch = batch.column("branch").to_numpy()
        if held and size >= SEARCH_ROWS and len(branch):
            last = held[-1].column("branch")[-1].as_py()
            cut = int(np.searchsorted(branch, last, "right"))
            if cut < len(branch):
                yield found(pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks().to_batches()[0])
                held, size, batch = [], 0, batch.slice(cut)
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows
    if held:
        yield found(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


def group_variants(words: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for distinct words with their counts.

    Words are near if one letter is inserted, deleted or replaced. ``form`` is the most
    frequent near word if it is ``FREQUENT`` times as common, and ``root`` where the
    forms lead in the end. Letters are a-z and U+00C0 to U+00FF.
    """
    words = save(words.select("word", "n").mapInArrow(_vectors, "word string, n long, vector long"), "words")
    levels = branch_levels(words)
    visits = words.mapInArrow(lambda batches: _visits(batches, levels), "branch long, spent int, word string, n long")
    dealt = visits.repartition("branch").sortWithinPartitions("branch")
    near = dealt.mapInArrow(lambda batches: _search(batches, levels), "word string, n_near long, near_n long, near_word string")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near_word").alias("form"))).alias("best"))
    frequent = -F.col("best.less") >= FREQUENT * F.col("n")
    forms = words.drop("vector").join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    )
    forms = save(forms, "forms")
    # Counts grow tenfold with every step, so chains are short; each join doubles the steps taken.
    most = forms.agg(F.max("form_n")).first()[0] or 1
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(len(str(most)).bit_length()):
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = save(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(spark: SparkSession, base: str) -> DataFrame:
    """Group the spelling variants among the words of all ``documents``."""
    return group_variants(word_counts(read_table(spark, base, "documents")))
