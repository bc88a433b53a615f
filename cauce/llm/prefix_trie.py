"""The prefix trie of conversations: which openings they share, and what computing each opening once would save.

1. A turn becomes a 16-byte key of its role and text and a word count, and a
   conversation the string of its turns' keys. No text is shuffled.
2. Conversations are sorted by that string, so those with a common opening are
   neighbours. Equal ones are folded first; a conversation that a third of all
   repeat spreads over many tasks.
3. Each task takes its sorted range in blocks. The longest common prefixes of
   neighbours go into a sparse table of range minima. Every candidate prefix finds
   the first and last conversation that has it by binary search, each side on its
   own. Sums over a subtree are differences of running sums, since nodes in order
   of (first conversation, depth) follow each other as in a walk of the trie.
4. Only a node on the first or last path of a block can go on in the next one. Those
   few are summed up over blocks, less what two blocks count twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.llm.batches import mix, save
from cauce.sources.tables import read_table

KEY_BYTES = 16
#: Turns that a block holds at most, unless one conversation has more.
BLOCK_TURNS = 1 << 18
#: Conversations that open with turns of the first conversation of their group, and how many turns at most.
GROUP, LENT_TURNS = 20, 3
SEQUENCES = "path binary, words array<int>, n long, conv_id long, ids string"
NODE = "high long, low long, parent_high long, parent_low long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, open boolean, parent_open boolean"
BORDER = "part int, first binary, last binary, last_words array<int>"
NODE_COLUMNS, BORDER_COLUMNS = ([c.split()[0] for c in schema.split(", ")] for schema in (NODE, BORDER))
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: keys and word counts of each conversation's turns in order; rows without ``conv_id`` are left out."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", key.alias("key"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("turn"),
    )
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))


def lend_openings(turns: DataFrame) -> DataFrame:
    """Replace the first turns of each conversation by those of the first conversation of its group of identifiers.

    How many, from 0 to 3, follows from the identifier. If the lender is absent, the turns only go.
    """
    turns = save(turns, "turns")
    lenders = turns.where(F.col("conv_id") % GROUP == 0).select(F.col("conv_id").alias("lender"), F.slice("turns", 1, LENT_TURNS).alias("lent"))
    n = (F.crc32(F.col("conv_id").cast("string")) % (LENT_TURNS + 1)).cast("int")
    joined = turns.join(lenders, F.col("conv_id") - F.col("conv_id") % GROUP == F.col("lender"), "left")
    opening = F.when(F.col("lent").isNull(), F.slice("turns", 1, 0)).otherwise(F.slice("lent", F.lit(1), n))
    return joined.select("conv_id", F.concat(opening, F.slice("turns", n + 1, F.size("turns"))).alias("turns"))


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for neighbours with equal paths: how many, the smallest identifier, and all of them as text."""
    for batch in batches:
        path, ids = batch.column("path"), batch.column("conv_id")
        if len(path):
            new = np.append(True, pc.not_equal(path[1:], path[:-1]).to_numpy(zero_copy_only=False))
            starts = np.append(np.flatnonzero(new), len(path))
            first = pa.array(starts[:-1])
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), ids.cast(pa.string())), ",")
            yield pa.RecordBatch.from_arrays([path.take(first), batch.column("words").take(first), pa.array(np.diff(starts)), ids.take(first), text], ["path", "words", "n", "conv_id", "ids"])


def range_minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: level ``k`` holds the least of the ``2**k`` values from each place on."""
    levels = [values]
    while (width := 1 << (len(levels) - 1)) * 2 <= len(values):
        levels.append(np.minimum(levels[-1][:-width], levels[-1][width:]))
    return levels


def extents(minima: list[np.ndarray], rows: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share the first ``depths`` turns of ``rows``.

    ``minima`` is the sparse table of common prefixes between each row and the one before.
    """
    left, right = rows.copy(), rows.copy()
    for k in range(len(minima) - 1, -1, -1):
        width, level = 1 << k, minima[k]
        start = left - width + 1
        left = np.where((start > 0) & (level[np.clip(start, 0, len(level) - 1)] >= depths), left - width, left)
        start = right + 1
        right = np.where((start < len(level)) & (level[np.clip(start, 0, len(level) - 1)] >= depths), right + width, right)
    return left, right


def least_between(minima: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least value from ``left`` to ``right``, both included."""
    k = np.frexp(right - left + 1)[1] - 1
    out = np.empty(len(left), minima[0].dtype)
    for level in np.unique(k):
        at = k == level
        out[at] = np.minimum(minima[level][left[at]], minima[level][right[at] - (1 << level) + 1])
    return out


def shared_turns(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many first turns each sequence has in common with the one before; -1 for the first."""
    lengths = np.diff(offsets)
    both = np.minimum(lengths[1:], lengths[:-1])
    row, ends = np.repeat(np.arange(len(both)), both), np.cumsum(both)
    turn = np.arange(len(row)) - (ends - both)[row]
    differ = (keys[offsets[1:-1][row] + turn] != keys[offsets[:-2][row] + turn]).any(axis=1)
    common = both.copy()
    np.minimum.at(common, row[differ], turn[differ])
    return np.append(-1, common)


def prefix_keys(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 128-bit key of every prefix, the empty one (zero) first; sequence ``i`` begins at ``offsets[i] + i``."""
    lengths = np.diff(offsets)
    turn = np.arange(len(keys)) - np.repeat(offsets[:-1], lengths)
    sums = np.zeros((len(keys) + 1, 2), np.uint64)
    np.cumsum(mix(keys + mix(turn.astype(np.uint64) + np.uint64(1))[:, None]), axis=0, out=sums[1:])
    row = np.repeat(np.arange(len(lengths)), lengths + 1)
    return sums[np.arange(len(keys) + len(lengths)) - row] - sums[offsets[:-1]][row]


def _turn_keys(path: bytes) -> np.ndarray:
    return np.frombuffer(path, "<u8").astype(np.uint64).reshape(-1, 2)


def block_nodes(paths: list[bytes], words: list[np.ndarray], n: np.ndarray, conv_id: np.ndarray, ends: list[str]) -> pa.RecordBatch:
    """The trie of distinct sequences in order of path, as far as this block shows it."""
    rows = len(paths)
    offsets = np.concatenate([[0], np.cumsum([len(p) // KEY_BYTES for p in paths])])
    keys, words = _turn_keys(b"".join(paths)), np.concatenate(words)
    common, lengths = shared_turns(keys, offsets), np.diff(offsets)
    # A node begins at the first sequence that has it: at each one, all depths beyond what it shares with the one before.
    begin = np.concatenate([[0], np.cumsum(lengths - common)])
    row = np.repeat(np.arange(rows), lengths - common)
    depth = np.arange(begin[-1]) - begin[row] + common[row] + 1
    # Candidates: every node, and for every sequence the prefix at which it leaves the one before, the parent of its first node.
    branch = np.arange(1, rows)
    minima = range_minima(common)
    left, right = extents(minima, np.append(row, branch), np.append(depth, common[1:]))
    branched, left, right = left[len(row) :], left[: len(row)], right[: len(row)]
    parent = np.arange(len(row)) - 1
    parent[begin[1:-1]] = begin[branched] + common[1:] - common[branched] - 1
    after = begin[right + 1]  # the nodes up to here are the subtree
    members = np.concatenate([[0], np.cumsum(n)])
    n_convs = members[right + 1] - members[left]
    last_words = np.where(depth > 0, np.append(words, 0)[offsets[row] + depth - 1], 0)
    saved = np.concatenate([[0], np.cumsum((n_convs - 1) * last_words)])
    leaves = np.concatenate([[0], np.cumsum(after == np.arange(len(row)) + 1)])
    least = least_between(range_minima(conv_id), left, right)
    is_open = (left == 0) | (right == rows - 1)
    key = prefix_keys(keys, offsets)[offsets[row] + row + depth].view(np.int64)
    digests = np.full(len(row), NO_ENDS, object)
    digests[begin[1:] - 1] = ends
    no_parent = parent < 0
    columns = [*key.T, *(pa.array(k, mask=no_parent) for k in key[parent].T), least, depth, pa.array(least[parent], mask=no_parent), n_convs, np.bincount(parent[~no_parent], minlength=len(row)), leaves[after] - leaves[:-1], saved[after] - saved[:-1], digests, is_open, is_open[parent] & ~no_parent]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], NODE_COLUMNS)


def border_corrections(last: bytes, last_words: np.ndarray, first: bytes) -> pa.RecordBatch:
    """What two blocks count twice: for every prefix that the last sequence of one shares with the first of the next."""
    offsets = np.array([0, len(last) // KEY_BYTES, (len(last) + len(first)) // KEY_BYTES])
    keys = _turn_keys(last + first)
    common = int(shared_turns(keys, offsets)[1])
    depth = np.arange(common + 1)
    key = prefix_keys(keys, offsets)[: common + 1].view(np.int64)
    # A node in both blocks is one child and one computed turn; a sequence that goes on in the next block is no leaf.
    from_turn = np.cumsum(last_words[:common][::-1])[::-1]
    saved = np.append(from_turn[:1].sum(), from_turn)  # the empty prefix counts what the first turn does
    none = pa.nulls(common + 1, pa.int64())
    leaves = np.full(common + 1, -1 if common == offsets[1] else 0)
    columns = [*key.T, none, none, none, depth, none, np.zeros(common + 1, np.int64), np.where(depth < common, -1, 0), leaves, saved, pa.nulls(common + 1, pa.string()), np.ones(common + 1, bool), np.zeros(common + 1, bool)]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], NODE_COLUMNS)


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, np.ndarray, int, int, str]]:
    """Distinct paths with their word counts, members, smallest identifier and the SHA-256 of all identifiers, hashed as they pass."""
    path, digest = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["path"] != path:
                if digest:
                    yield path, words, n, least, digest.hexdigest()
                path, words, n, least, digest = row["path"], np.array(row["words"], np.int64), 0, row["conv_id"], hashlib.sha256()
            digest.update((("," if n else "") + row["ids"]).encode())
            n += row["n"]
    if digest:
        yield path, words, n, least, digest.hexdigest()


def _blocks(batches: Iterator[pa.RecordBatch], most_turns: int) -> Iterator[list[tuple]]:
    block, turns = [], 0
    for sequence in _sequences(batches):
        if block and turns + len(sequence[1]) > most_turns:
            yield block
            block, turns = [], 0
        block.append(sequence)
        turns += len(sequence[1]) + 1
    if block:
        yield block


def _trie(batches: Iterator[pa.RecordBatch], most_turns: int) -> Iterator[pa.RecordBatch]:
    """Nodes of each block of a sorted range, corrections between them, and one row with the ends of the range."""

    def wide(nodes: pa.RecordBatch, border: list) -> pa.RecordBatch:
        types = [pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32())]
        return pa.RecordBatch.from_arrays([*nodes.columns, *(pa.array([v] * nodes.num_rows, t) for v, t in zip(border, types, strict=True))], NODE_COLUMNS + BORDER_COLUMNS)

    first = last = None
    for block in _blocks(batches, most_turns):
        paths, words, n, conv_id, ends = zip(*block, strict=True)
        nodes = block_nodes(list(paths), list(words), np.array(n), np.array(conv_id), list(ends))
        yield wide(nodes, [None] * 4)
        if last is None:
            first = paths[0]
        else:
            yield wide(border_corrections(*last, paths[0]), [None] * 4)
        last = paths[-1], words[-1]
    if last is not None:
        empty = pa.RecordBatch.from_arrays([pa.nulls(1, c.type) for c in nodes.columns], NODE_COLUMNS)
        yield wide(empty, [TaskContext.get().partitionId(), first, last[0], last[1].tolist()])


def _border_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield border_corrections(row["last"], np.array(row["last_words"], np.int64), row["next"])


def _key(turns: Column) -> Column:
    return F.unhex(F.array_join(F.transform(turns, lambda t: t["key"]), ""))


def prefix_trie(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct opening of ``(conv_id, turns)``, from the empty one down.

    ``high`` and ``low`` are the node's key and ``parent_high`` and ``parent_low``
    that of its parent (null at the root). ``conv_id`` is the smallest member,
    ``saved_tokens`` the words that need no second computation in the subtree, and
    ``ends_sha256`` tells which conversations end at the node. No conversations, no root.
    """
    paths = save(turns.select(_key(F.col("turns")).alias("path"), F.transform("turns", lambda t: t["words"]).alias("words"), "conv_id"), "paths")
    folded = save(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(_fold, SEQUENCES), "sequences")
    found = save(folded.repartitionByRange("path").sortWithinPartitions("path", "conv_id").mapInArrow(lambda batches: _trie(batches, block_turns), f"{NODE}, {BORDER}"), "nodes")
    # One row per task, in order of the ranges.
    ranges = found.where("part IS NOT NULL").select("last", "last_words", F.lead("first").over(Window.orderBy("part")).alias("next"))
    nodes = found.where("part IS NULL").select(NODE_COLUMNS)
    pieces = nodes.where("open").unionByName(ranges.where("next IS NOT NULL").mapInArrow(_border_rows, NODE))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    ends = F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256")
    merged = save(pieces.groupBy("high", "low").agg(*(F.max(c).alias(c) for c in ("parent_high", "parent_low", "depth")), F.min("conv_id").alias("conv_id"), *sums, ends), "merged")
    parents = merged.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    closed = nodes.where("NOT open")
    below = closed.where("parent_open").drop("parent_conv_id", "open", "parent_open").unionByName(merged)
    whole = closed.where("NOT parent_open").drop("open", "parent_open")
    return whole.unionByName(below.join(parents, ["parent_high", "parent_low"], "left"))


def conversation_prefixes(spark: SparkSession, base: str) -> DataFrame:
    """The prefix trie of all ``conversations``, each opened by turns of the first one of its group."""
    turns = lend_openings(conversation_turns(read_table(spark, base, "conversations")))
    return prefix_trie(turns).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
