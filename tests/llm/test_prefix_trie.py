"""The prefix trie against a plain Python one."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import pytest

from cauce.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def trie(sequences):
    """Sorted node rows of ``{conv_id: ((role, text), ...)}``."""
    members = defaultdict(list)
    for c, turns in sorted(sequences.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows, below = [], {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves = sum(below[c][0] for c in children[node]) or 1
        saved = (len(members[node]) - 1) * words + sum(below[c][1] for c in children[node])
        below[node] = leaves, saved
        ends = ",".join(str(c) for c in members[node] if len(sequences[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.append((members[node][0], len(node), parent, len(members[node]), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def rebuilt(rows):
    own = defaultdict(list)
    for c, turn, role, text in rows:
        own[c].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: tuple((r, t) for _, _, r, t in sorted(turns)) for c, turns in own.items()}
    lent = {c: zlib.crc32(str(c).encode()) % 4 for c in own}
    return {c: own.get(c - c % 20, ())[: lent[c]] + turns[lent[c] :] for c, turns in own.items()}


def found(nodes):
    return sorted((tuple(r) for r in nodes.select(COLUMNS).collect()), key=str)


@pytest.fixture(scope="module")
def rows():
    # Made-up chat turns of few distinct texts, so that openings, whole conversations and single turns repeat.
    pick = random.Random(5)
    texts = ["hello", "how are you", None, "", "fine \t thanks", "tell me more about it"]
    out = []
    for c in range(1, 400):
        if c not in (20, 40):
            out += [(c, None if t == 0 and c % 7 == 0 else t, pick.choice(["user", "user", None]), texts[min(int(pick.expovariate(0.9)), 5)]) for t in range(pick.randint(1, 6))]
    out += [(500, t, "user", "again") for t in range(300)] + [(501, t, "user", "again") for t in range(301)]
    return out


@pytest.mark.parametrize("block_turns", [prefix_trie.BLOCK_TURNS, 12, 1])
def test_nodes_match_a_plain_trie_whatever_the_blocks(spark, rows, block_turns):
    conversations = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    turns = prefix_trie.lend_openings(prefix_trie.conversation_turns(conversations))
    assert found(prefix_trie.prefix_trie(turns, block_turns)) == trie(rebuilt(rows))


def test_whole_table_matches_a_plain_trie(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert found(prefix_trie.conversation_prefixes(spark, base)) == trie(rebuilt(rows))


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string, path string, open int")
    assert prefix_trie.prefix_trie(prefix_trie.conversation_turns(none)).count() == 0
