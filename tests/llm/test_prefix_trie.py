"""The tree of openings against plain Python. All turns are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

from fleetlens.llm import prefix_trie
from fleetlens.sources.tables import scratch_dir

ROW = "conv_id long, turn long, role string, text string"


def in_order(rows):
    """Conversations as tuples of (role, text), null turns first and nulls as empty."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((-(1 << 63) if turn is None else turn, role or "", text or ""))
    return {c: tuple(t[1:] for t in sorted(v)) for c, v in turns.items() if c is not None}


def openings(conversations):
    """(conv_id, depth) -> the other columns, by listing the members of every opening."""
    members, children = defaultdict(list), defaultdict(list)
    for c, path in conversations.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out, below = {}, {}
    for node in sorted(members, key=len, reverse=True):
        n = len(members[node])
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved = (n - 1) * words + sum(below[c][0] for c in children[node])
        leaves = sum(below[c][1] for c in children[node]) or 1
        below[node] = saved, leaves
        ended = ",".join(map(str, sorted(c for c in members[node] if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ended.encode()).hexdigest()
        out[min(members[node]), len(node)] = (parent, n, len(children[node]), leaves, saved, digest)
    return out


def found(spark, turns, conv_ids):
    rows = prefix_trie.tree(spark, turns, conv_ids, scratch_dir(spark, "test")).collect()
    got = {(r.conv_id, r.depth): tuple(r[2:]) for r in rows}
    assert len(got) == len(rows)
    return got


def test_tree_equals_brute_force(spark):
    rng = random.Random(4)
    rows = [
        (c, t if rng.random() < 0.95 else None, rng.choice(["user", None]), rng.choice(["a b", "c", "", None, "d  e\tf"]))
        for c in range(60) for t in range(rng.choice([1, 2, 8, 9, 20]))
    ]
    rows += [(c, t, "user", "same words") for c in range(600, 1200, 15) for t in range(11)]
    rows += [(c, 0, "user", "x" * 300_000 + str(c % 2)) for c in range(2000, 2004)] + [(None, 1, "user", "nobody's")] + rows[:5]
    turns = prefix_trie.numbered_turns(spark.createDataFrame(rows, ROW).selectExpr("*", "1 as depth", "'x' as start", "2 as at"))
    assert found(spark, turns, turns.select("conv_id").distinct()) == openings(in_order(rows))


def test_conversations_without_turns_end_at_the_root(spark):
    turns = prefix_trie.numbered_turns(spark.createDataFrame([(5, 0, "user", "hello there")], ROW))
    ids = spark.createDataFrame([(5,), (7,), (9,)], "conv_id long")
    assert found(spark, turns, ids) == openings({5: (("user", "hello there"),), 7: (), 9: ()})
    assert found(spark, turns.limit(0), ids.limit(0)) == {}
