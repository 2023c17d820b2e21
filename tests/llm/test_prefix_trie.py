"""The prefix trie against a plain dictionary of beginnings."""

import hashlib
import random

import pytest

from prepkit.llm.prefix_trie import prefix_report


def plain_trie(conversations):
    """{(smallest member, depth): figures} from {id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        leaves = sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members) for n in below)
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
            leaves, saved, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return out


def report(spark, conversations, **options):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, "x") for c in conversations]
    random.Random(1).shuffle(rows)
    df = prefix_report(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string"), **options)
    found = df.collect()
    assert len({(r[0], r[1]) for r in found}) == len(found)
    return {(r[0], r[1]): tuple(r[2:]) for r in found}


@pytest.fixture
def many_shards(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_equals_a_plain_trie(spark, many_shards, block):
    rng = random.Random(block)
    conversations = {c * 7 - 50: [(rng.choice("ua"), rng.choice(["hi", "so it goes", "", "a  b"]))
                                  for _ in range(rng.choice([0, 1, 2, 3, 3, 6]))] for c in range(120)}
    conversations |= {1000 + i: [("u", "copied many times"), ("a", "yes")] for i in range(40)}
    assert report(spark, conversations, block=block) == plain_trie(conversations)


def test_one_long_conversation_and_one_without_turns(spark):
    conversations = {1: [("u", f"turn {i}") for i in range(2000)], 2: []}
    found = report(spark, conversations)
    assert len(found) == 2001
    assert found[1, 0][1:5] == (2, 1, 1, 0) and found[1, 2000][1:5] == (1, 0, 1, 0)


def test_null_turns_and_an_empty_table(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(5, 0, None, "x y"), (6, 0, "", "x y"), (6, 1, "u", None)]
    found = {(r.conv_id, r.depth): r for r in prefix_report(spark.createDataFrame(rows, schema)).collect()}
    assert found[5, 1].n_convs == 2 and found[5, 0].saved_tokens == 2 and found[6, 2].parent_conv_id == 5
    assert prefix_report(spark.createDataFrame([], schema)).count() == 0
