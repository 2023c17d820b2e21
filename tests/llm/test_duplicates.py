"""Near-duplicate documents and lines, connected groups, shards."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import remove_lines
from prepkit.llm import near_duplicates
from prepkit.llm.components import connected_components
from prepkit.llm.near_duplicates import fingerprint, fingerprint_links, keep_one_of_each_group, near_duplicate_groups
from prepkit.llm.sharding import communication_matrix, draw_hypergeometric, shuffle_into_shards


def groups(pairs, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_a_long_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


@pytest.mark.parametrize("crowded", [64, 2])
def test_links_connect_exactly_what_differs_in_two_bits(spark, crowded):
    rng = random.Random(4)
    bits = {rng.getrandbits(64) for _ in range(300)} | {0, 1, (1 << 64) - 1}
    for b in list(bits)[:100]:
        bits |= {b ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64), b ^ 1 << rng.randrange(64) ^ 7 << rng.randrange(60)}
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    links = fingerprint_links(spark.createDataFrame([(b,) for b in signed], "bits long"), crowded)
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert groups([tuple(r) for r in links.collect()], signed) == groups(close, signed)


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    words = "The  quick brown FOX\tjumps over É the lazy dog".lower().split()
    shingles = [(" ".join(words[i : i + 3]),) for i in range(len(words) - 2)]
    hashes = [r[0] for r in spark.createDataFrame(shingles, "s string").select(F.xxhash64("s")).collect()]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("The  quick brown FOX\tjumps over é the lazy dog".encode()) & (1 << 64) - 1 == wanted
    assert fingerprint(b" \n") == 0 and fingerprint(b"One") == fingerprint(b"one ")


def test_copies_and_texts_without_words_are_grouped(spark, docs):
    table = docs(["a b c d e", None, "x y z", "A b  c d e", "", "a b c d e"])
    found = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(table).collect()}
    assert found == {1: 1, 2: 2, 3: 3, 4: 1, 5: 2, 6: 1}
    twice = table.union(table.filter("doc_id = 1")).withColumn("bits", F.lit("extra"))
    assert sorted(r["doc_id"] for r in keep_one_of_each_group(twice).collect()) == [1, 2, 3]
    assert near_duplicate_groups(docs([])).count() == 0


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def random_words(rng, n):
    return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(4, 9))) for _ in range(n)]


def test_pipeline_drops_documents_that_resemble_any_earlier_line(spark, docs):
    rng, lines = random.Random(12), []
    for _ in range(12):
        start = random_words(rng, 6)
        lines += [" ".join(start) + end for end in (" of the at in", " an is to by", " an is to on")]
    left = remove_lines(spark, docs(lines), "").collect()
    assert sorted(r["doc_id"] for r in left) == [i for i in range(1, 37) if i % 3]


# Many changed words flip so many bits that most of these copies share no two blocks of their fingerprints.
MANY_CHANGES = pytest.mark.xfail(reason="lines with a tenth to a fifth of their words changed are mostly missed")


def test_shards_are_even_and_without_gaps(spark):
    rows = shuffle_into_shards(spark.range(1003).repartition(5).withColumn("slot_name", F.lit(None).cast("string")), 4)
    rows = rows.collect()
    assert sorted(r["id"] for r in rows) == list(range(1003))
    sizes = Counter(r["shard"] for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    assert shuffle_into_shards(spark.range(0), 4).count() == 0


def test_matrix_keeps_its_sums_and_its_law():
    matrix = communication_matrix([5, 0, 100, 18], 7, seed=1)
    assert [sum(r) for r in matrix] == [5, 0, 100, 18] and {sum(c) for c in zip(*matrix)} <= {17, 18}
    rng = random.Random(2)
    drawn = [draw_hypergeometric(rng, 30, 70, 10) for _ in range(20_000)]
    assert sum(drawn) / len(drawn) == pytest.approx(3, abs=0.05)
    assert sum((d - 3) ** 2 for d in drawn) / len(drawn) == pytest.approx(10 * 0.3 * 0.7 * 90 / 99, rel=0.05)
