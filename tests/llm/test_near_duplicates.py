import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from podium.llm.components import connected_components
from podium.llm.near_duplicates import keep_first_of_groups, near_duplicate_groups, near_pairs, simhash


def plain_simhash(text):
    words = text.lower().split()
    if not words:
        return 0
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(part.encode(), 42) for part in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", "One", "a b", "a b c", "a b c a b c", "Ab c\td\ne f g h i j a b c"])
def test_fingerprint(text):
    assert simhash(text.encode()) % 2**64 == plain_simhash(text)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4])
def test_anchors_miss_no_pair(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for value in list(prints):
        for _ in range(4):
            prints.add(value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))))
    rows = [(i, value - 2**63) for i, value in enumerate(sorted(prints))]
    df = spark.createDataFrame(rows, "first_id long, fingerprint long")
    pairs = [tuple(sorted(r)) for r in near_pairs(df, max_bits).collect()]
    near = {(i, j) for (i, a), (j, b) in combinations(rows, 2) if ((a ^ b) % 2**64).bit_count() <= max_bits}
    assert len(pairs) == len(set(pairs)) and set(pairs) == near


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200)]
    links += [(300, 300), (None, 5), (7, 7)]
    links = [link if rng.random() < 0.5 else link[::-1] for link in links] * 2
    rng.shuffle(links)
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    wanted = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)} | {201: 200, 202: 200}
    assert {k: v for k, v in found.items() if k != v} == wanted


def test_groups_of_documents(make_docs):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text.upper()), (9, text + " more"), (4, "something else entirely here"), (8, None), (7, " \n")]
    rows += [(None, text), (4, "something else entirely here"), (None, "no key and no copy of it")]
    found = [(r["doc_id"], r["component_id"]) for r in near_duplicate_groups(make_docs(rows)).collect()]
    assert sorted(found, key=str) == sorted(
        [(5, 3), (3, 3), (9, 3), (4, 4), (4, 4), (8, 7), (7, 7), (None, 3), (None, None)], key=str
    )
    kept = sorted((r["doc_id"] for r in keep_first_of_groups(make_docs(rows)).collect()), key=str)
    assert kept == [3, 4, 4, 7, None, None]


def test_empty_table(make_docs):
    assert near_duplicate_groups(make_docs([])).count() == 0
    assert keep_first_of_groups(make_docs([])).count() == 0


def test_fingerprints_at_their_anchors_are_not_broadcast(spark):
    prints = spark.range(100).selectExpr("id AS fingerprint", "id AS first_id")
    plan = near_pairs(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
