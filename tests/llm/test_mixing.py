import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from podium.llm.mixing import mix_counts, mix_documents, quality_weight, source_targets


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    left, targets, opened = 1.5 * sum(sizes.values()), {}, set(names)
    while opened:
        unit = left / sum(weights[s] for s in opened)
        full = {s for s in opened if unit * weights[s] > 2 * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in opened}
        targets |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        opened -= full
    return targets


def test_targets_agree_with_sharing_step_by_step(spark):
    rng = random.Random(6)
    for _ in range(12):
        sizes = {name: rng.choice([0, 1, 10, 500, 9_000]) for name in rng.sample(["a", "b", "B", "é", "z", "", None], 5)}
        df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r["source"]: r["target"] for r in source_targets(df).collect()}
        assert found == pytest.approx(plain_targets(sizes))


def corpus():
    rng = random.Random(9)
    rows = [(i, "word " * rng.randint(1, 40), "en", rng.choice("aaaab") if i % 9 else "c") for i in range(900)]
    return [*rows, (900, None, "en", None), (901, "few words", "en", None), (902, "", None, "a")]


def test_mix_meets_its_targets(make_docs):
    docs = make_docs(corpus())
    rows = mix_counts(docs).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r["times"] in (0, 1, 2)
        taken[r["source"]] += r["size"] * r["times"]
        target[r["source"]] = r["target"]
    assert len(rows) == 903
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)
    assert sorted(rows) == sorted(mix_counts(docs.repartition(5)).collect())
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    times = Counter({r["doc_id"]: r["times"] for r in rows if r["times"]})
    assert Counter(r["doc_id"] for r in mixed.collect()) == times


def test_better_texts_come_first(make_docs):
    rows = [(i, "plain words only here" if i % 2 else "#1 $2 %3 &4", "en", s) for s in "ab" for i in range(600)]
    rows = [row for row in rows if row[3] == "a" or row[0] < 300]
    found = [r for r in mix_counts(make_docs(rows)).collect() if r["source"] == "b"]
    plain, odd = (sum(r["times"] for r in found if r["doc_id"] % 2 == x) for x in (1, 0))
    assert plain > 1.2 * odd


def test_empty_table(make_docs):
    assert mix_counts(make_docs([])).count() == 0
    assert mix_documents(make_docs([])).count() == 0


def test_marks_of_letters_are_no_signs(spark):
    texts = [("यह एक साफ हिन्दी वाक्य है",), ("นี่คือประโยคที่ดี",), ("a clean sentence",), ("#$ % & 12",)]
    found = [r[0] for r in spark.createDataFrame(texts, "t string").select(quality_weight(F.col("t"))).collect()]
    assert found == [1.0, 1.0, 1.0, 0.05]


def test_columns_of_the_mix_stay_as_they_were(make_docs):
    own = ["_draw", "_plan", "_copy", "_source", "page", "size"]
    docs = make_docs([(i, "some words " * (i % 5), "en", "ab"[i % 2]) for i in range(40)])
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in own})
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    rows = {tuple(row) for row in docs.collect()}
    found = [tuple(row) for row in mixed.collect()]
    assert found and set(found) <= rows
