import hashlib
import random
import re

import numpy as np
import pytest

from podium.llm.decontamination import GRAM, WINDOW, contaminated_documents_job, find_items, run_digests, winnow


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(docs, items):
    """Compare every run of words with every window of every item."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        n = min(WINDOW, len(words))
        for i in range(len(words) - n + 1 if n and item is not None else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(item)
    lengths = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if own := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= own
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id or -1, len(words), len(hit), len(found), digest))
    return sorted(out)


def rows(found):
    return sorted((r["doc_id"] or -1, r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) for r in found.collect())


def test_shared_windows_share_a_fingerprint():
    rng = np.random.default_rng(0)
    shared = rng.integers(0, 2**63, WINDOW, np.uint64)
    for i in range(200):
        sides = [np.concatenate([rng.integers(0, 2**63, i % 7, np.uint64), shared, rng.integers(0, 2**63, i % 5, np.uint64)]) for _ in range(2)]
        digests = [run_digests(side, GRAM) for side in sides]
        prints = [set(d[winnow(d, WINDOW - GRAM + 1)]) for d in digests]
        assert prints[0] & prints[1]


def test_equals_comparing_all_windows(spark):
    rng = random.Random(4)
    few = ["a", "b", "c"]  # so few words that windows repeat within a text
    many = [f"w{i}" for i in range(3000)]
    items = [(f"i{i}", " ".join(rng.choices(many, k=rng.randint(10, 50)))) for i in range(40)]
    items += [("few", " ".join(rng.choices(few, k=12))), ("short", "Two words"), ("one", "unique"), ("i3", "another text of item three, which has more than ten words")]
    items += [("copy", items[0][1].upper()), (None, items[1][1]), ("null", None), ("blank", " -- "), ("wide", "é ü 東京  x")]
    docs = [(None, items[2][1]), (0, None), (1, ""), (2, "?!"), (3, "so TWO-words, and unique.two words"), (4, "é ü 東京  x")]
    docs += [(5, " ".join(rng.choices(few, k=4000))), (6, items[3][1] + " " + items[3][1]), (6, "repeated id: " + items[0][1])]
    for i in range(10, 200):
        words = rng.choices(many, k=rng.randint(1, 80))
        source = items[rng.randrange(40)][1].split()
        at, n = rng.randrange(len(source)), rng.randint(5, 20)
        words[len(words) // 2 : len(words) // 2] = source[at : at + n]
        docs.append((i, " ,".join(words)))
    table = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, n_hit long").repartition(3)
    found = find_items(table, spark.createDataFrame(items, "item_id string, text string"))
    assert found.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256"]
    assert rows(found) == plain(docs, items)


@pytest.mark.parametrize("empty", ["docs", "items", "both"])
def test_empty_tables(spark, empty):
    docs = [] if empty != "items" else [(1, "some text")]
    items = [] if empty != "docs" else [("a", "some text")]
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"))
    assert rows(found) == plain(docs, items)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_documents(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    items = [(None if item is None else str(item), text) for item, text in items]
    found = contaminated_documents_job(spark, root)
    assert found.where("contaminated != (n_hit > 0)").count() == 0
    assert rows(found) == plain(docs, items)
