import math
import random
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from podium.llm import language_model
from podium.llm.language_model import score_texts, training_statistics
from podium.llm.quality_model import score_documents
from podium.llm.texts import in_fold


def chain(seed, n=60):
    """Made-up text in which a word decides much about the next."""
    rng, word, out = random.Random(seed), 0, []
    for _ in range(n):
        word = (word * 3 + rng.choice([1, 1, 1, 2, rng.randint(0, 50)])) % 50
        out.append(f"W{word}")
    return " ".join(out)


@pytest.mark.parametrize("block_bytes", [10**9, 500])
def test_language_model(make_docs, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    rows = [(i, chain(i)) for i in range(200)] + [(200, None), (201, " "), (202, "unseen words"), (None, "w1"), (7, chain(7))]
    docs = make_docs(rows).withColumn("score", F.lit("own"))
    found = score_texts(docs, ~in_fold(F.col("doc_id"), 5, 1)).collect()
    held_out = lambda i: i is not None and crc32(str(i).encode()) % 5 == 1
    tokens = [((text or "").lower().split() + [None], held_out(i)) for i, text in rows]
    words = Counter(w for text, out in tokens if not out for w in text)
    pairs = Counter(p for text, out in tokens if not out for p in zip([None, *text], text))
    triples = Counter(t for text, out in tokens if not out for t in zip([None, *text], text, text[1:]))
    learnt = training_statistics(docs.select("text", (~in_fold(F.col("doc_id"), 5, 1)).alias("learn")))
    assert learnt[:2] == (n := sum(words.values()), v := len(words))

    def mixed(law, context, together, shorter):
        back = min(law.first * context**-law.decay, 0.99) if context else 1
        return (1 - back) * together / max(context, 1) + back * shorter

    def expected(text):
        base = model = 0
        for i, (before, word) in enumerate(zip([None, *text], text)):
            alone = (words[word] + 0.5) / (n + 0.5 * (v + 1))
            likely = mixed(learnt.after_word, words[before], pairs[before, word], alone)
            if i:
                pair = ([None, *text][i - 1], before)
                likely = mixed(learnt.after_pair, pairs[pair], triples[*pair, word], likely)
            base += math.log10(alone)
            model += math.log10(likely)
        return len(text), sum(words[w] > 0 for w in text), n, pytest.approx(base), pytest.approx(model)

    assert len(found) == len(rows)
    by_id = {i: text for (i, _), (text, _) in zip(rows, tokens)}
    for r in found:
        assert tuple(r)[1:] == expected(by_id[r["doc_id"]])
    away = [r for r in found if held_out(r["doc_id"]) and r["doc_id"] < 200]
    assert sum(r["score"] for r in away) > 0.95 * sum(r["base_score"] for r in away)


def test_backoff_is_learnt_from_new_successors(make_docs):
    texts = [chain(i).lower() for i in range(100)]
    docs = make_docs(list(enumerate(texts))).coalesce(1).withColumn("learn", F.lit(True))
    split = [[None, *text.split(), None] for text in texts]
    pairs = Counter(p for text in split for p in zip(text, text[1:]))
    triples = Counter(t for text in split for t in zip(text, text[1:], text[2:]))
    learnt = training_statistics(docs)
    for grams, law in ((pairs, learnt.after_word), (triples, learnt.after_pair)):
        seen, new, tokens = Counter(), Counter(), Counter()
        for gram, n in grams.items():
            seen[gram[:-1]] += n
        for gram, n in grams.items():
            if size := (seen[gram[:-1]] - 1).bit_length():
                tokens[size - 1] += n
                new[size - 1] += n == 1
        assert law == pytest.approx(language_model.fit_backoff(new, tokens))
        assert 0 < law.first and 0 <= law.decay < 1.5


def test_language_model_without_training_texts(make_docs):
    row = score_texts(make_docs([(1, "a b")]), F.lit(False)).first()
    assert row["n_known"] == 0 and row["score"] == pytest.approx(0)
    assert score_texts(make_docs([]), F.lit(True)).count() == 0


def test_quality_model_on_held_out_documents(make_docs, spark):
    rng = random.Random(3)
    words = {kind: [f"{kind}{i}" for i in range(300)] for kind in "xy"}
    rows = [(i, " ".join(rng.choices(words["xy"[i % 2]] + words["x"][:50], k=60))) for i in range(800)]
    docs = make_docs([*rows, (800, None), (801, ""), (801, "")]).withColumn("score", F.lit("own"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(800)] + [(801, None)], "doc_id long, quality int")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    found = score_documents(docs, labels, ~held_out).withColumn("away", held_out).collect()
    assert len(found) == 803 and all(0 <= r["score"] <= 1 for r in found)
    away = [r for r in found if r["away"] and r["doc_id"] < 800]
    assert sum((r["score"] >= 0.5) == r["doc_id"] % 2 for r in away) > 0.97 * len(away)
    for only, score in (("quality = 1", 1.0), ("false", 0.5)):
        assert {r["score"] for r in score_documents(docs, labels.where(only), F.lit(True)).collect()} == {score}
    assert score_documents(docs.limit(0), labels, F.lit(True)).count() == 0


def test_repeated_rows_do_not_change_the_quality_model(make_docs, spark):
    rng = random.Random(8)
    docs = make_docs([(i, " ".join(f"{'xy'[i % 2]}{rng.randint(0, 40)}" for _ in range(30))) for i in range(60)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    once, often = (
        {(r["doc_id"], r["score"]) for r in score_documents(df, labels, F.lit(True)).collect()}
        for df in (docs, docs.union(docs))
    )
    assert once == often
