import random
import re

from pyspark.sql import functions as F

from podium.llm.quality_rules import judge_documents, keep_good_documents, measure_text, repeated_words


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeats = sum(x in lines[:i] for i, x in enumerate(lines))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(inside), len(lines))


def test_counts_agree_with_plain_python():
    rng = random.Random(1)
    parts = ["a", "b", " ", " ", "\n", "é", "\u2003", "漢", "#", "|", "\x0b", "\x1c"]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.randint(0, 120)))
        assert measure_text(text.encode()) == plain_counts(text)


def test_overlapping_windows_count_each_word_once():
    assert repeated_words([b"x"] * 9) == 9
    assert repeated_words([b"x"] * 8) == 0


def good(i):
    rng = random.Random(i)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))


def test_limits_follow_the_corpus(make_docs):
    rows = [(i, good(i), "en", "a") for i in range(80)]
    rows += [(100, " | ".join(good(100).split()), "en", "a"), (101, "few words", "en", "a"), (102, None, None, None)]
    rows += [(103, "same words here " * 30, "en", "b"), (104, good(104), None, "c"), (104, good(104), None, "c")]
    # Made up: a source of tables, in which the same signs are usual.
    rows += [(i, " | ".join(good(i).split()), "en", "tables") for i in range(200, 280)]
    docs = make_docs(rows)
    kept = sorted(r["doc_id"] for r in keep_good_documents(docs).collect())
    assert kept == [*range(80), 104, 104, *range(200, 280)]
    assert keep_good_documents(docs).columns == docs.columns
    judged = {r["doc_id"]: r["quality"] for r in judge_documents(docs.withColumnRenamed("n", "n_words")).collect()}
    assert judged[101]["base_failed"] and judged[103]["base_failed"] and not judged[100]["base_failed"]


def test_limits_are_repeatable_and_names_may_clash(make_docs):
    docs = make_docs([(i, good(i) + " #" * (i % 40), "en", "ab"[i % 2]) for i in range(600)])
    docs = docs.withColumns({name: F.lit(name) for name in ("page", "c", "limits", "_limits", "quality")})
    found = [judge_documents(docs.repartition(n)) for n in (2, 7)]
    assert found[0].columns == docs.columns
    one, two = (sorted((r["doc_id"], r["quality"]["kept"], r["limits"]) for r in df.collect()) for df in found)
    assert one == two


def test_empty_table(make_docs):
    assert judge_documents(make_docs([])).count() == 0
