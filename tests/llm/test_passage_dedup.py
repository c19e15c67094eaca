import random

import numpy as np
import pytest

from podium.llm.passage_dedup import WINDOW, chunk_ends, gear_hashes, repeated_passages, run_digests
from podium.llm.texts import word_hashes


def hashes(own):
    return word_hashes(own.encode().split())


def text(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklm", k=rng.randint(2, 8))) for _ in range(n))


def test_hash_rolls():
    h, words = 0, hashes(text(1, 50))
    for word, found in zip(words, gear_hashes(words), strict=True):
        h = ((h << 32) + int(word)) % 2**64
        assert found == h


def test_cuts_return_after_an_insertion():
    a = text(2, 400)
    ends = chunk_ends(hashes(a))
    assert np.diff(ends).max() <= WINDOW
    assert {x + 2 for x in ends if x > 10} <= set(chunk_ends(hashes("two inserted " + a)).tolist())
    assert chunk_ends(hashes("x")).tolist() == [1]


def test_digests_depend_on_the_words_alone():
    words = hashes(text(3, 60))
    twice = np.concatenate([words, words])
    starts = np.array([5, 65, 5])
    one, two, longer = run_digests(twice, starts, np.array([12, 72, 13]))
    assert one == two != longer


def covered(docs, n):
    """Places of words in runs of ``n`` that stand in an earlier document or place, by comparing all runs."""
    seen, out = set(), set()
    for doc_id, own in docs:
        words = own.split()
        for i in range(len(words) - n + 1):
            run = tuple(words[i : i + n])
            if run in seen:
                out |= {(doc_id, j) for j in range(i, i + n)}
            seen.add(run)
    return out


@pytest.mark.parametrize("length", [1, 2, 7, 60])
def test_equals_comparing_all_runs_of_words(make_docs, length):
    rng = random.Random(length)
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 20_000)] if length == 1 else [chr(c) for c in range(33, 127)]

    def words(n):
        return ["".join(rng.choices(letters, k=length)) for _ in range(n)]

    shared = [words(rng.randint(15, 60)) for _ in range(80)]
    docs = []
    for i in range(400):
        own = words(rng.randint(0, 60)) + shared[rng.randrange(80)] + words(rng.randint(0, 60)) + shared[rng.randrange(80)]
        docs.append((i, "".join(w + rng.choice([" ", "\n", " \t "]) for w in own)))
    found = set()
    for r in repeated_passages(make_docs(docs).repartition(7)).collect():
        own = docs[r["doc_id"]][1].encode()
        before = len(own[: r["start"]].split())
        assert len(own[r["start"] : r["end"]].split()) == r["words"] and r["first_doc_id"] <= r["doc_id"]
        found |= {(r["doc_id"], before + j) for j in range(r["words"])}
    assert found == covered(docs, 25)


def test_passages_shared_by_documents_are_found(make_docs):
    shared = [text(1000 + i, 55) for i in range(20)]
    rows = [(i, f"{text(i, 90)} {shared[i % 20]} {text(500 + i, 70)}") for i in range(60)]
    rows += [(100 + i, text(2000 + i, 200)) for i in range(60)]
    rows += [(900, None), (901, ""), (902, " \n "), (None, rows[0][1])]
    found = repeated_passages(make_docs(rows)).collect()
    assert {r["doc_id"] for r in found} == set(range(20, 60))
    documents = dict(rows)
    for r in found:
        passage = documents[r["doc_id"]].encode()[r["start"] : r["end"]].decode().split()
        assert len(passage) == r["words"] and " ".join(passage) in documents[r["first_doc_id"]]


def test_short_passages_are_found_with_their_exact_ends(make_docs):
    shared = [text(5000 + i, 25) for i in range(400)]
    rows = [(i, f"{text(i, 40)} {shared[i % 400]} {text(900 + i, 40)}") for i in range(800)]
    found = {r["doc_id"]: r for r in repeated_passages(make_docs(rows)).collect()}
    assert set(found) == set(range(400, 800))
    for i, r in found.items():
        passage = rows[i][1].encode()[r["start"] : r["end"]].decode()
        assert shared[i % 400] in passage and r["words"] == len(passage.split()) <= 27
        assert r["first_doc_id"] == i - 400


def test_copies_and_empty_table(make_docs):
    same = text(7, 120)
    found = repeated_passages(make_docs([(1, same), (2, same.replace(" ", "\n")), (3, same)])).collect()
    assert sorted((r["doc_id"], r["start"], r["end"], r["words"]) for r in found) == [
        (2, 0, len(same), 120),
        (3, 0, len(same), 120),
    ]
    assert repeated_passages(make_docs([])).count() == 0
