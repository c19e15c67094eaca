import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from podium.llm import packing
from podium.llm.packing import pack_documents, plan_packing


def check_layout(rows, size):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    return len(sequences)


def test_plan_gives_every_rank_one_place_and_packs_tightly():
    rng = random.Random(4)
    for size in (7, 50):
        for _ in range(60):
            counts = Counter(rng.choices(range(1, size + 1), k=rng.randint(0, 400)))
            rows = []
            for length, start, end, first, each, place in plan_packing(counts, size):
                for r in range(end - start):
                    rows.append({"length": length, "sequence_id": first + r // each, "offset": place + r % each * length})
            assert Counter(r["length"] for r in rows) == counts
            used = check_layout(rows, size)
            assert used <= 11 / 9 * -(-sum(k * v for k, v in counts.items()) // size) + 1 or used <= one_by_one(counts, size)


def one_by_one(counts, size):
    """Best fit, piece by piece."""
    free = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        fitting = [x for x in free if x >= length]
        if fitting:
            free.remove(min(fitting))
            free.append(min(fitting) - length)
        else:
            free.append(size - length)
    return len(free)


def test_documents_are_tokenized_and_packed_whole(make_docs):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(2)
    texts = ["", None, "Ünïcode  and\n\n spaces ", "a<|endoftext|>b", "long " * 50]
    texts += [" ".join(rng.choices(["one", "two's", "3", "…"], k=rng.randint(1, 60))) for _ in range(80)]
    texts += ["same text"] * 3
    rows = pack_documents(make_docs([(min(i, 86), text) for i, text in enumerate(texts)]), size=32).collect()
    check_layout(rows, 32)
    wanted = Counter()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [0, *range(len(ids) % 32 or 32, len(ids), 32), len(ids)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            wanted[min(i, 86), piece, a, b - a, zlib.crc32(ids[a:b].tobytes())] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == wanted


def test_long_white_space_is_tokenized_like_short():
    folder = os.environ["TOKENIZER_DIR"]
    wanted = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, packing.VOCABULARY), "rb") as file:
        ranks = file.read()
    rng = random.Random(3)
    short = packing.Tokenizer(ranks, long_gap=2)
    parts = [" ", "\n", "\t", "\u3000", "  ", "a", "B.", "1", "'s", packing.END_OF_TEXT]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(2000)]
    for text in texts:
        assert short.ids(text).tolist() == wanted.encode(text, add_special_tokens=False).ids, text
    assert len(packing.Tokenizer(ranks).ids("a" + " " * 2_000_000 + "b")) > 2


def test_empty_table(make_docs):
    assert pack_documents(make_docs([])).count() == 0
