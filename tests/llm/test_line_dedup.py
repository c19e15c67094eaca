import random

from pyspark.sql import functions as F

from podium.llm.line_dedup import drop_boilerplate

MENU = "Home | About"


def texts(df):
    return {r["doc_id"]: (r["text"], r["dropped_lines"]) for r in df.collect()}


def test_only_lines_common_on_their_own_site_go(make_docs):
    rows = [(i, f"{MENU}\nown line {i}\n\nlast {i}\n {MENU} ", "en", "a") for i in range(10)]
    rows += [(i, f"own {i}" + f"\n{MENU}" * (i == 20), "en", "b") for i in range(20, 90)]
    rows += [(100, MENU, "en", "a"), (101, None, "en", "a"), (102, f"{MENU}\nx", "en", None), (103, "", None, "a")]
    found = texts(drop_boilerplate(make_docs(rows).withColumn("dropped_lines", F.lit("own"))))
    assert found[3] == ("own line 3\n\nlast 3", 2)
    assert found[20] == (f"own 20\n{MENU}", 0)
    assert found[100] == (MENU, 0)
    assert found[101] == (None, 0) and found[103] == ("", 0)
    assert found[102] == (f"{MENU}\nx", 0)
    assert len(found) == len(rows)


def test_few_pages_prove_nothing(make_docs):
    rows = [(i, f"{MENU}\n{i}", "en", "a") for i in range(4)]
    assert all(dropped == 0 for _, dropped in texts(drop_boilerplate(make_docs(rows))).values())


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklm", k=6)) for _ in range(n))


def test_a_footer_on_few_of_many_pages_goes(make_docs):
    rows = [(i, words(i, 30) + f"\n{MENU}" * (i % 50 == 0), "en", "a") for i in range(500)]
    found = texts(drop_boilerplate(make_docs(rows)))
    assert {i for i, (_, dropped) in found.items() if dropped} == set(range(0, 500, 50))


def test_near_copies_keep_what_they_share(make_docs):
    shared = [words(1000 + i, 300) for i in range(6)]
    rows = [(i, "\n".join([*shared, f"{words(1, 20)} {i}", MENU]), "en", "a") for i in range(40)]
    rows += [(i, f"{words(i, 30)}\n{MENU}", "en", "a") for i in range(100, 140)]
    found = texts(drop_boilerplate(make_docs(rows)))
    assert all(found[i] == (text.removesuffix(f"\n{MENU}"), 1) for i, text, *_ in rows)


def test_lines_with_long_gaps(make_docs):
    gap = " " * 300_000
    rows = [(i, f"a{gap}b\nown {i}\n\t{MENU}\r", "en", "a") for i in range(6)]
    assert texts(drop_boilerplate(make_docs(rows)))[2] == ("own 2", 2)


def plain(rows, share, least):
    """Count the pages of each line one by one; all pages are different."""
    pages, holders = {}, {}
    for _, own, _, site in rows:
        if site is not None:
            pages[site] = pages.get(site, 0) + 1
            for line in {x.strip(" \t\n\x0b\x0c\r") for x in (own or "").split("\n")} - {""}:
                holders[site, line] = holders.get((site, line), 0) + 1
    out = {}
    for i, own, _, site in rows:
        lines = (own or "").split("\n")
        n = [holders.get((site, x.strip()), 0) for x in lines]
        kept = [x for x, held in zip(lines, n, strict=True) if held < least or held <= share * pages[site]]
        framed = len(kept) < len(lines) and any(x.strip() for x in kept)
        out[i] = ("\n".join(kept), len(lines) - len(kept)) if framed else (own, 0)
    return out


def test_equals_counting_lines(make_docs):
    rng = random.Random(8)
    frames = [words(5000 + i, 4) for i in range(40)]
    rows = []
    for i in range(900):
        site = rng.choice(["a", "a", "b", None])
        own = [words(i, 40), *(f for n, f in enumerate(frames) if rng.random() < n / 800), *rng.choices(["\r", "", "\t", " "], k=3)]
        rng.shuffle(own)
        rows.append((i, rng.choice(["\n", "\r\n"]).join(own), "en", site))
    found = texts(drop_boilerplate(make_docs(rows)))
    assert found == plain(rows, 0.01, 5)
    assert 50 < sum(dropped > 0 for _, dropped in found.values()) < 850


def test_blank_lines_stay(make_docs):
    rows = [(i, f"{words(i, 30)}\r\n\r\n\t\n\n{MENU}\r\nend {i}", "en", "a") for i in range(20)]
    assert texts(drop_boilerplate(make_docs(rows)))[4] == (f"{words(4, 30)}\r\n\r\n\t\n\nend 4", 1)


def test_variants_of_a_page_keep_their_lines(make_docs):
    page = [words(7000 + i, 12) for i in range(25)]
    rows = []
    for i in range(30):  # one word is another in each
        lines = [line.split() for line in page]
        lines[i % 25][i % 12] = f"w{i}"
        rows.append((i, "\n".join(map(" ".join, lines)), "en", "a"))
    rows += [(i, words(i, 60), "en", "a") for i in range(100, 400)]
    kept = sum(dropped == 0 for _, dropped in texts(drop_boilerplate(make_docs(rows))).values())
    assert kept >= len(rows) - 3


def test_clashing_columns(make_docs):
    rows = make_docs([(i, f"{words(i, 20)}\n{MENU}", "en", "a") for i in range(8)])
    names = ("page", "site", "lines", "all", "kept", "_site", "_lines", "_own")
    found = drop_boilerplate(rows.withColumns({name: F.lit(name) for name in names}))
    assert found.columns == [*rows.columns, *names, "dropped_lines"]
    assert all(r["dropped_lines"] == 1 and r["lines"] == "lines" for r in found.collect())


def test_empty_table(make_docs):
    assert drop_boilerplate(make_docs([])).count() == 0
