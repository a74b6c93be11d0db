"""The similarity join, phrase mining and conversation repair against plain statements of their results.

All texts and chat turns here are made up for the tests.
"""

import heapq
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from gustline.llm import chat_repair, jaccard_join, phrases

VOCABULARY = "the of a and In not é x-y cat dog red big blue old".split()


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_components(rows):
    sets, name = [shingle_set(r[1]) for r in rows], list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and name[i] != name[j] and 100 * len(a & b) >= 80 * len(a | b):
                    name[i] = name[j] = min(name[i], name[j])
                    changed = True
    ids = {n: [rows[i][0] for i in range(len(rows)) if name[i] == n and rows[i][0] is not None] for n in set(name)}
    return Counter((r[0], len(s), min(ids[n], default=None)) for r, s, n in zip(rows, sets, name))


@pytest.fixture(scope="module")
def edited_texts():
    """Texts with one to many words changed, so that many pairs lie close to the threshold, and odd rows."""
    pick = random.Random(7)
    texts = []
    for size in (3, 5, 8, 9, 30, 60, 61, 200, 900):
        base = [f"{pick.choice(VOCABULARY)}{pick.randrange(400)}" for _ in range(size)]
        texts.append(" ".join(base))
        for changes in (1, 1, 2, 3, 4):
            other = list(base)
            for _ in range(max(1, changes * size // 150)):
                other[pick.randrange(size)] = f"new{pick.randrange(10**6)}"
            texts.append(" ".join(other[:size - pick.choice([0, 0, 1, size // 10])]))
    texts += [texts[0].upper(), texts[-1], None, "", " \n\t", "one", "One", "x " * 60, "x " * 600]
    rows = [(i, t, "n", 1) for i, t in enumerate(texts)]
    return rows + [rows[40], (None, "no id here", None, None), (None, None, None, None)]


def test_join_finds_every_link(spark, edited_texts):
    docs = spark.createDataFrame(edited_texts, "doc_id long, text string, node string, size int").repartition(3)
    found = jaccard_join.join_similar(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected_components(edited_texts)
    assert jaccard_join.join_similar(docs.limit(0)).count() == 0


def test_join_compares_across_the_parts_of_large_lists(spark, edited_texts):
    """With room for a few sets only, lists are split and the result stays the same."""
    rows = [r for r in edited_texts if r[0] is not None and shingle_set(r[1])]
    everyone = spark.createDataFrame([(7, r[0], len(shingle_set(r[1]))) for r in rows], "list long, node long, size long").distinct()
    texts = spark.createDataFrame([(r[0], r[1]) for r in rows], "node long, text string").distinct()
    links = jaccard_join._links_in_lists(everyone, texts, jaccard_join._real_links, 300)
    roots = {r.node: r.root for r in jaccard_join.connected_components(links).collect()}
    expected = {i: c for i, _, c in expected_components(rows)}
    assert {i: roots.get(i, i) for i in expected} == expected


def test_bit_maps_never_rule_out_a_link():
    pick = np.random.default_rng(1)
    sets = [np.unique(pick.integers(0, 2**63, n, dtype=np.uint64)) for n in (1, 40, 50, 3000)]
    sets += [np.unique(np.append(s[len(s) // 10:], pick.integers(0, 2**63, 1, dtype=np.uint64))) for s in sets]
    for a in sets:
        for b in sets:
            x, y = jaccard_join.bit_map(a)[1:], jaccard_join.bit_map(b)[1:]
            while len(x) != len(y):
                x, y = (jaccard_join.halved(m) if len(m) > min(len(x), len(y)) else m for m in (x, y))
            assert len(np.intersect1d(a, b)) <= (len(a) + len(b) - int(np.bitwise_count(x ^ y).sum())) // 2


def expected_phrases(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for i in range(len(words)):
                for k in range(1, min(5, len(words) - i) + 1):
                    counts[lang or "und"][tuple(words[i:i + k])] += 1
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inner = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in inner:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("least,top", [(3, 40), (6, 2000)])
def test_phrases(spark, least, top):
    pick = random.Random(3)
    rows = [("".join(pick.choice(VOCABULARY) + pick.choice([" ", " ", "\t", ". ", ", ", "\n"]) for _ in range(pick.randrange(200))),
             pick.choice(["en", "fr", None])) for _ in range(60)]
    # Words that are also names of languages, phrases that occur only inside a longer one, and texts without words.
    rows += [("en es en es", "en"), ("es en es en", "es"), (None, "en"), ("", "xx"), (" . ", "xx"), (" ".join("abcdefg"), None)] * 6
    docs = spark.createDataFrame([(*r, "n", 1) for r in rows], "text string, lang string, phrase string, n int").repartition(3)
    found = phrases.mine_phrases(docs, least, top)
    assert sorted(map(tuple, found.collect())) == expected_phrases(rows, least, top)
    assert phrases.mine_phrases(docs.limit(0), least, top).count() == 0


def cheapest(initials, found):
    """Shortest path over (turn, state of the grammar), by cost and then audit."""
    paths, seen = [(0, "", 0, "start")], set()
    while True:
        cost, audit, i, state = heapq.heappop(paths)
        if i == len(initials) and state in ("start", "a"):
            return cost, audit
        if (i, state) in seen:
            continue
        seen.add((i, state))
        due = "a" if state == "u" else "u"
        heapq.heappush(paths, (cost + 3, audit + "I", i, due))
        if i == len(initials):
            continue
        heapq.heappush(paths, (cost + 4, audit + "D", i + 1, state))
        if found[i] not in "bd":
            more = 3 * (found[i] == "t")
            heapq.heappush(paths, (cost + more + 3, audit + "R", i + 1, due))
            if initials[i] == due or (initials[i] == "s" and state == "start"):
                heapq.heappush(paths, (cost + more, audit + "K", i + 1, "s" if initials[i] == "s" else due))


def test_cheapest_edits():
    pick = random.Random(1)
    for size in [*range(9)] * 150 + [300]:
        initials = "".join(pick.choice("uuuaaast ") for _ in range(size))
        found = "".join(pick.choice("....tbd") for _ in range(size))
        assert chat_repair.cheapest_edits(initials, found) == cheapest(initials, found), (initials, found)


def test_repair_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 3, "assistant", "Yes."), (2, 0, "user", "Is it?"), (2, 0, "user", "Is it?"), (2, 5, "user", "And"),
        (3, None, None, None), (3, 7, "user", " \n"),
        (None, 1, "tool", "42."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: r for r in chat_repair.repair_conversations(turns.repartition(3)).collect()}
    assert len(found) == 4
    assert found[1][1:8] == (0, 0, 0, 0, 0, 0, "KKK") and len(found[1].repaired) == 3
    assert found[2][1:8] == (3, 0, 1, 1, 1, 8, "KDKD")
    assert [tuple(t) for t in found[2].repaired] == [("user", "Is it?"), ("assistant", "Yes.")]
    assert found[3][1:8] == (0, 2, 0, 0, 1, 8, "DD") and found[3].repaired == []
    assert found[None][1:8] == (0, 0, 0, 0, 0, 4, "D")
    assert chat_repair.repair_conversations(turns.limit(0)).count() == 0
