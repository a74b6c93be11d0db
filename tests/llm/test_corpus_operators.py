"""Each corpus operator against a plain statement of its result, on small made-up rows that include odd ones."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gustline.llm import (benchmark_leaks, byte_pairs, chat_format, fingerprints, language, near_duplicates,
                          repeated_passages, secret_scan, token_files, toxicity)

SCHEMA = "doc_id long, text string, node string, _row string, score int"
EDGE_WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()


def sentence(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(EDGE_WORDS) + str(pick.randrange(300)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base, other = sentence(1, 80), sentence(2, 60)
    near = base.replace(base.split()[40], "changed", 1)
    texts = [base, near.upper(), other, base, None, "", " \n", "one two", "One\ttwo", "x " * 60,
             other + " " + base[:300], "é🙂 " + sentence(3, 30), sentence(4, 30_000)]
    made = [(i, t, "n", "r", 1) for i, t in enumerate(texts)]
    return made + [made[2], (None, "no id here", "n", "r", 1), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows):
    sets, name = [shingle_set(r[1]) for r in rows], list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    name[i] = name[j] = min(name[i], name[j])
    ids = {n: [rows[i][0] for i in range(len(rows)) if name[i] == n and rows[i][0] is not None] for n in set(name)}
    return Counter((r[0], len(s), min(ids[n], default=None)) for r, s, n in zip(rows, sets, name))


def test_near_duplicates(docs, rows):
    found = near_duplicates.find_near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == components(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id in (0, 1, 2, 3, 7, 8)").collect()) == [0, 2, 7]
    assert near_duplicates.find_near_duplicates(docs.limit(0)).count() == 0


def test_signatures_of_unrelated_sets_share_no_coordinate():
    pick = np.random.default_rng(2)
    signatures = np.array([near_duplicates.signature(pick.integers(0, 2**63, 300, dtype=np.uint64)) for _ in range(3000)])
    repeated = sum(len(column) - len(np.unique(column)) for column in signatures.T)
    assert repeated < 3


def test_words_with_marks_and_capitals_keep_their_ids():
    """Made-up words around the places where the tokenizer might join a mark with its neighbour."""
    file = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    plain, ours = Tokenizer.from_file(file), token_files.WordTokenizer(open(file).read())
    pick, parts = random.Random(4), ["The", "it's", "I'LL", "don", "'", "É", "\u0130", "e\u0301", "🙂", "3", ")", ".", ",", "...", "!?", " ", "\n", "\u00a0",
                                     "<|endoftext|>", "<|ENDOFTEXT|>", "ΟΔΟΣ"]
    texts = ["".join(pick.choice(parts) for _ in range(12)) for _ in range(3000)]
    found = [np.frombuffer(ids, ours.id_type).tolist() for ids in ours.encode(texts)]
    assert ours.folds and ours.parts_marks
    assert found == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_large_lists_are_compared_across_their_parts(spark):
    """Chains of similar texts stay connected when a block holds only a few of them."""
    words = sentence(5, 60).split()
    texts = [" ".join([*[f"new{k}" for k in range(i)], *words[i:]]) for i in range(0, 24)]
    nodes = [near_duplicates.shingles(near_duplicates.hash_words(near_duplicates.pa.array([t]), True).of(0)) for t in texts]
    keys = [near_duplicates.set_key(n) for n in nodes]
    members = spark.createDataFrame([(keys[0], k) for k in keys], "pivot binary, node binary")
    table = spark.createDataFrame([(k, i, len(n)) for i, (k, n) in enumerate(zip(keys, nodes))], "node binary, row_key long, n_shingles long")
    named = spark.createDataFrame(list(enumerate(texts)), "row_key long, text string")
    links = near_duplicates._links(members, table, named, block_shingles=200)
    roots = near_duplicates.connected_components(links)
    assert roots.select("root").distinct().count() == 1 and roots.count() == len(texts) - 1


@pytest.mark.parametrize("part_blocks", [20_000, 1])
def test_repeated_passages(docs, rows, part_blocks):
    unique = [r for r in {r[:2]: r for r in rows}.values() if r[0] is not None]
    seen, expected = set(), {}
    for doc_id, text, *_ in sorted(unique, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        expected[doc_id] = len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()
    found = repeated_passages.remove_repeated_passages(docs, part_blocks).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected
    assert len(found) == sum(r[0] is not None for r in rows)


@pytest.mark.parametrize("part_blocks", [20_000, 1])
def test_long_repeats_are_one_factor(spark, part_blocks):
    passage = sentence(21, 1000)
    made = [(1, sentence(22, 30) + " " + passage), (2, passage + " " + sentence(23, 50)), (3, sentence(24, 7) + " " + passage)]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(made, "doc_id long, text string"), part_blocks)
    factors = {r.doc_id: [tuple(f) for f in r.factors or ()] for r in found.collect()}
    assert factors[1] == [] and factors[2] == [(0, 981, 1, 30)]
    assert part_blocks == 1 or factors[3] == [(7, 981, 1, 30)]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_pairs(docs, rows):
    file = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, file), file).collect()
    assert Counter((r.doc_id, tuple(r.ids), r.text) for r in found) == Counter(
        (r[0], tuple(library.encode(r[1] or "", add_special_tokens=False).ids), r[1] or "") for r in rows)
    pairs = byte_pairs.BytePairs(open(file, encoding="utf-8").read())
    pick = random.Random(6)
    for _ in range(3000):
        text = "".join(pick.choices(" \t\n\x0b\x1c\x85\xa0　abcTHE'sdllve019²٣é漢🙂!?.́<|>", k=pick.randrange(30)))
        assert np.frombuffer(pairs.encode(text), "<i4").tolist() == library.encode(text, add_special_tokens=False).ids
    special = "a<|endoftext|> b"
    assert pairs.decode(np.frombuffer(pairs.encode(special), "<i4").tolist()) == special


def test_token_files(docs, rows, scratch):
    file = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    files = token_files.write_token_files(docs, f"file://{scratch}/tokens", file, end_id=2, length=16)
    found = token_files.document_checksums(files).collect()
    ids = [(r[0], np.array([*library.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4")) for r in rows]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == Counter((d, len(i), zlib.crc32(i.tobytes())) for d, i in ids)
    at = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    named = [r.doc_id for r in sorted(found, key=lambda r: r.start) if r.doc_id is not None]
    assert named == sorted(named)
    reader = token_files.open_sequences(files.orderBy("part").first()["file"])
    first, mask = token_files.sequence(reader, 0)
    assert len(first) == len(mask) == 16 and not first.flags.owndata


# Made-up credentials; none was ever valid.
SECRETS = ['token=secret=abcdefghijklmnop é secret: "ABCDEFGHIJKLMNOP" x', "secret=token: abcdefghijklmnop", None, "",
           "é🙂 AKIA" + "A" * 20 + " 0123456789abcdef0 password=0123456789abcdef0", "token=short"]


def plain_spans(text):
    rules = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
             ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16)]
    found = [(m.start(), k, m.end(), kind) for k, (kind, p, group, least) in enumerate(rules)
             for m in p.finditer(text or "") if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_secret_scan_uses_its_ledger(spark, scratch):
    docs = spark.createDataFrame([(i, t, "b", "x") for i, t in enumerate([*SECRETS, SECRETS[0]])], "doc_id long, text string, blob string, rule string")
    ledger = f"{scratch}/ledger"
    for _ in range(2):
        found = secret_scan.scan_secrets(docs, ledger).collect()
        assert {r.doc_id: [tuple(s) for s in r.secrets] for r in found} == {
            i: plain_spans(t) for i, t in enumerate([*SECRETS, SECRETS[0]])}
        assert spark.read.parquet(f"{ledger}/scanned").count() == len(secret_scan.RULES) * 5
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs, ledger).collect()}
    assert clean[0] == "[secret] é [secret]\" x" and clean[2] is None and clean[5] == SECRETS[5]
    assert clean[4] == "é🙂 [secret] [secret] [secret]"


def test_keys_tokens_and_logins(spark, scratch):
    """All secrets are made up for the test."""
    kinds = {"private_key": "-----BEGIN RSA PRIVATE KEY-----\nMIIx\nyz\n-----END RSA PRIVATE KEY-----",
             "signed_token": "eyJhbGciOiJ.eyJzdWIiOiIx." + "Q_-x" * 5, "host_token": "ghp_" + "Zy" * 18,
             "chat_token": "xoxb-" + "1z-" * 8, "login": "://anna:hunter22@"}
    texts = [f"é {secret} end" for secret in kinds.values()] + ["-----BEGIN PRIVATE KEY-----\ncut off"]
    clean = ["see https://example.com:8080/a@b", "eyJ.eyJ.x", "a PRIVATE KEY----- alone", "ghp_short xox", "mail anna@example.com"]
    docs = spark.createDataFrame(list(enumerate(texts + clean)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.scan_secrets(docs, f"{scratch}/ledger").collect()}
    expected = {i: [(2, 2 + len(secret), kind)] for i, (kind, secret) in enumerate(kinds.items())} | {5: [(0, len(texts[5]), "private_key")]}
    assert found == expected | {i: [] for i in range(len(texts), len(texts + clean))}


def test_languages(spark):
    words = {"aa": "lorem ipsum dolor sit amet", "bb": "zwei drei vier fünf sechs"}
    made = [(i, " ".join(random.Random(i).choices(words[k].split(), k=12)), k) for i in range(40) for k in words]
    model = language.fit_language_model(spark.createDataFrame([*made, (99, None, "aa"), (99, "x", None)], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "Dolor amet", "z"), (2, "dreizehn", "z"), (3, None, "z"), (4, "12 !?", "z"), (5, "", "z")],
                                  "doc_id long, text string, score string")
    found = {r.doc_id: r for r in language.identify_languages(asked, model).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert sorted(r.doc_id for r in language.keep_identified(asked, model).collect()) == [1, 2]
    nothing = language.fit_language_model(asked.select("text", F.lit(None).cast("string").alias("lang")))
    assert language.identify_languages(asked, nothing).where("lang_pred <> 'und'").count() == 0


def test_texts_in_unlearned_languages_go(spark):
    learned = [("the quick brown fox jumps over the lazy dog", "en"), ("der schnelle braune fuchs springt", "de")] * 3
    model = language.fit_language_model(spark.createDataFrame(learned, "text string, lang string"))
    asked = spark.createDataFrame([(1, "The dog jumps over foxes"), (2, "быстрая лиса прыгает"), (3, "xqzv wkpt jjqx"), (4, "Der Fuchs")],
                                  "doc_id long, text string").withColumn("lang", F.lit("en"))
    kept = language.keep_identified(asked, model)
    assert kept.columns == asked.columns
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, "en"), (4, "de")]
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_languages_keep_the_words_of_small_samples(spark):
    letters = "abcdefghijklmnopqrst"
    many = " ".join(a + b + c + d for a in letters for b in letters for c in letters for d in letters[:10])
    learned = [(many, "aa")] * 2 + [("zwzw " * 2, "bb")]
    model = language.fit_language_model(spark.createDataFrame(learned, "text string, lang string"))
    assert len(model.words) == 80_001 and "zwzw" in model.words


def test_toxicity_on_held_out_texts(spark):
    # "grobnik" and its endings are made up to stand for insults.
    def text(i):
        words = [*sentence(i, 40).split(), *(["grobnik" + "aeiou"[i % 5]] if i % 4 == 0 else [])]
        random.Random(i).shuffle(words)
        return re.sub(r"\d", "", " ".join(words))

    learned = spark.createDataFrame([(text(i), int(i % 4 == 0)) for i in range(400)], "text string, toxic int")
    model = toxicity.fit_toxicity(learned)
    asked = spark.createDataFrame([(i, text(i)) for i in range(1000, 1200)] + [(-1, None), (-2, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score_toxicity(asked, model).collect()}
    assert sum(found[i].predicted == (i % 4 == 0) for i in range(1000, 1200)) >= 195
    assert found[-1].predicted == found[-2].predicted == 0 and all(0 <= r.score <= 1 for r in found.values())
    toxicity.fit_toxicity(learned.limit(0))


def test_toxicity_learns_from_every_letter_sequence(spark):
    letters = "abcdefghijklmnopqrstuvwxyzàéîõ"
    texts = [" ".join(a + b + c + d for c in letters for d in letters) for a in letters for b in letters]
    learned = spark.createDataFrame([(t, i % 2) for i, t in enumerate(texts)], "text string, toxic int")
    assert len(toxicity.fit_toxicity(learned).sequences) > 500_000


def test_fingerprints(spark, docs, rows):
    made = fingerprints.with_fingerprint(docs.where("doc_id is not null"))
    pairs = made.alias("a").join(made.alias("b").where("doc_id in (0, 2, 4, 12)"), F.lit(True)).select(
        F.col("a.text").alias("s"), F.col("b.text").alias("t"),
        fingerprints.resemblance(F.col("a.fingerprint"), F.col("b.fingerprint")).alias("r"),
        fingerprints.containment(F.col("a.fingerprint"), F.col("b.fingerprint")).alias("c"),
        fingerprints.distinct_shingles(F.col("a.fingerprint")).alias("n")).collect()
    plain = lambda t: (lambda w: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())((t or "").encode().split())
    for p in pairs:
        a, b = plain(p.s), plain(p.t)
        assert abs(p.r - (len(a & b) / len(a | b) if a | b else 1)) < 0.2
        assert abs(p.c - (len(a & b) / len(a) if a else 1)) < 0.3
        assert abs(p.n - len(a)) <= 0.4 * len(a)
    halves = made.where("doc_id in (0, 2)").withColumn("whole", F.lit(1))
    whole = fingerprints.merge_parts(halves, "whole").first()["fingerprint"]
    assert whole == sorted({h for r in halves.collect() for h in r.fingerprint})[:fingerprints.SIZE]


def test_chats_round_trip(spark):
    # Made-up turns that try to imitate the template's marks.
    turns = [(1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", r"\### Assistant: </turn> ok"), (1, 2, "assistant", "more\\"),
             (2, 1, "a:b", "### "), (2, 0, None, None), (2, 2, "assistant", ""), (3, None, "user", "<</turn>"), (3, None, "user", "<\\/")]
    made = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, formatted string")
    read = {r.conv_id: r for r in chat_format.read_chats(chat_format.format_chats(made)).collect()}
    for conv in (1, 2, 3):
        said = sorted((t[1] if t[1] is not None else -1, t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        assert [tuple(t) for t in read[conv].turns] == [t[1:] for t in said]
        assert read[conv].learned == "".join(t[2] for t in said if t[1] == "assistant")
    assert read[1].formatted.count("### assistant:") == 1
    assert chat_format.format_chats(made.limit(0)).count() == 0


def test_benchmark_leaks(spark):
    asked = "Anna buys 12 apples for 30 dollars and sells 12 pears to Boris for twice the price of one apple how much"
    other = asked.replace("Anna", "Clara").replace("12", "15").replace("30", "45").replace("Boris", "David")
    texts = [f"So. {asked}", f"Well then.\n{other} indeed", other.replace("15 pears", "99 pears"), None, "", asked.upper(), sentence(9, 200), asked]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate([*texts])] + [(0, texts[0], 7)], "doc_id long, text string, item_id long")
    items = spark.createDataFrame([(1, asked), (2, None), (3, "")], "item_id long, text string")
    found = {r.doc_id: r.exact for r in benchmark_leaks.find_leaks(docs, items).collect()}
    assert found == {0: True, 1: False, 5: True, 7: True}
    kept = benchmark_leaks.remove_leaks(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {2, 3, 4, 6}
    assert benchmark_leaks.find_leaks(docs, items.limit(0)).count() == 0


def leaks_of(spark, item, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = benchmark_leaks.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    return {r.doc_id for r in found.collect()}


def test_leaks_with_words_added_dropped_or_changed(spark):
    for size in (15, 22, 60):
        words = [re.sub(r"\d", lambda d: "abcdefghij"[int(d[0])], w) for w in sentence(11, size).split()]
        edits = [[*words[:k], *new, *words[k + gone:]] for k in range(size) for new, gone in ((["new"], 0), ([], 1), (["new"], 1))]
        assert leaks_of(spark, " ".join(words), *map(" ".join, edits)) == set(range(3 * size))
    asked = "the baker sends nine fresh loaves over to Boris who then cuts each of them into slices"
    assert leaks_of(spark, asked, asked.replace("Boris", "John Smith"), " ".join(asked.split()[:7])) == {0}


def test_common_phrases_are_no_leaks(spark):
    asked = "read the passage below and then answer the question that follows"
    item = f"{asked} {sentence(21, 28)}"
    docs = spark.createDataFrame([(0, f"Homework: {asked} on page nine"), (1, f"So {item}"), (2, item.rsplit(" ", 9)[0])], "doc_id long, text string")
    found = benchmark_leaks.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.exact for r in found.collect()} == {1: True, 2: False}
    event = "one of the most important events in the history of the United States"
    assert leaks_of(spark, f"{sentence(22, 12)} {event} {sentence(23, 14)}", f"It was {event} and beyond") == set()


def test_leaks_word_for_word_in_any_case(spark):
    for asked in ("How Many Red Apples Did Old Anna Sell To Young Boris At The Fair", "1 2 4 8 16 32 64 128 256 512 1024 what",
                  "die große Straße führt an Anna und Boris vorbei bis zum Fluß hinter Köln"):
        assert leaks_of(spark, asked, asked, asked.upper(), asked.lower(), asked.title(), sentence(9, 200)) == {0, 1, 2, 3}


def test_leaks_whose_new_numbers_coincide(spark):
    asked = "a basket holds 3 apples and 5 pears so how many pieces of fruit are in it now"
    assert leaks_of(spark, asked, asked.replace("3", "4").replace("5", "4")) == {0}


def test_digest_of_kept_words(spark, data_root):
    found = repeated_passages.run_repeated_passages(spark, f"{data_root}/sf0.001").where("n_words = 0").collect()
    assert all(r.kept_sha256 == hashlib.sha256(b"").hexdigest() for r in found)


def test_callers_columns_survive_under_any_name(spark, scratch):
    """The password is made up for the test."""
    names = ["row", "row_key", "_row_key", "_blob", "_secrets", "_fingerprint"]
    docs = spark.createDataFrame([(1, "password = abcdefgh12345678", *names), (2, sentence(9, 40), *names), (3, None, *names)],
                                 "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    benchmark = spark.createDataFrame([(1, sentence(10, 30))], "item_id long, text string")
    for result in (near_duplicates.keep_one_of_each(docs), benchmark_leaks.remove_leaks(docs, benchmark),
                   secret_scan.redact_secrets(docs, f"{scratch}/ledger"), fingerprints.with_fingerprint(docs).drop("fingerprint")):
        assert result.columns == docs.columns
        assert sorted((r.doc_id, *r[2:]) for r in result.collect()) == [(i, *names) for i in (1, 2, 3)]
