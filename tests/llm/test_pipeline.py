"""The corpus pipeline from raw documents to token ids, on a few made-up texts whose fate is known."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline

ENGLISH = "the river runs past old stone houses where people sell fresh bread and green apples every morning".split()
GERMAN = "der alte fluss fließt jeden morgen an kleinen häusern vorbei wo menschen frisches brot verkaufen".split()


def prose(words, seed, n=60):
    return " ".join(random.Random(seed).choices(words, k=n))


def test_every_stage_takes_effect(spark, scratch):
    question = ("A farmer named Walter sells 14 baskets of plums on Monday and 23 baskets on Tuesday, "
                "how many baskets does he still need to sell to reach 60 baskets this week?")
    clean = {i: (prose(ENGLISH, i), "en") for i in range(30)} | {i: (prose(GERMAN, i), "de") for i in range(30, 60)}
    secret = "password = made0up1for2this3test"  # made up for this test
    planted = {
        100: (clean[3][0], "en"),                                   # exact copy
        101: (clean[4][0] + " apples", "en"),                       # near copy
        102: (prose(ENGLISH, 102) + " " + question, "en"),          # benchmark question
        103: (prose(ENGLISH, 103) + " " + secret, "en"),            # secret
        104: ("быстрая лиса прыгает через ленивую собаку", None),   # language without labels
        105: (None, "en"),
        106: ("", "en"),
        107: (prose(GERMAN, 107), None),                            # label missing
    }
    rows = [(i, text, lang, "src", len(text or "")) for i, (text, lang) in (clean | planted).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    found = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, scratch).collect()}

    assert sorted(found) == [*range(60), 103, 107]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i in (*range(60), 107):
        assert list(found[i]) == library.encode((clean | planted)[i][0], add_special_tokens=False).ids
    redacted = library.decode(list(found[103]), skip_special_tokens=False)
    assert redacted.startswith(prose(ENGLISH, 103)) and "made0up1" not in redacted


def test_empty_corpus(spark, scratch):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                         ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
