"""Finding benchmark questions in documents, also when their numbers or names were changed.

A text becomes a template: numbers, units and names turn into typed placeholders,
and what they stood for is kept aside as slots. Documents and benchmark items meet
where five consecutive words are equal, in the template or word for word. Windows
that lie at about the same distance from each other in both texts count together,
so a word that was added, dropped or changed costs only the windows around it. An
item counts as leaked when these windows cover ten of its words and two fifths of them, which a
common phrase in a longer item doesn't, and the slots agree: one value in the item always
stands for one value in the document. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.lineage import saved
from gustline.sources.tables import table_path

WINDOW_WORDS = 5
#: Shorter texts have a single window, which is the whole text.
SHORTEST_DIVIDED = 8
#: Placeholders in a template's window, at most; all windows of an item count word for word.
MOST_PLACEHOLDERS = 3
#: Words of an item that a document must hold; items of fewer than twelve words need half of those beyond the seventh.
LEAST_WORDS = 10
#: Share of an item's words that a document must hold.
LEAST_SHARE = 0.4
#: Of these, words that must be unchanged; shorter items need all but three.
UNCHANGED_WORDS = 5
#: Words that may be added or dropped within an item, at least.
MOST_MOVED = 8
#: Benchmark windows are sent to every executor up to this number (24 bytes each), and joined by a shuffle beyond it.
SENT_WINDOWS = 1_000_000

UNITS = ("mm", "cm", "m", "km", "mi", "ft", "in", "mg", "g", "kg", "lb", "oz", "ml", "l", "ms", "s", "min", "h",
         "mph", "kph", "kmh", "km/h", "m/s", "meters", "metres", "miles", "feet", "inches", "grams", "kilograms",
         "pounds", "liters", "litres", "seconds", "minutes", "hours", "days", "dollars", "euros", "percent")


#: Marks before a word that a template replaces, one for each type.
NUMBER, UNIT, NAME = "\x01", "\x02", "\x03"
#: Punctuation around words that a template ignores, as it does characters that could pass for marks.
AROUND = "()[]{}<>|\"'`“”‘’«»,;:*_#&=~^@/\\" + "\x00" + NUMBER + UNIT + NAME


def _marked_words(text: Column) -> Column:
    """Words in lower case without the punctuation around them, each after its mark if it has one.

    A unit is one of ``UNITS`` after a number, and a name is a capitalised word
    inside a sentence. An ß becomes ss, as it does in capitals. The marks are set on the whole text, since conditions on
    every single word of a corpus would take most of the time.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    bare = F.array_join(F.transform(words, lambda w: F.btrim(w, F.lit(AROUND))), " ")
    # The full stop makes the first word the start of a sentence; it is taken off at the end.
    marked = F.concat(F.lit(". "), bare)
    for pattern, replacement in (
            (r" (?=[$€£+.-]?[0-9])", " " + NUMBER),
            (r" (?<![.?!] )(?=\p{Lu}\p{Ll})", " " + NAME),
            (f"(?i)( {NUMBER}[^ ]*+) (?=(?:{'|'.join(UNITS)})[.?!]*+(?![^ ]))", "$1 " + UNIT),
            (r"(?<![.?!])[.?!]++(?![^ ])", "")):
        marked = F.regexp_replace(marked, pattern, replacement)
    return F.when(F.size(words) > 0, F.split(F.replace(F.lower(F.substr(marked, F.lit(2))), F.lit("ß"), F.lit("ss")), " ")).otherwise(F.array())


def _is_marked(word: Column) -> Column:
    return word.between(NUMBER, NAME + "\U0010ffff")


def _unmarked(word: Column) -> Column:
    return F.translate(word, NUMBER + UNIT + NAME, "")


def _windows(texts: DataFrame, key: str) -> DataFrame:
    """``key``, ``words`` (with their marks), ``starts``, ``at`` and ``window`` (a hash) of every window of ``text``.

    Windows of the template come first, where it differs from the words themselves; ``starts`` has
    their places. Then come the windows of the words in lower case.
    """
    words = texts.where("text is not null").select(key, _marked_words(F.col("text")).alias("words"))
    short = F.size("words") < SHORTEST_DIVIDED
    last = F.when(short, 0).otherwise(F.size("words") - WINDOW_WORDS)
    marked = F.array_compact(F.transform("words", lambda w, i: F.when(_is_marked(w), i)))
    starts = F.array_distinct(F.flatten(F.transform(marked, lambda i: F.sequence(
        F.when(short, 0).otherwise(F.greatest(i - (WINDOW_WORDS - 1), F.lit(0))), F.least(i, last)))))
    joined = F.array_join("words", " ")
    # The last word added to a short text keeps it from matching a part of a longer one.
    end = F.when(short, " \n").otherwise("")
    template = F.regexp_replace(joined, f"([{NUMBER}{UNIT}{NAME}])[^ ]*+", "$1")
    # One array for both forms: Spark would move a column that is used once into the function below, and split the text for every window.
    ready = words.select(key, "words", starts.alias("starts"), F.split(
        F.concat(template, end, F.lit(" "), _unmarked(joined), end), " ").alias("forms"))
    width = F.when(short, SHORTEST_DIVIDED).otherwise(WINDOW_WORDS)
    plain = (F.size("forms") / 2).cast("int") + 1
    windows = F.concat(F.transform("starts", lambda i: F.xxhash64(F.slice("forms", i + 1, F.when(short, plain - 1).otherwise(WINDOW_WORDS)))),
                       F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice("forms", plain + i, width))))
    # An outer explode: Spark would test the size of an inner one's array first, and so build every array twice.
    return ready.select(key, "words", "starts", windows.alias("windows")).select(
        key, "words", "starts", F.posexplode_outer("windows").alias("at", "window"))


def _with_place(windows: DataFrame, place: str, cut: str) -> DataFrame:
    """Replace what is known of a window's text by the window's ``place`` and its own words, ``cut``."""
    in_template = F.col("at") < F.size("starts")
    width = F.when(F.size("words") < SHORTEST_DIVIDED, SHORTEST_DIVIDED).otherwise(WINDOW_WORDS)
    start = F.when(in_template, F.get("starts", F.col("at"))).otherwise(F.col("at") - F.size("starts"))
    return windows.withColumns({place: start, cut: F.slice("words", start + 1, width)}).drop("words", "starts", "at")


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of benchmark items, those of the template only with enough words that are not placeholders."""
    windows = _windows(benchmark.select("item_id", "text").distinct(), "item_id").where(F.array_join("words", "") != "")
    found = _with_place(windows.withColumns({"item_size": F.size("words"), "verbatim": F.col("at") >= F.size("starts")}),
                        "item_place", "item_words")
    return found.where(F.col("verbatim") | (F.size(F.filter("item_words", _is_marked)) <= MOST_PLACEHOLDERS))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``;
    other columns are ignored. Returns ``doc_id``, ``item_id``, ``n_windows`` found and
    ``exact`` (whether all windows of the item are there word for word, in any case), one row for each pair.
    Null and empty texts match nothing. An item of fewer than eight words matches
    only a document that is that item. Repeated rows count once.
    """
    items = saved(_item_windows(benchmark))
    windows = _windows(docs.select("doc_id", "text"), "doc_id")
    if items.count() <= SENT_WINDOWS:
        pairs = _with_place(windows.join(F.broadcast(items), "window"), "place", "found_words")
    else:
        pairs = _with_place(windows, "place", "found_words").join(items, "window")
    slots = F.filter(F.transform("item_words", lambda w, i: F.struct(
        (F.col("item_place") + i).alias("at"), w.alias("value"), _unmarked(F.get("found_words", i)).alias("found"))),
        lambda s: _is_marked(s["value"]))
    # Windows up to MOST_MOVED words apart have a part in common; each is in two.
    part = F.floor((F.col("place") - F.col("item_place")) / MOST_MOVED)
    matches = saved(pairs.select(
        "doc_id", "item_id", "item_size", "verbatim", F.explode(F.array(part - 1, part)).alias("part"), slots.alias("slots"),
        F.sequence("item_place", F.col("item_place") + F.size("item_words") - 1).alias("covered")))
    at = ["doc_id", "item_id", "part"]
    distinct = lambda places: F.size(F.array_distinct(F.flatten(F.collect_set(places))))
    same = F.filter("slots", lambda s: _unmarked(s["value"]) == s["found"])
    enough = matches.groupBy(at).agg(
        F.max("item_size").alias("size"), F.size(F.collect_set("covered")).alias("n_windows"), distinct("covered").alias("n_words"),
        (distinct("slots.at") - distinct(F.transform(same, lambda s: s["at"]))).alias("n_changed"),
        F.size(F.collect_set(F.when(F.col("verbatim"), F.col("covered")))).alias("n_verbatim")).where(
        (F.col("n_words") >= F.col("size") * LEAST_SHARE) & (F.col("n_words") >= F.least(F.lit(LEAST_WORDS), F.when(F.col("size") < SHORTEST_DIVIDED, F.col("size"))
                                     .otherwise(F.ceil((F.col("size") + SHORTEST_DIVIDED - 1) / 2))))
        & (F.col("n_words") - F.col("n_changed") >= F.least(F.lit(UNCHANGED_WORDS), F.col("size") - 3)))
    all_windows = F.when(F.col("size") < SHORTEST_DIVIDED, 1).otherwise(F.col("size") - (WINDOW_WORDS - 1))
    # A placeholder next to an added word can stand for either neighbour, so its value only has to be one that fits everywhere.
    values = matches.select(*at, F.explode("slots").alias("s")).groupBy(*at, "s.value", "s.found").agg(F.collect_set("s.at").alias("places"))
    unclear = values.groupBy(*at, "value").agg(F.max(F.size("places")).alias("most"), distinct("places").alias("n")).where("most < n")
    return (enough.join(unclear, at, "left_anti")
            .groupBy("doc_id", "item_id").agg(F.max("n_windows").alias("n_windows"), F.max(F.col("n_verbatim") == all_windows).alias("exact")))


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    row = F.xxhash64(F.col("doc_id"), F.col("text"))
    leaked = find_leaks(docs.select(row.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("row_key")).distinct()
    return docs.select(F.struct("*").alias("row"), row.alias("row_key")).join(leaked, "row_key", "left_anti").select("row.*")


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in ``documents``."""
    return find_leaks(spark.read.parquet(table_path(data_dir, "documents")),
                      spark.read.parquet(table_path(data_dir, "benchmark")))
