"""Scanning every version of every text for secrets, once per distinct content and rule version.

A ledger remembers which contents were scanned under which rule version, and what
was found. A scan names each text by its SHA-256, looks up what the ledger lacks,
runs only the missing rules over one copy of only those texts, and joins findings
back to every document that has or had the content. Scanning grown or re-delivered
data again therefore costs as much as the new contents in it; a rule whose version
changes runs again over everything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.session import new_workspace
from gustline.sources.tables import table_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    Every match holds the text ``marker``; texts without it are passed over quickly.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1
    marker: str = ""

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: Assigned values, access keys and long hexadecimal numbers.
COMMON_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18, marker="AKIA"),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Private keys (a truncated one up to the end of its text), signed web tokens, tokens of code hosts and chat services, and logins in URLs.
RULES = COMMON_RULES + (
    Rule("private_key", r"(?s)-----BEGIN [A-Z0-9\x20]{0,40}PRIVATE KEY-----.*?(?:-----END [A-Z0-9\x20]{0,40}PRIVATE KEY-----|\z)",
         marker="PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{16,}", marker=".eyJ"),
    Rule("host_token", r"gh[oprsu]_[A-Za-z0-9]{36,}", marker="gh"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{20,}", marker="xox"),
    Rule("login", r"://[^\s:/@?#]{1,100}:[^\s:/@?#]{6,100}@", marker="://"),
)

_SCANNED = "blob binary, rule string"
_FOUND = "blob binary, rule string, start long, end long"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A ledger table, or an empty one if it was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _matches(text: Column, rule: Rule) -> Column:
    """A rule's matches in order: characters since the match before, of the match, and of its secret."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    secret = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), whole.alias("whole"), secret.alias("secret"))
    sized = F.transform(F.slice(pieces, 1, F.size(whole)), lambda m, i: F.struct(
        F.lit(rule.key).alias("rule"), i.alias("place"), F.length(m["gap"]).cast("long").alias("gap"),
        F.length(m["whole"]).cast("long").alias("size"), (F.length(m["secret"]) >= rule.least).alias("counts")))
    return F.when(F.array_contains("rules", rule.key) & text.contains(rule.marker) & text.rlike(rule.pattern), sized).otherwise(F.array())


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan what the ledger lacks of ``versions`` (``version`` long, ``blob``, ``text``) and append it.

    Findings are written before the scan is recorded, so a job that fails between
    the two scans again; readers ignore the repeated findings.
    """
    spark = versions.sparkSession
    done = (_read(spark, f"{ledger}/scanned", _SCANNED).groupBy("blob")
            .agg(F.collect_set("rule").alias("done")))
    wanted = F.array(*[F.lit(r.key) for r in rules])
    pending = (versions.groupBy("blob").agg(F.min("version").alias("version")).join(done, "blob", "left")
               .withColumn("rules", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))))
               .where(F.size("rules") > 0).select("version", "blob", "rules"))
    texts = pending.join(versions.select("version", "text"), "version")
    # Outer, so that Spark doesn't run the patterns a first time to see whether there are matches.
    matches = texts.select("blob", F.inline_outer(F.concat(*[_matches(F.col("text"), r) for r in rules]))).where("rule is not null")
    upto = Window.partitionBy("blob", "rule").orderBy("place")
    end = F.sum(F.col("gap") + F.col("size")).over(upto)
    found = (matches.distinct().withColumn("end", end).where("counts")
             .select("blob", "rule", (F.col("end") - F.col("size")).alias("start"), "end"))
    found.write.mode("append").parquet(f"{ledger}/found")
    pending.select("blob", F.explode("rules").alias("rule")).write.mode("append").parquet(f"{ledger}/scanned")


def scan_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in every document, scanning only contents that ``ledger`` has not seen under these rules.

    Needs ``doc_id`` and ``text``; other columns are ignored. ``ledger`` is a folder
    that Spark can write; one that does not exist yet is an empty ledger. Returns one
    row for each input row: ``doc_id`` and ``secrets``, an array of ``start``, ``end``
    (in characters, end exclusive) and ``kind``, by start and then by the order of
    ``rules``. Null and empty texts have none.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("_blob", _blob())
    return texts.join(_found_in(texts, ledger, rules), "_blob", "left").select("doc_id", _or_none("_secrets").alias("secrets"))


def redact_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other columns and texts without secrets stay as they are."""
    texts = docs.select(F.struct("*").alias("row"), "doc_id", "text", _blob().alias("_blob"))
    found = texts.join(_found_in(texts, ledger, rules), "_blob", "left")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def piece(at: Column, end: Column) -> Column:
        return F.substring(F.col("text"), (at + 1).cast("int"), F.greatest(end - at, F.lit(0)).cast("int"))

    # A secret that starts inside the one before it adds only what it covers beyond.
    cut = F.aggregate("_secrets", start, lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"),
        F.when(s["start"] >= done["at"], F.concat(done["parts"], F.array(piece(done["at"], s["start"]), F.lit(mark))))
        .otherwise(done["parts"]).alias("parts")),
        lambda done: F.concat(F.array_join(done["parts"], ""), piece(done["at"], F.length("text").cast("long"))))
    text = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(cut)
    return found.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def _blob() -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"), 256))


def _or_none(secrets: str) -> Column:
    return F.coalesce(secrets, F.array().cast("array<struct<start: long, end: long, kind: string>>"))


def _found_in(texts: DataFrame, ledger: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Bring the ledger up to date with ``texts``; return ``_blob`` and ``_secrets`` of all it has secrets for."""
    update_ledger(texts.select(F.xxhash64("doc_id", "text").alias("version"), F.col("_blob").alias("blob"),
                               F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")), ledger, rules)
    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.key), F.lit(i))])
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    found = (_read(texts.sparkSession, f"{ledger}/found", _FOUND).where(F.col("rule").isin([r.key for r in rules]))
             .distinct().groupBy("blob").agg(F.array_sort(F.collect_list(
                 F.struct("start", order[F.col("rule")].alias("place"), "end"))).alias("spans")))
    return found.select(F.col("blob").alias("_blob"), F.transform("spans", lambda s: F.struct(
        s["start"], s["end"], kinds[s["place"]].alias("kind"))).alias("_secrets"))


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets per row of ``documents``: the common kinds' counts and digest, and the spans of all kinds. A new ledger unless one is given."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = scan_secrets(docs, ledger or new_workspace(spark, "secrets"))
    common = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in COMMON_RULES]))
    return found.select("doc_id", *[_count(r.kind).alias(f"n_{r.kind}") for r in COMMON_RULES],
                        F.sha2(_listed(common).cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
