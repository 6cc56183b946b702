"""Finding secrets in every version of many texts, scanning each content once.

Versions are addressed by the SHA-256 of their text.  A ledger remembers which
contents were scanned by which rules, and what was found; a run scans only
contents and rule versions that the ledger lacks, and joins all findings back
to the paths that hold them.  Everything here is DataFrame and SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.session import cut_lineage

#: Rows of a table that is sent to every executor, instead of joining by a shuffle.
BROADCAST_ROWS = 50_000
#: Parts into which the paths of one content are split when they are joined with its findings.
SALTS = 32


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: a pattern, and the least length of the part that group ``group`` matches.

    Matches do not overlap; those that are too short are dropped afterwards.
    Raise ``version`` with every change, so that stored contents are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               group=2, least=8),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

_MATCHES = "array<struct<gap:int,size:int,measured:int>>"
LEDGER_SCHEMA = f"blob binary, rules array<string>, found array<struct<rule:string,matches:{_MATCHES}>>"


def blob_id(text: Column) -> Column:
    """The address of a content; null is the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The stored ledger; an empty one before the first run."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def _matches(text: Column, rule: SecretRule) -> Column:
    """For each match in order: the characters since the last one, its own, and those of the measured group."""
    found, measured = (F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(g)) for g in (0, rule.group))
    gaps = F.split(text, rule.pattern, -1)
    parts = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("hit"), measured.alias("part")), lambda m: F.struct(
        F.char_length(m["gap"]).alias("gap"), F.char_length(m["hit"]).alias("size"),
        F.char_length(m["part"]).alias("measured")))
    return F.slice(parts, 1, F.size(found))  # the text after the last match is no match


def _unseen(versions: DataFrame, todo: DataFrame) -> DataFrame:
    """One text for each content of ``todo``.

    Copies are merged before the shuffle.  When little is new, all other texts
    are left out before it as well.
    """
    if todo.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        versions = versions.join(F.broadcast(todo.select("blob")), "blob", "left_semi")
    return versions.groupBy("blob").agg(F.first("text").alias("text")).join(todo, "blob")


def scan_new(versions: DataFrame, ledger_path: str, rules=RULES) -> None:
    """Scans the contents of ``versions`` (``blob``, ``text``) by the rules that have not seen them; extends the ledger.

    A run that fails before its write leaves the ledger as it was.
    """
    spark, names = versions.sparkSession, F.array(*[F.lit(r.name) for r in rules])
    known = read_ledger(spark, ledger_path).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("done"))
    contents = versions.select("blob").distinct().join(known, "blob", "left")
    todo = contents.select("blob", F.array_except(names, F.coalesce("done", F.array().cast("array<string>"))).alias("todo"))
    todo = cut_lineage(todo.filter(F.size("todo") > 0))
    text = F.col("text")
    found = [F.struct(F.lit(r.name).alias("rule"),
                      F.when(F.array_contains("todo", r.name) & text.rlike(r.pattern), _matches(text, r))
                      .otherwise(F.array().cast(_MATCHES)).alias("matches")) for r in rules]
    scanned = _unseen(versions, todo).select(
        "blob", F.col("todo").alias("rules"), F.filter(F.array(*found), lambda f: F.size(f["matches"]) > 0).alias("found"))
    scanned.write.mode("append").parquet(ledger_path)


def stored_spans(ledger: DataFrame, rules=RULES) -> DataFrame:
    """``blob`` and ``spans`` of the contents in which these rules found something, by start and then by rule."""
    order = {r.name: i for i, r in enumerate(rules)}
    found = ledger.select("blob", F.explode("found").alias("f")).select("blob", "f.*").filter(F.col("rule").isin(list(order)))
    # Runs at the same time may have scanned the same content.
    each = found.dropDuplicates(["blob", "rule"]).select("blob", "rule", F.posexplode("matches").alias("at", "m"))
    so_far = Window.partitionBy("blob", "rule").orderBy("at")
    placed = each.withColumn("end", F.sum(F.col("m.gap") + F.col("m.size")).over(so_far))
    rule_of = F.create_map(*[x for r in rules for x in (F.lit(r.name), F.struct(
        F.lit(order[r.name]).alias("place"), F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least")))])[F.col("rule")]
    long_enough = placed.withColumn("rule", rule_of).filter(F.col("m.measured") >= F.col("rule.least"))
    span = F.struct((F.col("end") - F.col("m.size")).alias("start"), "rule.place", "rule.kind", "end")
    spans = long_enough.groupBy("blob").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    return spans.withColumn("spans", F.transform("spans", lambda s: F.struct(s["kind"], s["start"], s["end"])))


def find_secrets(versions: DataFrame, ledger_path: str, path: str = "path", text: str = "text", rules=RULES) -> DataFrame:
    """The secrets in every row of ``versions``: its ``path``, its content's ``blob`` and an array of ``spans``.

    A span has its ``kind`` and the code points at which it starts and ends
    (exclusive).  Rows without a secret, or without a text, have an empty
    array; repeated rows and paths are kept, and other columns are not read.
    ``ledger_path`` is a folder in shared storage, kept from run to run.
    """
    texts = versions.select(blob_id(F.col(text)).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    scan_new(texts, ledger_path, rules)
    paths = versions.select(F.col(path).alias("path"), blob_id(F.col(text)).alias("blob"))
    spans = cut_lineage(stored_spans(read_ledger(versions.sparkSession, ledger_path), rules))
    if spans.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        joined = paths.join(F.broadcast(spans), "blob", "left")
    else:
        # One content may have a third of all paths.
        salted = spans.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = paths.withColumn("salt", F.pmod(F.xxhash64("path"), F.lit(SALTS)).cast("int")).join(
            salted, ["blob", "salt"], "left")
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return joined.select("path", "blob", F.coalesce("spans", none).alias("spans"))
