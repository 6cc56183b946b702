"""Quality rules for texts: statistics, and a decision list learned from labelled ones.

Everything here is DataFrame and SQL functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.text import SPACE, WORD, labelled_sample, words
from tillcast.session import cut_lineage

#: Words of a window that counts as repeated when the text has it twice.
WINDOW = 8
#: What rules may compare, as shares of the text.
FEATURES = {
    "symbol_share": "n_symbols / word_chars",
    "capital_share": "n_capitals / word_chars",
    "mean_word_length": "word_chars / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "distinct_share": "n_distinct_words / n_words",
    "repeated_line_share": "n_dup_lines / n_lines",
}


def _n_repeat_words(words: str) -> Column:
    """Words that lie in a window of 8 words found twice or more in the text, the first one included.

    Windows are compared by 64-bit hashes.  Sorted by hash and position, a
    repeated window has an equal neighbour; in order of position each adds the
    words that the one before it did not cover.
    """
    hashes = f"transform(sequence(1, size({words}) - {WINDOW - 1}), i -> xxhash64(slice({words}, i, {WINDOW})))"
    ordered = "sort_array(transform(h, (x, i) -> struct(x, i)))"
    again = ("filter(transform(s, (e, k) -> if(get(s, k - 1).x = e.x or get(s, k + 1).x = e.x, e.i, null)), "
             "p -> p is not null)")
    covered = (f"aggregate(sort_array(p), struct(0L as n, -{WINDOW} as last), (sum, at) -> "
               f"struct(sum.n + least({WINDOW}, at - sum.last) as n, at as last), sum -> sum.n)")
    # Each transform over a one-element array names a value, so that it is computed once.
    count = f"transform(array({ordered}), s -> transform(array({again}), p -> {covered})[0])[0]"
    by_hash = f"transform(array({hashes}), h -> if(size(array_distinct(h)) = size(h), 0L, {count}))[0]"
    return F.expr(f"if(size({words}) < {WINDOW + 1}, 0L, {by_hash})")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with counts of it; a null text counts as empty.

    ``n_words`` and ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_lines`` with a word, ``n_dup_lines``
    (equal to an earlier line), ``n_repeat_words`` (in repeated windows of 8
    words), ``n_distinct_words`` and ``n_capitals``.  Input columns with these
    names are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words",
             "n_capitals"]
    kept = [c for c in docs.columns if c not in [text, *names]]
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    rows = docs.select(*kept, body.alias("_text"), words(F.col(text)).alias("_words"), lines.alias("_lines"))

    def of(pattern: str) -> Column:
        return F.char_length(F.regexp_replace("_text", f"[^{pattern}]+", "")).cast("long")

    counts = [F.size("_words"), F.char_length(F.regexp_replace("_text", SPACE + "+", "")), of("#*$%&|<>"), F.size("_lines"),
              F.size("_lines") - F.size(F.array_distinct("_lines")), _n_repeat_words("_words"),
              F.size(F.array_distinct("_words")), of(r"\p{Lu}")]
    return rows.select(*kept, *[c.cast("long").alias(n) for c, n in zip(counts, names)])


@dataclass(frozen=True)
class Condition:
    """A threshold on one feature."""

    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = feature(self.feature)
        return value >= self.threshold if self.at_least else value < self.threshold


@dataclass
class DecisionList:
    """Rules in order; a text is rejected by the first of which it meets all conditions, and else kept."""

    rules: list = field(default_factory=list)

    def deciding_rule(self) -> Column:
        """The number of the rule that rejects a row, from 1; null if none does."""
        out = F.when(F.lit(False), F.lit(0))
        for i, rule in enumerate(self.rules, 1):
            out = out.when(all_of(rule), F.lit(i))
        return out

    def keeps(self) -> Column:
        return self.deciding_rule().isNull()


def feature(name: str) -> Column:
    """A feature of a row of :func:`text_statistics`; 0 where its divisor is 0."""
    above, below = FEATURES[name].split(" / ")
    return F.coalesce(F.try_divide(F.col(above).cast("double"), F.col(below)), F.lit(0.0))


def all_of(rule: list) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _bin(value: Column, thresholds: list) -> Column:
    """How many of the thresholds a value reaches."""
    reached = F.filter(F.array(*[F.lit(t) for t in thresholds]), lambda t: t <= value)
    return F.size(reached) if thresholds else F.lit(0)


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """FOIL's information gain of a condition."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def _grow(rows: DataFrame, edges: dict, longest: int) -> list:
    """Adds the condition of the highest gain until the rule covers no good text.

    One query counts the bad and good texts in every bin of every feature; running sums of those
    give the coverage of all thresholds.
    """
    rule: list[Condition] = []
    names = list(edges)
    while len(rule) < longest:
        cells = rows.filter(all_of(rule)).select("bad", F.posexplode("bins").alias("feature", "bin"))
        counts = cells.groupBy("feature", "bin").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
        bad_all, n_all = (sum(r[k] for r in counts if r["feature"] == 0) for k in ("bad", "n"))
        if not bad_all or bad_all == n_all:
            break
        best, best_gain = None, 0.0
        for f, name in enumerate(names):
            for b, threshold in enumerate(edges[name], 1):
                above = [r for r in counts if r["feature"] == f and r["bin"] >= b]
                bad, n = sum(r["bad"] for r in above), sum(r["n"] for r in above)
                for at_least, p, every in ((True, bad, n), (False, bad_all - bad, n_all - n)):
                    gain = _gain(p, every - p, bad_all, n_all - bad_all)
                    if gain > best_gain + 1e-9:
                        best, best_gain = Condition(name, at_least, threshold), gain
        if best is None:
            break
        rule.append(best)
    return rule


def _prune(rows: DataFrame, rule: list) -> tuple[list, int, int]:
    """Drops the last conditions while that makes (bad - good) / (bad + good) of other texts no smaller."""
    sums = []
    for k in range(1, len(rule) + 1):
        covered = all_of(rule[:k])
        sums += [F.sum(F.when(covered, F.col("bad"))).alias(f"bad{k}"), F.count(F.when(covered, 1)).alias(f"n{k}")]
    got = rows.agg(*sums).first()
    worth = [(2 * (got[f"bad{k}"] or 0) - got[f"n{k}"]) / max(1, got[f"n{k}"]) for k in range(1, len(rule) + 1)]
    k = worth.index(max(worth)) + 1
    return rule[:k], got[f"bad{k}"] or 0, got[f"n{k}"]


def learn_rules(statistics: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
                per_class: int = 5000, most_rules: int = 12, longest: int = 4, precision: float = 0.95) -> DecisionList:
    """Learns rules that reject bad texts (label 0) by sequential covering.

    ``statistics`` comes from :func:`text_statistics`.  Of about ``per_class``
    labelled texts of each kind two thirds grow the rules and a third prunes
    them (Cohen, "Fast effective rule induction", 1995).  Texts that a rule
    covers are set aside before the next one is grown.  Learning ends when a
    pruned rule is right for less than ``precision`` of the texts that it
    covers, so good texts are kept.  Without labels of both kinds there is no rule.
    """
    marks = labels.filter(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_mark"))
    sample = labelled_sample(marks, "_mark", per_class, "_key")
    rows = statistics.join(sample, statistics[key] == sample["_key"]).withColumn("bad", (1 - F.col("_mark")).cast("long"))
    rows = cut_lineage(rows.withColumn("prune", F.pmod(F.xxhash64(F.lit(31), "_key"), F.lit(3)) == 0).coalesce(4))
    parts = [F.percentile_approx(feature(f), [i / 40 for i in range(1, 40)], 1000).alias(f) for f in FEATURES]
    cuts = rows.groupBy("bad").agg(*parts).collect()
    if len(cuts) < 2:
        return DecisionList()
    edges = {f: sorted({float(x) for r in cuts for x in r[f]}) for f in FEATURES}
    # Halfway between neighbours, so that a rule doesn't end right at a seen value.
    edges = {f: [(a + b) / 2 for a, b in zip(e, e[1:])] for f, e in edges.items()}
    rows = cut_lineage(rows.withColumn("bins", F.array(*[_bin(feature(f), e) for f, e in edges.items()])))
    found = DecisionList()
    while len(found.rules) < most_rules:
        left = rows.filter(found.keeps())
        rule = _grow(left.filter("not prune"), edges, longest)
        if not rule:
            break
        rule, bad, n = _prune(left.filter("prune"), rule)
        if n == 0 or bad < precision * n:
            break
        found.rules.append(rule)
    return found
