"""Quality rules whose cutoffs come with a guarantee, in DataFrame functions only.

Each rule rejects a document whose statistic exceeds a cutoff.  Cutoffs are chosen on
labelled documents, per stratum (language), so that with a stated confidence at most a
small share of good documents is rejected.  With ``n`` labelled good documents let ``k`` be
the largest count for which a binomial variable of ``n`` draws at the allowed share stays at
or below ``k`` with a probability within the permitted error; a cutoff that rejects no more
than ``k`` of them is safe.  ``k`` depends on ``n`` alone, so every higher cutoff is safe as
well and the most useful one may be taken.

A stratum with too few labels to certify any cutoff of its own takes those certified on the
labelled documents of all strata pooled.  For these the guarantee is a weaker one: at most
the allowed share of good documents is rejected over all strata together, mixed as in the
labels; within one such stratum the share may be higher.  The permitted error is divided by
the number of rules and strata, the pool counted as one more stratum (Bonferroni), so the
guarantees hold for all of them at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import let, settle, small_or_shuffled, words_of

#: Share of good documents that one rule may reject, and the error permitted over all rules.
FALSE_REJECTIONS = 0.005
ERROR = 0.05
REPEAT_WORDS = 5
#: Statistics are compared in steps of one part in GRID.
GRID = 1000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Each rule's statistic, from 0 to 1, by the counts of a text.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "exclamations": "n_exclamations / greatest(n_words, 1)",
    "long_words": "word_chars / greatest(n_words, 1) / 40",
}


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of REPEAT_WORDS words found at least twice in the text."""
    def covered(starts: Column) -> Column:
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda done, i: F.struct(
            (done["n"] + i + REPEAT_WORDS - F.greatest(done["end"], i)).alias("n"), (i + REPEAT_WORDS).alias("end")),
            lambda done: done["n"])

    def repeated(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, i: F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False))), lambda x: x["i"])))

    runs = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - REPEAT_WORDS), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(REPEAT_WORDS)])))
    return F.when(F.size(words) <= REPEAT_WORDS, 0).otherwise(
        let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(repeated(r)))))


def _count(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def text_counts(text: Column) -> Column:
    """The counts behind the rules, as a struct of longs; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = let(words_of(text), lambda words: F.struct(
        F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
        _repeated_words(words).alias("n_repeat_words")))
    return let(lines, lambda found: let(counted, lambda c: F.struct(*[v.cast("long").alias(n) for n, v in {
        "n_words": c["n_words"], "word_chars": c["word_chars"], "n_symbols": _count(text, r"#*$%&|<>"),
        "n_dup_lines": F.size(found) - F.size(F.array_distinct(found)), "n_repeat_words": c["n_repeat_words"],
        "n_lines": F.size(found), "n_capitals": _count(text, "A-Z"), "n_exclamations": _count(text, "!")}.items()])))


def allowed_rejections(n: Column, share: Column, error: Column) -> Column:
    """Largest ``k`` with P(Binomial(n, share) <= k) <= error, or -1 if there is none.

    Adds the terms of the binomial sum one by one, as logarithms, until they exceed the error.
    """
    odds = F.log(share) - F.log(1 - share)
    start = F.struct((n * F.log(1 - share)).alias("term"), (n * F.log(1 - share)).alias("total"),
                     F.when(n * F.log(1 - share) <= F.log(error), 0).otherwise(-1).alias("k"))

    def add(done: Column, i: Column) -> Column:
        term = done["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(done["total"], term), F.least(done["total"], term)
        return let(high + F.log1p(F.exp(low - high)), lambda total: F.struct(
            term.alias("term"), total.alias("total"),
            F.when((total <= F.log(error)) & (done["k"] == i - 1), i).otherwise(done["k"]).alias("k")))

    tries = F.sequence(F.lit(1), F.greatest(F.lit(1), F.ceil(n * share).cast("int")))
    return F.aggregate(tries, start, add, lambda done: done["k"])


def certified_cutoffs(stats: DataFrame, labels: DataFrame, false_rejections: float = FALSE_REJECTIONS,
                      error: float = ERROR) -> DataFrame:
    """The cutoffs of each stratum that can certify its own, and of all strata pooled.

    Returns ``pooled, stratum, cutoffs``: a map from rule to cutoff in steps of 1 / GRID, and
    one row with ``pooled`` set and an empty stratum for those that are not listed.
    ``stats`` has ``doc_id, stratum`` and one column per rule.  Of the safe cutoffs the one
    that best separates the labelled bad from the good is taken, the highest of equals.  A
    rule that catches nothing is not in the map.
    """
    marked = stats.join(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct(), "doc_id")
    values = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("value")) for r in RULES]))
    own = marked.select("stratum", "quality", values.alias("v")).groupBy("stratum", "v.rule", "v.value") \
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    both = F.explode(F.array(F.struct(F.lit(False).alias("pooled"), F.col("stratum")), F.struct(F.lit(True).alias("pooled"), F.lit("").alias("stratum"))))
    group = ["pooled", "stratum", "rule"]
    steps = own.select(both.alias("g"), "rule", "value", "good", "bad").groupBy("g.pooled", "g.stratum", "rule", "value") \
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    above = Window.partitionBy(*group).orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    steps = steps.select(*group, "value", F.coalesce(F.sum("good").over(above), F.lit(0)).alias("good_above"),
                         F.coalesce(F.sum("bad").over(above), F.lit(0)).alias("bad_above"),
                         F.sum("good").over(whole).alias("n_good"), F.sum("bad").over(whole).alias("n_bad"))
    steps = settle(steps)
    tests = max(1, steps.select(*group).distinct().count())
    groups = steps.select(*group, "n_good").distinct().select(*group, allowed_rejections(
        F.col("n_good").cast("int"), F.lit(false_rejections), F.lit(error / tests)).alias("allowed")).where("allowed >= 0")
    gain = F.col("bad_above") / F.greatest("n_bad", F.lit(1)) - F.col("good_above") / F.greatest("n_good", F.lit(1))
    useful = (F.col("good_above") <= F.col("allowed")) & (F.col("bad_above") > 0) & (gain > 0)
    best = steps.join(groups, group).groupBy(*group) \
        .agg(F.max(F.when(useful, F.struct(gain.alias("gain"), F.col("value").alias("cutoff")))).alias("best"))
    return best.groupBy("pooled", "stratum").agg(F.map_from_entries(F.collect_list(
        F.when(F.col("best").isNotNull(), F.struct("rule", "best.cutoff")))).alias("cutoffs"))


def apply_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", **risk: float) -> DataFrame:
    """Counts and verdict for every document.

    ``docs`` needs ``doc_id``, ``text`` and the ``stratum`` column (NULL is a stratum too).
    Returns ``doc_id``, the COUNTS, ``base_failed`` (fewer than 10 words, or over a fifth of
    them in repeated runs), ``broken`` (names of the rules whose cutoff is exceeded) and
    ``kept``.  Repeated rows are judged alike; without labels only the base rules act.
    """
    stats = docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                        text_counts(F.col("text")).alias("c")).select("doc_id", "stratum", "c.*")
    stats = settle(stats.withColumns({r: F.expr(f"cast(ceil(least({v}, 1) * {GRID}) as int)") for r, v in RULES.items()}))
    certified = settle(certified_cutoffs(stats, labels, **risk))
    pooled = certified.where("pooled").select("cutoffs").first()  # a number per rule
    common = F.create_map(*[F.lit(x) for rule in (pooled["cutoffs"] if pooled else {}).items() for x in rule]).cast("map<string,int>")
    cutoffs = small_or_shuffled(certified.where("NOT pooled").select("stratum", "cutoffs"))
    broken = F.array_compact(F.array(*[F.when(F.col(r) > F.col("cutoffs")[r], F.lit(r)) for r in RULES]))
    return stats.join(cutoffs, "stratum", "left") \
        .withColumn("base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")) \
        .withColumn("cutoffs", F.coalesce("cutoffs", common)).withColumn("broken", broken) \
        .select("doc_id", *COUNTS, "base_failed", "broken", (~F.col("base_failed") & (F.size("broken") == 0)).alias("kept"))
