"""Quality rules whose thresholds carry a guarantee on labelled documents.

Each rule measures how common something is in a text per word: symbols, exclamation marks,
repeated lines, words in repeated three-word windows. A document is rejected where a measure
exceeds its cutoff. Cutoffs are chosen per stratum (such as a language) from labelled
documents so that, with confidence ``1 - delta`` for all of them together, at most ``alpha``
of a stratum's good documents are rejected:

* Rules are certified in two ways. Together, one cutoff holds for the largest of the measures,
  which takes few labels. Apart, each rule has its own cutoff and an equal part of ``alpha``, as
  rejections at worst add up; this takes more labels but suits measures of unlike scale.
* A cutoff is certified when the exact binomial probability of seeing so few rejected good
  documents, were the true rate above its part of ``alpha``, is below the significance level.
* The level is ``delta`` divided by the number of strata, ways and rules (Bonferroni). Within a
  rule cutoffs are tested from the loosest down to the first that fails, which needs no division.

Of the certified cutoffs, and then of the two ways, those that best separate bad from good
documents are used. A stratum with too few labels for any cutoff takes the cutoffs certified for
the documents of all strata; their limit holds for the documents as a whole. Everything here is
built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RULES = {"symbols": "n_symbols", "shouts": "_shouts", "dup_lines": "n_dup_lines", "repeats": "n_repeat_words"}
SPACE = r"[\x20\x09-\x0D]+"
STEPS = 100
TOGETHER = "together"


def measure(documents: DataFrame) -> DataFrame:
    """The documents with the counts that the rules read.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and ``base_failed``
    (fewer than 50 words, or more than half of them in repeated windows), and ``_shouts``;
    columns of these names are replaced. A null text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, SPACE, -1), "")
    counted = documents.withColumns({"_words": words, "_lines": lines}).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "_shouts": F.regexp_count(text, F.lit("!")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.slice(
            F.transform("_words", lambda word, i: F.xxhash64(
                word, F.get("_words", i + 1), F.get("_words", i + 2))),
            F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))})
    # Sorted by window, equal windows are neighbours. Texts without any skip the sort.
    placed = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
        F.transform("_windows", lambda window, i: F.struct(window.alias("w"), i.alias("i")))))
    counted = counted.withColumn("_placed", placed)
    same = lambda entry, i: F.get("_placed", i)["w"].eqNullSafe(entry["w"])
    starts = F.sort_array(F.transform(
        F.filter("_placed", lambda entry, i: same(entry, i + 1) | ((i > 0) & same(entry, F.greatest(i - 1, F.lit(0))))),
        lambda entry: entry["i"]))
    counted = counted.withColumn("_starts", starts)
    # Each window covers three words, less those that the next repeated window covers.
    covered = F.aggregate(
        F.transform("_starts", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - at, F.lit(3)))),
        F.lit(0), lambda total, size: total + size)
    counted = counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return counted.drop("_words", "_lines", "_windows", "_placed", "_starts").withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def _rate(count: str) -> Column:
    """Occurrences per word in hundredths, rounded up, at most 100."""
    return F.least(F.lit(STEPS), F.ceil(STEPS * F.col(count) / F.greatest(F.col("n_words"), F.lit(1)))).cast("int")


def _rates() -> Column:
    """The rate of every rule, and the largest of them, by name."""
    rates = [_rate(count) for count in RULES.values()]
    return F.map_from_arrays(F.array(*map(F.lit, [*RULES, TOGETHER])), F.array(*rates, F.greatest(*rates)))


def _exceeds(limits: Column, rules: list[str]) -> Column:
    """Whether a rate in ``_rates`` is above its limit; a rule without a limit rejects nothing."""
    return F.greatest(*(F.try_element_at("_rates", F.lit(rule)) > F.coalesce(
        F.try_element_at(limits, F.lit(rule)), F.lit(STEPS)) for rule in rules), F.lit(False))


def binomial_tail(successes: Column, trials: Column, rate: Column) -> Column:
    """``P(X <= successes)`` for a binomial ``X``, summed term by term in logarithms."""
    first = trials * F.log1p(-rate)
    odds = F.log(rate) - F.log1p(-rate)
    last = F.struct(first.alias("term"), first.alias("sum"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((trials - i + 1) / i) + odds
        high, low = F.greatest(state["sum"], term), F.least(state["sum"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))

    steps = F.when(successes > 0, F.sequence(F.lit(1).cast("long"), successes)).otherwise(F.array().cast("array<bigint>"))
    return F.least(F.lit(1.0), F.exp(F.aggregate(steps, last, add, lambda state: state["sum"])))


def certify_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang",
                    alpha: float = 0.02, delta: float = 0.05) -> DataFrame:
    """``shared, stratum, limits`` for every stratum with enough labels, and for all together.

    ``limits`` has the cutoff, in hundredths, of each rule that is applied. The row for the
    documents of all strata is ``shared``. ``labels`` has ``doc_id`` and ``quality`` (1: good).
    Documents with contradicting labels count as bad, those without a label or an id are not
    used, nor are those that fail the base rules, which no cutoff can save or lose. All labelled
    documents are used.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("_good"))
    own = F.struct(F.lit(False).alias("shared"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))
    every = F.struct(F.lit(True).alias("shared"), F.lit("").alias("stratum"))
    tested = measured.where("not base_failed").select("doc_id", F.array(own, every).alias("_in"), _rates().alias("_rates"))
    tested = tested.join(known, "doc_id").select(F.inline("_in"), "_rates", (F.col("_good") == 1).alias("_good"))
    place = ["shared", "stratum"]
    bins = tested.select(*place, "_good", F.explode("_rates").alias("rule", "step")).groupBy(*place, "rule", "step").agg(
        F.count_if("_good").alias("good"), F.count_if(~F.col("_good")).alias("bad"))
    # Every cutoff is tested, whether or not a document lies there. The loosest rejects nothing:
    # it passes where there are enough labels.
    grid = bins.select(*place, "rule").distinct().withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(STEPS))))
    rule = Window.partitionBy(*place, "rule")
    above = rule.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    counts = grid.join(bins, [*place, "rule", "step"], "left").na.fill(0, ["good", "bad"]).select(
        *place, "rule", "step", F.sum("good").over(rule).alias("goods"), F.sum("bad").over(rule).alias("bads"),
        F.coalesce(F.sum("good").over(above), F.lit(0)).alias("lost"),
        F.coalesce(F.sum("bad").over(above), F.lit(0)).alias("caught"))
    strata = bins.agg(F.count_distinct(*place).alias("_strata"))
    parts = F.when(F.col("rule") == TOGETHER, 1).otherwise(len(RULES))
    chance = F.when(F.col("lost") >= F.col("goods") * alpha / parts, F.lit(1.0)).otherwise(
        binomial_tail(F.col("lost"), F.col("goods"), alpha / parts))
    tests = counts.join(F.broadcast(strata)).withColumn(
        "_failed", (chance > delta / (2 * parts * F.col("_strata"))).cast("int"))
    loosest_first = rule.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    gain = F.col("caught") / F.greatest("bads", F.lit(1)) - F.col("lost") / F.greatest("goods", F.lit(1))
    passed = (tests.withColumn("_failures", F.sum("_failed").over(loosest_first)).where("_failures = 0")
              .groupBy(*place, "rule").agg(F.max_by(F.col("step"), F.struct(gain, "step")).alias("cutoff")))
    limits = passed.groupBy(*place).agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_limits"))

    def separation(rules: list[str]) -> Column:
        rejected = _exceeds(F.col("_limits"), rules).cast("int")
        mean = lambda good: F.coalesce(F.avg(F.when(good, rejected)), F.lit(0.0))
        return mean(~F.col("_good")) - mean(F.col("_good"))

    ways = tested.join(F.broadcast(limits), place).groupBy(*place).agg(
        F.any_value("_limits").alias("_limits"), (separation(list(RULES)) > separation([TOGETHER])).alias("_apart"))
    return ways.select(*place, F.map_filter(
        "_limits", lambda rule, _: (rule != TOGETHER) == F.col("_apart")).alias("limits"))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``measured`` with ``kept``: false where the base rules or a certified cutoff fail.

    The cutoffs, at most one per stratum and rule, become constants of the plan.
    """
    found = {(row["shared"], row["stratum"]): F.create_map(*(F.lit(c) for pair in row["limits"].items() for c in pair))
             for row in cutoffs.collect()}
    if not found:
        return measured.withColumn("kept", ~F.col("base_failed"))
    limits = found.pop((True, ""), F.lit(None).cast("map<string,int>"))
    if found:
        own = F.create_map(*(c for (_, name), known in found.items() for c in (F.lit(name), known)))
        limits = F.coalesce(F.try_element_at(own, F.coalesce(F.col(stratum).cast("string"), F.lit(""))), limits)
    judged = measured.withColumns({"_rates": _rates(), "_limits": limits})
    rejected = _exceeds(F.col("_limits"), [*RULES, TOGETHER])
    return judged.withColumn("kept", ~F.col("base_failed") & ~rejected).drop("_rates", "_limits")
