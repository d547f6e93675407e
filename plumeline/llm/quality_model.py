"""Document quality by hierarchical empirical Bayes.

Two kinds of evidence meet in one posterior probability that a document is good:

* what its text looks like: a few measures of the text, in bins, each with the ratio of how
  often good and bad labelled documents fall in the bin (naive Bayes);
* where it comes from: the share of good documents of its section, shrunk toward the share of
  its host, which is itself shrunk toward the share of the whole corpus.

How strongly to shrink is estimated from the spread between the groups: when hosts differ
little beyond chance, a host's own labels count for little. Sites without labels take the
prior above them. All of it is grouped aggregation over every labelled document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.session import stage

MEASURES = ("symbols", "shouts", "capitals", "variety", "word_length")
BINS = 20


def text_measures(text: Column) -> Column:
    """The measures of a text, each as a bin from 0 to ``BINS``. Null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.trim(text), r"\s+")
    letters = F.greatest(F.char_length(text), F.lit(1))
    share = lambda part, whole, scale: F.least(F.lit(BINS), F.ceil(scale * part / whole)).cast("int")
    return F.array(
        share(F.regexp_count(text, F.lit("[#*$%&|<>]")), letters, 200),
        share(F.regexp_count(text, F.lit("!")), letters, 200),
        share(F.regexp_count(text, F.lit(r"\p{Lu}")), letters, BINS),
        share(F.size(F.array_distinct(words)), F.size(words), BINS),
        share(letters, F.size(words), 1))


def _text_evidence(labelled: DataFrame) -> Column:
    """Log odds that a text's bins add to those of its site.

    The ratios, at most one per measure and bin, become constants of the plan.
    """
    bins = labelled.select("good", F.posexplode("bins").alias("measure", "bin")).groupBy("measure", "bin").agg(
        F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")).collect()
    goods, bads = ([0.0] * len(MEASURES) for _ in range(2))
    for row in bins:
        goods[row["measure"]] += row["good"]
        bads[row["measure"]] += row["bad"]
    ratios = []
    for row in bins:
        m = row["measure"]
        ratios += [F.lit(m * 100 + row["bin"]),
                   F.log(F.lit((row["good"] + 1) / (goods[m] + BINS + 1) * (bads[m] + BINS + 1) / (row["bad"] + 1)))]
    if not ratios:
        return F.lit(0.0)
    table = F.create_map(*ratios)
    return sum((F.coalesce(F.try_element_at(table, F.lit(m * 100) + F.get("bins", F.lit(m))), F.lit(0.0))
                for m in range(len(MEASURES))), F.lit(0.0))


def _strength(groups: DataFrame) -> Column:
    """Pseudo-labels the prior is worth, from the groups' spread (method of moments).

    ``groups`` has ``good`` and ``n`` of each group and the ``prior`` share expected of it.
    Spread that chance explains gives a large strength, real differences a small one.
    """
    noise = F.sum(F.col("prior") * (1 - F.col("prior")))
    spread = F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col("prior")) ** 2)
    size = F.sum("n") / F.count(F.lit(1))
    extra = (spread - noise) / (size * F.greatest(noise, F.lit(1e-9)))
    return F.least(F.lit(1000.0), F.greatest(F.lit(1.0), 1 / F.greatest(extra, F.lit(1e-3)) - 1))


def _shrink(groups: DataFrame) -> DataFrame:
    """``groups`` with the posterior ``share`` of good documents of each group."""
    strength = groups.agg(F.coalesce(_strength(groups), F.lit(1000.0)).alias("s")).first()["s"]
    return groups.withColumn("share", (F.col("good") + strength * F.col("prior")) / (F.col("n") + strength))


def classify_quality(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id, host, section, site_share, quality, kept`` for every row of ``documents``.

    ``documents`` has ``doc_id, text, host, section`` and ``labels`` has ``doc_id`` and
    ``quality`` (1: good). Contradicting labels count as bad. Null hosts and sections are
    groups of their own. ``quality`` is the posterior probability; ``kept`` tells whether it
    reaches ``least``. Without any label every document has probability one half.
    """
    measured = stage(documents.select("doc_id", F.coalesce("host", F.lit("")).alias("host"),
                                      F.coalesce("section", F.lit("")).alias("section"),
                                      text_measures(F.col("text")).alias("bins")), "text-measures")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        (F.min("quality") == 1).cast("int").alias("good"))
    labelled = stage(measured.join(known, "doc_id"), "labelled-measures")
    count = (F.sum("good").alias("good"), F.count(F.lit(1)).alias("n"))
    whole = labelled.agg(*count).first()
    overall = ((whole["good"] or 0) + 1) / (whole["n"] + 2)
    hosts = _shrink(labelled.groupBy("host").agg(*count).withColumn("prior", F.lit(overall)))
    sections = _shrink(labelled.groupBy("host", "section").agg(*count).join(
        hosts.select("host", F.col("share").alias("prior")), "host"))
    sited = measured.join(hosts.select("host", F.col("share").alias("_host")), "host", "left").join(
        sections.select("host", "section", F.col("share").alias("_section")), ["host", "section"], "left")
    share = F.coalesce("_section", "_host", F.lit(overall))
    odds = F.log(share / (1 - share)) + _text_evidence(labelled)
    return sited.select("doc_id", "host", "section", share.alias("site_share"),
                        (1 / (1 + F.exp(-odds))).alias("quality")).withColumn("kept", F.col("quality") >= least)
