"""URL filter: host and path rules first, a character language model for the rest.

Two smoothed Markov models over the characters of host and path, one of accepted and
one of rejected URLs, are compared: a URL's score is the difference of their log
likelihoods for each character.  Contexts have a variable length; each length is
smoothed by the next shorter one.  The URLs that a rule decides train the models.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import saved

#: ``(host and path prefix, allow)``
RULES = [("net/", False), ("example.net/en/", True), ("example.com/de/", False), ("org/fr/", True)]

#: Characters of a run at most: three of context and the one that follows.
LONGEST = 4
#: Weight of the shorter context in a smoothed probability, in characters seen.
SMOOTHING = 4.0


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, bool]]) -> tuple[Column, Column]:
    """The longest rule that fits and whether it allows; null where none fits.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    name, allowed = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for rule, allow in sorted(rules, key=lambda r: len(r[0])):
        own, slash, rest = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + rest)
        name, allowed = F.when(fits, rule).otherwise(name), F.when(fits, allow).otherwise(allowed)
    return name, allowed


def _runs(text: Column) -> Column:
    """For each character of a text with an end mark, the run of up to ``LONGEST`` characters that ends there."""
    chars = F.split(F.concat(text, F.lit("\x03")), "")
    chars = F.filter(chars, lambda c: c != "")
    return F.transform(chars, lambda _, i: F.array_join(
        F.slice(chars, F.greatest(i + 2 - LONGEST, F.lit(1)), F.least(i + 1, F.lit(LONGEST))), ""))


#: A run and the shorter ones that end with it.
_ENDINGS = "explode(transform(sequence(1, length(run)), k -> right(run, k)))"


def train(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The models of ``labelled`` (``text``, ``allow``): ``run`` and ``gain``, ``context`` and ``missing``.

    ``gain`` is what a run adds to the log ratio of its last character compared with the
    run without its first character; ``missing`` is the same for all characters that never
    followed a context.  So these add up to the difference of a text's log likelihoods.
    """
    counts = (labelled.select("allow", F.explode(_runs(F.col("text"))).alias("run"))
              .groupBy("run").agg(F.sum(F.col("allow").cast("int")).alias("yes"), F.count("*").alias("all"))
              .select(F.expr(_ENDINGS).alias("run"), "yes", "all")
              .groupBy("run").agg(F.sum("yes").alias("yes"), F.sum("all").alias("all"))
              .select("run", F.length("run").alias("size"), F.col("yes").cast("double").alias("yes"),
                      (F.col("all") - F.col("yes")).cast("double").alias("no")))
    counts = saved(counts)
    model = None
    for size in range(1, LONGEST + 1):
        level = counts.where(F.col("size") == size)
        context = level.withColumn("context", F.expr(f"left(run, {size - 1})"))
        seen = context.groupBy("context").agg(F.sum("yes").alias("seen_yes"), F.sum("no").alias("seen_no"))
        level = context.join(seen, "context").withColumn("shorter", F.expr(f"right(run, {size - 1})"))
        if model is None:
            level = level.withColumns({"p_yes": F.lit(1 / 256), "p_no": F.lit(1 / 256)})
        else:
            level = level.join(model.select(F.col("run").alias("shorter"), "p_yes", "p_no"), "shorter")
        smooth = {c: (F.col(c) + SMOOTHING * F.col(f"p_{c}")) / (F.col(f"seen_{c}") + SMOOTHING) for c in ("yes", "no")}
        model = saved(level.select(
            "run", smooth["yes"].alias("p_yes"), smooth["no"].alias("p_no"),
            (F.log(smooth["yes"] / smooth["no"]) - F.log(F.col("p_yes") / F.col("p_no"))).alias("gain")))
        absent = seen.select("context", F.log((F.col("seen_no") + SMOOTHING) / (F.col("seen_yes") + SMOOTHING)).alias("missing"))
        gains = model.select("run", "gain") if size == 1 else gains.union(model.select("run", "gain"))
        contexts = absent if size == 1 else contexts.union(absent)
    return gains, contexts


def log_ratios(texts: DataFrame, model: tuple[DataFrame, DataFrame]) -> DataFrame:
    """``place`` and ``ratio``, the difference of the log likelihoods, of every row of ``place`` and ``text``.

    Every distinct run is looked up once; its sum is then joined to the places where it stands.
    Contexts are looked up only for runs that the models lack: every run ends in one that has the
    empty context, so one task would get a row of each.
    """
    gains, contexts = model
    runs = texts.select("place", F.explode(_runs(F.col("text"))).alias("run"))
    found = saved(runs.select("run").distinct().select(F.col("run").alias("whole"), F.expr(_ENDINGS).alias("run"))
                  .join(gains, "run", "left"))
    absent = (found.where("gain is null").select("whole", F.expr("left(run, length(run) - 1)").alias("context"))
              .join(contexts, "context", "left").select("whole", F.coalesce("missing", F.lit(0.0)).alias("gain")))
    each = (found.where("gain is not null").select("whole", "gain").union(absent)
            .groupBy(F.col("whole").alias("run")).agg(F.sum("gain").alias("ratio")))
    return runs.join(saved(each), "run").groupBy("place").agg(F.sum("ratio").alias("ratio"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, bool]] = RULES) -> DataFrame:
    """Allow or block every page by its URL.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, else null),
    ``verdict`` (``allow`` or ``block``: the rule's, else the models') and ``score``, the
    log-likelihood difference for each character.  The models' threshold lies between
    the mean scores of accepted and rejected URLs, at as many standard deviations from
    either.  A null URL or one without ``://`` has an empty host and path and is scored
    like any other; without accepted or rejected URLs to learn from, what no rule
    decides is allowed.  Repeated rows are all returned.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, allow = matching_rule(F.col("host"), F.col("path"), rules)
    parsed = saved(parsed.groupBy("page_id", "host", "path").agg(F.count("*").alias("copies"))
                   .withColumns({"rule": rule, "allow": allow, "place": F.monotonically_increasing_id()}))
    text = F.concat("host", "path")
    model = train(parsed.where("allow is not null").select("allow", text.alias("text")))

    ratios = log_ratios(parsed.select("place", text.alias("text")), model)
    scored = saved(parsed.join(ratios, "place").withColumn("score", F.col("ratio") / (F.length(text) + 1)))

    def side(allowed: bool) -> list[Column]:
        own = F.when(F.col("allow") == allowed, F.col("score"))
        return [F.avg(own), F.coalesce(F.stddev_pop(own), F.lit(0.0)) + 1e-9]

    (yes, yes_width), (no, no_width) = side(True), side(False)
    limit = scored.agg(((yes * no_width + no * yes_width) / (yes_width + no_width)).alias("threshold"))
    good = F.coalesce(F.col("allow"), F.col("score") >= F.col("threshold"), F.lit(True))
    return scored.join(F.broadcast(limit)).select(
        "page_id", "host", "path", "rule", F.when(good, "allow").otherwise("block").alias("verdict"), "score",
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")


def page_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of the ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
