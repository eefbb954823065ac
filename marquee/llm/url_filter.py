"""Accept or reject URLs by rules, and the rest by how they are spelt.

Rules decide the URLs they fit.  Those decisions are the examples for two
character models, one of accepted and one of rejected URLs: smoothed Markov
models that use two preceding characters where these were seen, and fall back
to one or none.  They read host and path, in examples without what the rule
itself names, or they would only learn the rules.  A URL is rejected if its log-likelihood difference, divided
by its length, is nearer to the rejected examples'.

URLs are folded to a small alphabet, so a model has at most ``SYMBOLS ** 3``
entries however many URLs there are, and can be broadcast.  Everything is
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.text import store

#: Letters, a digit, URL punctuation, and ``~`` for all else.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0./:-_?=&%#~"
SYMBOLS = len(ALPHABET) + 1  # 0 stands before the first character
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, bool]) -> tuple[Column, Column]:
    """The longest rule that fits, and its decision.  A rule ``host/path`` fits
    the host and its subdomains if the URL's path starts with the rule's."""
    name, accept = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + domain)) & F.startswith(path, F.lit(slash + start))
        name, accept = F.when(fits, rule).otherwise(name), F.when(fits, rules[rule]).otherwise(accept)
    return name, accept


def _spelling(host: Column, path: Column, rule: Column) -> Column:
    """Host and path without the parts that the rule names."""
    domain = F.length(F.coalesce(F.substring_index(rule, "/", 1), F.lit("")))
    start = F.greatest(F.length(F.coalesce(rule, F.lit(""))) - domain, F.lit(0))
    return F.concat(F.left(host, F.length(host) - domain), F.substr(path, start + 1))


def _grams(urls: DataFrame) -> DataFrame:
    """One row for each character of ``spelling``, with the code of it and the
    two before; without characters one row without a code stays."""
    folded = F.regexp_replace(F.regexp_replace(F.lower("spelling"), "[0-9]", "0"), "[^a-z0./:\\-_?=&%#]", "~")
    codes = F.transform(F.split(folded, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    rows = urls.withColumn("codes", F.when(F.length("spelling") > 0, codes))
    rows = rows.select("*", F.posexplode_outer("codes").alias("at", "symbol"))
    before = lambda n: F.coalesce(F.get("codes", F.col("at") - n), F.lit(0))
    return rows.withColumn("code", (before(2) * SYMBOLS + before(1)) * SYMBOLS + F.col("symbol")).drop("codes", "at", "symbol")


def spelling_model(spark: SparkSession, grams: DataFrame) -> DataFrame:
    """``code`` and ``ratio``: the log of a character's probability among
    accepted URLs over that among rejected ones, given the two before it.

    ``grams`` has ``code`` and ``accept``.  Each order is smoothed with the next
    lower one, weighted by how many different characters followed.
    """
    seen = grams.where("accept is not null and code is not null").groupBy("code").agg(
        F.count_if("accept").alias("good"), F.count_if(~F.col("accept")).alias("bad")
    )
    a, b, c = (F.floor(F.col("code") / SYMBOLS**k) % SYMBOLS for k in (2, 1, 0))
    table = spark.range(SYMBOLS**3).withColumnRenamed("id", "code").join(seen, "code", "left").na.fill(0)
    table = table.withColumns({"a": a, "b": b, "c": c})
    over = lambda *keys: Window.partitionBy(*keys)
    logs = []
    for kind in ("good", "bad"):
        n = F.col(kind)
        table = table.withColumns(
            {
                "abc": n,
                "ab": F.sum(n).over(over("a", "b")),
                "ab_kinds": F.sum((n > 0).cast("int")).over(over("a", "b")),
                "bc": F.sum(n).over(over("b", "c")),
                "b_": F.sum(n).over(over("b")),
                "c_": F.sum(n).over(over("c")),
            }
        )
        table = table.withColumn("b_kinds", F.sum(((F.col("a") == 0) & (F.col("bc") > 0)).cast("int")).over(over("b")))
        none = (F.col("c_") + 1) / (F.sum(n).over(over(F.lit(0))) + SYMBOLS)
        one = F.when(F.col("b_") > 0, (F.col("bc") + F.col("b_kinds") * none) / (F.col("b_") + F.col("b_kinds"))).otherwise(none)
        two = F.when(F.col("ab") > 0, (n + F.col("ab_kinds") * one) / (F.col("ab") + F.col("ab_kinds"))).otherwise(one)
        table = table.withColumn(f"log_{kind}", F.log(two))
        logs.append(F.col(f"log_{kind}"))
    return table.select("code", (logs[0] - logs[1]).alias("ratio"))


def judge_urls(
    pages: DataFrame, rules: dict[str, bool], page_id: str = "page_id", url: str = "url", lost: float = 0.01
) -> DataFrame:
    """One row for each row of ``pages``: ``page_id``, ``host``, ``path``,
    ``rule`` (the longest that fits, or null), ``accept`` and ``score`` (mean log
    ratio of its characters; low is like rejected URLs).

    ``rules`` maps ``host/path`` to accept or reject.  URLs without a rule are
    rejected below the middle between the score that a share ``lost`` of
    accepted examples stays under and the one that as many rejected ones exceed.  Without examples of both kinds, and for a missing or empty URL,
    nothing is rejected.  A text without ``://`` has no host and no path.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    rows = rows.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    name, accept = matching_rule(F.col("host"), F.col("path"), rules)
    rows = rows.withColumns({"rule": name, "accept": accept, "row": F.monotonically_increasing_id()})
    rows = rows.withColumn("spelling", _spelling(F.col("host"), F.col("path"), F.col("rule"))).drop("url")
    grams = _grams(rows)
    # At most SYMBOLS ** 3 rows.
    model = F.broadcast(store(spelling_model(pages.sparkSession, grams)))
    about = [F.first(c).alias(c) for c in ("page_id", "host", "path", "rule", "accept")]
    scored = store(grams.join(model, "code", "left").groupBy("row").agg(*about, F.avg("ratio").alias("score")))
    edge = lambda kind, share: F.percentile_approx(F.when(kind, F.col("score")), share, 10_000)
    worst_good, best_bad = scored.agg(edge(F.col("accept"), lost), edge(~F.col("accept"), 1 - lost)).first()
    limit = None if worst_good is None or best_bad is None else (worst_good + best_bad) / 2
    unlike = F.coalesce(F.col("score") < F.lit(limit).cast("double"), F.lit(False))
    return scored.select("page_id", "host", "path", "rule", F.coalesce("accept", ~unlike).alias("accept"), "score")
