"""URL filters: a curated list of host and path rules, extended by association rules.

URLs that the curated list decides are the labelled examples.  FP-growth finds the token
combinations (domains, path segments, query names) that come with one verdict; rules are
pruned by support and confidence, and those that a shorter rule already implies are
dropped.  Tokens that stand in exactly the same URLs, such as the segments of a shared path, are
one item for the miner, as each combination of them would say the same.
All other URLs are judged by these rules through an inverted index from token to item to
rule: a rule fits when the URL has a token of each of its items.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import read_table, stored

# Host and path prefix, with the verdict; a rule also holds for subdomains of its host.
CURATED = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
           "com/fr/": "allow", "com/de/": "block"}
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
VERDICT = "verdict="
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _first(pattern_group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", ADDRESS, pattern_group), F.lit(""))


def curated_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null; the list is written into the plan."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # later, so longer, rules win
        host, slash, rest = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + rest)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def url_tokens() -> Column:
    """Distinct tokens of a URL: each domain it lies in, path segments with digits as 0, query names."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda n: F.concat(F.lit("host="), F.array_join(F.slice(labels, -n, n), ".")))
    segments = F.transform(F.filter(F.split("path", "/"), lambda s: s != ""),
                           lambda s: F.concat(F.lit("path="), F.regexp_replace(s, "[0-9]+", "0")))
    query = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)\?([^#]*)", 1)
    names = F.transform(F.filter(F.split(query, "&"), lambda s: s != ""),
                        lambda s: F.concat(F.lit("query="), F.split(s, "=")[0]))
    return F.array_distinct(F.concat(domains, segments, names))


def token_items(labelled: DataFrame) -> DataFrame:
    """``token`` and ``item``, the first of all tokens that stand in exactly the same URLs."""
    url = F.struct(F.monotonically_increasing_id().alias("n"))
    places = stored(labelled.select("tokens", url.alias("url"))).select(F.explode("tokens").alias("token"), F.xxhash64("url").alias("url"))
    # Equal sets of URLs have equal sums of hashes, and no others do by chance.
    seen = places.groupBy("token").agg(F.count("*").alias("n"), F.sum(F.col("url").cast("decimal(38,0)")).alias("urls"),
                                       F.bit_xor("url").alias("mixed"))
    items = seen.groupBy("n", "urls", "mixed").agg(F.min("token").alias("item"))
    return seen.join(items, ["n", "urls", "mixed"]).select("token", "item")


def with_items(urls: DataFrame, items: DataFrame) -> DataFrame:
    """Each different ``tokens`` of ``urls`` with the ``items`` that it has."""
    return (urls.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token")).join(items, "token")
            .groupBy("tokens").agg(F.collect_set("item").alias("items")))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (``rule_id``, ``tokens``, ``learned``, ``confidence``) from ``tokens`` and ``label``."""
    baskets = stored(labelled.select(
        F.array_append("tokens", F.concat(F.lit(VERDICT), "label")).alias("items")))
    found = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(
        baskets).associationRules
    rules = stored(found.where(F.col("consequent")[0].startswith(VERDICT) & ~F.exists(
        "antecedent", lambda token: token.startswith(VERDICT))).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], len(VERDICT) + 1, 99).alias("learned"),
        "confidence", "support"))
    shorter = rules.select(F.col("tokens").alias("part"), F.col("learned").alias("same"),
                           F.col("confidence").alias("part_confidence"), F.explode("tokens").alias("token"))
    implied = (rules.withColumn("token", F.explode("tokens")).join(shorter, "token").where(
        (F.col("same") == F.col("learned")) & (F.size("part") < F.size("tokens"))
        & (F.size(F.array_except("part", "tokens")) == 0) & (F.col("part_confidence") >= F.col("confidence")))
        .select("tokens", "learned").distinct())
    return rules.join(implied, ["tokens", "learned"], "left_anti").withColumn(
        "rule_id", F.xxhash64("tokens", "learned"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = CURATED, **limits: float) -> DataFrame:
    """Host, path, curated rule (or null) and verdict of each URL.

    URLs that no rule fits are allowed.  A null URL, or one without ``://``, has an empty
    host and path.  Of several learned rules the most confident decides, then the one with
    most tokens, then ``block``.
    """
    verdicts = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        verdicts = F.when(F.col("rule") == rule, verdict).otherwise(verdicts)
    urls = (pages.select("page_id", "url").withColumn("host", _lower(_first(1))).withColumn("path", _first(2))
            .withColumn("rule", curated_rule(rules)).withColumn("label", verdicts)
            .withColumn("tokens", url_tokens()))
    labelled = urls.where(F.col("label").isNotNull())
    items = stored(token_items(labelled))
    learned = stored(mine_rules(labelled.select("tokens", "label").join(with_items(labelled, items), "tokens")
                                .select(F.col("items").alias("tokens"), "label"), **limits))
    index = learned.select("rule_id", "learned", "confidence", F.size("tokens").alias("needed"),
                           F.explode("tokens").alias("token"))
    # Many URLs have the same tokens; each combination is matched once.
    open_urls = urls.where(F.col("label").isNull())
    fitting = (with_items(open_urls, items).select("tokens", F.explode("items").alias("token"))
               .join(index, "token").groupBy("tokens", "rule_id")
               .agg(F.count("*").alias("n"), F.first("needed").alias("needed"),
                    F.first("confidence").alias("confidence"), F.first("learned").alias("learned"))
               .where(F.col("n") == F.col("needed"))
               .groupBy("tokens").agg(F.max(F.struct("confidence", "needed", "learned"))["learned"].alias("learned")))
    return urls.join(fitting, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("label", "learned", F.lit("allow")).alias("verdict"))


def url_filter_report(spark: SparkSession, folder: str) -> DataFrame:
    return judge_urls(read_table(spark, folder, "pages"))
