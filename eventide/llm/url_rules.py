"""URL filtering by a policy list and by association rules mined from labelled pages.

Frequent-pattern growth finds combinations of tokens that unwanted URLs share.
Rules that pass the support and confidence bounds are indexed by one token each, so a URL
meets only the rules that one of its own tokens leads to.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.work import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
UNWANTED = "label=unwanted"
RULE_SCHEMA = "rule_id bigint, tokens array<string>, confidence double, support double"


def url_host(url: Column) -> Column:
    """Host of a URL in lower case, empty where the URL is null or has no ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment, empty as for :func:`url_host`."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def url_tokens(host: Column, path: Column) -> Column:
    """Tokens of a URL: host labels and words of the path, each marked with its place."""
    labels = F.transform(F.split(host, r"[.:]"), lambda x: F.concat(F.lit("host="), x))
    words = F.transform(F.split(F.lower(path), r"[^\p{L}\p{N}-]+"), lambda x: F.concat(F.lit("path="), x))
    # Numbers name single documents and can't form a pattern.
    return F.array_distinct(F.filter(F.concat(labels, words), lambda x: ~x.rlike(r"=\d*$")))


def mine_rules(labelled: DataFrame, min_urls: int = 20, min_confidence: float = 0.6) -> DataFrame:
    """Token combinations that go with unwanted URLs: ``rule_id, tokens, confidence, support``.

    ``labelled`` has ``tokens`` and a boolean ``unwanted``; rows where either is null are not
    used. Combinations are mined from the unwanted URLs, and ``min_urls`` of them must have one,
    however many there are. Its confidence counts over all URLs. Tokens that always occur together are
    one item, so long paths that URLs share give one combination and not all its parts.
    """
    known = labelled.where("tokens is not null and unwanted is not null").select("tokens", "unwanted")
    unwanted = known.where("unwanted").select(F.monotonically_increasing_id().alias("url"), F.xxhash64("tokens").alias("h"), F.explode("tokens").alias("token"))
    low = F.col("h").bitwiseAND(F.lit((1 << 32) - 1))
    # Tokens with the same sums over their URLs are in the same URLs.
    items = (
        unwanted.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.bit_xor("h").alias("x"), F.sum(low).alias("s")).where(F.col("n") >= min_urls)
        .groupBy("n", "x", "s").agg(F.min("token").alias("item"), F.collect_list("token").alias("members"))
    )
    baskets = unwanted.join(items.select(F.col("item").alias("token")), "token").groupBy("url").agg(F.collect_list("token").alias("items"))
    n = baskets.count()
    if not n:
        return labelled.sparkSession.createDataFrame([], RULE_SCHEMA)
    support = (min_urls - 0.5) / n  # rounded up to whole URLs
    found = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets
    rules = (
        found.select(F.xxhash64(F.sort_array("items")).alias("rule_id"), F.explode("items").alias("item")).join(items, "item")
        .groupBy("rule_id").agg(F.flatten(F.collect_list("members")).alias("tokens"))
    )
    counts = _fitting(known, rules).groupBy("rule_id").agg(F.count_if("unwanted").alias("hits"), F.count(F.lit(1)).alias("urls"))
    confidence = F.col("hits") / F.col("urls")
    return rules.join(counts, "rule_id").where(confidence >= min_confidence).select(
        "rule_id", "tokens", confidence.alias("confidence"), (F.col("hits") / F.lit(known.count())).alias("support")
    )


def _fitting(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Each URL with every rule whose tokens it has.

    A rule is indexed under the token that the fewest rules share; only URLs with that token
    are tested for the rest of it.
    """
    postings = rules.select("rule_id", "tokens", F.explode("tokens").alias("token"))
    sizes = postings.groupBy("token").agg(F.count(F.lit(1)).alias("n_rules"))
    index = (
        postings.join(sizes, "token")
        .groupBy("rule_id")
        .agg(F.min_by("token", F.struct("n_rules", "token")).alias("token"), F.any_value("tokens").alias("rule_tokens"))
    )
    candidates = urls.select("*", F.explode("tokens").alias("token")).join(index, "token")
    return candidates.where(F.size(F.array_except("rule_tokens", "tokens")) == 0).drop("token", "rule_tokens")


def match_rules(urls: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """Strongest mined rule of each URL that meets one: ``key, rule_id, confidence``."""
    fitting = _fitting(urls.select(key, "tokens"), rules).join(rules.select("rule_id", "confidence"), "rule_id")
    return fitting.groupBy(key).agg(F.max(F.struct("confidence", "rule_id")).alias("best")).select(key, "best.rule_id", "best.confidence")


def policy_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Longest policy rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule is (host, path, verdict). It fits its host and all subdomains where the URL's path
    starts with the rule's path.
    """
    fits = []
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        at_host = (host == rule_host) | host.endswith("." + rule_host)
        found = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(at_host & path.startswith(rule_path), found))
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*fits, none)


def judge_urls(
    pages: DataFrame,
    labels: DataFrame,
    policy: list[tuple[str, str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    min_urls: int = 20,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Verdict on every page's URL: ``page_id, host, path, rule, verdict, confidence``.

    The longest fitting policy rule decides. Without one, a page is blocked if a mined rule
    fits it and allowed otherwise; ``confidence`` is that rule's. ``labels`` has the page's id
    and a boolean ``unwanted``; a row without an id is judged by policy alone. Null and malformed URLs
    have an empty host and path. Other columns of ``pages`` are ignored.
    """
    url = F.col(url_col)
    parsed = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    parsed = parsed.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    known = labels.select(F.col(id_col).alias("page_id"), "unwanted")
    rules = saved(mine_rules(parsed.join(known, "page_id"), min_urls, min_confidence), "url-rules")
    mined = match_rules(parsed, rules, "page_id")
    judged = parsed.join(mined, "page_id", "left").withColumn(
        "fit", policy_rule(F.col("host"), F.col("path"), policy)
    )
    by_method = F.when(F.col("rule_id").isNotNull(), "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", by_method).alias("verdict"), "confidence",
    )
