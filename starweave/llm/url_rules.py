"""Allowing or blocking urls by fixed rules, and by learned ones where no rule fits.

Fixed rules name a host, with all its subdomains, and the beginning of a path. The urls they
decide are the examples for association rules: FP-growth finds combinations of url tokens
that mostly go with one verdict. Tokens that always occur together count as one, and of each
url the most telling tokens take part. An inverted index from each rule's rarest token finds the
rules that apply to a url, and the most confident one decides.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: Share of the examples for which a rule must hold.
SUPPORT = 0.01


def host_of(url: Column) -> Column:
    """What follows the first '://' up to '/', '?', '#' or the end; A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and beginning of the path) that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a url: labels of its host, parts of its path, names in its query."""
    named = lambda kind, parts: F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(kind), x))
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    names = F.transform(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1))
    return F.array_distinct(F.concat(named("host:", F.split(host, r"\.")), named("path:", F.split(path, r"[/.]")), named("query:", names)))


#: Tokens of one url that take part in mining, the most telling ones.
MINED_TOKENS = 10


def telling_tokens(examples: DataFrame, support: float) -> DataFrame:
    """Tokens that can be part of a rule, from examples(tokens, verdict): token, name, telling.

    Tokens that occur in exactly the same examples say the same and share a name. telling is
    the difference between the shares of allowed and of blocked urls that have the token.
    """
    rows = examples.select("tokens", (F.col("verdict") == BLOCK).cast("int").alias("bad"), F.xxhash64(F.monotonically_increasing_id()).alias("row"))
    sizes = examples.agg(F.count("*").alias("n"), F.count_if(F.col("verdict") == BLOCK).alias("bad")).first()
    each = rows.select("bad", "row", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("n"), F.sum("bad").alias("bad"), F.bit_xor("row").alias("rows")).where(F.col("n") >= support * sizes["n"])
    same = each.groupBy("n", "bad", "rows").agg(F.min("token").alias("name"), F.collect_list("token").alias("tokens"))
    good = max(1, sizes["n"] - sizes["bad"])
    telling = F.abs(F.col("bad") / max(1, sizes["bad"]) - (F.col("n") - F.col("bad")) / good)
    return same.select(F.explode("tokens").alias("token"), "name", telling.alias("telling"))


def learned_rules(examples: DataFrame, *, support: float = SUPPORT, confidence: float = 0.8) -> DataFrame:
    """Association rules from examples(tokens, verdict): tokens, verdict, confidence, support.

    A rule must hold for the share `support` of the examples and in the share `confidence`
    of the urls with its tokens; so tokens of few urls never take part. Rules to which a
    shorter one of at least the same confidence leads are left out.

    With k tokens at most in an example, at most 2^k / support combinations are frequent,
    whatever the number of examples: each must occur in that share of them.
    """
    items = examples.select(F.array_append("tokens", F.concat(F.lit("="), "verdict")).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items).associationRules
    rules = mined.where(F.col("consequent")[0].startswith("=")).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 2, 10).alias("verdict"), "confidence", "support").checkpoint()
    # Every proper part that lacks one token; shorter parts follow by induction.
    parts = rules.where(F.size("tokens") > 1).select("tokens", "verdict", "confidence", F.explode("tokens").alias("token"))
    parts = parts.select(F.col("tokens").alias("longer"), "verdict", F.col("confidence").alias("own"), F.array_remove("tokens", F.col("token")).alias("tokens"))
    needless = parts.join(rules, ["tokens", "verdict"]).where("confidence >= own").select(F.col("longer").alias("tokens"), "verdict").distinct()
    return rules.join(needless, ["tokens", "verdict"], "left_anti")


def learned_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Verdict of the most confident rule for each distinct array of tokens that one fits."""
    common = rules.select("tokens", F.explode("tokens").alias("token"))
    often = common.groupBy("token").count()
    rarest = common.join(often, "token").groupBy("tokens").agg(F.min_by("token", F.struct("count", "token")).alias("token"))
    index = rules.join(rarest, "tokens").select("token", F.col("tokens").alias("needed"), "verdict", "confidence", "support")
    each = urls.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    fits = each.join(index, "token").where(F.size(F.array_except("needed", "tokens")) == 0)
    return fits.groupBy("tokens").agg(F.max_by("verdict", F.struct("confidence", "support", "needed", "verdict")).alias("learned"))


def judge_urls(pages: DataFrame, rules: dict[str, str], *, url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to pages.

    rules: 'host/path' to verdict. rule is the fitting one or null. Where none fits, learned
    rules decide, and a url to which none applies is allowed. A url that is null or has no
    '://' has an empty host and path. Columns of these names that pages has are replaced.
    """
    names = ("host", "path", "rule", "verdict")
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in names]
    parsed = pages.select(F.struct(*kept).alias("_row"), F.col(url).alias("_url"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    ruled = parsed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    given = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        given = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(given)
    tokens = F.coalesce(url_tokens(F.col("_url"), F.col("host"), F.col("path")), F.array().cast("array<string>"))
    ruled = ruled.withColumn("verdict", given).withColumn("all_tokens", tokens)
    examples = ruled.where("verdict is not null").select(F.col("all_tokens").alias("tokens"), "verdict")
    if examples.isEmpty():
        return ruled.select("_row.*", "host", "path", "rule", F.lit(ALLOW).alias("verdict"))
    # One row: each token that can be part of a rule, with its name and how telling it is.
    named = telling_tokens(examples, SUPPORT).agg(F.map_from_entries(F.collect_list(F.struct("token", F.struct((-F.col("telling")).alias("least"), "name")))).alias("names"))
    ruled = ruled.join(F.broadcast(named)).withColumn(
        "known", F.array_sort(F.array_distinct(F.transform(F.filter("all_tokens", lambda x: F.map_contains_key("names", x)), lambda x: F.element_at("names", x))))).drop("names", "all_tokens")
    ruled = ruled.withColumn("all_tokens", F.col("known.name")).checkpoint()
    found = learned_rules(ruled.where("verdict is not null").select(F.slice("all_tokens", 1, MINED_TOKENS).alias("tokens"), "verdict"), support=SUPPORT)
    # Only tokens that rules use tell urls apart, so few distinct arrays are left to match.
    used = found.select(F.explode("tokens").alias("token")).agg(F.sort_array(F.collect_set("token")).alias("used"))
    short = ruled.join(F.broadcast(used)).withColumn("tokens", F.array_sort(F.array_intersect("all_tokens", "used"))).drop("used", "all_tokens", "known")
    learned = learned_verdicts(short.where("verdict is null"), found)
    return short.join(learned, "tokens", "left").select("_row.*", "host", "path", "rule", F.coalesce("verdict", "learned", F.lit(ALLOW)).alias("verdict"))
