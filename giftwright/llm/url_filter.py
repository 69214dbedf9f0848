"""Judging urls by explicit rules and by path templates learned per host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftwright.llm.common import ascii_lower
from giftwright.session import stored

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# (verdict, host and path); a rule also fits the host's subdomains.
RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
# Words of a host name that mark the pages below it as unwanted, as labels to learn from.
UNWANTED_WORDS = ("ads", "bets", "casino", "pills", "poker", "porn", "spam", "viagra")

DEPTH = 4  # segments told apart; what follows is one more segment
MOST_BRANCHES = 20  # a node with more different segments has its rare ones generalised
RARE_SHARE = 0.05
SIMILAR_Z = 2.0
PRIOR_WEIGHT = 5.0
REJECT_PURITY = 0.8


def host_of(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def matched_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """Struct (verdict, rule) of the longest rule that fits, else NULL."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _grown(tree: DataFrame, level: int) -> DataFrame:
    """Appends to each row's template its segment at `level`, or the branch that this joins.

    Below one node, segments that are rare among many different ones become a wildcard. Of the
    rest, those whose shares of good and bad labels do not differ significantly from the node's
    as a whole are merged into one branch.
    """
    branch = ["host", "template", "segment"]
    rows = tree.withColumn("segment", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))
    branches = rows.groupBy(*branch).agg(*[F.sum(c).alias(f"b_{c}") for c in ("n", "bad", "good")])
    nodes = branches.groupBy("host", "template").agg(
        F.count("*").alias("n_branches"), *[F.sum(f"b_{c}").alias(f"n_{c}") for c in ("n", "bad", "good")]
    )

    def differs(label: str) -> Column:
        whole = F.col(f"n_{label}") / F.col("n_n")
        error = F.sqrt(whole * (1 - whole) / F.col("b_n"))
        return F.abs(F.col(f"b_{label}") / F.col("b_n") - whole) > SIMILAR_Z * error + 1e-9

    rare = (F.col("n_branches") > MOST_BRANCHES) & (F.col("b_n") < RARE_SHARE * F.col("n_n"))
    joined = (
        F.when(F.col("segment") == "", F.lit(""))
        .when(rare, F.lit("*"))
        .when(differs("bad") | differs("good"), F.col("segment"))
        .otherwise(F.lit("+"))
    )
    named = branches.join(nodes, ["host", "template"]).select(*branch, joined.alias("joined"))
    return rows.join(named, branch).select(
        "host", "segments", "n", "bad", "good", F.concat_ws("/", "template", "joined").alias("template")
    )


def path_templates(urls: DataFrame) -> DataFrame:
    """(host, segments, template, purity) for each distinct path of `urls`.

    `urls` has host, segments (array of strings) and label ('block', 'allow' or NULL). The template
    tree of a host is grown level by level. purity is the share of blocked labels among the
    labelled urls of the template, smoothed towards the share over all labelled urls, so that a
    template without labels has no say.
    """
    paths = urls.groupBy("host", "segments").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("label") == "block").alias("bad"),
        F.count_if(F.col("label") == "allow").alias("good"),
    )
    tree = stored(paths.withColumn("template", F.lit("")), "url-paths")
    share = tree.agg((F.sum("bad") / F.sum(F.col("bad") + F.col("good"))).alias("share")).first()["share"]
    prior = min(0.5 if share is None else share, 0.5)
    for level in range(DEPTH + 1):
        tree = stored(_grown(tree, level), "url-tree")
    tree = tree.withColumn("template", F.regexp_replace("template", "/+$", ""))
    purity = tree.groupBy("host", "template").agg(
        ((F.sum("bad") + PRIOR_WEIGHT * prior) / (F.sum(F.col("bad") + F.col("good")) + PRIOR_WEIGHT)).alias("purity")
    )
    return tree.join(purity, ["host", "template"]).select("host", "segments", "template", "purity")


def judge_urls(pages: DataFrame, rules: tuple = RULES, unwanted: tuple = UNWANTED_WORDS) -> DataFrame:
    """page_id, host, path, rule, verdict and template for each row of `pages` (page_id, url).

    The longest fitting rule decides. Other urls are judged by the template their path falls under:
    it is blocked when at least `REJECT_PURITY` of its labels, smoothed, say so. Labels come from
    the rules and from unwanted words in host names. NULL urls and those without `://` have an
    empty host and path and are allowed. Repeated rows each get a verdict.
    """
    url = F.col("url")
    rows = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    rows = rows.withColumn("found", matched_rule(F.col("host"), F.col("path"), rules))
    parts = F.array_remove(F.split("path", "/"), "")
    rows = rows.withColumns(
        {
            "segments": F.when(F.size(parts) <= DEPTH, parts).otherwise(
                F.array_append(F.slice(parts, 1, DEPTH), F.array_join(F.slice(parts, DEPTH + 1, 2**31 - 1), "/"))
            ),
            "label": F.when(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, unwanted))), "block").otherwise(
                F.col("found.verdict")
            ),
        }
    )
    learned = path_templates(rows.where("host <> ''").select("host", "segments", "label"))
    by_template = F.when(F.col("purity") >= REJECT_PURITY, "block").otherwise("allow")
    return rows.join(learned, ["host", "segments"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_template).alias("verdict"),
        "template",
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the urls of the pages table."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
