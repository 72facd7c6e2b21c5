"""Allow and block rules for web addresses, carried over to the other addresses of the same page.

A rule names a host and the start of a path; it fits all subdomains, and the longest rule that fits an address
decides it. Addresses that lead to each other by redirects or canonical links form a group, found as connected
components. An address without a rule of its own is blocked if a rule blocks any address of its group, unless one
of them is explicitly allowed: allow comes first.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.operators.components import connected_components
from galecast.workspace import ensure_checkpoint_dir, read_input, ship_package

#: (host and path, verdict)
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TRACKING = r"[?&](?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*"


def host_and_path(url):
    """(host, path) of an address column: the host in lower case, the path without query and fragment.

    Both are empty for null and for texts without `://`.
    """
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _UPPER.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def address_key(url):
    """An address without what servers redirect away: scheme, `www.`, fragment, tracking parameters, last slash."""
    host, path = host_and_path(url)
    query = F.regexp_replace(F.regexp_extract(url, r"(\?[^#]*)", 1), _TRACKING, "")
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, r"/+$", ""), F.regexp_replace(query, "^&", "?"))


def _joined(page: str | None, link: str) -> str | None:
    try:
        return urljoin(page or "", link)
    except ValueError:  # not an address
        return None


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(src, dst) address pairs that pages state themselves: canonical links and redirects in their head."""
    ship_package(pages.sparkSession)
    html, url = F.col(html_col), F.col(url_col)
    tag = F.regexp_extract(html, r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    canonical = F.regexp_extract(tag, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(html, r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*?url\s*=\s*["']?([^"'\s>]+)""", 1)
    stated = html.rlike("(?i)canonical|refresh")

    @F.arrow_udf("string")
    def absolute(addresses: pa.Array, links: pa.Array) -> pa.Array:
        return pa.array([_joined(page, link) for page, link in zip(addresses.to_pylist(), links.to_pylist())], pa.string())

    found = pages.where(stated).select(url.alias("src"), F.explode(F.array(canonical, refresh)).alias("dst"))
    return found.where("dst != ''").select("src", absolute("src", "dst").alias("dst")).where(F.col("dst").contains("://"))


def matched_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) for the distinct host and path pairs that a rule fits, longest rule first.

    `rules` has the columns rule (host and path) and verdict. Of rules alike in length the longer host decides,
    and of verdicts on the same rule `allow`. Rules join by host, so their number may grow.
    """
    at = F.expr("locate('/', rule)")
    split = rules.select("rule", "verdict", F.substring_index("rule", "/", 1).alias("suffix"), F.expr("substring(rule, locate('/', rule))").alias("start")).where(at > 0)
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    named = addresses.select("host", "path").distinct().withColumn("suffix", F.explode(suffixes))
    fitting = named.join(split, "suffix").where(F.col("path").startswith(F.col("start")))
    order = F.struct(F.length("rule"), F.length("suffix"), (F.col("verdict") == "allow").alias("allow"))
    return fitting.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), order).alias("best")).select("host", "path", "best.rule", "best.verdict")


def judge_addresses(pages: DataFrame, rules: DataFrame, redirects: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Every page with host, path, the rule that fits its address (else null) and the verdict.

    `redirects` has the columns src and dst: logged redirects and links as found by `page_links`. Addresses in
    them count for the verdict of a group even if no page has them. Null addresses and those that no link
    and no rule reaches are allowed.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.coalesce(address_key(F.col(url_col)), F.lit("")).alias("address"))
    ends = redirects.select(F.explode(F.array("src", "dst")).alias("url")).where("url is not null")
    ends_host, ends_path = host_and_path(F.col("url"))
    linked = ends.select(ends_host.alias("host"), ends_path.alias("path"), address_key(F.col("url")).alias("address"))
    known = rows.select("host", "path", "address").unionByName(linked).distinct().checkpoint()
    fits = matched_rules(known, rules).checkpoint()
    groups = connected_components(redirects.select(address_key(F.col("src")).alias("src"), address_key(F.col("dst")).alias("dst")))
    member = known.join(groups.withColumnRenamed("node", "address"), "address", "left").withColumn("group", F.coalesce("component", "address"))
    # 'allow' sorts before 'block', so the smallest verdict of a group lets an explicit allow win.
    decided = member.join(fits, ["host", "path"]).groupBy("group").agg(F.min("verdict").alias("passed_on"))
    passed = member.join(decided, "group").where("address <> ''").select("address", "passed_on").distinct()
    return (
        rows.join(fits, ["host", "path"], "left").join(passed, "address", "left")
        .select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", "passed_on", F.lit("allow")).alias("verdict"))
    )


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "rule string, verdict string")


def judge_pages(spark: SparkSession, data_dir: str, redirects: DataFrame | None = None) -> DataFrame:
    """Every page judged by the rules and the links that pages state, and by logged `redirects` (src, dst) if given."""
    pages = read_input(spark, data_dir, "pages")
    links = page_links(pages)
    return judge_addresses(pages, rule_table(spark), links if redirects is None else links.unionByName(redirects.select("src", "dst")))
