"""URL filter whose block decisions also reach redirected and canonical aliases.

Rules name a host and the start of a path. Addresses that lead to each other by
a refresh redirect or a canonical link, or that differ only in scheme, fragment,
tracking parameters or a final slash, are aliases. An address without a rule of
its own follows its aliases; an explicit allow among them precedes a block. Only
built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.config import run_id, work_dir
from carelens.llm.components import star_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPREAD = 16  # parts that the pages of one host are dealt into when they meet its rules
TRACKING = r"(?:utm_[^=&]*|gclid|fbclid|ref)(?:=[^&]*)?"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def url_host(url: Column) -> Column:
    """Host in lower case (A-Z); empty for null or an address without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), "^([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty for null or an address without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def alias_key(url: Column) -> Column:
    """The form that addresses share when they differ in scheme, fragment, tracking or a final slash only.

    Null for an address without a host.
    """
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, f"(?<=^|&){TRACKING}(?=&|$)", ""), "^&+|&+$|(?<=&)&+", "")
    key = F.concat(url_host(url), F.regexp_replace(url_path(url), "/$", ""), F.when(query != "", F.concat(F.lit("?"), query))
                   .otherwise(""))
    return F.when(url_host(url) != "", key)


def _without_dots(url: Column) -> Column:
    """The address with the steps ``.`` and ``..`` of its path carried out."""
    parts = r"^([^:/?#]+://[^/?#]*)([^?#]*)(.*)$"
    site, path, rest = (F.regexp_extract(url, parts, k) for k in (1, 2, 3))
    steps = F.split(path, "/")
    up = lambda done: F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
    done = F.aggregate(F.slice(steps, F.lit(2), F.size(steps)), F.slice(steps, 1, 1), lambda done, step: F.when(
        step == "..", up(done)).when(step == ".", done).otherwise(F.concat(done, F.array(step))))
    end = F.when(path.rlike(r"/\.\.?$"), F.lit("/")).otherwise(F.lit(""))
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(site, F.array_join(done, "/"), end, rest)).otherwise(url)


def resolved_url(url: Column, target: Column) -> Column:
    """The absolute address that ``target`` means in a link on the page ``url``; null if it means none."""
    target = F.regexp_replace(target, "&(?:amp|AMP|#38|#[xX]26);", "&")
    site = F.regexp_extract(url, "^([^:/?#]+://[^/?#]*)", 1)
    page = F.regexp_extract(url, "^([^?#]*)", 1)
    folder = F.when(page == site, F.concat(site, F.lit("/"))).otherwise(F.regexp_extract(page, "^(.*/)", 1))
    whole = (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
             .when((target == "") | (site == "") | target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
             .when(target.startswith("//"), F.concat(F.substring_index(site, "//", 1), target))
             .when(target.startswith("/"), F.concat(site, target))
             .when(target.startswith("?"), F.concat(page, target))
             .when(target.startswith("#"), F.concat(F.substring_index(url, "#", 1), target))
             .otherwise(F.concat(folder, target)))
    return _without_dots(whole)


def linked_urls(url: Column, html: Column) -> Column:
    """Absolute addresses that a page names as its redirect target or its canonical form."""
    def attribute(tag: Column, pattern: str) -> Column:
        return F.regexp_extract(tag, pattern, 1)

    head = F.when(F.contains(F.lower(html), F.lit("canonical")) | F.contains(F.lower(html), F.lit("refresh")), html)
    link = F.regexp_extract(head, r"""(?is)(<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>)""", 1)
    meta = F.regexp_extract(head, r"""(?is)(<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>)""", 1)
    found = F.array(attribute(link, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""),
                    attribute(meta, r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)"""))
    whole = F.transform(found, lambda target: resolved_url(url, target))
    return F.filter(F.coalesce(whole, F.array().cast("array<string>")), lambda u: u.isNotNull())


def with_rule(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` (host and path) and ``action`` of the longest rule that fits ``host`` and ``path``, else null.

    ``rules`` has ``host``, ``path`` and ``action`` (allow or block). A rule fits
    its host and all subdomains if the path starts with the rule's. Allow wins a tie.
    """
    names = F.split("host", r"\.")
    suffix = F.transform(F.sequence(F.lit(1), F.size(names)), lambda k: F.array_join(F.slice(names, k, F.size(names)), "."))
    hosts = rows.select("host").distinct().where("host != ''").select(F.col("host").alias("_host"),
                                                                      F.explode(suffix).alias("_suffix"))
    rule = F.concat("host", "path")
    listed = rules.select(F.col("host").alias("_suffix"), F.struct(
        F.length(rule).alias("n"), (F.col("action") == "allow").alias("allow"), F.col("path"), rule.alias("rule"),
        F.col("action")).alias("r"))
    fitting = hosts.join(listed, "_suffix").groupBy("_host").agg(F.collect_set("r").alias("_rules"))
    fitting = fitting.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    joined = rows.withColumn("_own", F.pmod(F.hash(*rows.columns), F.lit(SPREAD))).join(
        fitting, (F.col("host") == F.col("_host")) & (F.col("_own") == F.col("_part")), "left")
    best = F.array_max(F.filter("_rules", lambda r: F.col("path").startswith(r["path"])))
    return joined.withColumn("_best", best).withColumn("rule", F.col("_best.rule")).withColumn(
        "action", F.col("_best.action")).drop("_host", "_rules", "_best", "_own", "_part")


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """``id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for every row of ``pages``.

    The verdict is the longest fitting rule's. Without a rule it is allow if an
    alias is explicitly allowed, else block if an alias is blocked, else allow.
    A null or malformed address has no alias and is allowed. Redirect targets
    count as aliases even where they are no pages themselves.
    """
    spark = pages.sparkSession
    root = work_dir(spark, "urls", run_id())

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    url = F.col("url")
    # the only pass over the pages' HTML
    parts = store(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")).select(
        "id", url_host(url).alias("host"), url_path(url).alias("path"), alias_key(url).alias("key"),
        linked_urls(url, F.col("html")).alias("linked")), "parts")
    judged = store(with_rule(parts.drop("linked"), rules), "judged")

    links = parts.select(F.col("key").alias("src"), F.explode("linked").alias("to")).select(
        "src", alias_key(F.col("to")).alias("dst"), "to").where("src is not null and dst is not null and src != dst")
    groups = star_components(links.select("src", "dst"))
    named = with_rule(links.select(F.col("dst").alias("key"), url_host(F.col("to")).alias("host"),
                                   url_path(F.col("to")).alias("path")).distinct(), rules)

    decided = judged.select("key", "action").unionByName(named.select("key", "action")).where(
        "key is not null and action is not null").distinct()
    group = F.coalesce("component", "key").alias("group")
    known = (decided.join(groups, decided["key"] == groups["node"], "left").groupBy(group)
             .agg(F.min("action").alias("of_alias")))  # "allow" sorts before "block"
    open_ = judged.where("action is null and key is not null")
    open_ = open_.join(groups, open_["key"] == groups["node"], "left").withColumn("group", group)
    followed = open_.join(known, "group", "left").select("id", "host", "path", "rule", F.coalesce("of_alias", F.lit("allow"))
                                                         .alias("verdict"))
    settled = judged.where("action is not null or key is null").select(
        "id", "host", "path", "rule", F.coalesce("action", F.lit("allow")).alias("verdict"))
    return settled.unionByName(followed)
