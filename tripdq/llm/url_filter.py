"""Block captured pages by dated lists of domains.

A list is a log of dated entries: on this day a domain was added to, or removed from, a category.
The log becomes validity intervals, and every capture is judged by the entries that were active
when it was fetched, so that a later listing does not reach back and a removal takes effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def url_host(url: Column) -> Column:
    """The lower-case host of a URL, without user, port and final dot; NULL when there is none."""
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@\\]*@)?([^/?#:\\\s]+)", 1)
    return F.nullif(F.lower(F.rtrim(host, F.lit("."))), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries (domain, category, listed_at, active) into intervals [valid_from, valid_to).

    An entry holds until the next one for the same domain and category; the last one holds for
    good. Entries that change nothing are merged away, of several entries at one time removal wins,
    and entries without domain or time are ignored.
    """
    key = Window.partitionBy("domain", "category").orderBy("valid_from")
    return (
        entries.select(F.lower(F.rtrim(F.trim("domain"), F.lit("."))).alias("domain"), F.coalesce("category", F.lit("")).alias("category"),
                       F.col("listed_at").cast("timestamp").alias("valid_from"), F.coalesce("active", F.lit(False)).alias("active"))
        .filter("domain <> '' AND valid_from IS NOT NULL")
        .groupBy("domain", "category", "valid_from").agg(F.min("active").alias("active"))
        .withColumn("before", F.coalesce(F.lag("active").over(key), F.lit(False)))
        .filter("active <> before")
        .withColumn("valid_to", F.lead("valid_from").over(key))
        .filter("active")
        .select("domain", "category", "valid_from", "valid_to")
    )


def filter_urls(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Add ``host``, ``blocked``, ``blocked_by`` (domain) and ``categories`` to every capture.

    A listed domain covers its subdomains; ``blocked_by`` is the most specific one active at the
    fetch time. Captures without a host or a fetch time match nothing and are not blocked. Every
    row is returned, repeated ones too; columns of those four names are replaced.

    Verdicts depend on host and fetch time alone, so distinct pairs are judged once and joined
    back. The pairs of a frequent host are dealt anew after they met its list entries, which lets
    adaptive execution split both joins.
    """
    added = ["host", "blocked", "blocked_by", "categories"]
    own = [c for c in captures.columns if c not in added]
    rows = captures.select(*own, url_host(F.col(url_col)).alias("host"), F.col(time_col).cast("timestamp").alias("__at"))
    labels = F.split("host", r"\.")
    pairs = rows.filter("host IS NOT NULL AND __at IS NOT NULL").select("host", "__at").distinct()
    suffixes = pairs.select("host").distinct().select(
        "host", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)),
                                      lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("domain"))
    rules = suffixes.join(validity_intervals(entries), "domain")
    verdicts = (
        pairs.join(rules, "host")
        .filter("__at >= valid_from AND (valid_to IS NULL OR __at < valid_to)")
        .repartition("host", "__at")
        .groupBy("host", "__at")
        .agg(F.max_by("domain", F.length("domain")).alias("blocked_by"), F.sort_array(F.collect_set("category")).alias("categories"))
    )
    return rows.join(verdicts, ["host", "__at"], "left").select(
        *own, "host", F.col("blocked_by").isNotNull().alias("blocked"), "blocked_by",
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"))
