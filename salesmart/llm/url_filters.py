"""URL filters with dated lists: a capture is judged by what was listed when it was fetched.

List entries are a log: a rule is listed or struck off at some time. The log
becomes intervals in which a rule holds. A rule is a domain, which covers its
subdomains, or a domain with the first part of a path. The interval that holds
at a capture's fetch time is found by a join on rule and month, so that neither
a popular host nor a rule with a long history meets in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column | str) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def rules_of(url: Column | str) -> Column:
    """All rules that could cover a URL: its host, the domains above it, and each with the first part of the path."""
    labels = F.split(host_of(url), r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    folder = F.coalesce(F.regexp_extract(url, r"^[^:]+://[^/?#]*(/[^/?#]+)", 1), F.lit(""))
    return F.array_distinct(F.concat(domains, F.transform(domains, lambda d: F.concat(d, folder))))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals (rule, blocked, listed_from, listed_until) from a log (rule, action, at).

    Actions are ``block``, ``allow`` and ``strike``, which ends what was listed
    before; others are ignored, as are rows with a NULL rule or time. Of entries
    for one rule at the same time, the first of these actions counts. An interval
    ends, exclusive, with the next entry for its rule, or never (NULL).

    The next entry is sought within the year first, and the first entries of the
    years then close the gaps between them.
    """
    known = entries.where("rule is not null and at is not null and action in ('allow', 'block', 'strike')")
    order = F.when(F.col("action") == "block", 0).when(F.col("action") == "allow", 1).otherwise(2)
    log = known.groupBy("rule", "at").agg(F.min(order).alias("action")).withColumn("year", F.year("at"))
    years = log.groupBy("rule", "year").agg(F.min("at").alias("first"))
    years = years.select("rule", "year", F.lead("first").over(Window.partitionBy("rule").orderBy("year")).alias("later"))
    within = Window.partitionBy("rule", "year").orderBy("at")
    return log.withColumn("next", F.lead("at").over(within)).join(years, ["rule", "year"]).where("action < 2").select(
        "rule", (F.col("action") == 0).alias("blocked"), F.col("at").alias("listed_from"),
        F.coalesce("next", "later").alias("listed_until"))


def filter_captures(captures: DataFrame, entries: DataFrame, id: str = "page_id", url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """The verdict on every capture: (``id``, ``blocked``, ``rule``, ``listed_from``).

    The longest rule that held at fetch time decides; without one, a capture
    passes and the last two columns are NULL. So do captures with a NULL URL or
    time. ``id`` must be unique; other columns are ignored.
    """
    month = lambda at: F.trunc(at, "month")
    asked = captures.select(F.col(id).alias("id"), F.col(fetched).alias("at"), F.explode(rules_of(url)).alias("rule"))
    last = F.timestamp_micros(F.lit(captures.agg(F.unix_micros(F.max(fetched))).first()[0]).cast("long"))
    held = validity_intervals(entries).where(F.col("listed_from") <= last)
    months = F.sequence(month("listed_from"), month(F.least("listed_until", last)), F.expr("interval 1 month"))
    held = held.select("rule", "blocked", "listed_from", "listed_until", F.explode(months).alias("month"))
    hit = asked.withColumn("month", month("at")).join(held, ["rule", "month"]).where(
        "at >= listed_from and (listed_until is null or at < listed_until)")
    found = hit.select("id", F.struct(F.length("rule").alias("size"), "rule", "blocked", "listed_from").alias("hit"))
    every = captures.select(F.col(id).alias("id"), F.lit(None).cast(found.schema["hit"].dataType).alias("hit"))
    return every.unionByName(found).groupBy("id").agg(F.max("hit").alias("hit")).select(
        F.col("id").alias(id), F.coalesce("hit.blocked", F.lit(False)).alias("blocked"), "hit.rule", "hit.listed_from")
