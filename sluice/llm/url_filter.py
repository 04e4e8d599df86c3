"""URL rules applied by a sorted sweep over canonical keys.

A host is written backwards (``net.example.``) and followed by the path, so that everything a rule
covers has the rule's key as a prefix and fills one interval of the sorted keys. The intervals of
rules are nested or apart. The sweep passes their ends in order; each end carries the rule that is
on top of the stack of open rules from there on, and a URL takes the last end before its key.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.staging import stage

#: Sorts after every other character.
_LAST = chr(0x10FFFF)


def lower_ascii(c: Column) -> Column:
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and for text without ``://``."""
    after = F.when(F.contains(url, F.lit("://")), F.substring_index(url, "://", 1)).otherwise(None)
    rest = F.coalesce(F.substr(url, F.length(after) + 4), F.lit(""))
    pattern = "^([^/?#]*)([^?#]*)"
    return lower_ascii(F.regexp_extract(rest, pattern, 1)), F.regexp_extract(rest, pattern, 2)


def _key(host: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."), path)


def _parent_hosts(host: Column) -> Column:
    """The host itself and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def _boundaries(rules: DataFrame) -> DataFrame:
    """``key`` and ``top``: the innermost rule open from this key on, null where none is."""
    own = rules.select(
        _key(F.col("host"), F.col("path")).alias("key"),
        F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                 F.concat("host", "path").alias("rule"), "verdict").alias("top"),
    )
    shorter = own.select(F.col("key").alias("inner"), F.explode(F.transform(
        F.sequence(F.lit(0), F.length("key") - 1), lambda n: F.substr("key", F.lit(1), n))).alias("key"))
    below = shorter.join(own, "key").groupBy("inner").agg(F.max_by("top", F.length("key")).alias("top"))
    ends = own.select(F.col("key").alias("inner")).join(below, "inner", "left").select(F.concat("inner", F.lit(_LAST)).alias("key"), "top")
    return own.unionByName(ends)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` (with ``url``) and ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains where
    the URL's path starts with the rule's; the longest rule wins, then the one with the longer
    host. Of equal rules the greatest verdict counts (``block`` before ``allow``). Rules with a
    null part, or whose path neither is empty nor starts with ``/``, fit nothing. URLs that no rule
    fits, null ones included, get ``default``. Columns of ``pages`` with the names of the new ones
    are replaced.
    """
    rules = rules.select(lower_ascii(F.col("host")).alias("host"), "path", "verdict").where(
        "host is not null and verdict is not null and (path = '' or path like '/%')"
    ).groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    host, path = url_parts(F.col("url"))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})

    # each different URL once, under every domain that has rules
    urls = pages.select("host", "path").distinct().withColumn("domain", F.explode(_parent_hosts(F.col("host"))))
    urls = urls.join(rules.select(F.col("host").alias("domain")).distinct(), "domain", "left_semi")
    no_rule = F.lit(None).cast("struct<length:int,host_length:int,rule:string,verdict:string>")
    events = urls.select(_key(F.col("domain"), F.col("path")).alias("key"), no_rule.alias("top"), "host", "path").unionByName(
        _boundaries(rules).select("key", "top", F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"))
    ).withColumn("boundary", F.when(F.col("host").isNull(), F.struct("top")))

    # the sweep runs in key ranges; what is open where a range begins comes from the ranges before it
    dealt = stage(events.repartitionByRange("key").withColumn("range", F.spark_partition_id()), "url-sweep")
    last = dealt.groupBy("range").agg(F.max_by("boundary", F.when(F.col("boundary").isNotNull(), F.col("key"))).alias("last"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    opened = last.select("range", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    in_range = Window.partitionBy("range").orderBy("key", F.col("host").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = dealt.withColumn("boundary", F.last("boundary", ignorenulls=True).over(in_range)).where("host is not null")
    found = swept.join(opened, "range").select("host", "path", F.coalesce("boundary", "before")["top"].alias("top"))
    best = found.groupBy("host", "path").agg(F.max("top").alias("top"))
    return pages.join(best, ["host", "path"], "left").select(
        *pages.columns, F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(default)).alias("verdict")
    )
