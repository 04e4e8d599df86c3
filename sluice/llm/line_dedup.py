"""Removing passages that repeat across documents, found by winnowing over line hashes.

Every stretch of lines with at least ``min_words`` words is a window, and the smallest line hash of
each window is a fingerprint. Two documents that share a passage of that many words in whole lines
share its windows, and so at least one fingerprint. Windows around shared fingerprints are then
compared as a whole, and those go that occur earlier in the same order, in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.skew import join_counted
from sluice.llm.staging import stage
from sluice.sources.tables import read_table

MIN_WORDS = 50
#: All characters that count as white space.
_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _lines(docs: DataFrame) -> DataFrame:
    """``doc`` (what tells documents apart), ``at``, ``hash`` and ``words`` of every line with words."""
    found = docs.select("doc", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return found.withColumn("line", F.trim("line", F.lit(_SPACE))).select(
        "doc", "at", F.xxhash64("line").alias("hash"), F.regexp_count("line", F.lit(r"\S+")).cast("long").alias("words")
    ).where("words > 0")


def _fingerprints(lines: DataFrame, min_words: int) -> DataFrame:
    """The lines with the smallest hash of some window; in a tie the last one."""
    start = F.coalesce(F.sum("words").over(
        Window.partitionBy("doc").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    window = Window.partitionBy("doc").orderBy("start").rangeBetween(0, min_words - 1)
    smallest = F.min(F.struct("hash", (-F.col("at")).alias("back"))).over(window)
    return lines.withColumn("start", start).select(
        "doc", smallest.alias("least"), F.sum("words").over(window).alias("filled")
    ).where(F.col("filled") >= min_words).select("doc", F.col("least.hash").alias("hash"), (-F.col("least.back")).alias("at")).distinct()


def _shared(fingerprints: DataFrame) -> DataFrame:
    """``doc`` and ``at`` of the fingerprints that occur more than once."""
    often = fingerprints.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    return fingerprints.join(often, "hash").select("doc", "at")


def _windows(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of ``min_words`` words or more from each line on, and up to each line.

    Together they cover every longer run, and a copy of a run has the same ones. Only those with a
    ``seed`` are returned: ``doc``, ``run`` (a hash of the lines in order), the ``first`` and
    ``last`` line, and the line with words ``before`` them.
    """
    order = Window.partitionBy("doc").orderBy("at")
    lines = lines.withColumn("end", F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "start", F.col("end") - F.col("words")).withColumn("before", F.coalesce(F.lag("at").over(order), F.lit(-1)))

    def window(frame: Window, least: Column) -> Column:
        wanted = (F.sum("words").over(frame) >= least) & (F.max("seed").over(frame) == 1)
        return F.when(wanted, F.struct(
            F.xxhash64(F.collect_list("hash").over(frame)).alias("run"), F.min("at").over(frame).alias("first"),
            F.max("at").over(frame).alias("last"), F.min("before").over(frame).alias("before")))

    onward = Window.partitionBy("doc").orderBy("start").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("doc").orderBy("end").rangeBetween(1 - min_words, 0)
    # a run that is too short without its last line is also the shortest from its first line on
    both = F.array(window(onward, F.lit(min_words)), window(back, F.col("words") + min_words))
    return lines.select("doc", both.alias("both")).select("doc", F.explode("both").alias("window")).where("window is not null").select("doc", "window.*")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc`` and ``runs``: the ``first`` and ``last`` line (from 0) of each later repeated run."""
    lines = stage(_lines(docs).dropDuplicates(["doc", "at"]), "lines")
    seeds = stage(_shared(_fingerprints(lines, min_words)).withColumn("seed", F.lit(1)), "line-matches")
    marked = lines.join(seeds.select("doc").distinct(), "doc", "left_semi").join(seeds, ["doc", "at"], "left")
    windows = stage(_windows(marked, min_words), "line-windows")

    # the earlier place has to end before the later one begins
    earliest = stage(windows.groupBy("run").agg(
        F.min(F.struct("doc", F.col("last").alias("at"))).alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1"), "line-runs")
    later = join_counted(windows, earliest, "run").where(F.struct("doc", F.col("first").alias("at")) > F.col("earliest"))
    order = Window.partitionBy("doc").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = later.withColumn("apart", F.when(F.col("before") <= reached, 0).otherwise(1))
    runs = apart.withColumn("run", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("doc", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).groupBy("doc").agg(
        F.collect_list(F.struct("first", "last")).alias("runs"))


def _without(text: Column, runs: Column) -> Column:
    """``text`` without the lines of ``runs``, blank ones between them included."""
    return F.array_join(F.filter(
        F.split(text, "\n"), lambda _, at: ~F.exists(runs, lambda run: at.between(run["first"], run["last"]))), "\n")


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``text`` freed of passages that an earlier document or line already had.

    The first occurrence, by doc_id and line, stays. Only runs of whole lines with ``min_words``
    words or more go, white space at a line's ends aside; shorter repeats stay. No row goes: a text
    that repeats in full becomes empty. Null texts stay null. Rows without a doc_id come first.
    Rows equal in doc_id and text count as one document and stay alike. ``n_chars``, where there
    is such a column, follows the new text.
    """
    keyed = docs.withColumn("_doc", F.struct("doc_id", F.xxhash64("text").alias("text")))
    found = repeated_lines(keyed.select(F.col("_doc").alias("doc"), "text").where("text is not null"), min_words)
    joined = keyed.join(found.select(F.col("doc").alias("_doc"), F.col("runs").alias("_runs")), "_doc", "left")
    text = F.when(F.col("_runs").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("_runs")))
    out = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_runs").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return out.select(docs.columns)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All of ``documents``, without passages of 50 words or more that occur earlier."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))
