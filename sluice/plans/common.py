"""Shared inputs of the jobs: the current catalog of a run and the daily history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import catalog
from sluice.functions.lists import distinct_nonempty, recode_list
from sluice.operators.reshape import derive_column, drop_columns
from sluice.operators.snapshots import current_catalog, daily_history
from sluice.sources.tables import read_table, resolve_run


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_snapshots")


def catalog_of_run(spark: SparkSession, folder: str, run_date=None, columns: list[str] | None = None) -> DataFrame:
    """The current catalog of run ``run_date`` (default: the latest run).

    ``columns`` names the columns a job needs; only those (plus the key and the columns that pick
    the latest fetch) are read from Parquet and carried through the dedup. Between fetches that
    tie on fetch time, players and name, the remaining listed columns decide.
    """
    snaps = snapshots(spark, folder)
    run = resolve_run(snaps, run_date)
    return current_catalog(_needed(snaps, columns), run)


def _needed(snaps: DataFrame, columns: list[str] | None) -> DataFrame:
    if columns is None:
        return snaps
    keep = ["appid", "run_date", "fetched_at", "ccu", "name", *columns]
    return snaps.select(*[c for c in snaps.columns if c in keep])


def history(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The daily history: one row per app and run, the latest fetch.

    ``columns`` limits what is read and carried, as in ``catalog_of_run``.
    """
    return daily_history(_needed(snapshots(spark, folder), columns))


def language_codes(languages: Column | str = "languages") -> Column:
    """``languagesAbbs``: the language list recoded through the dictionary."""
    return recode_list(languages, catalog.LANGUAGE_CODES)


def distinct_codes(abbs: Column | str = "languagesAbbs") -> Column:
    """Distinct non-empty codes of a recoded list (empty array for null)."""
    c = F.col(abbs) if isinstance(abbs, str) else abbs
    return F.coalesce(distinct_nonempty(F.split(c, ",")), F.array().cast("array<string>"))


def genre_items(genre: Column | str = "genre") -> Column:
    """Genres: split on ',', spaces trimmed, empty items dropped, distinct."""
    c = F.col(genre) if isinstance(genre, str) else genre
    return F.coalesce(
        distinct_nonempty(F.transform(F.split(c, ","), lambda t: F.trim(t))), F.array().cast("array<string>")
    )


def band_index(owners: Column | str = "owners") -> Column:
    """Position 0-13 of an owners label among the bands; null for any other text."""
    c = F.col(owners) if isinstance(owners, str) else owners
    idx = F.array_position(F.array(*[F.lit(b) for b in catalog.OWNER_BANDS]), c)
    return F.when(idx > 0, (idx - 1).cast("int"))


def curate(records: DataFrame) -> DataFrame:
    """Detail records to the curated layout: drop tags, derive languagesAbbs (last), drop languages."""
    out = drop_columns(records, "tags")
    out = derive_column(out, "languagesAbbs", language_codes("languages"))
    return drop_columns(out, "languages").select(*catalog.CURATED_COLUMNS)
