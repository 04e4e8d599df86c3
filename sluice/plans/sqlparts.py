"""Fragments of the DuckDB reference SQL that tests compare the jobs with.

The reference SQL states what a job returns in plain set-based terms, over the same tables
registered as views under their own names. The default run is the latest ``run_date`` present.
"""

from __future__ import annotations

from sluice import catalog


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def lookup_case(expr: str) -> str:
    """``expr`` recoded through the language dictionary (unknown values pass through)."""
    whens = " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in catalog.LANGUAGE_CODES.items())
    return f"(CASE {expr} {whens} ELSE {expr} END)"


def items_sql(col: str) -> str:
    """The trimmed items of a comma list, trailing empty items dropped (a list, null for null)."""
    trim = r"regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    return f"list_transform(string_split(regexp_replace({col}, ',+$', ''), ','), lambda t: {trim})"


def recode_sql(col: str = "languages") -> str:
    """``languagesAbbs`` of a language list."""
    return f"array_to_string(list_transform({items_sql(col)}, lambda x: {lookup_case('x')}), ',')"


def codes_sql(col: str = "languages") -> str:
    """Distinct non-empty codes of a language list (a list; empty for null)."""
    return (
        f"coalesce(list_distinct(list_filter(string_split({recode_sql(col)}, ','), lambda c: c <> '')), [])"
    )


BANDS_SQL = "[" + ", ".join(_quote(b) for b in catalog.OWNER_BANDS) + "]"

LATEST_RUN = "(SELECT max(run_date) FROM app_snapshots)"

SNAPSHOT_COLUMNS = [
    "appid", "run_date", "fetched_at", "name", "developer", "publisher", "score_rank", "positive", "negative",
    "userscore", "owners", "average_forever", "average_2weeks", "median_forever", "median_2weeks", "price",
    "initialprice", "discount", "ccu", "languages", "genre",
]

_TIE_BREAK = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ["fetched_at", "ccu", "name", "developer", "publisher", "score_rank", "positive", "negative",
              "userscore", "owners", "average_forever", "average_2weeks", "median_forever", "median_2weeks", "price",
              "initialprice", "discount", "languages", "genre"]
) + ", tags IS NOT NULL DESC, cardinality(tags) DESC NULLS LAST"

DAILY_HISTORY = f"""
daily AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT s.*, row_number() OVER (
      PARTITION BY appid, run_date ORDER BY {_TIE_BREAK}) AS _rn
    FROM app_snapshots s WHERE appid IS NOT NULL)
  WHERE _rn = 1)"""

def _tie_break(columns: list[str]) -> str:
    rest = [c for c in SNAPSHOT_COLUMNS if c in columns and c not in ("appid", "run_date", "fetched_at", "ccu", "name")]
    order = ["fetched_at DESC", "ccu DESC NULLS LAST", "name DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in rest]
    if "tags" in columns:
        order += ["tags IS NOT NULL DESC", "cardinality(tags) DESC NULLS LAST"]
    return ", ".join(order)


def daily_history_cte(columns: list[str], name: str = "daily", rows: str = "TRUE") -> str:
    """``daily``: one row per app and run, chosen among ``rows``, ties beyond fetch time, players and name decided by the
    listed columns in table order (what a job reading only those columns does)."""
    return f"""
{name} AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT s.*, row_number() OVER (PARTITION BY appid, run_date ORDER BY {_tie_break(columns)}) AS _rn
    FROM app_snapshots s WHERE appid IS NOT NULL AND {rows})
  WHERE _rn = 1)"""


def current_catalog_cte(columns: list[str]) -> str:
    """``cur``: the current catalog of the latest run, ties beyond fetch time, players and name
    decided by the listed columns in table order (what a job reading only those columns does)."""
    rest = [c for c in SNAPSHOT_COLUMNS if c in columns and c not in ("appid", "run_date", "fetched_at", "ccu", "name")]
    order = ["fetched_at DESC", "ccu DESC NULLS LAST", "name DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in rest]
    if "tags" in columns:
        order += ["tags IS NOT NULL DESC", "cardinality(tags) DESC NULLS LAST"]
    return f"""
cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT s.*, row_number() OVER (PARTITION BY appid ORDER BY {", ".join(order)}) AS _rn
    FROM app_snapshots s WHERE appid IS NOT NULL AND run_date = {LATEST_RUN})
  WHERE _rn = 1)"""


def int_text(col: str) -> str:
    """A text value read as an integer after trimming spaces; null otherwise."""
    return f"(CASE WHEN regexp_full_match(trim({col}, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim({col}, ' ') AS BIGINT) END)"


def decimal_text(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim(CAST({col} AS VARCHAR), ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST(trim(CAST({col} AS VARCHAR), ' ') AS DOUBLE) END)"
    )




def column_value_sql(row: str = "b", rule: str = "r", columns: list[str] | None = None) -> str:
    """The text of the rule's column in a batch row."""
    return f"CASE {rule}.column_name " + " ".join(
        f"WHEN '{c}' THEN CAST({row}.{c} AS VARCHAR)" for c in (columns or SNAPSHOT_COLUMNS)
    ) + " END"


UNEXPECTED_SQL = f"""CASE WHEN check_type = 'not_null' THEN v IS NULL
         WHEN v IS NULL THEN FALSE
         WHEN check_type = 'between' THEN coalesce(NOT ({decimal_text('v')} IS NOT NULL
              AND (min_value IS NULL OR {decimal_text('v')} >= min_value)
              AND (max_value IS NULL OR {decimal_text('v')} <= max_value)), TRUE)
         WHEN check_type = 'in_set' THEN NOT coalesce(list_contains(value_set, v), FALSE)
    END"""


def suite_cells_sql(suite: str, batch_filter: str = "TRUE", source: str = "app_snapshots",
                    columns: list[str] | None = None) -> str:
    """One row per (batch row, rule of ``suite``) with the row's value and the unexpected flag."""
    return f"""
b AS (SELECT row_number() OVER () AS rid, * FROM {source} WHERE {batch_filter}),
r AS (SELECT * FROM check_rules WHERE suite_name = {_quote(suite)}),
cells AS (SELECT b.rid, b.appid, b.fetched_at, b.run_date, r.rule_id, r.check_type, r.min_value, r.max_value,
                 r.value_set, {column_value_sql(columns=columns)} AS v
          FROM b CROSS JOIN r),
flags AS (
  SELECT rid, appid, fetched_at, run_date, rule_id,
    CASE WHEN check_type = 'not_null' THEN TRUE ELSE v IS NOT NULL END AS considered,
    {UNEXPECTED_SQL} AS unexpected
  FROM cells)"""


def suite_counts_sql(suite: str, batch_filter: str = "TRUE", source: str = "app_snapshots",
                     columns: list[str] | None = None) -> str:
    """Per run and rule of ``suite``: row_count, considered, unexpected, success, copied rule fields."""
    return suite_cells_sql(suite, batch_filter, source, columns) + f""",
runs AS (SELECT run_date, count(*) AS row_count FROM b GROUP BY run_date),
counts AS (SELECT run_date, rule_id, count(*) FILTER (WHERE considered)::BIGINT AS considered,
                  count(*) FILTER (WHERE unexpected)::BIGINT AS unexpected FROM flags GROUP BY run_date, rule_id),
suite AS (
  SELECT c.run_date, r.suite_name AS suite, r.rule_id, r.check_type AS "check", r.column_name,
    runs.row_count::BIGINT AS row_count, c.considered, c.unexpected, r.mostly,
    (c.considered = 0 OR (c.considered - c.unexpected) / c.considered >= r.mostly) AS success, r.note
  FROM counts c JOIN r USING (rule_id) JOIN runs USING (run_date))"""


# ---- JSON sources: landed pages and responses ------------------------------------------------

PAGE_RUN = "(SELECT max(run_date) FROM catalog_pages)"
VALID_BODY = "(http_status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE FALSE END))"
VALID_PAGES = "http_status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE FALSE END)"
PAGE_RECORDS = f"""
recs AS (
  SELECT p.page_fetch_id, p.run_date, p.page_no, p.fetched_at, e.key AS record_key, e.value AS rec
  FROM (SELECT * FROM catalog_pages WHERE {VALID_PAGES}) p, json_each(p.body) e)"""

def json_field_sql(src: str, name: str, dtype: str) -> str:
    """A record field out of a JSON object in DuckDB: text as text, numbers cast, absent or null as null."""
    path = f"'$.\"{name}\"'"
    if dtype == "string":
        return f"json_extract_string({src}, {path})"
    return f"TRY_CAST(json_extract({src}, {path}) AS BIGINT)"


CATALOG_KEYS = f"""
ck AS (SELECT DISTINCT TRY_CAST(json_extract_string(rec, '$.appid') AS BIGINT) AS appid FROM recs
       WHERE run_date = {PAGE_RUN} AND TRY_CAST(json_extract_string(rec, '$.appid') AS BIGINT) IS NOT NULL
         AND TRY_CAST(json_extract_string(rec, '$.appid') AS BIGINT) NOT IN (SELECT appid FROM blocked_apps WHERE appid IS NOT NULL))"""
RUN_RESPONSES = f"""
rr AS (SELECT *, coalesce({VALID_BODY}, FALSE) AS ok FROM detail_responses WHERE run_date = {PAGE_RUN} AND appid IS NOT NULL)"""
