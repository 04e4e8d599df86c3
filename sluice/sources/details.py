"""Landed detail responses: validity, typed records, and the per-key outcome of a run's requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice import catalog
from sluice.functions.json import is_object, is_single_value, parse_object, typed_field

DETAIL_NAMES = [n for n, _ in catalog.DETAIL_FIELDS]


def with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add ``parsed`` (text fields of the body) and ``valid`` (status 200 and a JSON object body)."""
    parsed = parse_object(F.col("body"), DETAIL_NAMES)
    return responses.withColumn("parsed", parsed).withColumn(
        "valid", F.coalesce((F.col("http_status") == 200) & is_object(F.col("parsed")) & is_single_value(F.col("body")), F.lit(False))
    )


def record_columns(parsed: Column | str = "parsed", fields=None) -> list[Column]:
    """Typed record columns out of a parsed body, by field name."""
    p = F.col(parsed) if isinstance(parsed, str) else parsed
    return [typed_field(p, name, dtype).alias(name) for name, dtype in fields or catalog.DETAIL_FIELDS]


def valid_responses(responses: DataFrame) -> DataFrame:
    """Responses with status 200 whose body is a JSON object."""
    return with_parsed_body(responses).where("valid")


def latest_valid_per_key(responses: DataFrame, key: str = "appid") -> DataFrame:
    """Per requested key, the valid response with the latest ``requested_at`` (ties: higher request_id).

    ``max_by`` aggregates partially on the map side, so a key requested very often still sends
    one row per partition through the shuffle.
    """
    valid = valid_responses(responses).where(F.col(key).isNotNull())
    cols = [c for c in valid.columns if c != key]
    return (
        valid.groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.struct("requested_at", "request_id")).alias("r"))
        .select(key, "r.*")
    )


def fetch_outcomes(responses: DataFrame, key: str = "appid") -> DataFrame:
    """Per requested key: attempts, whether any response was valid or had status 200, latest valid body."""
    r = with_parsed_body(responses).where(F.col(key).isNotNull())
    return r.groupBy(key).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("valid").alias("any_valid"),
        F.max(F.col("http_status") == 200).alias("any_200"),
        F.max_by(F.when(F.col("valid"), F.col("body")), F.struct(F.col("valid"), "requested_at", "request_id")).alias(
            "latest_valid_body"
        ),
    )


def status_of(attempts: Column | str, any_valid: Column | str, any_200: Column | str) -> Column:
    """'ok', 'bad_body', 'failed' or 'missing' for a key's requests."""
    attempts, any_valid, any_200 = (F.col(c) if isinstance(c, str) else c for c in (attempts, any_valid, any_200))
    return (
        F.when(F.coalesce(any_valid, F.lit(False)), F.lit("ok"))
        .when(F.coalesce(any_200, F.lit(False)), F.lit("bad_body"))
        .when(F.coalesce(attempts, F.lit(0)) > 0, F.lit("failed"))
        .otherwise(F.lit("missing"))
    )
