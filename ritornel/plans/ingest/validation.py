"""Validation of crawl responses before loading."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, nvl2, struct, when

from ritornel.functions.json_bodies import ERROR_BODY, MALFORMED, is_valid_body
from ritornel.operators.frames import union_all
from ritornel.sources.crawl import (
    BODY_SCHEMAS,
    ENTRY_ARRAY_PATHS,
    UNKNOWN_KIND,
    parse_valid_responses,
    with_failure_reason,
)

OTHER_KINDS = "other"


def classify_responses(crawl: DataFrame) -> DataFrame:
    """Deduplicate responses, adding ``num_copies`` and ``reason``. Only failures keep a body."""
    classified = (
        with_failure_reason(crawl)
        .withColumn("reason", nvl2("source_id", "reason", lit(UNKNOWN_KIND)))
        .withColumn("body", expr("nvl2(reason, body, NULL)"))
    )
    return classified.groupBy(*classified.columns).agg(count("*").alias("num_copies"))


def request_statuses(responses: DataFrame) -> DataFrame:
    """Summarize ``classify_responses`` output per request, including the response the loaders use.

    A request is ``ok`` if its latest response is valid, ``stale`` if only an older one is, and
    ``failed`` if it has no valid response.
    """
    recency = struct("fetched_at", "response_id")
    reason = col("reason")
    used_id = col("used_response_id")
    status = (
        when(used_id.isNull(), "failed")
        .when(used_id == col("newest_id"), "ok")
        .otherwise("stale")
    )
    return (
        responses.groupBy("kind", "request_key")
        .agg(
            count("*").alias("num_responses"),
            count_if(reason == MALFORMED).alias("num_malformed"),
            count_if(reason == ERROR_BODY).alias("num_errors"),
            F.sum(col("num_copies") - 1).alias("num_redelivered"),
            F.max(when(reason.isNull(), recency))["response_id"].alias(
                "used_response_id"
            ),
            F.max(recency)["response_id"].alias("newest_id"),
        )
        .withColumn("status", status)
        .drop("newest_id")
    )


def parse_lines_by_kind(lines: DataFrame) -> dict[str, DataFrame]:
    """Parse each kind's valid lines into one column per field. Unknown kinds stay as raw text."""
    parsed_by_kind = {
        kind: parse_valid_responses(lines, kind).select("kind", "body.*")
        for kind in BODY_SCHEMAS
    }
    is_unknown_kind = ~col("kind").isin(*BODY_SCHEMAS)
    return {
        **parsed_by_kind,
        OTHER_KINDS: lines.filter(is_unknown_kind & is_valid_body(col("body"))),
    }


def line_counts(
    parsed_by_kind: Mapping[str, DataFrame], rejected: DataFrame
) -> DataFrame:
    """Count the malformed, error and valid lines per kind, and the entries in the valid lines."""

    def entry_count_expr(kind: str) -> str:
        return (
            f"coalesce(array_size({ENTRY_ARRAY_PATHS[kind]}), 0)"
            if kind in ENTRY_ARRAY_PATHS
            else "1"
        )

    valid_dfs = [
        df.selectExpr("kind", f"{entry_count_expr(kind)} AS entries")
        for kind, df in parsed_by_kind.items()
    ]
    reason = col("reason")
    return (
        union_all([*valid_dfs, rejected.selectExpr("kind", "0 AS entries", "reason")])
        .groupBy("kind")
        .agg(
            count("*").alias("num_lines"),
            count_if(reason == MALFORMED).alias("num_malformed"),
            count_if(reason == ERROR_BODY).alias("num_errors"),
            count_if(reason.isNull()).alias("num_good"),
            F.sum("entries").alias("num_entries"),
        )
    )
