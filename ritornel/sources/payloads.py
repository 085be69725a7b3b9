"""Parse landed popularity payloads, where each service stores its measures at different paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, is_variant_null, try_variant_get, when

from ritornel.functions.json_bodies import (
    BAD_FIELD,
    get_envelope_field,
    failure_reason,
    json_integer,
    parse_envelope,
)
from ritornel.schemas import POPULARITY_PAYLOAD, TRACK_KEY
from ritornel.services import MEASURES, SERVICE_NAMES, Measure
from ritornel.sources.landing import Feed

PAYLOAD_FEED = Feed(POPULARITY_PAYLOAD)

UNKNOWN_SERVICE = "unknown_service"


def _extract_measure_field(measure: Measure) -> Column:
    """Extract the measure's field as a variant, or null if missing or from another service."""
    root_field, *nested_path = measure.payload_path
    value = get_envelope_field(col("envelope"), root_field)
    if nested_path:
        value = try_variant_get(value, ".".join(["$", *nested_path]), "variant")
    return when(col("source_id") == measure.source_id, value)


def read_popularity_payloads(payloads: DataFrame) -> DataFrame:
    """Return one row per ``payload_id``, with a column per measure and a ``reason`` if invalid.

    A payload is valid if every measure of its service is a 64-bit integer (quoted or unquoted)
    or an explicit null. Each body is parsed once and retained only for invalid payloads.
    """
    root_fields = sorted({measure.payload_path[0] for measure in MEASURES})
    raw_cols = {measure: f"raw_{measure.type_name}" for measure in MEASURES}
    bad_field_conditions = [
        (col("source_id") == measure.source_id)
        & col(measure.type_name).isNull()
        & ~is_variant_null(raw_cols[measure])
        for measure in MEASURES
    ]
    reason = coalesce(
        when(~col("source_id").isin(*SERVICE_NAMES), UNKNOWN_SERVICE),
        failure_reason(col("envelope"), col("body")),
        *(when(condition, BAD_FIELD) for condition in bad_field_conditions),
    )
    return (
        payloads.withColumn("envelope", parse_envelope(col("body"), *root_fields))
        .withColumns(
            {raw_cols[measure]: _extract_measure_field(measure) for measure in MEASURES}
        )
        .withColumns(
            {
                measure.type_name: json_integer(col(raw_cols[measure]))
                for measure in MEASURES
            }
        )
        .withColumn("reason", reason)
        .select(
            "payload_id",
            *TRACK_KEY,
            "fetched_at",
            *(measure.type_name for measure in MEASURES),
            "reason",
            when(col("reason").isNotNull(), col("body")).alias("body"),
        )
        .distinct()
    )
