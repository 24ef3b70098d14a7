"""Validating prediction requests, whose body is ``{"records": [{customer_id and the model inputs}, ...]}``.

Everything here works row by row, so it serves tables and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    exists,
    greatest,
    posexplode,
    size,
    when,
)

from churnwell.functions.documents import (
    as_array,
    as_number,
    as_object,
    as_string,
    beyond_parser_limits,
    get_json_field,
    evaluate_once,
    with_parsed_json,
)
from churnwell.schemas import CUSTOMER_ID_COL, MODEL_INPUTS, NUMERIC_INPUTS

VALID = "valid"


def with_validation_outcome(requests: DataFrame) -> DataFrame:
    """Add the validation ``outcome`` and, for valid requests only, the parsed ``records``.

    Bodies that exceed Spark's JSON parser limits get a dedicated outcome so they cannot fail a streaming query.
    """
    parse_error = when(
        beyond_parser_limits(col("request_body")), "beyond_parser_limits"
    ).otherwise("malformed")
    parsed_df = with_parsed_json(requests, "request_body").withColumn(
        "records", evaluate_once(as_array(get_json_field(col("document"), "records")))
    )
    outcome = (
        when(col("document").isNull(), parse_error)
        .when(col("records").isNull(), "no_records")
        .when(size("records") == 0, "empty")
        .when(
            exists("records", lambda record: as_object(record).isNull()), "bad_record"
        )
        .otherwise(VALID)
    )
    return parsed_df.withColumn("outcome", evaluate_once(outcome)).select(
        *requests.columns,
        "outcome",
        when(col("outcome") == VALID, col("records")).alias("records"),
    )


def explode_request_records(validated_df: DataFrame) -> DataFrame:
    """Explode valid requests into one row per record. Fields that are missing or of the wrong JSON type are null."""
    records = validated_df.select(
        "request_id", "received_at", posexplode("records").alias("place", "record")
    )
    return records.select(
        "request_id",
        "received_at",
        (col("place") + 1).alias("record_no"),
        *(
            _extract_field(col("record"), name).alias(name)
            for name in (CUSTOMER_ID_COL, *MODEL_INPUTS)
        ),
    )


def summarize_requests(validated_df: DataFrame) -> DataFrame:
    """Return each request's delivery count, validation outcome and number of records that need imputation."""

    def is_incomplete(record: Column) -> Column:
        return greatest(
            *(_extract_field(record, name).isNull() for name in MODEL_INPUTS)
        )

    outcomes = validated_df.select(
        "request_id",
        "outcome",
        array_size("records").alias("record_count"),
        array_size(F.filter("records", is_incomplete)).alias("incomplete_records"),
    )
    delivery_counts = outcomes.groupBy(*outcomes.columns).agg(
        count("*").alias("deliveries")
    )
    return delivery_counts.select(
        "request_id", "deliveries", "outcome", "record_count", "incomplete_records"
    )


def _extract_field(record: Column, name: str) -> Column:
    convert = as_number if name in NUMERIC_INPUTS else as_string
    return convert(get_json_field(record, name))
