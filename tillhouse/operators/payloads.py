"""Parsing and validation of request payloads containing JSON arrays of events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.cells import is_one_of, parse_id, parse_timestamp
from tillhouse.functions.json_values import parse_json_array, get_json_type
from tillhouse.operators.validation import Rule, error_messages
from tillhouse.schema import EVENT_DEDUP_KEYS, EVENT_TYPES

REQUIRED_KEYS = ("user_id", "event_type", "event_timestamp")

# Error messages returned to callers for a rejected request body or event.
NOT_AN_ARRAY = "Request body must be a JSON array of events"
EMPTY_ARRAY = "Events array cannot be empty"
MISSING_KEY = "Missing required field: {}"
BAD_EVENT_TYPE = (
    "Invalid event_type. Must be one of ['page_view', 'add_to_cart', 'purchase']"
)
BAD_TIMESTAMP = "Invalid timestamp format. Must be ISO8601"
NOT_AN_INTEGER = "{} must be an integer"


def explode_batches(batches: DataFrame) -> DataFrame:
    """Deduplicate requests by `batch_id` and explode each body into one row per array element.

    `element` is a variant. A body that is not a non-empty array yields one row with index -1, the
    error in `refusal` and the raw text in `refused_body`. By default Spark treats duplicate object
    keys as malformed JSON, so this sets the session config to allow them and keep the last value.
    """
    batches.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body_error_sql = f"""CASE
        WHEN elements IS NULL THEN '{NOT_AN_ARRAY}'
        WHEN size(elements) = 0 THEN '{EMPTY_ARRAY}'
    END"""
    return (
        batches.dropDuplicates(["batch_id"])
        .select(
            "batch_id",
            "received_at",
            "body",
            parse_json_array("body").alias("elements"),
        )
        .withColumn("refusal", F.expr(body_error_sql))
        .selectExpr(
            "* EXCEPT (body)", "IF(refusal IS NULL, NULL, body) AS refused_body"
        )
        .selectExpr(
            "* EXCEPT (elements)", "posexplode_outer(elements) AS (position, element)"
        )
        .selectExpr("* EXCEPT (position)", "coalesce(position, -1) AS element_index")
    )


def with_json_text(elements: DataFrame) -> DataFrame:
    """Add each element's JSON type as `json_kind` and its JSON text as `event`."""
    return elements.withColumns(
        {"json_kind": get_json_type("element"), "event": F.to_json("element")}
    )


def validate_payloads(elements: DataFrame) -> DataFrame:
    """Add the four typed event fields and an `errors` array to the exploded elements.

    An absent key is reported as missing, while an explicit null is checked by that key's rule.
    Non-object elements are treated as having no keys. `has_product` is true for any non-null
    product id. An id that passes validation but is not an integer, like `true` or `7.5`, is null.
    """
    parsed = (
        elements.selectExpr(
            "*",
            *(
                f"try_variant_get(element, '$.{key}') AS {key}_json"
                for key in EVENT_DEDUP_KEYS
            ),
        )
        .selectExpr(
            "*",
            *(
                f"try_cast({key}_json AS string) AS {key}_text"
                for key in EVENT_DEDUP_KEYS
            ),
        )
        .withColumns(
            {
                "user_id": _exact_id("user_id"),
                "event_type": F.col("event_type_text"),
                "product_id": _exact_id("product_id"),
                "event_timestamp": parse_timestamp("event_timestamp_text"),
                "has_product": F.expr("product_id_text IS NOT NULL"),
            }
        )
    )
    is_unknown_type = F.isnotnull("event_type_json") & ~is_one_of(
        "event_type", EVENT_TYPES
    )
    rules = [
        *(
            Rule(MISSING_KEY.format(key), F.isnull(f"{key}_json"))
            for key in REQUIRED_KEYS
        ),
        Rule(BAD_EVENT_TYPE, is_unknown_type),
        Rule(
            BAD_TIMESTAMP,
            F.expr("event_timestamp_json IS NOT NULL AND event_timestamp IS NULL"),
        ),
        _integer_rule("user_id", applies="user_id_json IS NOT NULL"),
        _integer_rule("product_id", applies="has_product"),
    ]
    errors = error_messages(rules).alias("errors")
    return parsed.select(*elements.columns, *EVENT_DEDUP_KEYS, "has_product", errors)


def _exact_id(key: str) -> Column:
    """Parse an id, returning null if it may have lost precision.

    A number with an exponent is parsed as a double, which can round to another id from 2**53 up.
    """
    precision_loss_sql = f"""abs(try_cast({key}_text AS double)) >= {2**53}
        AND schema_of_variant({key}_json) = 'DOUBLE'"""
    return F.when(F.expr(precision_loss_sql), None).otherwise(parse_id(f"{key}_text"))


def _integer_rule(key: str, applies: str) -> Rule:
    """Build a rule that accepts any JSON number, boolean or string of digits."""
    not_digits = F.expr(
        rf"{applies} AND ({key}_text RLIKE r'^ *[+-]?\d+ *\z') IS NOT TRUE"
    )
    is_invalid = not_digits & ~get_json_type(f"{key}_json").isin("number", "boolean")
    return Rule(NOT_AN_INTEGER.format(key), is_invalid)
