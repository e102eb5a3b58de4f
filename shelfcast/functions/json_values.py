"""Strict JSON parsing using Spark's VARIANT type.

`from_json` coerces types, for example reading the number 5 as the string "5". VARIANT preserves the
original JSON type, which is required to validate messages against a schema.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType

# Matches through the next unquoted NaN, capturing everything before it.
_UP_TO_BARE_NAN = r'(?s)\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'


def allow_repeated_fields(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark rejects them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def object_type(*fields: str) -> str:
    """Build a DDL struct type that extracts JSON fields by exact name as VARIANT values."""
    return f"struct<{', '.join(f'`{field}`: variant' for field in fields)}>"


def parse_object(text: Column, data_type: str) -> Column:
    """Parse `text` into the struct `data_type`, or return null if not exactly one JSON object.

    Fields that cannot be cast to their type become null. So does an unquoted NaN, which Python
    clients emit for missing numbers.
    """
    cleaned = F.when(
        text.contains("NaN"), F.regexp_replace(text, _UP_TO_BARE_NAN, "$1null")
    )
    # The parser ignores anything after the first value. To detect trailing content, wrap the input
    # in an array ending with a sentinel. The sentinel is the input's hash, so it can't be spoofed.
    sentinel = F.md5(text)
    wrapped = F.concat(
        F.lit("["), cleaned.otherwise(text), F.lit(',"'), sentinel, F.lit('"]')
    )

    def unwrap(items: Column) -> Column:
        is_valid = (F.size(items) == 2) & (
            F.get(items, 1).try_cast("string") == sentinel
        )
        return F.when(is_valid, F.get(items, 0).try_cast(data_type))

    return F.transform(
        F.array(F.try_parse_json(wrapped).try_cast("array<variant>")), unwrap
    )[0]


def is_missing(value: Column) -> Column:
    """Check whether a field is absent or an explicit JSON null."""
    return value.isNull() | F.is_variant_null(value)


def cast_if_type_matches(value: Column, data_type: DataType) -> Column:
    """Cast a VARIANT value if its JSON type matches `data_type`; otherwise return null.

    Longs require an integer with no decimal point or exponent; doubles accept any number. All other
    types must be serialized as JSON strings and are returned as strings.
    """
    variant_type = F.schema_of_variant(value)
    if isinstance(data_type, LongType):
        return F.when(variant_type == "BIGINT", value.try_cast("long"))
    if isinstance(data_type, DoubleType):
        is_number = variant_type.isin("BIGINT", "DOUBLE") | variant_type.startswith(
            "DECIMAL"
        )
        return F.when(is_number, value.try_cast("double"))
    return F.when(variant_type == "STRING", value.try_cast("string"))
