"""Validation and decoding of sale messages, stateless so it serves batch and stream alike.

Every record is classified once: a valid one becomes a typed sale line, an
invalid one goes to the rejects with the first reason that applies, in this
order: not_utf8, not_json, missing_field, null_field, bad_value. A record
without a value holds no JSON object and counts as not_json.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["product_id", "store_id", "quantity", "price", "timestamp"]
#: Field of the end mark that is parsed behind each message.
END = "end of message"
_RAW_TYPES = ", ".join(f"`{f}`: STRING" for f in FIELDS)

#: Columns of a decoded sale line.
SALE_LINES = ("partition int, offset bigint, product_id int, store_id bigint, quantity int, price decimal(10,2), "
              "timestamp timestamp_ntz")

INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"
LOCAL_DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)


def _typed(raw: Column, text: Column) -> dict[str, Column]:
    """Each field converted to its type, null when the text is not of the right kind."""
    def integer(name: str, type_name: str) -> Column:
        return F.when(raw[name].rlike(INTEGER_TEXT), _try_cast(raw[name], type_name))

    price_text = raw["price"]
    exponent = price_text.rlike("[eE]") & text.rlike(r'"price"\s*:\s*"')  # plain decimals only inside a string
    price = F.when(price_text.rlike(DECIMAL_TEXT) & ~exponent,
                   _try_cast(F.round(_try_cast(price_text, "decimal(38,18)"), 2), "decimal(10,2)"))
    ts_text = raw["timestamp"]
    ts = F.when(ts_text.rlike(LOCAL_DATETIME_TEXT), _try_cast(ts_text, "timestamp_ntz"))
    return {"product_id": integer("product_id", "int"), "store_id": integer("store_id", "bigint"),
            "quantity": integer("quantity", "int"), "price": price, "timestamp": ts}


def classify(messages: DataFrame) -> DataFrame:
    """Messages with a ``reason`` (null when valid) and the five typed fields.

    The JSON text is parsed once per record. The parse sits behind a one-element
    ``explode`` so that filters on ``reason`` cannot be pushed below it, which
    would copy the parser into every branch of the condition.
    """
    text = F.col("value").cast("string")
    # A list of the object and an end mark that the text cannot hold, its own digest. Whatever follows the object
    # breaks the list, makes it longer, or closes it before the mark.
    mark = F.sha2("value", 256)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":"'), mark, F.lit('"}]')),
                         f"array<struct<{_RAW_TYPES}, `{END}`: STRING>>", {"allowSingleQuotes": "false"})
    parse = F.struct(F.is_valid_utf8(text).alias("utf8"), F.json_object_keys(text).alias("keys"),
                     F.when((F.size(listed) == 2) & (listed[1][END] == mark), listed[0]).alias("raw"))
    staged = messages.select("*", F.explode(F.array(parse)).alias("_p"))
    raw_col = F.col("_p.raw")
    keys = F.col("_p.keys")
    typed = _typed(raw_col, F.col("value").cast("string"))
    missing = F.lit(False)
    null_field = F.lit(False)
    bad = F.lit(False)
    for f in FIELDS:
        missing = missing | ~F.array_contains(keys, f)
        null_field = null_field | raw_col[f].isNull()
        bad = bad | typed[f].isNull()
    reason = (F.when(F.col("value").isNull(), "not_json")
              .when(~F.col("_p.utf8"), "not_utf8")
              .when(keys.isNull() | raw_col.isNull(), "not_json")
              .when(missing, "missing_field")
              .when(null_field, "null_field")
              .when(bad, "bad_value"))
    return staged.select(*messages.columns, reason.alias("reason"),
                         *[typed[f].alias(f"_{f}") for f in FIELDS])


def decoded_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(
        "partition", "offset", *[F.col(f"_{f}").alias(f) for f in FIELDS])


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Valid records as typed sale lines keyed by (partition, offset)."""
    return decoded_rows(classify(messages))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Invalid records, unchanged, with the first reason they failed."""
    return rejected_rows(classify(messages))
