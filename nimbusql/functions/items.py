"""Expressions for item requests and item documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbusql.functions.text import NUMBER_TEXT

PRICE_TYPE = "decimal(18,4)"
# A wide decimal used to tell an exact price from one Spark would round.
WIDE_TYPE = "decimal(38,24)"
METHODS = ("GET", "POST", "DELETE")
NUMERIC_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

# Response bodies of the item service.
PUT_DONE = "Item added/updated successfully"
NOT_FOUND = "Item not found"
DELETED = "Item deleted successfully"


def exact_decimal(text: Column, data_type: str = PRICE_TYPE) -> Column:
    """``text`` as ``data_type`` only when no digit is lost, else null.

    Plain notation is judged by its digits, of which any number may follow as
    zeros; exponents are compared at a wider scale.
    """
    # Most numbers are short enough to lose nothing, and need no closer look.
    plain = text.rlike(r"^-?[0-9]{1,14}(\.[0-9]{1,4})?$")
    short = F.regexp_replace(text, r"(\.[0-9]{4})0+$", "$1")
    narrow, wide = short.try_cast(data_type), text.try_cast(WIDE_TYPE)
    exponent = narrow.isNotNull() & wide.isNotNull() & (narrow.cast(WIDE_TYPE) == wide)
    exact = F.when(text.rlike("[eE]"), exponent).otherwise(short.rlike(r"^[^.]*(\.[0-9]{0,4})?$"))
    return F.when(plain, text.try_cast(data_type)).when(exact, narrow)


def plain_decimal_text(value: Column) -> Column:
    """A decimal in plain notation without trailing zeros or a trailing point."""
    text = value.cast("string")
    return F.when(text.contains("."), F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)


def with_body_checks(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``body_error`` (first failing body check, or null) and the typed
    ``body_name``, ``body_price`` and ``body_category``.

    Each step is its own projection over the previous step's columns, so
    the JSON text is parsed once per row rather than once per use.
    """
    # As the only element of an array, an object can't have anything after it.
    staged = df.withColumn("__all", F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit("]"))))
    item = lambda path: F.try_variant_get("__all", path, "variant")
    fields = ("name", "price", "category")
    staged = staged.select("*", item("$[1]").isNull().alias("__alone"), *[item(f"$[0].{n}").alias(f"__{n}") for n in fields])
    # Only an object has fields, so its type is looked up just where one of them is missing.
    found = F.col("__name").isNotNull() & F.col("__price").isNotNull() & F.col("__category").isNotNull()
    staged = staged.select(
        "*",
        (F.col("__alone") & F.coalesce(F.when(found, True).otherwise(F.schema_of_variant(item("$[0]")).startswith("OBJECT")), F.lit(False))).alias("__is_object"),
        *[F.schema_of_variant(f"__{n}").alias(f"__{n}_type") for n in fields],
        *[F.try_variant_get(F.col(f"__{n}"), "$", "string").alias(f"__{n}_text") for n in fields],
    )
    ptype = F.col("__price_type")
    numeric = ptype.isin(*NUMERIC_VARIANTS) | ptype.startswith("DECIMAL")
    text = F.col("__price_text")
    staged = staged.withColumn(
        "__price_number", F.when(numeric, text).when((ptype == "STRING") & text.rlike(NUMBER_TEXT), text)
    ).withColumn("body_price", exact_decimal(F.col("__price_number")))
    missing = F.col("__name_type").isNull() | ptype.isNull() | F.col("__category_type").isNull()
    error = (
        F.when(F.col(body).isNull() | ~F.col("__is_object"), F.lit("bad_json"))
        .when(missing, F.lit("missing_field"))
        .when(F.col("body_price").isNull(), F.lit("bad_number"))
        .when((F.col("__name_type") != "STRING") | (F.col("__category_type") != "STRING"), F.lit("bad_type"))
    )
    out = staged.select(
        *df.columns, "body_price", error.alias("body_error"),
        F.col("__name_text").alias("body_name"), F.col("__category_text").alias("body_category"),
    )
    return out


def item_json(id_: Column, name: Column, price: Column, category: Column) -> Column:
    """An item document; the price is a JSON string and nulls are kept."""
    doc = F.struct(
        id_.alias("id"), name.alias("name"), plain_decimal_text(price).alias("price"), category.alias("category")
    )
    return F.to_json(doc, {"ignoreNullFields": "false"})


def message_json(key: str, text: Column | str) -> Column:
    value = text if isinstance(text, Column) else F.lit(text)
    return F.to_json(F.struct(value.alias(key)))
