"""Message payloads: one JSON object each, read strictly.

Spark's JSON reader is lenient by default: it accepts single quotes, ignores what follows the
first object, and turns booleans, objects and arrays into text. Payloads come from outside, so
such values are read as what they are: no object, or a field of the wrong type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARK = "_length_of_value"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _text_field(name: str) -> Column:
    """A parsed text field, NULL if its JSON value was a boolean, an object or an array.

    Only text that looks like one of these is parsed again to learn its type.
    """
    text = F.col(f"_payload.{name}")
    as_variant = F.from_json("_value", T.StructType([T.StructField(name, T.VariantType())]), STRICT_JSON)
    suspect = text.isin("true", "false") | F.substring(text, 1, 1).isin("{", "[")
    mistyped = suspect & (F.schema_of_variant(as_variant.getField(name)) != "STRING")
    return F.when(mistyped, F.lit(None)).otherwise(text).alias(name)


def parse_payloads(
    envelopes: DataFrame, schema: T.StructType, keep: Sequence[str], is_object: str | None = None
) -> DataFrame:
    """The ``keep`` columns of every message and the fields that its value, a JSON object, holds.

    A value that is NULL, empty, truncated, followed by anything else or not an object gives NULL
    fields, and so does a field that is absent, null or of the wrong JSON type. Numbers in text
    fields become their decimal text. Names are case-sensitive. ``is_object`` names a further column that
    tells whether the value is a JSON object at all. Works on streams too.
    """
    value = F.col("value").cast("string")
    # The value comes first in a list that ends with a mark of its length. Only a whole object leaves
    # both as they are: text that follows it, closing brackets included, breaks the list or hides the mark.
    size = F.length(value)
    listed = F.concat(F.lit("["), value, F.lit(f',{{"{_MARK}":'), size.cast("string"), F.lit("}]"))
    marked = T.StructType([*schema.fields, T.StructField(_MARK, T.IntegerType())])
    objects = F.from_json(listed, T.ArrayType(marked), STRICT_JSON)
    # A one-row generator keeps later filters above the parse. Over a plain projection, the
    # optimizer would push them below it with a second parse of the whole payload.
    read = envelopes.select(*keep, value.alias("_value"), F.inline(F.array(F.struct(objects.alias("_objects")))))
    is_whole = (F.size("_objects") == 2) & (F.get("_objects", F.lit(1)).getField(_MARK) == F.length("_value"))
    payload = F.when(is_whole, F.get("_objects", F.lit(0)))
    fields = [_text_field(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"_payload.{f.name}") for f in schema.fields]
    if is_object is not None:
        fields.append(F.col("_payload").isNotNull().alias(is_object))
    return read.select(*keep, "_value", payload.alias("_payload")).select(*keep, *fields)
