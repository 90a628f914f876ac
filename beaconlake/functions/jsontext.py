"""JSON encodings of beacon records.

Records on the topics are JSON objects. They are read with a fixed schema of
strings, never inferred, and written with Spark's JSON generator, which keeps
the key order of the struct, writes no white space, escapes only the quote,
the backslash and control characters, and leaves non-ASCII text as it is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beaconlake.functions.timecols import col_of

READ_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Wall clocks inside written documents.
WALL_CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"

WRITE_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": WALL_CLOCK_FORMAT}


def parse_object(value: Column | str, fields) -> Column:
    """Struct of `fields`, all strings, from a JSON object text.

    Reading every field as a string keeps quoted numbers: a JSON number gives
    its text and a JSON string its unescaped value. The struct is NULL unless
    the text is exactly one JSON object: the text is read as the only element
    of an array, so that anything after the object is an error too. Only a "]"
    could end that array early; a text with one after an object must also read
    as the value of a key.
    """
    value = col_of(value)
    schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in fields]))
    listed = F.from_json(F.concat(F.lit("["), value, F.lit("]")), schema, READ_OPTIONS)
    keyed = F.from_json(F.concat(F.lit('{"v":'), value, F.lit("}")), f"v struct<{fields[0]}: string>", READ_OPTIONS)
    whole = ~value.rlike(r"\}\s*\]") | keyed["v"].isNotNull()
    return F.transform(F.array(listed), lambda found: F.when((F.size(found) == 1) & whole, found[0]))[0]


def is_object(parsed: Column) -> Column:
    return parsed.isNotNull()


def render_object(*cols: Column) -> Column:
    """One JSON object with the given columns as keys, in order; NULLs are written as null."""
    return F.to_json(F.struct(*cols), WRITE_OPTIONS)
