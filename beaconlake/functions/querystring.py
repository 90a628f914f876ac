"""Expressions that recover a beacon event from the query string of a request.

Clients report an event as query parameters of a request to the collector,
for example `POST /collect?app=shop&uid=u1&ts=1704153605000&url=pages%2Fhome&evt=pv`.

Rules, all evaluated by JVM built-ins:

* The query is the group of an unanchored search for QUERY_PATTERN; with
  several "?" the last one followed by text starts the query. Any method and
  path qualify, but the path needs a character after the slash.
* No match gives six empty strings.
* The whole query is decoded as UTF-8 form encoding before it is split, so an
  encoded "&" or "=" acts as a separator; "+" is a space and invalid UTF-8
  becomes U+FFFD. A "%" not followed by two hex digits makes the query
  undecodable and the row is rejected.
* Parts are split on "&". A key is the text before the first "=", its value
  the text between the first and second "=" ("" if there is none). Keys are
  case-sensitive, the last occurrence wins, unknown and empty keys are
  dropped, and a key that does not occur gives NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from beaconlake.functions.timecols import col_of

QUERY_PATTERN = r"\S+ /\S+\?(\S+)"
BAD_ESCAPE_PATTERN = r"%(?![0-9A-Fa-f]{2})"

EVENT_FIELDS = ("evt", "app", "uid", "ts", "url", "action")


def query_of(request: Column | str) -> Column:
    """The query string of a request; "" when the request has none."""
    return F.regexp_extract(col_of(request), QUERY_PATTERN, 1)


def has_bad_escape(query: Column | str) -> Column:
    query = col_of(query)
    return (F.instr(query, "%") > 0) & query.rlike(BAD_ESCAPE_PATTERN)


# Marks a found key in the rewrite below; the searched text starts with "&",
# so an unchanged (unmatched) text never starts with it.
_FOUND = "\u0001"


def key_pattern(key: str) -> str:
    """Matches "&" + query as a whole if it has the key; its group is the last value."""
    return r"(?s)\A.*&" + re.escape(key) + r"(?:=([^&=]*)[^&]*)?(?:&.*)?\z"


def last_value(decoded: Column, key: str) -> Column:
    """Value of the last "&"-separated part whose key is `key`, or NULL if no part has it.

    One greedy regex over "&" + query: the longest prefix ending in "&key"
    followed by "=", "&" or the end selects the last occurrence, and the
    value is the text up to the next "=" or "&".
    """
    rewritten = F.regexp_replace(F.concat(F.lit("&"), decoded), key_pattern(key), _FOUND + "$1")
    return F.when(F.startswith(rewritten, F.lit(_FOUND)), F.substring(rewritten, 2, 1 << 30))


def decode_query(query: Column | str) -> Column:
    """The query decoded as UTF-8 form encoding ("+" is a space); NULL if undecodable."""
    return F.try_url_decode(col_of(query))


def event_fields(decoded: Column | str) -> list[Column]:
    """The six event fields of a decoded, non-empty query."""
    decoded = col_of(decoded)
    return [last_value(decoded, key).alias(key) for key in EVENT_FIELDS]
