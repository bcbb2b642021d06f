"""Column expressions for text: tokenising, trimming, rendering and JSON.

All are built from Spark's own functions, so they run inside whole-stage code
generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a Java-style ``trim()`` removes from both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(line: Column | str) -> Column:
    """Split a line at every single space, the way Java's ``split(" ")`` does.

    An empty line gives one empty token, a line of only spaces gives none,
    trailing spaces are dropped, and leading and inner empty tokens are kept
    (two spaces make an empty token). Tabs and CR stay inside tokens.
    """
    s = _col(line)
    stripped = F.rtrim(s)  # removes trailing U+0020 only
    return (F.when(s == F.lit(""), F.array(F.lit("")))
             .when(stripped == F.lit(""), F.array().cast("array<string>"))
             .otherwise(F.split(stripped, " ", -1)))


def strip_control(c: Column | str) -> Column:
    """Remove every character at or below U+0020 from both ends."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def code_point_length(c: Column | str) -> Column:
    """Number of Unicode code points (an emoji is 1, a combining accent is 1 more)."""
    return F.char_length(_col(c))


def or_null_text(c: Column | str) -> Column:
    """Text of a value, with the four letters ``null`` for a missing one."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def millis_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f`` in the session zone (UTC): milliseconds with
    trailing zeros removed but one digit kept, so a whole second ends in ``.0``."""
    full = F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss.SSS")
    return F.regexp_replace(full, "0{1,2}$", "")


def millis_text_from_epoch(ms: Column | str) -> Column:
    return millis_text(F.timestamp_millis(_col(ms)))


def render_event(user: Column | str, url: Column | str, ts: Column | str) -> Column:
    """``Event{user='U', url='X', timestamp=T}`` with ``null`` for missing values."""
    return F.concat(
        F.lit("Event{user='"), or_null_text(user),
        F.lit("', url='"), or_null_text(url),
        F.lit("', timestamp="), F.coalesce(millis_text(ts), F.lit("null")),
        F.lit("}"))


def render_student(id_: Column | str, name: Column | str, age: Column | str) -> Column:
    """``Student{id=I, name='N', age=A}``; nothing is trimmed or escaped."""
    return F.concat(
        F.lit("Student{id="), or_null_text(id_),
        F.lit(", name='"), or_null_text(name),
        F.lit("', age="), or_null_text(age),
        F.lit("}"))


def render_url_view(url: Column | str, count: Column | str,
                    start_ms: Column | str, end_ms: Column | str) -> Column:
    """``UrlView{urlName='U', visitCount=C, startTime=S, endTime=E}``."""
    return F.concat(
        F.lit("UrlView{urlName='"), or_null_text(url),
        F.lit("', visitCount="), or_null_text(count),
        F.lit(", startTime="), millis_text_from_epoch(start_ms),
        F.lit(", endTime="), millis_text_from_epoch(end_ms),
        F.lit("}"))


# Short JSON escapes for the control characters that have one.
_SHORT_ESCAPES = {"\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def json_string(c: Column | str) -> Column:
    """A JSON string literal, quotes included, or the JSON ``null`` for a null.

    Only the quote, the backslash and the control characters U+0000 to U+001F
    are escaped; control characters without a short form become ``\\u00xx`` in
    lower-case hex. Every other character is written as itself.
    """
    s = F.replace(_col(c), F.lit("\\"), F.lit("\\\\"))
    s = F.replace(s, F.lit('"'), F.lit('\\"'))
    for code in range(0x20):
        ch = chr(code)
        esc = _SHORT_ESCAPES.get(ch, "\\u%04x" % code)
        s = F.replace(s, F.lit(ch), F.lit(esc))
    return F.coalesce(F.concat(F.lit('"'), s, F.lit('"')), F.lit("null"))


def json_single_member(name: Column | str, value: Column | str) -> Column:
    """``{"name":value}`` written compactly; a null value is the JSON ``null``."""
    return F.concat(F.lit("{"), json_string(name), F.lit(":"), json_string(value), F.lit("}"))
