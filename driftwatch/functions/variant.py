"""Expressions over semi-structured JSON held in Spark's VARIANT type.

Landed feed files have several spellings for one field and several places for
the departures list, and ``result``/``Result`` may both occur, so a fixed
``from_json`` schema does not fit. Variant paths are case-sensitive and typed
at read time, which lets one expression try each spelling in turn.

A variant holds a number's value, not its spelling: ``3.50`` would come back as
``3.5``. So ``parse`` keeps numbers with a fraction or exponent as marked text, and
the functions here treat such text as the number it spells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

# An ISO 8601 date, or date and time: optional seconds fraction, optional Z or offset.
ISO_DATETIME = (r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
                r"([Zz]|[+-]\d{2}(:?\d{2})?)?)?$")

DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Epoch seconds of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799

# Trimmed text read as a true real-time flag, in any case.
TRUE_FLAG = r"(?i)\A(true|t|1|yes|y)\z"


# Starts a number kept as text. Unicode reserves this code point for internal use.
NUMBER_MARK = "\ufdd0"

# From the end of the last match: strings, plain integers and all else up to a number
# that a variant would spell in another way, then that number.
RESPELLED_NUMBER = (r'\G((?:[^"\-0-9]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?[0-9]{1,38}+(?![0-9.eE]))*+)'
                    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE])")


def parse(json_text: Column) -> Column:
    """JSON text as a variant that remembers how numbers are spelled; null when it
    is not JSON."""
    return F.try_parse_json(F.regexp_replace(json_text, RESPELLED_NUMBER, f'$1"{NUMBER_MARK}$2"'))


def _unmarked(t: Column) -> Column:
    return F.regexp_replace(t, f'"?{NUMBER_MARK}([-+.0-9eE]+)"?', "$1")


def json(v: Column) -> Column:
    """A variant as JSON text, numbers spelled as they were."""
    return _unmarked(F.to_json(v))


def get(v: Column, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``), SQL null when missing."""
    return F.try_variant_get(v, path, "variant")


def text(v: Column) -> Column:
    """A variant as text: strings as they are, numbers and booleans in their
    JSON spelling, objects and arrays as JSON."""
    t = F.try_variant_get(v, "$", "string")
    return F.when(F.contains(t, F.lit(NUMBER_MARK)), _unmarked(t)).otherwise(t)


def kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_marked(v: Column) -> Column:
    """Whether a text stands for a number."""
    return F.coalesce(F.try_variant_get(v, "$", "string").startswith(NUMBER_MARK), F.lit(False))


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def present(v: Column) -> Column:
    """Present: not missing, not JSON null and not ''. (0 and false count.)
    The text of a missing or JSON-null value is SQL null."""
    return F.coalesce(text(v) != F.lit(""), F.lit(False))


def truthy(v: Column) -> Column:
    """Truth of a JSON value as a scripting language sees it: null, '', 0,
    false, [] and {} are false."""
    k = kind(v)
    t = text(v)
    return F.coalesce(
        v.isNotNull() & ~is_json_null(v) & (
            F.when(k == "STRING", F.when(is_marked(v), _number(v, "double") != 0).otherwise(t != F.lit("")))
            .when(k.startswith("ARRAY"), F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
            .when(k.startswith("OBJECT"), k != F.lit("OBJECT<>"))
            .when(k == "BOOLEAN", t == F.lit("true"))
            .when(k.rlike(NUMERIC_KINDS), _number(v, "double") != 0)
            .otherwise(F.lit(True))),
        F.lit(False))


def first_present(d: Column, paths: list[str]) -> Column:
    """The first candidate path of ``d`` holding a present value (variant)."""
    return F.coalesce(*[
        F.when(F.try_variant_get(d, "$." + p, "string") != F.lit(""), get(d, "$." + p))
        for p in paths])


def or_chain_text(*values: tuple[Column, Column]) -> Column:
    """``a or b or c`` over (truthiness, text) pairs: the first truthy value,
    else the last value as it is."""
    *head, last = values
    return F.coalesce(*[F.when(ok, t) for ok, t in head], last[1]) if head else last[1]


def text_truthy(t: Column) -> Column:
    return t.isNotNull() & (t != F.lit(""))


def is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def _number(v: Column, kind_name: str) -> Column:
    """A JSON number, or true and false as 1 and 0."""
    return F.coalesce(F.try_variant_get(v, "$", kind_name),
                      F.try_variant_get(v, "$", "boolean").cast("int").cast(kind_name),
                      text(v).try_cast(kind_name))


def value_kind(v: Column) -> Column:
    """``NUMBER`` for a number however it is kept, else the type as ``kind`` names it."""
    k = kind(v)
    return F.when(is_marked(v) | k.rlike(NUMERIC_KINDS), F.lit("NUMBER")).otherwise(k)


def _spelled_number(k: Column, t: Column, kind_name: str) -> Column:
    """The number a text spells; true and false are 1 and 0."""
    return F.when(k == "BOOLEAN", (t == "true").cast("int").cast(kind_name)).otherwise(t.try_cast(kind_name))


def time_of(k: Column, t: Column) -> Column:
    """``parse_time`` from a value's kind and text; null when it cannot be typed."""
    t = F.trim(t)
    seconds = _spelled_number(k, t, "decimal(38,6)")
    return (F.when(k.isin("NUMBER", "BOOLEAN"), F.when(seconds.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds)))
            .when((k == "STRING") & t.rlike(ISO_DATETIME), t.try_cast("timestamp")))


def number_of(k: Column, t: Column) -> Column:
    """``parse_number`` from a value's kind and text; null when it cannot be typed."""
    t = F.trim(t)
    return F.when(k.isin("NUMBER", "BOOLEAN") | ((k == "STRING") & t.rlike(DECIMAL_TEXT)), _spelled_number(k, t, "double"))


def parse_time(v: Column) -> tuple[Column, Column]:
    """Type a JSON time value: a number is epoch seconds (true and false are 1
    and 0); text must be an ISO 8601 date, meaning midnight, or date and time
    (no offset means UTC). Blank text is as good as none. Returns (timestamp,
    error) where error is true for a present value that cannot be typed, such
    as a number of seconds beyond the year 9999."""
    t = text(v)
    value = time_of(value_kind(v), t)
    return value, F.coalesce(F.trim(t) != F.lit(""), F.lit(False)) & value.isNull()


def parse_number(v: Column) -> tuple[Column, Column]:
    """Type a JSON number or decimal text as a double; true and false are 1 and
    0. Returns (value, error)."""
    value = number_of(value_kind(v), text(v))
    return value, present(v) & value.isNull()


def flag_of(t: Column) -> Column:
    """``parse_flag`` from a value's text."""
    return F.when(t != F.lit(""), F.trim(t).rlike(TRUE_FLAG))


def parse_flag(v: Column) -> Column:
    """A real-time flag: true for true, 't', '1', 'yes', 'y' (trimmed, any
    case), false for any other present value, null when absent."""
    return flag_of(text(v))
