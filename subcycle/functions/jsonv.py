"""Strict JSON reading on top of Spark's Variant type, with typed field conversions.

`try_parse_json` is strict about quotes, repeated keys and NaN but ignores text after the first value,
so an object is accepted only when wrapping it in an array and in an object both parse to one value.
All helpers return Columns and stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?\z"
DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"
DIGITS_PATTERN = r"\A\d+\z"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def utf8_text(value: Column) -> Column:
    """Message bytes as text, NULL when they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def lenient_text(value: Column) -> Column:
    """Message bytes as text with invalid sequences replaced, for dead-letter payloads."""
    return F.make_valid_utf8(value.cast("string"))


def parse_object(text: Column) -> tuple[Column, Column]:
    """(object variant, top-level keys) of a text holding exactly one JSON object, else (NULL, NULL)."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    single = wrapped.isNotNull() & F.variant_get(wrapped, "$[1]", "variant").isNull()
    keys = F.json_object_keys(text)
    # A closing "]" after the object would end the wrapping array early; an object wrapper catches it.
    closed = (~text.rlike(r"\}\s*\]")) | F.try_parse_json(
        F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()
    is_object = single & keys.isNotNull() & closed
    return (F.when(is_object, F.variant_get(wrapped, "$[0]", "variant")),
            F.when(is_object, keys))


def get(v: Column, name: str) -> Column:
    """The variant under key `name`; SQL NULL when absent, a variant null when the JSON says null."""
    return F.variant_get(v, f"$.{name}", "variant")


def get_all(v: Column, names) -> Column:
    """All keys `names` of an object in one pass, as a struct of variants (absent keys are NULL)."""
    fields = ", ".join(f"{n}: variant" for n in names)
    return F.try_variant_get(v, "$", f"struct<{fields}>")


def jtype(x: Column) -> Column:
    """JSON type tag of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(x)


class Value:
    """One JSON field: its variant `x`, type tag `t` and string value `s` (NULL unless a JSON string).

    Conversions read these three columns, so a projection that materialises them once per field keeps
    the later checks small.
    """

    def __init__(self, x: Column, t: Column | None = None, s: Column | None = None):
        self.x = x
        self.t = jtype(x) if t is None else t
        self.s = F.when(self.t == "STRING", F.try_variant_get(x, "$", "string")) if s is None else s

    @property
    def absent(self) -> Column:
        return self.x.isNull()

    @property
    def present(self) -> Column:
        return self.x.isNotNull()

    @property
    def is_string(self) -> Column:
        return F.coalesce(self.t == "STRING", F.lit(False))

    def raw_text(self) -> Column:
        """The string itself for strings, serialized JSON otherwise."""
        return F.when(self.is_string, self.s).otherwise(F.to_json(self.x))

    def as_bool(self) -> Column:
        """JSON booleans, and the strings 'true' and 'false'."""
        return (F.when(self.t == "BOOLEAN", F.try_variant_get(self.x, "$", "boolean"))
                .when(self.s == "true", F.lit(True))
                .when(self.s == "false", F.lit(False)))

    def as_int(self) -> Column:
        """JSON integers and strings of digits, up to 38 digits."""
        numeral = (F.when(self.t.isin(*INT_TYPES) | self.t.startswith("DECIMAL"), F.try_variant_get(self.x, "$", "string"))
                   .when(self.s.rlike(DIGITS_PATTERN), self.s))
        return F.when(~numeral.contains("."), numeral.try_cast("decimal(38,0)"))

    def money_value(self) -> Column:
        """Exact value of a JSON number or of a string holding a plain decimal numeral."""
        numeral = (F.when(self.s.rlike(DECIMAL_PATTERN), self.s)
                   .when(self.t.isin(*INT_TYPES) | self.t.startswith("DECIMAL") | (self.t == "DOUBLE"),
                         F.try_variant_get(self.x, "$", "string")))
        # A digit beyond the type's 18 places would be rounded away.
        return F.when(~numeral.rlike(r"\.\d{18}\d*[1-9]"), numeral.try_cast("decimal(38,18)"))

    def as_time(self) -> Column:
        return time_value(self.s)


def money_ok(d: Column) -> Column:
    """Above zero, at most 99999999.99 and at most two places, never rounded to fit."""
    return F.coalesce(
        (d > 0) & (d <= F.lit(99999999.99).cast("decimal(38,18)")) & (F.bround(d, 2) == d),
        F.lit(False))


def money_amount(d: Column) -> Column:
    return F.when(money_ok(d), d.cast("decimal(10,2)"))


def time_value(s: Column) -> Column:
    """UTC instant of an ISO 8601 date or datetime string; zone-less means UTC, a date alone midnight.

    One regular expression checks the shape; the zone is then told apart by plain string tests.
    """
    shaped = s.rlike(TIME_PATTERN)
    n = F.length(s)
    zoned = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
    text = (F.when(n == 10, F.concat(s, F.lit("T00:00:00Z")))
            .when(zoned, s)
            .otherwise(F.concat(s, F.lit("Z"))))
    return F.when(shaped, F.try_to_timestamp(text))


def iso_text(ts: Column) -> Column:
    """An instant written as yyyy-MM-ddTHH:mm:ss.ffffff+00:00 (the session zone must be UTC)."""
    return F.concat(F.date_format(ts, ISO_FORMAT), F.lit("+00:00"))


def is_uuid(s: Column) -> Column:
    return F.coalesce(s.rlike(UUID_PATTERN), F.lit(False))
