"""JSON payloads of the two topics.

Every payload field is read as text in one ``from_json`` pass: strings give
their content, numbers and booleans their JSON text, so a location written as
``7`` becomes ``"7"`` and a temperature written as ``"50.5"`` can still be read
as a number. The text is parsed as the content of a JSON array, so a second value
or anything else after the object shows up instead of being skipped. A number that
serves as text keeps the digits it was sent with (see ``number_as_sent``).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

# Field names of the reading and alert payloads as the producers write them.
READING_FIELDS = ("location", "temperature", "weatherStation")
ALERT_FIELDS = ("location", "type", "weatherStation")

# A JSON number (RFC 8259 grammar), used for temperatures sent as quoted text.
JSON_NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A member of a JSON object without backslashes, whose value nests one level at most, and the comma after it.
_MEMBER = r'"[^"]*+"\s*+:\s*+(?:"[^"]*+"|\{[^{}]*+\}|\[[^\[\]]*+\]|[^\s",{}\[\]]++)\s*+,\s*+'


def payload_schema(fields: tuple[str, ...]) -> T.ArrayType:
    """The values found in a payload, every field as text."""
    return T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in fields]))


def parse_payload(value: Column | str, fields: tuple[str, ...]) -> Column:
    """Parse a payload once into an array of the values it holds; null when it is not JSON."""
    text = F.col(value) if isinstance(value, str) else value
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), payload_schema(fields), PARSE_OPTIONS)


def only_value(parsed: Column) -> Column:
    """The struct of a payload that holds exactly one value, else null."""
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))


def reading_payload(value: Column | str = "value") -> Column:
    return parse_payload(value, READING_FIELDS)


def alert_payload(value: Column | str = "value") -> Column:
    return parse_payload(value, ALERT_FIELDS)


def is_closed_early(value: Column | str) -> Column:
    """True when a bracket in the text ends the array it is parsed in, which hides what follows.

    A ``null`` put after the text then goes unseen too, instead of being one more element.
    """
    text = F.col(value) if isinstance(value, str) else value
    one, more = (F.size(F.from_json(F.concat(F.lit("["), text, F.lit(end)), "array<struct<>>", PARSE_OPTIONS))
                 for end in ("]", ",null]"))
    return F.when(text.contains("]"), more != one + 1).otherwise(False)


def is_single_object(value: Column | str, parsed: Column) -> Column:
    """True when the text is one JSON object (surrounding white space allowed)."""
    text = F.trim(F.col(value) if isinstance(value, str) else value, F.lit("\t\n\r "))
    return parsed.isNotNull() & text.startswith("{") & text.endswith("}") & ~is_closed_early(value)


def number_as_sent(value: Column | str, field: str, parsed: Column) -> Column:
    """The text of a field; a number in the digits it was sent with (``1.50``, not ``1.5``).

    The parser gives numbers in its own notation, so their digits are looked up in the
    payload. Behind values that nest deeper than one level the parser's notation stays.
    """
    plain = F.regexp_replace(F.col(value) if isinstance(value, str) else value, r"\\.", "")
    sent = F.regexp_extract(plain, rf'^\s*+\{{\s*+(?:{_MEMBER})*"{field}"\s*+:\s*+(-?[0-9][^\s,}}]*+)', 1)
    return F.when(parsed.rlike("^-?[0-9]") & (sent != ""), sent).otherwise(parsed)


def json_number(text: Column) -> Column:
    """The finite double held by a JSON number or by a string holding one, else null."""
    number = F.when(text.rlike(JSON_NUMBER_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(number) & (F.abs(number) != float("inf")), number)


def encode_json(*columns: Column | str) -> Column:
    """A flat JSON object of the given columns; null fields are left out."""
    return F.to_json(F.struct(*columns))
