"""Strictly typed accessors for untrusted JSON, built on Spark's variant type.

``from_json`` coerces types silently: it reads 7 as "7" and cannot distinguish a missing field from
a null one. Validation needs both distinctions, so documents are parsed into variants instead.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from logmoat.functions.logic import empty_array


def parse_json_variant(text: Column) -> Column:
    """Parse ``text`` into a variant, or return null if it is not exactly one complete JSON value.

    With the session's ``REQUIRED_SETTINGS``, duplicate keys resolve to the last value.
    """
    # The parser ignores trailing content after the first value. Wrapping the text in an array
    # forces a full parse: the sentinel hash is the second element only if the text is one value.
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )

    def unwrap(pair: Column) -> Column:
        is_single_value = F.try_variant_get(pair, "$[1]", "bigint") == sentinel
        return F.when(is_single_value, F.try_variant_get(pair, "$[0]", "variant"))

    return F.get(F.transform(F.array(F.try_parse_json(wrapped)), unwrap), 0)


def get_field(value: Column | str, name: str) -> Column:
    """Return an object field. SQL null means missing; JSON null is a variant of type ``VOID``."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def variant_type(value: Column) -> Column:
    """Return STRING, BIGINT, DECIMAL, DOUBLE, BOOLEAN, OBJECT, ARRAY or VOID; null if missing."""
    return F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )


def is_object(value: Column) -> Column:
    """Check whether the value is an object. Unlike :func:`variant_type`, this does not recurse."""
    return F.isnotnull(F.try_variant_get(value, "$", "struct<>"))


def array_elements(value: Column) -> Column:
    """Return the elements of an array, or null for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def as_text(value: Column) -> Column:
    """Return strings unchanged and other values as JSON text. Nulls stay null."""
    return F.try_variant_get(value, "$", "string")


def get_field_text(value: Column | str, name: str) -> Column:
    """Return an object field as text, converted as in :func:`as_text`."""
    return F.try_variant_get(value, f"$.{name}", "string")


def get_field_texts(value: Column, names: Iterable[str]) -> Column:
    """Extract the named fields into a struct in one pass, converted as in :func:`as_text`."""
    fields = ", ".join(f"`{name}`: string" for name in names)
    return F.try_variant_get(value, "$", f"struct<{fields}>")


def is_string(value: Column) -> Column:
    """Check whether the value is a string. Return null if it is missing."""
    return F.schema_of_variant(value) == "STRING"


def as_string(value: Column) -> Column:
    """Return the value if it is a string, otherwise null."""
    return F.when(is_string(value), as_text(value))


def as_number(value: Column, data_type: str = "double") -> Column:
    """Return the value as ``data_type`` if it is a number, otherwise null."""
    is_number = F.schema_of_variant(value).rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, F.try_variant_get(value, "$", data_type))


def string_list(text: Column) -> Column:
    """Parse a JSON array of strings. Return an empty array for any other input."""
    strings = F.transform(
        array_elements(parse_json_variant(text)), lambda item: as_string(item)
    )
    validated = F.filter(F.array(strings), lambda items: F.forall(items, F.isnotnull))
    return F.coalesce(F.get(validated, 0), empty_array())
