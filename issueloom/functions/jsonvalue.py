"""Helpers over parsed JSON values held as Spark ``VARIANT``.

A member that is absent reads as SQL NULL, while a JSON ``null`` reads as a variant null
(``is_variant_null``). The export treats the two differently, so every helper here keeps them apart.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .timefmt import as_column

INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
NUMBER_KINDS = INTEGER_KINDS + ("DECIMAL", "DOUBLE", "FLOAT")

_PLAIN_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def json_path(*names: str) -> str:
    """A variant path selecting nested object members, quoting names that need it."""
    parts = ["$"]
    for name in names:
        if _PLAIN_NAME.match(name):
            parts.append("." + name)
        else:
            parts.append("['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']")
    return "".join(parts)


def member(v: Column | str, *names: str) -> Column:
    """Nested member of a variant: SQL NULL when absent, variant null when JSON ``null``."""
    return F.try_variant_get(as_column(v), json_path(*names), "variant")


def kind(v: Column | str) -> Column:
    """Top-level JSON kind of a variant: OBJECT, ARRAY, STRING, BOOLEAN, VOID (null) or a number
    type such as BIGINT, DECIMAL or DOUBLE. SQL NULL stays NULL."""
    return F.regexp_extract(F.schema_of_variant(as_column(v)), r"^([A-Z]+)", 1)


def is_object(v: Column | str) -> Column:
    """Whether a variant is a JSON object. Casting to an empty struct succeeds only for objects
    and does not walk the members, unlike ``schema_of_variant``."""
    return F.try_variant_get(as_column(v), "$", "struct<>").isNotNull()


def members_struct(v: Column | str, names: list[str]) -> Column:
    """The named members of a JSON object as a struct of VARIANT fields, read in one pass: an
    absent member is SQL NULL, a JSON null is a variant null. NULL when ``v`` is not an object."""
    fields = ",".join(f"`{n.replace('`', '``')}`:variant" for n in names)
    return F.try_variant_get(as_column(v), "$", f"struct<{fields}>")


def is_string(v: Column | str) -> Column:
    """Whether a variant is a JSON string (its JSON text starts with a quote)."""
    return F.coalesce(F.startswith(F.to_json(as_column(v)), F.lit('"')), F.lit(False))


def as_string(v: Column | str) -> Column:
    """The text of a JSON string value, NULL for any other kind."""
    v = as_column(v)
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_integer(v: Column | str) -> Column:
    """A JSON integer as BIGINT, NULL for any other kind (including decimals and strings)."""
    v = as_column(v)
    return F.when(kind(v).isin(*INTEGER_KINDS), F.try_variant_get(v, "$", "bigint"))


# A number outside of a text that VARIANT doesn't keep as written: one with a fraction or an exponent,
# or an integer of more than 38 digits. Some texts look the same, which only costs time.
INEXACT_NUMBER = r'(?:"\s*:|[\[,])\s*-?(?:[0-9]{39}|[0-9]+[.eE])'


def display_text(v: Column | str, written: Column | None = None) -> Column:
    """A present JSON value as the text the export writes: ``''`` for null, strings unchanged,
    ``True``/``False`` for booleans, integers in decimal, anything else as compact JSON.
    SQL NULL (absent) stays NULL so that the caller can apply its default.

    ``written`` is the value's own text where a number may need it (NULL elsewhere), since a variant keeps
    ``1.0`` as 1 and very long integers as doubles.

    Casting a variant to STRING already yields the string itself, decimal digits for numbers and
    compact JSON for objects and arrays; only booleans need their capitalised form."""
    v = as_column(v)
    json_text = F.to_json(v)
    shown = F.try_variant_get(v, "$", "string")
    if written is not None:
        shown = F.when(written.isNotNull() & json_text.rlike("^-?[0-9]"), written).otherwise(shown)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit(""))
        .when(json_text.isin("true", "false"), F.initcap(json_text))
        .otherwise(shown)
    )


def is_falsy(v: Column | str) -> Column:
    """Whether a present JSON value is empty in the export's sense: null, false, zero, an empty
    string, an empty array or an empty object. SQL NULL (absent) also counts as empty."""
    v = as_column(v)
    json_text = F.to_json(v)
    zero = ~F.startswith(json_text, F.lit('"')) & (F.try_variant_get(v, "$", "double") == F.lit(0.0))
    return F.coalesce(
        v.isNull() | F.is_variant_null(v) | json_text.isin("false", '""', "[]", "{}") | zero,
        F.lit(False),
    )


END_OF_TEXT = "end of the text 5f0c1a"


def with_parsed_json(df: DataFrame, text_col: str, out_col: str, keep: list[str] | None = None,
                     extra: dict[str, Column] | None = None) -> DataFrame:
    """Parse ``text_col`` once into ``out_col`` (VARIANT, NULL when the text is not JSON).

    The parse is produced by a generator (``inline`` of a one-row array). Catalyst pushes filters
    through projections by copying their expressions, which would parse large texts again for
    every filter that tests a parsed value; a filter on generator output stays above it, so
    each text is parsed exactly once. ``extra`` columns are computed next to the parse from the
    same input row (for example facts of the raw text).
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != text_col]
    # The parser stops after the first value. In an array with a marker behind it, the text is one
    # value only if the marker is the second and last element.
    enclosed = F.concat(F.lit("["), F.col(text_col), F.lit(f',"{END_OF_TEXT}"]'))

    def fields(whole: Column) -> Column:
        is_one = (F.try_variant_get(whole, "$[1]", "string").eqNullSafe(F.lit(END_OF_TEXT))
                  & F.try_variant_get(whole, "$[2]", "variant").isNull())
        value = F.when(is_one, F.try_variant_get(whole, "$[0]", "variant"))
        return F.struct(value.alias(out_col), *[c.alias(name) for name, c in (extra or {}).items()])

    return df.select(*keep, F.inline(F.transform(F.array(F.try_parse_json(enclosed)), fields)))
