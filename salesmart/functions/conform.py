"""Conforming raw extract text to typed columns.

Every rule here is a JVM-side column expression (regular expressions and
``try_cast``), so conforming runs inside whole-stage code generation and
behaves the same under ANSI and non-ANSI sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .money import MONEY

# Texts read as a missing value once surrounding spaces are trimmed (the
# empty text is missing as well).
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#NA",
    "#N/A",
)

# Tokens that mark a missing key in a products extract key check.
KEY_MISSING_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "None", "NaN")

# Patterns end in \z, since $ would let a trailing line break pass.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
WHOLE_DECIMAL_TEXT = r"^([+-]?[0-9]+)(\.0+)?\z"
PLAIN_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# yyyy-MM-dd, optionally followed by 'T' or a space, a time of day and a UTC offset.
ISO_DAY_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?"
    r"(Z|[+-]([01][0-9]|2[0-3]):?[0-5][0-9])?)?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Trim surrounding spaces; the empty text and missing-value tokens become null."""
    t = F.trim(_col(c))
    return F.when((t == "") | t.isin(*tokens), F.lit(None).cast("string")).otherwise(t)


def parse_integer(text: Column) -> Column:
    """Optional sign and digits to bigint; anything else (or overflow) is null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_whole_quantity(text: Column) -> Column:
    """A decimal number with a zero fraction to bigint: '2.0' is 2, '2.5' is null."""
    return F.when(text.rlike(WHOLE_DECIMAL_TEXT), F.regexp_extract(text, WHOLE_DECIMAL_TEXT, 1).try_cast("bigint"))


def parse_money(text: Column) -> Column:
    """A plain decimal (sign, digits, point) to ``decimal(18,4)``, half up past four places."""
    return F.when(text.rlike(PLAIN_DECIMAL_TEXT), text.try_cast(MONEY))


def parse_iso_day(text: Column) -> Column:
    """A real calendar day written yyyy-MM-dd (time and offset ignored) to a date.

    The day is taken as written, so '2023-03-04T23:30:00-05:00' is 2023-03-04 in
    any session time zone; '2023-02-30', '2022-13-01' and other text are null.
    """
    day_text = F.regexp_extract(text, ISO_DAY_TEXT, 1)
    return F.when(text.rlike(ISO_DAY_TEXT), day_text.try_cast("date"))


def parse_order_date(raw: Column | str, fmt: str | None = None) -> Column:
    """Order date text to a date; blank, missing tokens and malformed text are null.

    By default the text must be an ISO day (time and offset ignored); with a
    ``fmt`` such as 'MM/dd/yyyy' it is parsed with that datetime pattern instead.
    """
    text = clean_text(raw)
    if fmt is None:
        return parse_iso_day(text)
    return F.try_to_date(text, fmt)


ORDER_FIELDS = ("order_id", "product_id", "customer_id", "order_date", "quantity", "price")
PRODUCT_FIELDS = ("product_id", "product_name", "category", "cost")


def order_field_rules() -> dict[str, tuple[Column, Column]]:
    """Per order field: (typed value, is-bad flag), from raw text columns of the same name."""
    rules: dict[str, tuple[Column, Column]] = {}
    parsers = {
        "order_id": parse_integer,
        "order_date": parse_iso_day,
        "quantity": parse_whole_quantity,
        "price": parse_money,
    }
    for name in ORDER_FIELDS:
        text = clean_text(name)
        if name in parsers:
            typed = parsers[name](text)
            bad = text.isNotNull() & typed.isNull()
            if name == "order_date":
                bad = typed.isNull()
        else:
            typed, bad = text, F.lit(False)
        rules[name] = (typed, bad)
    return rules


def product_field_rules() -> dict[str, tuple[Column, Column]]:
    """Per product field: (typed value, is-bad flag); cost follows the price rule."""
    rules: dict[str, tuple[Column, Column]] = {}
    for name in PRODUCT_FIELDS:
        text = clean_text(name)
        if name == "cost":
            typed = parse_money(text)
            rules[name] = (typed, text.isNotNull() & typed.isNull())
        else:
            rules[name] = (text, F.lit(False))
    return rules


def bad_field_list(rules: dict[str, tuple[Column, Column]]) -> Column:
    """Array of the names of failing fields, in column order; empty when clean."""
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, (_, bad) in rules.items()]))
