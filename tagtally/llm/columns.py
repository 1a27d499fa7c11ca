"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
# A term is a sequence of ASCII alphanumeric or non-ASCII characters. Delimiters are listed
# individually so that Java's regex engine uses a lookup table, 10x as fast as testing several ranges.
_DELIMITERS = "".join(
    f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
TERM_CHARACTER = f"[^{_DELIMITERS}]"
TERM_GAP = f"[{_DELIMITERS}]"


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into an array of words. Null yields an empty array."""
    return regexp_extract_all(text_or_empty(text), lit(WORD), 0)


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def terms(text: Column | str) -> Column:
    """Split text into an array of terms, lowercasing A-Z. Null yields an empty array."""
    lowercased = ascii_lower(text_or_empty(text))
    return regexp_extract_all(lowercased, lit(f"{TERM_CHARACTER}+"), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Otherwise, an expression used inside a higher-order array function is re-evaluated per element.
    """
    return transform(F.array(value), lambda x: body(x))[0]


def named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan (e.g. running sum or max) of an array without nulls in log(n) passes.

    Appending to the result one element at a time would copy it n times.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(steps, array, scan_step)

    return let(values, scan)


def covered_length(spans: Column) -> Column:
    """Return the length of the union of an array of half-open [start, end) spans."""
    zero = lit(0).cast("long")
    return aggregate(
        sort_array(spans),
        named_struct(covered=zero, reach=zero),
        lambda acc, span: named_struct(
            covered=acc.covered
            + greatest(span.end - greatest(span.start, acc.reach), zero),
            reach=greatest(acc.reach, span.end),
        ),
        lambda acc: acc.covered,
    )
