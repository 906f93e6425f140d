"""Column expressions for item sets: the line rule, canonical form, text and hashes.

Everything here is a built-in Spark expression, so it runs JVM-side inside
whole-stage code generation wherever Spark allows it.  Nothing is collected.

The line rule
-------------
A transaction line is read as follows: one leading U+FEFF is dropped; the
line is split at runs of space, comma, TAB, CR and LF; empty tokens are
ignored.  A token is good when it is an optional ``+`` or ``-`` followed only
by ASCII digits, with a value inside signed 64 bits (``007`` is 7, ``+5`` is
5).  A line is

* ``empty`` when it is null or has no token,
* ``invalid`` when some token is bad (then none of its tokens is used),
* ``valid`` otherwise.

The canonical form of a valid line is the array of its distinct values in
ascending numeric order; its canonical text is those values in decimal joined
by single spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate items in a line: space, comma, TAB, CR and LF.
SEPARATOR_CLASS = "[ ,\\t\\r\\n]"
SEPARATORS = SEPARATOR_CLASS + "+"
# Byte order mark that some producers put before the first line of a file.
BOM = "﻿"
# A line made only of these characters can hold only sign-and-digit tokens.
ALLOWED_LINE = "^[0-9+\\- ,\\t\\r\\n]*$"

STATUS_VALID = "valid"
STATUS_EMPTY = "empty"
STATUS_INVALID = "invalid"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(line) -> Column:
    """Drop one leading U+FEFF."""
    return F.regexp_replace(_col(line), "^" + BOM, "")


def line_tokens(line) -> Column:
    """Non-empty tokens of a line after dropping one leading U+FEFF."""
    return F.array_remove(F.split(strip_bom(line), SEPARATORS), "")


def _values(tokens: Column) -> Column:
    """Tokens as BIGINT; a token that is not a signed 64-bit integer becomes null."""
    return tokens.try_cast("array<bigint>")


def line_status(line) -> Column:
    """'valid', 'empty' or 'invalid' under the line rule."""
    line = _col(line)
    toks = line_tokens(line)
    vals = _values(toks)
    all_good = strip_bom(line).rlike(ALLOWED_LINE) & (
        F.size(F.array_compact(vals)) == F.size(vals)
    )
    return (
        F.when(line.isNull() | (F.size(toks) == 0), F.lit(STATUS_EMPTY))
        .when(all_good, F.lit(STATUS_VALID))
        .otherwise(F.lit(STATUS_INVALID))
    )


def parse_items(line) -> Column:
    """Canonical item array of a line: distinct values, ascending.

    Meaningful only for valid lines; use together with :func:`line_status`.
    """
    return F.array_sort(F.array_distinct(_values(line_tokens(line))))


def canonical_items(items) -> Column:
    """Canonical form of an item array: nulls dropped, distinct, ascending."""
    return F.array_sort(F.array_distinct(F.array_compact(_col(items))))


def itemset_text(items) -> Column:
    """Canonical text: the items in decimal joined by single spaces."""
    return F.array_join(_col(items).cast("array<string>"), " ")


def set_size(items) -> Column:
    """Number of items as BIGINT."""
    return F.size(_col(items)).cast("bigint")


def spelling(line) -> Column:
    """A line's spelling: commas made spaces, one leading U+FEFF dropped and
    space, TAB, CR and LF removed at both ends.  Inner spacing, item order and
    leading zeros are kept."""
    text = F.translate(strip_bom(line), ",", " ")
    return F.regexp_replace(text, "^[ \\t\\r\\n]+|[ \\t\\r\\n]+$", "")


def trim_ends(text) -> Column:
    """Remove space, TAB, CR and LF at both ends, nothing else."""
    return F.regexp_replace(_col(text), "^[ \\t\\r\\n]+|[ \\t\\r\\n]+$", "")


def fingerprint(text) -> Column:
    """Signed 32-bit base-31 hash of a text (h = 31*h + code, mod 2^32).

    This is the classic string hash of JVM strings, computed with built-in
    expressions over the characters.  Canonical texts are ASCII, so a
    character's code is its ASCII code.  Distinct texts may share a value.
    """
    unsigned = F.aggregate(
        F.split(_col(text), ""),
        F.lit(0).cast("bigint"),
        lambda h, ch: F.pmod(h * 31 + F.ascii(ch), F.lit(4294967296)),
    )
    signed = F.when(unsigned >= F.lit(2147483648), unsigned - F.lit(4294967296)).otherwise(unsigned)
    return signed.cast("int")


def signature(items, seed: int) -> Column:
    """A 64-bit summary of an item array: bit ``hash(item) mod 64`` set per item.

    If A is a subset of B then ``sig(A) & ~sig(B) == 0``, so the test prunes
    containment candidates using only fixed-width columns.  It is a necessary
    condition, never a proof of containment.
    """
    def bit(x):
        pos = F.pmod(F.xxhash64(x, F.lit(seed)), F.lit(64)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)

    return F.aggregate(_col(items), F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseOR(bit(x)))


def signature_subset(sig_a: Column, sig_b: Column) -> Column:
    """True when every bit of ``sig_a`` is also set in ``sig_b``."""
    return sig_a.bitwiseAND(F.bitwise_not(sig_b)) == 0


def proper_subset(a, b) -> Column:
    """True when array ``a`` is a strict subset of array ``b``.

    Both arrays must be canonical (distinct items).  The size test runs first
    and is cheap; ``array_except`` then checks every item of ``a``.
    """
    a, b = _col(a), _col(b)
    return (F.size(a) < F.size(b)) & (F.size(F.array_except(a, b)) == 0)


def subset_or_equal(a, b) -> Column:
    """True when array ``a`` is a subset of array ``b``, equality included."""
    a, b = _col(a), _col(b)
    return (F.size(a) <= F.size(b)) & (F.size(F.array_except(a, b)) == 0)


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86400000000)).cast("int"))
