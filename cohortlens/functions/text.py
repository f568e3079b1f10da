"""Column expressions for cleaning text fields of invoice lines.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One run of whitespace: space, tab, newline, carriage return, form feed and every
# Unicode space separator (no-break space, thin space, ...). Java's \s alone misses
# the Unicode separators, hence \p{Z}.
WHITESPACE_RUN = r"[ \t\n\r\f\p{Z}]+"

# Stock codes that are administrative entries (postage, manual fixes, discounts, bank
# and marketplace fees, samples), not products. Compared whole and ignoring case.
ADMIN_STOCK_CODES = (
    "POST", "D", "C2", "DOT", "M", "BANK CHARGES", "CRUK", "AMAZONFEE", "S", "B",
)

# Words that mark a warehouse note rather than a product description. Matched as
# substrings of the normalized description, ignoring case.
NOTE_WORDS = (
    "destroyed", "unsaleable", "damaged", "missing", "adjustment", "mouldy",
    "smashed", "crushed", "thrown away", "wrongly coded", "sold as set",
    "water damage", "rusty", "wet damaged",
)



def _note_regex() -> str:
    """One case-insensitive regex for all note words. It looks at three letters first, which
    rejects most positions before any word is tried; the words are grouped by first letter. The
    space inside a phrase matches any whitespace run, so the test holds on the raw text as on
    the normalized."""
    groups: dict[str, list[str]] = {}
    for word in NOTE_WORDS:
        groups.setdefault(word[0], []).append(word[1:].replace(" ", WHITESPACE_RUN))
    starts = "".join(f"[{''.join(sorted(set(letters + letters.upper())))}]"
                     for letters in map("".join, zip(*(word[:3] for word in NOTE_WORDS))))
    return f"(?={starts})(?i)(?:" + "|".join(f"{k}(?:{'|'.join(v)})" for k, v in groups.items()) + ")"


NOTE_REGEX = _note_regex()
ADMIN_REGEX = r"(?i)\A(?:" + "|".join(c.replace(" ", "[ ]") for c in ADMIN_STOCK_CODES) + r")\z"



def normalize_whitespace(c: Column) -> Column:
    """Collapse every whitespace run to one space, then drop leading/trailing spaces."""
    return F.trim(F.regexp_replace(c, WHITESPACE_RUN, " "))


def strip_whitespace(c: Column) -> Column:
    """Remove surrounding whitespace (including Unicode spaces), keep inner text."""
    return F.regexp_replace(c, r"^[ \t\n\r\f\p{Z}]+|[ \t\n\r\f\p{Z}]+$", "")


def is_admin_code(stock_code: Column) -> Column:
    """True when the whole stock code equals an administrative code, ignoring case.

    An anchored case-insensitive regex: it avoids lower(), whose first use in a JVM
    (Unicode case tables) is far slower than the match itself.
    """
    return stock_code.rlike(ADMIN_REGEX)


def is_note_description(description: Column) -> Column:
    """True when the description, once whitespace-normalized, contains a warehouse-note
    word or phrase, ignoring case.

    Normalization only changes whitespace, so the test runs on the raw text and the
    Unicode whitespace rewrite stays out of the row filter.
    """
    return description.rlike(NOTE_REGEX)


def strip_trailing_cr(c: Column) -> Column:
    """Remove carriage returns at the end of a value (left by CRLF export files)."""
    return F.regexp_replace(c, "\r+$", "")


def is_return_invoice(invoice: Column) -> Column:
    """1 when the invoice number marks a cancellation (leading 'C' or 'c'), else 0."""
    return F.when(invoice.startswith("C") | invoice.startswith("c"), F.lit(1)).otherwise(F.lit(0))
