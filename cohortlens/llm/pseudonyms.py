"""Personal numbers, dates and addresses replaced by pseudonyms of the same format.

Payment card numbers with a right check digit, phone and social security numbers, IPv4
addresses, ISO dates and the local part of e-mail addresses are found in the whole text and
checked. Each is then permuted by a keyed Feistel network over its own characters: a digit
stays a digit, a letter a letter, a card number keeps a right check digit, an address and a
date stay valid. The permutation has an inverse under the key and no two values share a
pseudonym, so equal values stay linked across documents, also where their separators differ.

Everything is a column expression. Text outside the values is not changed, nor are numbers
that fail their check. A null text stays null, rows that repeat a document are treated alike,
and an empty table gives an empty result. Dates from 1800-01-01 to 2073-10-15, which
are 100,000 days, are permuted among themselves; others stay.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.stages import documents

ROUNDS = 8
#: Spark leaves settings with this ending out of its logs.
KEY_SETTING = "spark.cohortlens.pseudonyms.secret"

#: The look behind keeps the search from starting again within a long run of letters.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
PHONE = r"(?:\+1[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\d)|(?<![\d-])(?:\+1[ .-])?\d{3}[.-]\d{3}[.-]\d{4}(?!\d)"
SOCIAL = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-])"
#: Digits of a social security number that can have been given out.
_GIVEN = "^(?!000|666|9)\\d{3}(?!00)\\d{2}(?!0000)\\d{4}$"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
#: Card numbers as they are usually written: unbroken, by fours, or as 4-6-5 or 4-6-4 digits.
_USUAL = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)"
#: After four fours, the next short number may belong to the card or not; the check digit tells.
_FIVE = rf"\d{{4}}(?:[ -]\d{{4}}){{3}}[ -](?!{_USUAL})\d{{3,4}}(?!\d)"
#: Digits in any other grouping are one number only up to where a usual one begins.
CARD = rf"(?<!\d)(?<!(?:^|\D)-)(?:{_FIVE}|{_USUAL})|(?<![\d-])\d(?:(?:[ -](?!{_USUAL}))?\d){{12,18}}(?!\d)"
ANY = "|".join((EMAIL, ADDRESS, PHONE, SOCIAL, DATE, CARD))

FIRST_DAY = "1800-01-01"
_HEX = "0123456789abcdef"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _characters(text: Column) -> Column:
    """Positions of the characters of a text, from 1; none for the empty text."""
    return F.filter(F.sequence(F.lit(0), F.length(text)), lambda i: i > 0)


def _shifted(part: Column, digest: Column, hexadecimal: bool) -> Column:
    """Each character moved within its kind (digits, small or capital letters) by three digits of a hash."""

    def shift(i: Column, known: Column) -> Column:
        character = F.substring(part, i, F.lit(1))
        by = F.conv(F.substring(known, ((i - 1) % 21) * 3 + 1, F.lit(3)), 16, 10).cast("int")
        if hexadecimal:
            return F.substring(F.lit(_HEX), (F.instr(F.lit(_HEX), character) - 1 + by) % 16 + 1, F.lit(1))
        code = F.ascii(character)
        moved = lambda first, size: F.char(first + (code - first + by) % size)
        return (
            F.when(code.between(48, 57), moved(48, 10)).when(code.between(97, 122), moved(97, 26))
            .when(code.between(65, 90), moved(65, 26)).otherwise(character)
        )

    return _once(digest, lambda known: F.array_join(F.transform(_characters(part), lambda i: shift(i, known)), ""))


def permuted(value: Column, key: Column, kind: str, hexadecimal: bool = False) -> Column:
    """Keyed permutation of all texts with the same length and kinds of characters."""

    def one_round(state: Column, k: Column) -> Column:
        half = F.floor(F.length(state) / 2).cast("int")
        left, right = F.substring(state, F.lit(1), half), F.substring(state, half + 1, F.length(state))
        digest = lambda other: F.sha2(F.concat_ws("|", key, F.lit(kind), k, F.length(state), other).cast("binary"), 256)
        return F.when(k % 2 == 0, F.concat(_shifted(left, digest(right), hexadecimal), right)).otherwise(
            F.concat(left, _shifted(right, digest(left), hexadecimal)))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), value, one_round)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _in_format(value: Column, digits: Column) -> Column:
    """``digits`` in the places of the digits of ``value``, aligned at the end."""
    return _once(digits, lambda new: F.array_join(F.transform(_characters(value), lambda i: F.when(
        F.substring(value, i, F.lit(1)).between("0", "9"),
        F.substring(new, F.length(new) - F.length(_digits(F.substring(value, i, F.length(value)))) + 1, F.lit(1)),
    ).otherwise(F.substring(value, i, F.lit(1)))), ""))


def check_sum(digits: Column) -> Column:
    """Sum of the digits of a card number, every second one from the end doubled, modulo 10."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int") * (1 + (F.length(digits) - i) % 2)
        return (total + F.when(digit > 9, digit - 9).otherwise(digit)) % 10
    return F.aggregate(_characters(digits), F.lit(0), add)


def _card_parts(value: Column) -> Column:
    """The text before the card number in a found value, the number, and the text after it."""
    none, five = F.lit(""), value.rlike(f"^{_FIVE}$")
    first, last = F.left(value, F.lit(19)), F.right(value, F.lit(19))
    return (
        F.when(five & (check_sum(_digits(first)) == 0), F.array(none, first, F.substring(value, 20, 5)))
        .when(five & (F.length(value) == 24), F.array(F.left(value, F.lit(5)), last, none))
        .otherwise(F.array(none, value, none))
    )


def _card_pseudonym(value: Column, key: Column) -> Column:
    digits = _digits(value)
    payload = permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = lambda x: ((10 - check_sum(F.concat(x, F.lit("0")))) % 10).cast("string")
    return F.when(check_sum(digits) == 0, _in_format(value, _once(payload, lambda x: F.concat(x, check(x))))).otherwise(value)


def _social_pseudonym(digits: Column, key: Column) -> Column:
    """Permuted again while the number is one that is never given out; that happens to one in nine."""
    again = lambda state, _: F.when(state.rlike(_GIVEN), state).otherwise(permuted(state, key, "social"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(20)), permuted(digits, key, "social"), again)


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found value, or the value itself where it fails its check."""
    digits = _digits(value)
    octets = F.split(value, r"\.")
    packed = F.array_join(F.transform(octets, lambda x: F.lpad(F.lower(F.hex(x.cast("int"))), 2, "0")), "")
    address = permuted(packed, key, "address", hexadecimal=True)
    as_octets = lambda x: F.concat_ws(".", *[F.conv(F.substring(x, 2 * k + 1, 2), 16, 10) for k in range(4)])
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    new_day = permuted(F.lpad(day.cast("string"), 5, "0"), key, "date").cast("int")
    card = lambda x: F.concat(x[0], _card_pseudonym(x[1], key), x[2])
    matches = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(value.contains("@"), F.concat(
            permuted(F.substring_index(value, "@", 1), key, "email"), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(matches(ADDRESS), F.when(F.forall(octets, lambda x: x.cast("int") <= 255), _once(address, as_octets)).otherwise(value))
        .when(matches(DATE), F.when(day.between(0, 99_999), F.date_add(F.lit(FIRST_DAY).cast("date"), new_day).cast("string")).otherwise(value))
        .when(matches(SOCIAL), _in_format(value, _social_pseudonym(digits, key)))
        .when(matches(PHONE), F.concat(
            F.when(value.startswith("+1"), "+1").otherwise(""),
            _in_format(F.regexp_replace(value, r"^\+1", ""), permuted(F.right(digits, F.lit(10)), key, "phone"))))
        .otherwise(_once(_card_parts(value), card))
    )


def with_pseudonyms(docs: DataFrame, key: str, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """``docs`` with personal values of ``text`` replaced, and the number of values that changed.

    A column of ``docs`` named as ``count`` is replaced. The key is read from a table of one
    row, so it appears in no query plan and in no log.
    """
    secret = docs.sparkSession.createDataFrame(pa.table({"key": [key]})).scalar()
    found = F.when(F.col(text).rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    row = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.coalesce(found, F.array().cast("array<string>")).alias("found"), secret.alias("key"))
    row = row.withColumn("new", F.transform("found", lambda x: pseudonym(x, F.col("key"))))
    between = F.split("text", ANY, -1)
    whole = F.array_join(F.flatten(F.zip_with(between, "new", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda x: x))
    return row.select(
        *[F.when(F.size("found") > 0, whole).otherwise(F.col("text")).alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns if c != count],
        changed.cast("long").alias(count),
    )


def pseudonym_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of the corpus with its personal values replaced.

    The session names the key. Without one, each call draws its own, so that equal values are
    linked within its result only.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return with_pseudonyms(documents(spark, tables).select("doc_id", "text"), key)
