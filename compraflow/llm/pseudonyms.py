"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, network addresses, mail addresses and dates are
replaced by others of the same format, chosen by a keyed Feistel permutation: equal
values get equal pseudonyms in every document, different ones stay different, and the key
holder can compute which value maps to which. Everything is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# 400 years of the calendar repeat exactly; their days are 27 times 5411.
CYCLE_DAYS, CYCLE_FACTORS = 146097, (27, 5411)

MAIL = r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
DATE = r"(?<![\d-])\d{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
PHONE = r"(?<![\w+])\+\d{1,3}[ -]?(?:\(\d{3}\)[ -]?\d{3}[ -]?\d{4}|\d{2,4}(?:[ -]\d{2,4}){2,3})(?!\d|\.\d)"
CARD = r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-])"
# A card number in one of the usual groupings, wherever one can start; other numbers may stand next to it.
GROUPED_CARD = r"(?<![\d.-])(?=((?=[2-6])(?:\d{4}([ -])\d{4}\2\d{4}\2\d{4}|\d{4}([ -])\d{6}\3\d{4,5}|\d{13,19})(?!\d)))"
# Leading digits and lengths that the card networks issue; a series of years has neither.
ISSUED = (
    r"^(?:4(?:\d{12}|\d{15}|\d{18})"  # Visa
    r"|(?:5[1-5]\d\d|222[1-9]|22[3-9]\d|2[3-6]\d\d|27[01]\d|2720)\d{12}"  # Mastercard
    r"|3[47]\d{13}"  # American Express
    r"|3(?:0[0-5]|[689]\d)\d{11,16}"  # Diners Club
    r"|35\d{14,17}"  # JCB
    r"|(?:50|5[6-9]|6\d)\d{11,17}"  # Maestro, Discover, UnionPay, RuPay
    r"|220[0-4]\d{12,15})$"  # Mir
)
OTHER_PERSONAL = "|".join((MAIL, ADDRESS, DATE, PHONE))


def _prf(key: str, turn: Column, value: Column) -> Column:
    """64 hexadecimal digits that depend on the key, the round and a value."""
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), value.cast("string")), 256)


def permuted_text(value: Column, key: str) -> Column:
    """A permutation of the strings with value's format: digits stay digits, letters keep their case, others stay.

    Both halves in turn are shifted, character by character, by amounts that the key and the other half give.
    """

    def shifted(half: Column, stream: Column) -> Column:
        def shift(c: Column, i: Column) -> Column:
            by = F.conv(F.substring(stream, F.pmod(i, F.lit(32)) * 2 + 1, F.lit(2)), 16, 10).cast("int")
            moved = lambda first, n: F.char(F.ascii(F.lit(first)) + F.pmod(F.ascii(c) - F.ascii(F.lit(first)) + by, F.lit(n)))
            return F.when(c.between("0", "9"), moved("0", 10)).when(c.between("a", "z"), moved("a", 26)).when(c.between("A", "Z"), moved("A", 26)).otherwise(c)

        return F.array_join(F.transform(F.split(half, ""), shift), "")

    middle = F.floor(F.char_length(value) / 2).cast("int")
    halves = F.struct(F.substring(value, F.lit(1), middle).alias("l"), F.substring(value, middle + 1, F.char_length(value)).alias("r"))
    turns = F.array(*map(F.lit, range(ROUNDS)))
    swap = lambda h, turn: F.struct(h["r"].alias("l"), shifted(h["l"], _prf(key, turn, h["r"])).alias("r"))
    return F.aggregate(turns, halves, swap, lambda h: F.concat(h["l"], h["r"]))


def permuted_number(value: Column, p: int, q: int, key: str) -> Column:
    """A permutation of the numbers from 0 to p * q - 1, whose parts modulo p and q are shifted in turn."""
    amount = lambda turn, part: F.conv(F.substring(_prf(key, turn, part), 1, 12), 16, 10).cast("long")
    parts = F.struct(F.floor(value / q).cast("long").alias("a"), F.pmod(value, F.lit(q)).cast("long").alias("b"))

    def turn_both(x: Column, turn: Column) -> Column:
        a = F.pmod(x["a"] + amount(turn * 2, x["b"]), F.lit(p))
        # A struct in an array of one keeps a from being computed twice.
        once = F.transform(F.array(F.struct(a.alias("a"), x["b"].alias("b"))), lambda y: F.struct(y["a"].alias("a"), F.pmod(y["b"] + amount(turn * 2 + 1, y["a"]), F.lit(q)).alias("b")))
        return once[0]

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS // 2))), parts, turn_both, lambda x: x["a"] * q + x["b"])


def luhn_digit(payload: Column) -> Column:
    """The check digit that completes a card number."""
    doubled = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    digits = F.transform(F.split(F.reverse(payload), ""), lambda c, i: F.when(i % 2 == 0, doubled(c.cast("int"))).otherwise(c.cast("int")))
    total = F.aggregate(digits, F.lit(0), lambda s, d: s + d)
    return F.pmod(-total, F.lit(10)).cast("string")


def _with_digits(value: Column, digits: Column) -> Column:
    """value with its digits replaced in order."""
    so_far = lambda i: F.char_length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"\D", ""))
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c.between("0", "9"), F.substring(digits, so_far(i), F.lit(1))).otherwise(c)), "")


def _card_digits(value: Column) -> tuple[Column, Column]:
    """The digits of a card number without the check digit, and whether a network issues such numbers and that digit is right."""
    digits = F.regexp_replace(value, r"\D", "")
    payload = F.substring(digits, F.lit(1), F.char_length(digits) - 1)
    return payload, digits.rlike(ISSUED) & (luhn_digit(payload) == F.right(digits, F.lit(1)))


def personal_pattern(text: Column) -> Column:
    """The pattern of the personal values in a text.

    A run of numbers can hold a card number and its neighbours, such as an expiry date. Only the
    check digit tells them apart, so the valid card numbers of the text become part of its pattern.
    """
    runs = F.concat(F.regexp_extract_all(text, F.lit(CARD), F.lit(0)), F.regexp_extract_all(text, F.lit(GROUPED_CARD), F.lit(1)))
    cards = F.array_join(F.array_distinct(F.filter(runs, lambda v: _card_digits(v)[1])), "|")
    card = lambda c: F.concat(F.lit(r"(?<![\d.-])(?:"), c, F.lit(r")(?!\d)"))
    # Without a valid card number nothing is left to match; the transform evaluates cards once.
    pattern = F.transform(F.array(cards), lambda c: F.when(c != "", F.concat(F.lit(f"{OTHER_PERSONAL}|"), card(c))).otherwise(F.lit(OTHER_PERSONAL)))[0]
    return F.when(text.rlike(r"\d(?:[ -]?\d){12}"), pattern).otherwise(F.lit(OTHER_PERSONAL))


def _card(value: Column, key: str) -> Column:
    payload, valid = _card_digits(value)
    changed = F.concat(F.substring(payload, 1, 1), permuted_text(F.substring(payload, 2, 99), key))
    return F.when(valid, _with_digits(value, F.concat(changed, luhn_digit(changed)))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    # The country code stays, and so does the digit after it, which is never 0.
    head = F.regexp_extract(value, r"^\+\d{1,3}?(?:[ -]\(?|\()\d|^\+\d{2}", 0)
    return F.concat(head, permuted_text(F.substring(value, F.char_length(head) + 1, F.char_length(value)), key))


def _address(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda s, octet: s * 256 + octet.cast("long"))
    changed = F.transform(F.array(permuted_number(number, 65536, 65536, key)), lambda n: F.concat_ws(".", *[F.pmod(F.floor(n / 256**k), F.lit(256)).cast("string") for k in (3, 2, 1, 0)]))
    return changed[0]


def _date(value: Column, key: str) -> Column:
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit("2000-01-01").cast("date"))
    in_cycle = F.pmod(day, F.lit(CYCLE_DAYS))
    changed = permuted_number(in_cycle, *CYCLE_FACTORS, key)
    return F.coalesce(F.date_format(F.date_add(F.lit("2000-01-01").cast("date"), (day - in_cycle + changed).cast("int")), "yyyy-MM-dd"), value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one personal value; values that are not valid (card check digit, calendar) stay."""
    mail = F.concat(permuted_text(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1))
    return (
        F.when(value.contains("@"), mail)
        .when(value.startswith("+"), _phone(value, key))
        .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), _address(value, key))
        .when(value.rlike(r"^\d{4}-\d\d-\d\d$"), _date(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, text with pseudonyms and n_replaced for every row of docs.

    Null texts stay null with 0 replacements; repeated rows are treated alike.
    """
    if not key:
        raise ValueError("a secret key is needed")
    text = F.col("text")
    rows = docs.select("doc_id", "text", personal_pattern(text).alias("pattern"))
    between, found = F.split(text, F.col("pattern"), -1), F.regexp_extract_all(text, F.col("pattern"), F.lit(0))
    rows = rows.select("doc_id", "text", between.alias("between"), found.alias("found"))
    rows = rows.withColumn("changed", F.transform("found", lambda v: pseudonym(v, key)))
    # The text between the values and the values themselves alternate.
    joined = F.array_join(F.flatten(F.zip_with("between", "changed", lambda b, c: F.array(b, F.coalesce(c, F.lit(""))))), "")
    replaced = F.size(F.filter(F.zip_with("found", "changed", lambda a, b: a != b), lambda x: x))
    has_any = F.size("found") > 0
    return rows.select("doc_id", F.when(has_any, joined).otherwise(F.col("text")).alias("text"), F.when(has_any, replaced).otherwise(0).cast("long").alias("n_replaced"))
