"""Pseudonyms for personal data that keep its format.

Card and account numbers, telephone and social security numbers, IBANs, network addresses,
dates and the names in e-mail addresses are replaced by other valid values of the same form.
The replacement is a keyed permutation (a Feistel network) of all values of that form, so it
has no collisions, and a value that occurs in many documents gets the same pseudonym in all
of them.  Everything is a column expression that runs inside Spark.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.tables import read_table

#: Rounds of the Feistel network; an even number puts both halves back in their places.
ROUNDS = 8
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What a whole value of each kind looks like; the first kind that fits counts.
PATTERNS = {
    "email": r"[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "year_first": r"(?:19|20)\d\d(?:-\d\d-|/\d\d/|\.\d\d\.)\d\d",
    "day_first": r"\d\d(?:-\d\d-|/\d\d/|\.\d\d\.)(?:19|20)\d\d",
    "address": rf"{OCTET}(?:\.{OCTET}){{3}}",
    "security": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    "card": r"\d{13,19}|\d{4}(?: \d{4}){2} \d{1,7}|\d{4}(?:-\d{4}){2}-\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5}",
    "phone": r"(?:\+\d{1,3}[ .-]?|[018][ .-])?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{1,3}(?:[ .-]?\d){7,12}",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
}
#: A date may be followed by a time.
TIME = r"(?=T\d)"
#: A value stands alone: no letter or digit on either side, and no longer chain of numbers.
#: The look ahead passes quickly over the places where no value can start.
FOUND = (
    r"(?<![\w.%+-])" + PATTERNS["email"] + r"(?!\w)|(?=[\d+(]|[A-Z]{2}\d\d)(?<!\w)(?<!\d[.-])(?:"
    + rf"(?:{PATTERNS['year_first']}|{PATTERNS['day_first']}){TIME}|(?:"
    + "|".join(p for kind, p in PATTERNS.items() if kind != "email") + r")(?!\w)(?![.-]\d))"
)

#: Days after the 12th of each month, without the leap day.
LATE_DAYS = [f"{month:02}-{day:02}" for month in range(1, 13) for day in range(13, monthrange(2001, month)[1] + 1)]


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def permute(symbols: Column, radix: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the arrays of numbers that are below ``radix`` place by place.

    Each round adds noise that depends on one half to the other half, each symbol modulo its
    radix, and swaps them.  Every round can be undone, so no two arrays share a result.
    ``kind`` keeps the permutations of different forms apart.
    """
    half = F.floor(F.size(symbols) / 2).cast("int")
    cut = lambda a: (F.slice(a, F.lit(1), half), F.slice(a, half + 1, F.size(a)))
    (left, right), (left_radix, right_radix) = cut(symbols), cut(radix)

    def turn(state: Column, number: Column) -> Column:
        seen = F.concat_ws("|", F.lit(key), F.lit(kind), number.cast("string"), F.array_join(state["right"].cast("array<string>"), ","))

        def moved(symbol: Column, place: Column) -> Column:
            noise = F.conv(F.substring(F.sha2(F.concat_ws("|", seen, place.cast("string")), 256), 1, 12), 16, 10)
            return F.pmod(symbol + noise.cast("long"), F.element_at(state["left_radix"], (place + 1).cast("int")))

        return F.struct(
            state["right"].alias("left"), F.transform(state["left"], moved).alias("right"),
            state["right_radix"].alias("left_radix"), state["left_radix"].alias("right_radix"),
        )

    start = F.struct(left.alias("left"), right.alias("right"), left_radix.alias("left_radix"), right_radix.alias("right_radix"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["left"], s["right"])
    )


def _longs(*values: Column | int) -> Column:
    return F.array(*((F.lit(v) if isinstance(v, int) else v).cast("long") for v in values))


def scramble(value: Column, key: str, kind: str) -> Column:
    """Permute the ASCII digits and letters of a string among strings of the same form."""
    radix = lambda c: F.when(c.rlike("^[0-9]$"), 10).when(c.rlike("^[A-Za-z]$"), 26).otherwise(1).cast("long")
    first = lambda c: F.when(c.rlike("^[0-9]$"), 48).when(c.rlike("^[A-Z]$"), 65).otherwise(97)

    def put(chars: Column) -> Column:
        numbers = F.transform(chars, lambda c: F.when(radix(c) == 1, 0).otherwise(F.ascii(c) - first(c)).cast("long"))
        moved = permute(numbers, F.transform(chars, radix), key, kind)
        write = lambda c, n: F.when(radix(c) == 1, c).otherwise(F.char(n + first(c)))
        return F.array_join(F.zip_with(chars, moved, write), "")

    return _let(F.split(value, ""), put)


def _luhn(digits: Column) -> Column:
    """The check sum of a card number, modulo 10: 0 for a valid one."""
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    numbers = F.transform(F.reverse(F.split(digits, "")), lambda c: c.cast("int"))
    return F.aggregate(F.transform(numbers, doubled), F.lit(0), lambda a, b: a + b) % 10


def _card(value: Column, key: str) -> Column:
    """Valid numbers: all digits but the last are permuted, and the last makes the check sum right.

    Digits without a right check sum, such as times and book numbers, stay as they are.
    """
    only = lambda v: F.regexp_replace(v, r"\D", "")
    body = F.substring(value, F.lit(1), F.length(value) - 1)
    last = lambda b: F.pmod(-_luhn(F.concat(only(b), F.lit("0"))), F.lit(10))
    moved = _let(scramble(body, key, "card"), lambda b: F.concat(b, last(b).cast("string")))
    return F.when(_luhn(only(value)) == 0, moved).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The country code or national prefix stays."""
    code = F.regexp_extract(value, r"^(\+\d{1,3}(?=\D)|[018](?=\D))?", 0)
    return F.concat(code, scramble(F.substring(value, F.length(code) + 1, F.length(value)), key, "phone"))


def _security(value: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups from 01 and serial numbers from 0001."""
    part = F.transform(F.split(value, "-"), lambda p: p.cast("long"))
    area = lambda a: a - F.when(a > 666, 2).otherwise(1)
    numbers = _let(part, lambda p: _longs(area(p[0]), p[1] - 1, p[2] - 1))
    pad = lambda n, width: F.lpad(n.cast("string"), width, "0")
    write = lambda n: F.concat_ws("-", pad(n[0] + F.when(n[0] > 664, 2).otherwise(1), 3), pad(n[1] + 1, 2), pad(n[2] + 1, 4))
    return _let(permute(numbers, _longs(898, 99, 9999), key, "security"), write)


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    return F.array_join(permute(octets, _longs(256, 256, 256, 256), key, "address").cast("array<string>"), ".")


def _date(value: Column, key: str, year_first: bool) -> Column:
    """Days move within their century: 36,524 = 92 x 397 or 36,525 = 75 x 487 of them.

    What is no day of the calendar is left to the month-first reading or stays as it is.
    """
    sign = F.regexp_extract(value, r"\d(\D)", 1)
    pattern = "yyyy-MM-dd" if year_first else "dd-MM-yyyy"
    day = F.try_to_date(F.regexp_replace(value, r"\D", "-"), pattern)

    def move(d: Column) -> Column:
        old = F.year(d) < 2000
        start = F.when(old, F.lit("1900-01-01")).otherwise(F.lit("2000-01-01")).cast("date")
        high, low = F.when(old, 92).otherwise(75), F.when(old, 397).otherwise(487)
        place = F.datediff(d, start)
        numbers = _longs(F.floor(place / low), place % low)
        moved = _let(permute(numbers, _longs(high, low), key, "date"), lambda n: n[0] * low + n[1])
        return F.translate(F.date_format(F.date_add(start, moved.cast("int")), pattern), "-", "~")

    # Signs are put back through a character that a date never holds.
    moved = F.replace(_let(day, move), F.lit("~"), sign)
    return F.coalesce(moved, value) if year_first else F.coalesce(moved, _month_first(value, sign, key), value)


def _month_first(value: Column, sign: Column, key: str) -> Column:
    """Dates that only make sense with the month first move among their like, within their century.

    So they never get the pseudonym of a date with the day first.  Leap days stay leap days.
    """
    days = F.split(F.lit(" ".join(LATE_DAYS)), " ")
    year = F.substring(value, 7, 4).cast("long")
    day = F.concat(F.substring(value, 1, 2), F.lit("-"), F.substring(value, 4, 2))
    least = F.when(year < 2000, 1).otherwise(0)  # 1900 was no leap year
    write = lambda day, year: F.concat(F.replace(day, F.lit("-"), sign), sign, year.cast("string"))
    other = _let(
        permute(_longs(year % 100, F.array_position(days, day) - 1), _longs(100, len(LATE_DAYS)), key, "month_first"),
        lambda n: write(F.element_at(days, (n[1] + 1).cast("int")), year - year % 100 + n[0]),
    )
    leap = _let(
        permute(_longs(F.floor(year % 100 / 4) - least, 0), _longs(25 - least, 1), key, "leap_day"),
        lambda n: write(day, year - year % 100 + 4 * (n[0] + least)),
    )
    is_leap = (day == "02-29") & (year % 4 == 0) & (year != 1900)
    return F.when(F.array_contains(days, day), other).when(is_leap, leap)


def _remainder(account: Column) -> Column:
    """An IBAN's number modulo 97, with its first four characters moved to the end."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    step = lambda r, c: F.when(c.rlike("[0-9]"), r * 10 + F.ascii(c) - 48).otherwise(r * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(F.split(turned, ""), F.lit(0), step)


def _iban(value: Column, key: str) -> Column:
    """Valid ones keep country and form and get new check digits; others stay as they are."""
    plain = lambda v: F.replace(v, F.lit(" "), F.lit(""))
    country = F.substring(value, 1, 2)
    check = lambda rest: F.lpad((98 - _remainder(F.concat(country, F.lit("00"), plain(rest)))).cast("string"), 2, "0")
    moved = _let(scramble(F.substring(value, F.lit(5), F.length(value)), key, "iban"), lambda r: F.concat(country, check(r), r))
    return F.when(_remainder(plain(value)) == 1, moved).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by FOUND; equal values have equal pseudonyms."""
    is_kind = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return (
        F.when(is_kind("email"), F.concat_ws("@", scramble(name, key, "email"), domain))
        .when(is_kind("year_first"), _date(value, key, True))
        .when(is_kind("day_first"), _date(value, key, False))
        .when(is_kind("address"), _address(value, key))
        .when(is_kind("security"), _security(value, key))
        .when(is_kind("card"), _card(value, key))
        .when(is_kind("phone"), _phone(value, key))
        .otherwise(_iban(value, key))
    )


def pseudonymize(documents: DataFrame, key: str, count: str | None = None) -> DataFrame:
    """Replace the personal data in ``text``; all other columns and rows stay as they are.

    ``count`` names a column for the number of values that have the form of personal data.  A null text stays null and has
    none.  The same key gives the same pseudonyms in every run; keep it secret, as who has it
    can undo them.
    """
    between, found = F.split("text", FOUND, -1), F.regexp_extract_all("text", F.lit(FOUND), F.lit(0))
    joined = F.zip_with(between, F.transform(found, lambda v: pseudonym(v, key)), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    if count:
        documents = documents.withColumn(count, F.coalesce(F.size(found), F.lit(0)))
    found_any = F.col(count) > 0 if count else F.col("text").rlike(FOUND)
    return documents.withColumn("text", F.when(found_any, F.array_join(joined, "")).otherwise(F.col("text")))


def pseudonymized_documents(spark: SparkSession, root: str, key: str = "documents") -> DataFrame:
    """Every document below ``root`` with pseudonyms in its text and ``n_values``, how many."""
    return pseudonymize(read_table(spark, root, "documents"), key, count="n_values")
