"""Replace personal data by pseudonyms of the same format.

Card numbers, phone numbers, social security numbers, IPv4 addresses and dates are checked
for validity and then permuted by a keyed Feistel network over exactly the values their
format allows: cards keep a right check digit, dates stay dates. Equal values get equal
pseudonyms in all documents, and different values different ones. E-mail addresses get a
keyed hash as their name. All of it is SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_NAME = r"[\p{L}\p{N}._%+-]"
EMAIL = rf"{_NAME}++@(?:[\p{{L}}\p{{N}}-]++\.)+\p{{L}}{{2,}}"
IP = r"(?:\d{1,3}\.){3}\d{1,3}"
DATE = r"(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})"
SSN = r"\d{3}-\d\d-\d{4}"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
CARD = r"(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})"
#: One scan finds all kinds; none begins or ends inside a longer word or number, but a time
#: can follow a date.
_ALONE = rf"(?:{EMAIL}|{IP}|{DATE}|{SSN}|{PHONE}|{CARD})(?![\p{{L}}\p{{N}}]|[.-]\d)"
PERSONAL = rf"(?<!{_NAME})(?:{_ALONE}|{DATE}(?=[Tt]\d\d))"
#: Days from 1900-01-01 to 2099-12-31 are 17 * 4297.
FIRST_DAY, DAY_SIDES = "1900-01-01", (17, 4297)
#: Three fifths of all days are after the 12th; so many turns in a row miss them with a chance
#: of less than one in 10 ** 20.
DAY_TURNS = 60


def permute(left: Column, right: Column, sides: tuple, key: str, kind: str) -> tuple[Column, Column]:
    """Permute all pairs (left, right) with 0 <= left < sides[0] and 0 <= right < sides[1]."""
    left_size, right_size = (s if isinstance(s, Column) else F.lit(s) for s in sides)

    def turn(state: Column, i: Column) -> Column:
        told = F.concat_ws("|", F.lit(key), F.lit(kind), i, state["b"])
        noise = F.conv(F.substring(F.sha2(told, 256), 1, 15), 16, 10).cast("long")
        size = F.when(i % 2 == 0, left_size).otherwise(right_size).cast("long")
        return F.struct(state["b"].alias("a"), F.pmod(state["a"] + noise, size).alias("b"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    end = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)
    return end["a"], end["b"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _padded(number: Column, length: Column) -> Column:
    return F.lpad(number.cast("string"), length, F.lit("0"))


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Permute the decimal strings of each length up to 36."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    sides = (F.pow(F.lit(10), half).cast("long"), F.pow(F.lit(10), rest).cast("long"))
    left, right = permute(
        F.substr(digits, F.lit(1), half), F.substr(digits, half + 1, rest), sides, key, kind
    )
    return F.concat(_padded(left, half), _padded(right, rest))


def luhn_sum(digits: Column) -> Column:
    """The check sum of a card number, a multiple of 10 when the number is valid."""
    turned = F.split(F.reverse(digits), "")

    def worth(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * (1 + i % 2)
        return F.coalesce(twice - F.when(twice > 9, 9).otherwise(0), F.lit(0))

    return F.aggregate(F.transform(turned, worth), F.lit(0), lambda a, b: a + b)


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""

    def put(state: Column, sign: Column) -> Column:
        is_digit = sign.rlike("^[0-9]$")
        new = F.when(is_digit, F.substr(digits, state["at"], F.lit(1))).otherwise(sign)
        return F.struct(
            F.concat(state["out"], new).alias("out"), (state["at"] + is_digit.cast("int")).alias("at")
        )

    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    return F.aggregate(F.split(value, ""), start, put)["out"]


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    most = permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = F.pmod(-luhn_sum(F.concat(most, F.lit("0"))), F.lit(10))
    new = _in_format(value, F.concat(most, check.cast("string")))
    return F.when(luhn_sum(digits) % 10 == 0, new)


def _phone(value: Column, key: str) -> Column:
    digits = _digits(value)
    country = F.substr(digits, F.lit(1), F.length(digits) - 10)
    return _in_format(value, F.concat(country, permute_digits(F.right(digits, F.lit(10)), key, "phone")))


def _ip(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    left, right = permute(part[0] * 256 + part[1], part[2] * 256 + part[3], (65536, 65536), key, "ip")
    new = [F.floor(left / 256), left % 256, F.floor(right / 256), right % 256]
    return F.when(F.forall(part, lambda p: p < 256), F.concat_ws(".", *[n.cast("string") for n in new]))


def _date(value: Column, key: str) -> Column:
    """Dates with slashes or dots begin with the day, or with the month if only that is valid.

    The latter are permuted among the days after the 12th, so that they read the same way.
    """
    first, size = F.lit(FIRST_DAY).cast("date"), DAY_SIDES[1]

    def days_to(*date: Column) -> Column:
        return F.date_diff(F.try_to_date(F.concat_ws("-", *date), "yyyy-MM-dd"), first)

    def day(days: Column) -> Column:
        return F.date_add(first, days.cast("int"))

    def turn(days: Column) -> Column:
        left, right = permute(F.floor(days / size), days % size, DAY_SIDES, key, "date")
        return left * size + right

    def turn_early(days: Column, _: Column) -> Column:
        return F.when(F.dayofmonth(day(days)) > 12, days).otherwise(turn(days))

    def written(new: Column, form: Column) -> Column:
        usual = F.when(form == "day", F.date_format(new, "dd/MM/yyyy")).otherwise(F.date_format(new, "MM/dd/yyyy"))
        marked = F.replace(usual, F.lit("/"), value.substr(3, 1))
        return F.when(form == "year", F.date_format(new, "yyyy-MM-dd")).otherwise(marked)

    def replaced(read: Column) -> Column:
        turns = F.when(read["form"] == "month", DAY_TURNS).otherwise(0)
        new = F.aggregate(F.array_repeat(F.lit(0), turns), turn(read["days"]), turn_early)
        known = (read["days"] >= 0) & (read["days"] < DAY_SIDES[0] * size)
        return F.when(known, F.transform(F.array(day(new)), lambda d: written(d, read["form"]))[0])

    orders = {"year": (0, 1, 2), "day": (2, 1, 0), "month": (2, 0, 1)}
    readings = F.transform(
        F.array(F.split(value, "[-./]")),
        lambda parts: F.array(
            *[F.struct(F.lit(form).alias("form"), days_to(*[parts[i] for i in order]).alias("days")) for form, order in orders.items()]
        ),
    )[0]
    valid = F.filter(readings, lambda r: r["days"].isNotNull() & ((value.substr(5, 1) == "-") == (r["form"] == "year")))
    return F.get(F.transform(F.slice(valid, 1, 1), replaced), F.lit(0))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; the value itself when it is not valid."""
    named = F.concat(
        F.lit("user-"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(value)), 256), 1, 12), F.lit("@example.com")
    )
    ssn = _in_format(value, permute_digits(_digits(value), key, "ssn"))
    new = (
        F.when(F.contains(value, F.lit("@")), named)
        .when(value.rlike(f"^{IP}$"), _ip(value, key))
        .when(value.rlike(f"^{DATE}$"), _date(value, key))
        .when(value.rlike(f"^{SSN}$"), ssn)
        .when(value.rlike(f"^{PHONE}$"), _phone(value, key))
        .otherwise(_card(value, key))
    )
    return F.coalesce(new, value)


def pseudonymise(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``documents`` with personal data in ``text`` replaced; other columns and texts stay as they are.

    ``key`` is the secret that ties values to pseudonyms; whoever has it can undo the
    permutations. A null text stays null. Only texts with two digits in a row or an ``@`` are
    scanned for values.
    """
    whole = F.col(text)
    found = F.transform(F.regexp_extract_all(whole, F.lit(PERSONAL), 0), lambda v: pseudonym(v, key))
    between = F.split(whole, PERSONAL, -1)
    joined = F.zip_with(between, found, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    new = F.when(whole.rlike(r"[0-9][0-9]|[0-9]\.|@"), F.array_join(joined, "")).otherwise(whole)
    return documents.withColumn(text, new)
