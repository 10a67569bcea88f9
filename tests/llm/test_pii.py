import re
from datetime import date

from pyspark.sql import functions as F

from melodex.llm import pii

# All personal data here is made up for the test.
CARD, BAD_CARD = "4111 1111 1111 1111", "4111111111111112"
TEXT = (
    f"Write to Ána.lopez+x@mail.example.org, call +1 (017) 555-7713 or 212-555-0142. Card {CARD}, order {BAD_CARD}; "
    "from 192.168.7.20 on 2021-02-28 and 31/12/1999, not 2021-02-30 or 300.1.1.1; ssn 123-45-6789. v1.2.3.4.5 pi 3.14159"
)


def replaced(spark, texts, key="secret"):
    import samples

    rows = pii.pseudonymise(samples.table(spark, texts, **samples.CLASHING), key).collect()
    return [r.text for r in sorted(rows, key=lambda r: r.doc_id)]


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_values_keep_their_format(spark):
    (new,) = replaced(spark, [TEXT])
    shape = re.escape(TEXT).replace(re.escape("Ána.lopez+x@mail.example.org"), r"(user-[0-9a-f]{12}@example\.com)")
    for value in ("+1 (017) 555-7713", "212-555-0142", CARD, "2021-02-28", "31/12/1999", "123-45-6789"):
        fixed = "+1 " if value[0] == "+" else ""
        form = re.escape(fixed) + re.sub(r"\d", r"\\d", re.escape(value[len(fixed) :]))
        shape = shape.replace(re.escape(value), f"({form})")
    shape = shape.replace(re.escape("192.168.7.20"), r"(\d+\.\d+\.\d+\.\d+)")
    found = re.fullmatch(shape, new)
    assert found, new
    assert all(v not in TEXT for v in found.groups())
    card, ip, day, other = (found[i] for i in (4, 5, 6, 7))
    assert luhn(card) and all(int(p) < 256 for p in ip.split("."))
    assert date.fromisoformat(day) and date(*map(int, reversed(other.split("/"))))


def test_equal_values_stay_linked(spark):
    texts = ["a 4111111111111111 b", "4111 1111 1111 1111", "x", "4111111111111111", "5500005555555559", None, ""]
    one, spaced, plain, same, other, null, blank = replaced(spark, texts)
    assert one == f"a {same} b" and spaced.replace(" ", "") == same != other
    assert (plain, null, blank) == ("x", None, "")
    assert replaced(spark, texts[:1], "another")[0] != one


def test_digits_are_permuted(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    new = numbers.select(pii.permute_digits(F.col("n"), "k", "test").alias("n"))
    assert {r.n for r in new.collect()} == {f"{i:03}" for i in range(1000)}


def test_clean_and_long_texts_stay(spark, texts, odd, empty):
    assert replaced(spark, texts) == texts
    long = "word 12 " * 50_000 + CARD
    (new,) = replaced(spark, [long])
    assert new[:-19] == long[:-19] and new[-19:] != CARD and luhn(new[-19:])
    assert pii.pseudonymise(odd, "k").count() == 5 and pii.pseudonymise(empty, "k").count() == 0


def test_other_common_forms_are_replaced(spark):
    texts = ["born 12/25/1990.", "at 1990-12-25T08:00:00Z", "call +1 555 123 4567 now", "or 555 123 4567", "no 13/32/1990 or 25/13/1990"]
    *new, invalid = replaced(spark, texts)
    forms = [r"born (\d\d/\d\d/\d{4})\.", r"at (\d{4}-\d\d-\d\d)T08:00:00Z", r"call \+1 (\d{3} \d{3} \d{4}) now", r"or (\d{3} \d{3} \d{4})"]
    found = [re.fullmatch(form, text)[1] for form, text in zip(forms, new)]
    assert all(value not in text for value, text in zip(found, texts))
    month, day, year = map(int, found[0].split("/"))
    assert date(year, month, day) and day > 12
    assert found[2] == found[3]
    assert invalid == "no 13/32/1990 or " + invalid[-10:]


def test_month_first_dates_stay_different(spark):
    days = [f"{m:02}/{d}/{y}" for y in (1990, 2004) for m in range(1, 13) for d in range(13, 29)]
    new = replaced(spark, days)
    assert len(set(new)) == len(days)
    assert all(date(int(v[6:]), int(v[:2]), int(v[3:5])).day > 12 for v in new)
