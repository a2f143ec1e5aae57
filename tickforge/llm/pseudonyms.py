"""Replace personal data in texts by keyed pseudonyms of the same format.

Numbers and dates that pass their format's check are permuted by a keyed
Feistel network over exactly that format: a card number stays a card number, an
address stays an address, a date stays a date. One value has one pseudonym
under a key, in every document, and two values never share one. E-mail
addresses and hexadecimal secrets, which have no such range, get keyed digests.
Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
# A name starts after the last match or where no such character stands before it, so a long run is read once.
NAME = r"[\p{L}0-9._%+-]"
EMAIL = rf"(?:(?<!{NAME})|\G){NAME}++" + r"@[\p{L}0-9-]+(?:\.[\p{L}0-9-]+)+"
SECRET = "(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])"
DATE = "(?<![0-9-])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])"
ADDRESS = rf"(?<![0-9.])(?:{OCTET}\.){{3}}{OCTET}(?![0-9]|\.[0-9])"
PHONE = r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])|(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
CARD = "[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}"
ACCOUNT = f"(?<![0-9])(?:{CARD}|[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})(?![0-9])"
PERSONAL = "|".join((EMAIL, SECRET, DATE, ADDRESS, PHONE, ACCOUNT))
# A cheap test that every text with personal data passes.
HINT = r"@|\+[0-9]|[0-9]{4}|[0-9]\.[0-9]|[0-9A-Fa-f]{32}"

FIRST_DAY, DAYS = "1900-01-01", 73_000  # dates up to 2099-11-12 are permuted among themselves


def digest(key: str, *parts: Column | str) -> Column:
    """Keyed SHA-256 digest in hexadecimal."""
    return F.sha2(F.concat_ws("|", F.lit(key), *[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts], F.lit(key)), 256)


def feistel(key: str, kind: str, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """Permute pairs of numbers below the two sizes: each round adds a keyed digest of one half to the other."""
    number = lambda i, half: F.conv(F.substring(digest(key, kind, i, half), 1, 15), 16, 10).cast("long")

    def turn(state: Column, i: Column) -> Column:
        odd = i % 2 == 1
        return F.struct(
            F.when(odd, (state["l"] + number(i, state["r"]) % left_size) % left_size).otherwise(state["l"]).alias("l"),
            F.when(odd, state["r"]).otherwise((state["r"] + number(i, state["l"]) % right_size) % right_size).alias("r"),
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def then(value: Column, use) -> Column:
    """Bind a value once and use it in an expression."""
    return F.element_at(F.transform(F.array(value), use), 1)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def permuted_digits(key: str, kind: str, digits: Column) -> Column:
    """Another string of as many digits (2 to 19)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.pow(F.lit(10), n).cast("long")
    pair = feistel(key, kind, F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), size(half), size(rest))
    return then(pair, lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), rest, "0")))


def check_sum(digits: Column) -> Column:
    """Luhn sum modulo 10 of digits that a check digit would follow."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, F.floor(d.cast("int") * 2 / 10) + d.cast("int") * 2 % 10).otherwise(d.cast("int")).cast("long"))
    return F.aggregate(places, F.lit(0).cast("long"), lambda s, x: s + F.coalesce(x, F.lit(0))) % 10


def unchecked(value: Column) -> Column:
    """Whether a match of PERSONAL is as long as a card number but fails the Luhn check, as other long numbers do."""
    digits = digits_of(value)
    body, last = F.substr(digits, F.lit(1), F.length(digits) - 1), F.right(digits, F.lit(1)).cast("long")
    return F.when(value.rlike(rf"\A(?:{CARD})\z"), (check_sum(body) + last) % 10 != 0).otherwise(False)


def permuted_account(key: str, digits: Column) -> Column:
    """Permute all but the last digit, which keeps its distance from the right check digit: valid stays valid."""
    body, last = F.substr(digits, F.lit(1), F.length(digits) - 1), F.right(digits, F.lit(1)).cast("long")
    return then(permuted_digits(key, "account", body), lambda new: F.concat(new, ((last + check_sum(body) - check_sum(new) + 10) % 10).cast("string")))


def refill(shape: Column, digits: Column) -> Column:
    """Put digits in the places of a value's own digits, keeping its punctuation."""
    place = lambda i: F.length(digits_of(F.substr(shape, F.lit(1), i)))
    char = lambda i: F.substr(shape, i, F.lit(1))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), lambda i: F.when(char(i).rlike("[0-9]"), F.substr(digits, place(i), F.lit(1))).otherwise(char(i))), "")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of PERSONAL."""
    whole = lambda pattern: value.rlike(rf"\A(?:{pattern})\z")
    day = F.datediff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date"))
    date = then(feistel(key, "date", F.floor(day / 292), day % 292, F.lit(DAYS // 292), F.lit(292)), lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["l"] * 292 + p["r"]).cast("int")).cast("string"))
    octet = lambda i: F.split_part(value, F.lit("."), F.lit(i)).cast("int")
    sixteen = F.lit(65536)
    address = then(feistel(key, "address", octet(1) * 256 + octet(2), octet(3) * 256 + octet(4), sixteen, sixteen), lambda p: F.concat_ws(".", *[x.cast("int").cast("string") for h in ("l", "r") for x in (F.floor(p[h] / 256), p[h] % 256)]))
    secret = F.substr(F.concat(digest(key, "secret", F.lower(value)), digest(key, "more", F.lower(value))), F.lit(1), F.length(value))
    secret = F.when(value == F.upper(value), F.upper(secret)).otherwise(secret)
    email = then(digest(key, "email", F.lower(value)), lambda h: F.concat(F.lit("user-"), F.substring(h, 1, 16), F.lit("@mail.invalid")))
    # A phone number keeps its country code, the digits before the last ten.
    phone = then(digits_of(value), lambda d: refill(value, F.concat(F.substr(d, F.lit(1), F.greatest(F.length(d) - 10, F.lit(0))), permuted_digits(key, "phone", F.right(d, F.lit(10))))))
    return (
        F.when(value.contains("@"), email)
        .when(whole(SECRET), secret)
        .when(whole(DATE), F.when(day.between(0, DAYS - 1), date).otherwise(value))
        .when(whole(ADDRESS), address)
        .when(unchecked(value), value)
        .when(whole(ACCOUNT), refill(value, permuted_account(key, digits_of(value))))
        .otherwise(phone)
    )


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """Replace the personal data in ``column`` and add ``n_pseudonyms``, the number of values found.

    All other columns stay as they are; one named ``n_pseudonyms`` is replaced.
    A null text stays null with 0 values; a text without personal data,
    and impossible dates such as 31 February, stay unchanged. So do numbers as
    long as a card number whose check digit is wrong; they aren't counted.
    """
    text = F.col(column)
    values = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)))
    found = docs.withColumn("n_pseudonyms", values)
    made = F.transform("n_pseudonyms", lambda v: pseudonym(v, key))
    between = F.split(text, PERSONAL, -1)
    joined = F.array_join(F.flatten(F.zip_with(between, made, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    some = F.size("n_pseudonyms") > 0
    return found.withColumns({column: F.when(some, joined).otherwise(text), "n_pseudonyms": F.when(some, F.size(F.filter("n_pseudonyms", lambda v: ~unchecked(v)))).otherwise(0)})
