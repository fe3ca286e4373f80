"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates are permuted within their own format by a Feistel network
with a secret key. Equal values therefore get equal pseudonyms in all
documents, different values get different ones, and a valid value stays valid.
Mail names, access keys and tokens and IPv6 addresses get keyed hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rounds of the Feistel network.
ROUNDS = 8
#: What counts as personal: mail addresses, bank accounts, access keys and tokens, network addresses, telephone numbers, dates, identity, card and account numbers.
#: A mail name is tried from its first character only, and nothing is tried twice, so long runs of letters cost no more than others.
MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
IBAN = r"(?<![\p{L}\p{N}])[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![\p{L}\p{N}])"
ACCESS_KEY = r"(?<![\p{L}\p{N}])(?:A[KS]IA[A-Z0-9]{16}|gh[oprsu]_[A-Za-z0-9]{36}|AIza[\w-]{35})(?![\p{L}\p{N}])"
TOKEN = r"(?<![\p{L}\p{N}])(?=[A-Za-z]*\d)(?=\d*[A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![\p{L}\p{N}])"
ADDRESS_6 = (r"(?<![\p{L}\p{N}:])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6}"
             r"|(?:[0-9A-Fa-f]{1,4}:){2,7}:)(?![\p{L}\p{N}:])")
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
PHONE = (r"\+\d{1,3} \(\d{3}\) \d{3}-\d{4}(?!\d)|(?<![\p{L}\p{N}])\+[1-9](?:(?: ?\(|\) ?|[ .-])?\d){7,14}(?!\d)"
         r"|(?<!\d)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\d.-])(?:\d{3}-\d{3}-|\d{3}\.\d{3}\.|\d{3} \d{3} )\d{4}(?![\d-]|\.\d)"
         r"|(?<![\d.-])\(?0\d{2,4}\)?[ -]\d{3,4}[ -]\d{3,4}(?![\d-]|\.\d)")
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)"
_YEAR, _MONTH, _DAY = r"(?:19|20)\d\d", r"(?:0[1-9]|1[0-2])", r"(?:0[1-9]|[12]\d|3[01])"
_LONG = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
#: Spellings of dates by pattern. Where day and month could be either, the day is taken to come first.
DATES = {"yyyy-MM-dd": f"{_YEAR}-{_MONTH}-{_DAY}", "yyyy/MM/dd": f"{_YEAR}/{_MONTH}/{_DAY}",
         **{f"dd{x}MM{x}yyyy": f"{_DAY}[{x}]{_MONTH}[{x}]{_YEAR}" for x in "/.-"}, **{f"MM{x}dd{x}yyyy": f"{_MONTH}[{x}]{_DAY}[{x}]{_YEAR}" for x in "/-"},
         "d/M/yyyy": rf"[1-3]?\d/1?\d/{_YEAR}", "M/d/yyyy": rf"1?\d/[1-3]?\d/{_YEAR}", "d.M.yyyy": rf"[1-3]?\d\.1?\d\.{_YEAR}",
         "d MMMM yyyy": rf"[1-3]?\d {_LONG} {_YEAR}", "MMMM d, yyyy": rf"{_LONG} [1-3]?\d, {_YEAR}",
         "d MMM yyyy": rf"[1-3]?\d {_SHORT} {_YEAR}", "MMM d, yyyy": rf"{_SHORT} [1-3]?\d, {_YEAR}"}
DATE = rf"(?<![\d/-]|\d\.)(?:{'|'.join(DATES.values())})(?![\d/-]|\.\d)"
IDENTITY = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
NUMBER = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|3[47]\d\d[ -]\d{6}[ -]\d{5})(?!\d)"
PERSONAL = "|".join([MAIL, IBAN, ACCESS_KEY, TOKEN, ADDRESS_6, NUMBER, IDENTITY, DATE, ADDRESS, PHONE])
#: Days are permuted within eras of DAY_ROOT squared days, counted from 1900-01-01.
DAY_ROOT = 270


def _hash(key: str, *values: Column) -> Column:
    """The first 60 bits of a keyed SHA-256 of ``values``, as a number."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *(v.cast("string") for v in values)), 256), 1, 15), 16, 10).cast("long")


def permuted(left: Column, right: Column, left_size: Column | int, right_size: Column | int, key: str, kind: str) -> Column:
    """The pair (left, right) under a keyed permutation of all pairs below the two sizes.

    Rounds add a keyed hash of one half to the other in turn.
    """
    sizes = F.lit(left_size).cast("long") if isinstance(left_size, int) else left_size, F.lit(right_size).cast("long") if isinstance(right_size, int) else right_size

    def turn(half: Column, i: Column) -> Column:
        tag = F.concat_ws(":", F.lit(kind), i, sizes[0], sizes[1])
        return F.when(i % 2 == 0, F.struct(F.pmod(half["left"] + _hash(key, tag, half["right"]), sizes[0]).alias("left"), half["right"].alias("right"))).otherwise(
            F.struct(half["left"].alias("left"), F.pmod(half["right"] + _hash(key, tag, half["left"]), sizes[1]).alias("right")))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _digits(digits: Column, key: str, kind: str) -> Column:
    """A permutation of all strings with as many digits."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    sizes = [F.pow(F.lit(10), n).cast("long") for n in (half, rest)]
    pair = permuted(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), *sizes, key, kind)
    return F.aggregate(F.array(pair), F.lit(""), lambda _, p: F.concat(F.lpad(p["left"].cast("string"), half, "0"), F.lpad(p["right"].cast("string"), rest, "0")))


def _check_digit(digits: Column) -> Column:
    """The digit that makes ``digits`` followed by it pass the Luhn check."""
    each = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(i % 2 == 0, F.floor(d.cast("int") * 2 / 10) + d.cast("int") * 2 % 10).otherwise(d.cast("int")))
    return F.pmod(-F.aggregate(each, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(10))


def _number(value: Column, key: str) -> Column:
    """A number of the same length; it passes the Luhn check exactly if ``value`` does."""
    digits = F.regexp_replace(value, r"\D", "")
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)

    def checked(new: Column) -> Column:
        last = F.pmod(F.right(digits, F.lit(1)).cast("int") - _check_digit(body) + _check_digit(new), F.lit(10))
        return F.concat(new, last.cast("string"))

    return _like(value, F.aggregate(F.array(_digits(body, key, "number")), F.lit(""), lambda _, new: checked(new)))


def _like(value: Column, digits: Column) -> Column:
    """``value`` with ``digits`` in place of its own."""
    return F.array_join(F.flatten(F.zip_with(F.split(value, r"\d", -1), F.split(digits, ""), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")


def _phone(value: Column, key: str) -> Column:
    """A telephone number with the same country code, or the same leading zero."""
    kept = F.regexp_extract(value, rf"^(?:\+\d+(?= \()|{COUNTRY}|\(?0)", 0)
    rest = F.substr(value, F.length(kept) + 1)
    return F.concat(kept, _like(rest, _digits(F.regexp_replace(rest, r"\D", ""), key, "phone")))


def _identity(value: Column, key: str) -> Column:
    """Another identity number whose three parts are in use."""
    part = F.transform(F.split(value, "-"), lambda x: x.cast("long"))
    area = F.get(part, F.lit(0))
    pair = permuted(area - F.when(area > 666, 2).otherwise(1), (F.get(part, F.lit(1)) - 1) * 9999 + F.get(part, F.lit(2)) - 1, 898, 99 * 9999, key, "identity")
    return F.aggregate(F.array(pair), F.lit(""), lambda _, p: F.concat_ws(
        "-", F.lpad((p["left"] + F.when(p["left"] >= 665, 2).otherwise(1)).cast("string"), 3, "0"),
        F.lpad((F.floor(p["right"] / 9999) + 1).cast("string"), 2, "0"), F.lpad((p["right"] % 9999 + 1).cast("string"), 4, "0")))


def _rest_97(account: Column) -> Column:
    """The rest of a bank account number by 97, its first four characters moved to the end and letters read as 10 to 35."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    each = F.transform(F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(each, F.lit(0), lambda a, v: ((a * F.when(v > 9, 100).otherwise(10) + v) % 97).cast("int"))


def _iban(value: Column, key: str) -> Column:
    """A bank account of the same country and bank letters; its check digits are right if those of ``value`` are."""
    rest = F.substr(value, F.lit(5))
    new = _like(rest, _digits(F.regexp_replace(rest, r"\D", ""), key, "account"))

    def checked(body: Column) -> Column:
        country = F.substring(value, 1, 2)
        right = F.lpad((98 - _rest_97(F.concat(country, F.lit("00"), body))).cast("string"), 2, "0")
        return F.concat(country, F.when(_rest_97(value) == 1, right).otherwise(F.substring(value, 3, 2)), body)

    return F.aggregate(F.array(new), F.lit(""), lambda _, body: checked(body))


def _address(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    pair = permuted(F.get(part, F.lit(0)) * 256 + F.get(part, F.lit(1)), F.get(part, F.lit(2)) * 256 + F.get(part, F.lit(3)), 65536, 65536, key, "address")
    return F.aggregate(F.array(pair), F.lit(""), lambda _, p: F.concat_ws(".", *(x.cast("string") for half in (p["left"], p["right"]) for x in (F.floor(half / 256), half % 256))))


def _date(value: Column, key: str) -> Column:
    """Another date of the same era and spelling; a day that no calendar has, like February 30, stays."""
    read = F.coalesce(*(F.when(value.rlike(f"^{spelling}$"), F.try_to_date(value, pattern)) for pattern, spelling in DATES.items()))

    def spelled(date: Column) -> Column:
        return F.coalesce(*(F.when(value.rlike(f"^{spelling}$") & F.try_to_date(value, pattern).isNotNull(), F.date_format(date, pattern)) for pattern, spelling in DATES.items()))

    day = F.datediff(read, F.lit("1900-01-01").cast("date")).cast("long")
    era = F.floor(day / DAY_ROOT**2)
    pair = permuted(F.floor(day % DAY_ROOT**2 / DAY_ROOT), day % DAY_ROOT, DAY_ROOT, DAY_ROOT, key, "date")
    return F.aggregate(F.array(pair), F.lit(""), lambda _, p: F.coalesce(spelled(F.date_add(F.lit("1900-01-01").cast("date"), (
        era * DAY_ROOT**2 + p["left"] * DAY_ROOT + p["right"]).cast("int"))), value))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value."""
    secret = F.sha2(F.concat(F.lit(key + "|"), value), 256)
    token = F.substr(secret, F.lit(1), F.length(value))
    return (F.when(value.contains("@"), F.concat(F.lit("user"), F.substring(secret, 1, 12), F.lit("@mail.invalid")))
            .when(value.rlike(f"^(?:{IBAN})$"), _iban(value, key))
            .when(value.startswith("AKIA") | value.startswith("ASIA"), F.concat(F.substring(value, 1, 4), F.translate(F.upper(F.substring(secret, 1, 16)), "0189", "GHIJ")))
            .when(value.rlike("^(?:gh._|AIza)"), F.concat(F.substring(value, 1, 4), F.substr(secret, F.lit(1), F.length(value) - 4)))
            .when(value.contains(":"), F.regexp_replace(F.substring(secret, 1, 32), "(.{4})(?=.)", "$1:"))
            .when(value.rlike(f"^(?:{NUMBER})$"), _number(value, key))
            .when(value.rlike(f"^{IDENTITY}$"), _identity(value, key))
            .when(value.rlike(f"^{DATE}$"), _date(value, key))
            .when(value.rlike(f"^{ADDRESS}$"), _address(value, key))
            .when(value.rlike(f"^(?:{PHONE})$"), _phone(value, key))
            .when(value.rlike("[a-f]"), token)
            .otherwise(F.upper(token)))


def pseudonymize(docs: DataFrame, key: str, count: str = "n_replaced") -> DataFrame:
    """``docs`` with pseudonyms for the personal data in each ``text``; ``count`` says how many.

    Everything between the matches stays as it is. A null text stays null with
    a count of 0. Rows are independent of each other, so repeated rows stay
    equal. Other columns stay; one named like ``count`` is replaced.
    """
    # Only texts with a digit, an at sign or the start of an access key can match.
    text = F.col("text")
    found = F.when(text.rlike("[0-9@]|A[KS]IA|AIza|gh[oprsu]_"), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))).otherwise(F.array().cast("array<string>"))
    between = F.split(text, PERSONAL, -1)
    rest = F.transform(found, lambda x: pseudonym(x, key))
    new = F.array_join(F.flatten(F.zip_with(between, rest, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    return docs.withColumn(count, F.coalesce(F.size(found), F.lit(0))).withColumn("text", F.when(F.col(count) > 0, new).otherwise(text))


def pseudonymized_documents(spark: SparkSession, sf_dir: str, key: str = "rowtide") -> DataFrame:
    """All ``documents`` with pseudonyms. Pass a secret ``key`` of your own for real data."""
    return pseudonymize(spark.read.parquet(f"{sf_dir}/documents.parquet"), key)
