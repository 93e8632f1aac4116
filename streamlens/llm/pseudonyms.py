"""Format-preserving pseudonyms for personal data in texts, by a keyed Feistel network in plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Dates from 1800-01-01 on, in 400 years: 146,097 days, which is 189 x 773.
FIRST_DAY, DAY_FACTORS = "1800-01-01", (189, 773)

#: What is looked for, in order of preference where two could start at one place.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?:AKIA[0-9A-Z]{16}|(?i:password|passwd|secret|token|api_key)\s?[=:]\s?\"?[A-Za-z0-9_+/-]{8,}\"?)(?![A-Za-z0-9])",
    "date": r"(?<![0-9.-])[12][0-9]{3}-[01][0-9]-[0-3][0-9](?![0-9-])",
    "address": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "phone": r"(?<![0-9])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
}
_WORDS, _NUMBERS = ("email", "secret"), ("date", "address", "social", "phone", "card")
#: Any of them. One look at the next character settles most places of a text.
ANY = rf"(?=[A-Za-z0-9])(?<![A-Za-z0-9._%+-])(?:{'|'.join(PATTERNS[x] for x in _WORDS)})|(?=[+(0-9])(?:{'|'.join(PATTERNS[x] for x in _NUMBERS)})"


def _keyed(key: str, value: Column, turn: Column, limit: Column) -> Column:
    """A number below `limit` that nobody can tell without the key."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), turn, value), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), limit)


def permute(number: Column, left: Column, right: Column, key: str, domain: Column) -> Column:
    """A keyed permutation of the whole numbers below left * right; `domain` names the format, each has its own.

    The number is split in two parts, and turn by turn one part is shifted by a keyed hash of the other, which can be
    undone with the key.
    """
    start = F.struct(F.floor(number / right).cast("long").alias("a"), F.pmod(number, right).alias("b"))

    def turn(parts: Column, k: Column) -> Column:
        a = F.pmod(parts["a"] + _keyed(key, parts["b"], F.concat_ws("/", domain, k), left), left)
        return F.struct(a.alias("a"), F.pmod(parts["b"] + _keyed(key, a, F.concat_ws("\\", domain, k), right), right).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turn, lambda parts: parts["a"] * right + parts["b"])


def _permuted_digits(digits: Column, key: str, domain: str) -> Column:
    """Digits of the same length, 18 at most."""
    size = F.length(digits)
    low = F.floor(size / 2).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    return F.lpad(permute(digits.cast("long"), power(size - low), power(low), key, F.concat(F.lit(domain), size.cast("string"))).cast("string"), size, "0")


def _luhn(digits: Column) -> Column:
    """Luhn sum of digits, modulo 10; the last digit counts once."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda x, k: F.when(k % 2 == 0, x.cast("int")).otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), x.cast("int") + 1)))
    return F.pmod(F.aggregate(doubled, F.lit(0), lambda total, x: total + x), F.lit(10))


def _filled(found: Column, slot: str, values: Column) -> Column:
    """The string with the characters that match `slot` replaced in order by the values."""
    return F.array_join(F.transform(F.arrays_zip(F.split(found, slot, -1).alias("gap"), values.alias("value")), lambda x: F.concat(x["gap"], F.coalesce(x["value"], F.lit("")))), "")


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of the patterns, in its format; the match itself if it is no valid value."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    is_a = lambda kind: found.rlike(rf"\A(?:{PATTERNS[kind]})\z")

    body = _permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    card = F.concat(body, F.pmod(10 - _luhn(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))
    card = F.when(_luhn(digits) == 0, _filled(found, "[0-9]", F.split(card, ""))).otherwise(found)

    octets = F.transform(F.split(found, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda total, x: total * 256 + x)
    moved = permute(number, F.lit(65536), F.lit(65536), key, F.lit("address"))
    address = F.array_join(F.transform(F.array(*map(F.lit, (24, 16, 8, 0))), lambda k: F.pmod(F.floor(moved / F.pow(F.lit(2), k)), F.lit(256)).cast("string")), ".")
    address = F.when(F.forall(octets, lambda x: x < 256), address).otherwise(found)

    day = F.datediff(F.try_to_date(found, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    left, right = DAY_FACTORS
    moved = permute(day.cast("long"), F.lit(left), F.lit(right), key, F.lit("date"))
    date = F.when(day.between(0, left * right - 1), F.date_add(F.lit(FIRST_DAY).cast("date"), moved.cast("int")).cast("string")).otherwise(found)

    # A leading country code stays, so that a number is the same person's with and without it.
    local = F.substring(digits, F.length(digits) - 9, F.lit(10))
    phone = _filled(found, "[0-9]", F.split(F.concat(F.substring(digits, F.lit(1), F.length(digits) - 10), _permuted_digits(local, key, "phone")), ""))
    social = _filled(found, "[0-9]", F.split(_permuted_digits(digits, key, "social"), ""))

    # Names of mailboxes and secrets: every letter and digit moves by a keyed hash of the whole, within its kind.
    head = F.regexp_extract(found, r"\A(?:AKIA|\w+\s?[=:]\s?\"?)", 0)
    hidden = F.when(is_a("email"), F.substring_index(found, "@", 1)).otherwise(F.substring(found, F.length(head) + 1, F.length(found)))

    def moved_character(whole: Column, x: Column, k: Column) -> Column:
        def move(first: str, count: int) -> Column:
            step = _keyed(key, whole, k, F.lit(count - 1)) + 1
            return F.char(F.pmod(F.ascii(x) - ord(first) + step, F.lit(count)) + ord(first))

        return F.when(x.rlike("[0-9]"), move("0", 10)).when(x.rlike("[a-z]"), move("a", 26)).when(x.rlike("[A-Z]"), move("A", 26)).otherwise(x)

    # An array of one digest, so that the whole is hashed once and not for every character.
    digest = F.array(F.sha2(F.concat_ws("|", F.lit(key), F.lower(found)), 256))
    shifted = F.array_join(F.get(F.transform(digest, lambda whole: F.transform(F.split(hidden, ""), lambda x, k: moved_character(whole, x, k))), 0), "")
    return (
        F.when(is_a("email"), F.concat(shifted, F.lit("@"), F.substring_index(found, "@", -1)))
        .when(is_a("secret"), F.concat(head, shifted))
        .when(is_a("date"), date)
        .when(is_a("address"), address)
        .when(is_a("social"), social)
        .when(is_a("phone"), phone)
        .otherwise(card)
    )


def pseudonymize(docs: DataFrame, key: str, text_column: str = "text", count_column: str | None = None) -> DataFrame:
    """The table with personal data in the text replaced by pseudonyms, and if named, a column with their number.

    Card numbers with a right check digit, phone and social security numbers, IPv4 addresses and dates that exist are
    permuted within their format: equal values get equal pseudonyms in all documents, different ones different
    pseudonyms, and who has the key can undo it. Mailbox names (the domain stays), passwords, tokens and access keys
    keep their shape as well, but can't be recovered. What only looks like a value, such as a card number with a wrong
    check digit, stays, as does all other text. Null texts stay null, with a count of 0. Every row is kept.
    """
    text, matches = F.col(text_column), "matches"
    while matches in map(str.lower, docs.columns):
        matches += "_"
    # A column of its own, so that texts are searched once for all uses of the matches.
    found = docs.withColumn(matches, F.regexp_extract_all(text, F.lit(ANY), 0))
    found = found.withColumn(matches, F.transform(matches, lambda x: F.struct(x.alias("old"), pseudonym(x, key).alias("value"))))
    new = F.when(F.size(matches) > 0, _filled(text, ANY, F.col(matches)["value"])).otherwise(text)
    count = {count_column: F.coalesce(F.size(F.filter(matches, lambda x: x["old"] != x["value"])), F.lit(0))} if count_column else {}
    return found.withColumns({text_column: new} | count).drop(matches)
