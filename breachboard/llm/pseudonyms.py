"""Replacing personal data and credentials in texts by pseudonyms.

A pseudonym has the format of the value it stands for: a card number is again
a valid card number, a date a date. It comes from a keyed permutation (a
Feistel network), so equal values get equal pseudonyms in all documents, and
different values different ones. Only SQL functions are used, and nothing is
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Dates are permuted within spans of 120 years, which have 90 * 487 days.
SPAN_START, SPAN_DAYS = "1920-01-01", (90, 487)

#: Phone numbers as written in North America, with a country code, and with a
#: leading zero or in pairs as in France, Germany and Spain.
PHONES = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w|-\d)",
    r"\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ ./-]?\d){6,12}(?!\w|[./-]\d)",
    r"(?:0[1-9][ .-]\d\d|[6-9]\d\d)(?:[ .-]\d\d){3}(?!\w|[./-]\d)",
    r"(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}[ /-])(?:\d{5,9}|\d{3}[ -]\d{3,5}|\d{4}[ -]\d{3,5}(?![ -]\d{4}))"
    r"(?!\w|[./-]\d)",
)
#: Values of credentials: up to the closing quote, or else to white space.
SECRETS = (
    r"\"[^\"\r\n\x{85}\x{2028}\x{2029}]{8,}+\"",
    r"'[^'\r\n\x{85}\x{2028}\x{2029}]{8,}+'",
    r"[\"'][^\s\x{85}\p{Z}\"']{8,}+",
    r"(?![\"'])[^\s\x{85}\p{Z}]{8,}+",
)
_LETTER = r"[\w\p{L}\p{M}]"
#: Words before a credential, in the languages of the texts.
SECRET_WORDS = "password|passwd|passwort|kennwort|contrase[nñ]a|secret|token|key"
#: Signs of European account numbers (IBAN) after the check digits, by country.
ACCOUNT_SIGNS = {
    "NO": 11, "BE": 12, "DK": 14, "FI": 14, "NL": 14, "AT": 16, "LU": 16, "LT": 16, "EE": 16, "HR": 17, "CH": 17,
    "LV": 17, "LI": 17, "DE": 18, "IE": 18, "GB": 18, "BG": 18, "ES": 20, "SE": 20, "SK": 20, "CZ": 20, "RO": 20,
    "PT": 21, "IS": 22, "FR": 23, "IT": 23, "GR": 23, "MC": 23, "PL": 24, "HU": 24, "CY": 24, "MT": 27,
}
_ACCOUNTS = "|".join(rf"{country}\d\d(?: ?[0-9A-Z]){{{n}}}" for country, n in ACCOUNT_SIGNS.items())
_HEX = "[0-9A-Fa-f]{1,4}"
#: What is looked for. A word or number that goes on beyond a value is no match.
WORD_PATTERNS = {
    "email": r"(?<![.%+-])[\w\p{L}\p{M}.%+-]++@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++){1,8}",
    "access_key": r"(?:AKIA[0-9A-Z]{16}|gh[oprsu]_[0-9A-Za-z]{36,}+)(?!\w)",
    "bearer": r"(?i:bearer) [\w.~+/=-]{16,}+",
    "account": rf"(?:{_ACCOUNTS})(?!\w)",
    "ip_address_6": rf"(?=[A-Fa-f:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:])",
    "credential": rf"(?:(?i:mot de passe)|{_LETTER}++(?= ?[=:])(?<=(?i:{SECRET_WORDS})\w{{0,16}}))"
    rf" ?[=:] ?(?:{'|'.join(SECRETS)})",
}
NUMBER_PATTERNS = {
    "ip_address": r"(?<!\.)\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\w|\.\d)",
    "date": r"(?<![./-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d?\.\d\d?\.\d{4})(?!\w|[./-]\d)",
    "national_id": r"(?<!-)\d{3}-\d\d-\d{4}(?!\w|-\d)",
    "phone": rf"(?<![.+-])(?:{'|'.join(PHONES)})",
}
CARD = r"\d(?:[ -]?\d){12,18}"
PATTERNS = NUMBER_PATTERNS | {"card": CARD} | WORD_PATTERNS
#: From each number on, what a card could cover, and what follows that.
CARD_ROOM = rf"(?<![\w.]|(?<!\d)-)(?=({CARD}(?:[ -]?\w)?))"
#: Unbroken digits, or groups with equal signs between, as printed on cards.
CARD_LAYOUT = r"^\d{4,}(?:([ -])\d+(?:\1\d+)*)?$"
#: Any of them but cards. What comes first rules out most places of a text at once.
ANYWHERE = (
    rf"(?<!\w)(?:(?=[\d(+])(?:{'|'.join(NUMBER_PATTERNS.values())})"
    rf"|(?=[\w\p{{L}}.%+-])(?:{'|'.join(WORD_PATTERNS.values())}))"
)
#: The part of a value that is permuted, between two that stay.
PARTS = {
    "email": r"^()([^@]+)(@.*)$",
    "access_key": r"^(AKIA|gh._)(.*)()$",
    "bearer": r"^(\w+ )(.*)()$",
    "ip_address_6": r"^()(.*)()$",
    "credential": r"^((?:(?i:mot de passe)|[\w\p{L}\p{M}]+) ?[=:] ?[\"']?)(.*)()$",
    "national_id": r"^(\d)(.*)()$",
    "phone": r"^((?:\+\d{1,3}[ .-]?)?\(?\d)(.*)()$",
    "card": r"^(\d)(.*)(\d)$",
}
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy", "d.M.yyyy")
#: Signs that are permuted, each kind within itself. The last kind has accents.
_LETTERS = "[0-9A-Za-zÀ-ÿ]"


def replace_personal_data(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in place of personal data and credentials.

    Replaced are e-mail addresses (what stands before the @), phone numbers,
    payment card and European account numbers (IBAN) with right check digits,
    IP addresses, dates that exist, national ids like 123-45-6789, access keys,
    bearer tokens and credentials after a word such as ``password=``. Letters of
    other scripts within a value stay. Other numbers stay, also nine digits in
    threes without a country code, which are mostly amounts.

    ``key`` decides the pseudonyms; keep it secret, and keep it to link
    documents of several runs. NULL and empty texts stay as they are, and so do
    all other columns. A pseudonym equals its value only by chance, which
    for dates is one in 43,830.
    """
    text = F.col(text_column)

    def replace(pattern: Column) -> Column:
        return _let(
            F.regexp_extract_all(text, pattern, F.lit(0)),
            lambda found: F.when(F.size(found) == 0, text).otherwise(
                F.array_join(
                    F.zip_with(
                        F.split(text, pattern, -1),
                        F.transform(found, lambda value: pseudonym(value, key)),
                        lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))),
                    ),
                    "",
                )
            ),
        )

    return docs.withColumn(text_column, _let(_values_pattern(text), replace))


def personal_data_kinds(text: Column) -> Column:
    """The kinds of values in a text that the patterns match, with repeats."""
    values = _let(_values_pattern(text), lambda p: F.regexp_extract_all(text, p, F.lit(0)))
    return F.transform(values, _kind)


def _values_pattern(text: Column) -> Column:
    """A pattern for all values in a text, with its valid card numbers as they are."""
    return _let(
        _cards(text),
        lambda cards: F.when(
            F.size(cards) > 0,
            F.concat(F.lit(rf"{ANYWHERE}|(?<![\w.])(?:"), F.array_join(cards, "|"), F.lit(r")(?!\w)")),
        ).otherwise(F.lit(ANYWHERE)),
    )


def _cards(text: Column) -> Column:
    """The card numbers with a right check digit in a text, longest first.

    Other numbers may stand beside a card, so all ends of numbers are tried. What isn't
    written like a card only counts if no further number follows.
    """

    def valid(room: Column) -> Column:
        ends = (F.regexp_extract(room, rf"^(\d(?:[ -]?\d){{{n}}})(?!\w)", 1) for n in range(18, 11, -1))
        return F.filter(
            F.array(*ends),
            lambda card: (card != "")
            & (F.rlike(card, F.lit(CARD_LAYOUT)) | (card == room))
            & (check_sum(card) % 10 == 0),
        )

    rooms = F.regexp_extract_all(text, F.lit(CARD_ROOM), F.lit(1))
    found = F.array_distinct(F.flatten(F.transform(rooms, valid)))
    longest_first = F.array_sort(found, lambda a, b: F.length(b) - F.length(a))
    return F.when(F.rlike(text, F.lit(CARD)), longest_first).otherwise(F.array().cast("array<string>"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value, or the value if it isn't valid."""
    return _let(
        _kind(value),
        lambda kind: F.when(kind == "ip_address", _new_address(value, key))
        .when(kind == "date", _new_date(value, key))
        .when(kind == "account", _new_account(value, key))
        .otherwise(_new_signs(value, kind, key)),
    )


def _kind(value: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(F.rlike(value, F.lit(f"^(?:{pattern})$")), F.lit(name)).otherwise(kind)
    return kind


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def permute(symbols: Column, sizes: Column, key: str) -> Column:
    """A keyed permutation of arrays of numbers, each below its own size.

    In each round of the Feistel network, every second number is shifted by an
    amount that depends on the key and on all the others.
    """

    def all_rounds(sizes: Column) -> Column:
        def one_round(state: Column, turn: Column) -> Column:
            rest = F.filter(state, lambda _, k: k % 2 != turn % 2)
            secret = F.sha2(F.concat_ws(",", F.lit(key), turn, rest.cast("array<string>")), 256)
            return _let(
                secret,
                lambda digest: F.transform(
                    state,
                    lambda n, k: F.when(
                        k % 2 == turn % 2,
                        F.pmod(n + F.pmod(F.xxhash64(digest, k), F.get(sizes, k)), F.get(sizes, k)),
                    ).otherwise(n),
                ),
            )

        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), symbols, one_round)

    return _let(sizes, all_rounds)


def _new_address(value: Column, key: str) -> Column:
    numbers = F.split(value, r"\.").cast("array<bigint>")
    sizes = F.array_repeat(F.lit(256).cast("bigint"), 4)
    new = F.array_join(permute(numbers, sizes, key).cast("array<string>"), ".")
    return F.when(F.forall(numbers, lambda n: n < 256), new).otherwise(value)


def account_rest(number: Column) -> Column:
    """The rest of an account number by 97, its letters read as 10 to 35."""
    codes = F.transform(F.split(F.regexp_replace(number, " ", ""), ""), F.ascii)
    return F.aggregate(
        codes, F.lit(0), lambda rest, c: F.when(c < 58, 10 * rest + c - 48).otherwise(100 * rest + c - 55) % 97
    )


def _new_account(value: Column, key: str) -> Column:
    """Permute what follows the check digits of a valid number, and renew those."""
    country, body = value.substr(1, 2), F.substring(value, 5, 2**31 - 1)

    def renewed(new: Column) -> Column:
        check = 98 - account_rest(F.concat(new, country, F.lit("00")))
        return F.concat(country, F.lpad(check.cast("string"), 2, "0"), new)

    valid = account_rest(F.concat(body, value.substr(1, 4))) == 1
    return F.when(valid, _let(_permuted_text(body, key), renewed)).otherwise(value)


def _new_date(value: Column, key: str) -> Column:
    many, few = SPAN_DAYS[1], SPAN_DAYS[0]
    start = F.lit(SPAN_START).cast("date")
    new = value
    for form in reversed(DATE_FORMATS):
        day = F.to_date(F.try_to_timestamp(value, F.lit(form)))
        since = F.datediff(day, start).cast("bigint")
        within = F.pmod(since, F.lit(many * few))
        numbers = F.array(F.floor(within / many), within % many)
        sizes = F.array(F.lit(few).cast("bigint"), F.lit(many).cast("bigint"))
        moved = _let(permute(numbers, sizes, key), lambda n: F.get(n, 0) * many + F.get(n, 1))
        changed = F.date_format(F.date_add(start, (since - within + moved).cast("int")), form)
        new = F.when(day.isNotNull(), changed).otherwise(new)
    return new


def _new_signs(value: Column, kind: Column, key: str) -> Column:
    """Permute letters and digits, each within its own kind."""

    def part(group: int) -> Column:
        found = F.lit("")
        for name, pattern in PARTS.items():
            found = F.when(kind == name, F.regexp_extract(value, pattern, group)).otherwise(found)
        return found

    def changed(parts: Column) -> Column:
        head, body, tail = (parts[k] for k in ("head", "body", "tail"))
        new = F.concat(head, _let(body, lambda b: _permuted_text(b, key)))
        check = _let(
            F.concat(new, F.lit("0")), lambda n: F.pmod(-check_sum(n), F.lit(10)).cast("string")
        )
        return (
            F.when(kind != "card", F.concat(new, tail))
            .when(check_sum(value) % 10 == 0, F.concat(new, check))
            .otherwise(value)
        )

    return _let(
        F.struct(part(1).alias("head"), part(2).alias("body"), part(3).alias("tail")), changed
    )


def _permuted_text(body: Column, key: str) -> Column:
    """``body`` with permuted letters and digits; other signs keep their places."""

    def first(code: Column) -> Column:
        return F.when(code < 58, 48).when(code < 91, 65).when(code < 192, 97).otherwise(192)

    def write(found: Column) -> Column:
        codes = found["codes"]
        sizes = F.transform(
            codes, lambda c: F.when(c < 58, 10).when(c < 192, found["letters"]).otherwise(64).cast("bigint")
        )
        numbers = F.transform(codes, lambda c: (c - first(c)).cast("bigint"))
        new = F.zip_with(permute(numbers, sizes, key), codes, lambda n, c: F.char(n + first(c)))
        gaps = F.split(body, _LETTERS, -1)
        return F.array_join(
            F.zip_with(gaps, new, lambda gap, sign: F.concat(gap, F.coalesce(sign, F.lit("")))), ""
        )

    def read(signs: Column) -> Column:
        return F.struct(
            F.transform(F.split(signs, ""), F.ascii).alias("codes"),
            F.when(F.rlike(signs, F.lit("^(?:[0-9a-f]+|[0-9A-F]+)$")), 6).otherwise(26).alias("letters"),
        )

    found = _let(F.regexp_replace(body, "[^0-9A-Za-zÀ-ÿ]", ""), read)
    return F.when(F.rlike(body, F.lit(_LETTERS)), _let(found, write)).otherwise(body)


def check_sum(number: Column) -> Column:
    """The sum that is a multiple of ten for valid payment card numbers."""
    digits = F.reverse(F.regexp_replace(number, r"\D", ""))

    def worth(k: Column) -> Column:
        digit = digits.substr(k, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(k % 2 == 0, twice).otherwise(digit)

    return F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, k: total + worth(k)
    )
