"""Replace PII with format-preserving pseudonyms using only built-in Spark functions.

Each value that passes format validation is encoded as an array of symbols, permuted by a keyed Feistel
network, and rendered in its original format with recomputed check digits. Pseudonyms are therefore valid
values, and the mapping is one-to-one and consistent across documents, without a lookup table or a shuffle.
Anyone with the key can reverse it.
"""

from calendar import monthrange
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.expressions import let
from tillcast.operators.reshape import alias_columns

_FEISTEL_ROUNDS = 10
# The years 1900 to 2099 have exactly 17 * 4297 days, so pairs of symbols map one-to-one to dates.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
# Dates in a non-leap year whose day cannot be parsed as a month. The 200 years also have 7 * 7 leap days.
_DAY_FIRST_ONLY_DATES = [
    f"{day}/{month:02}"
    for month in range(1, 13)
    for day in range(13, monthrange(1900, month)[1] + 1)
]
_YEARS, _LEAP_RADIX = 200, 7
# A valid SSN has an area from 1 to 899, excluding 666, and a nonzero group and serial.
_UNUSED_AREA, _SSN_RADICES = 666, (898, 99, 9999)


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation of mixed-radix symbol arrays. Each ``tweak`` selects an independent permutation."""

    key: str
    tweak: str = ""
    inverse: bool = False

    def __call__(self, symbols: Column, radices: Column) -> Column:
        """Alternately shift the symbols at even and odd indices by a keyed hash of the other half."""
        rounds, sign = (
            (range(_FEISTEL_ROUNDS)[::-1], -1)
            if self.inverse
            else (range(_FEISTEL_ROUNDS), 1)
        )

        def apply_round(moduli: Column, state: Column, round_number: Column) -> Column:
            other_half = F.filter(state, lambda _, index: index % 2 != round_number % 2)
            hash_inputs = (
                F.lit(self.key),
                F.lit(self.tweak),
                round_number,
                moduli.cast("string"),
                other_half.cast("string"),
            )

            def shift_symbol(digest: Column, symbol: Column, index: Column) -> Column:
                shift = sign * F.pmod(F.xxhash64(digest, index), moduli[index])
                return F.when(
                    index % 2 == round_number % 2, F.pmod(symbol + shift, moduli[index])
                ).otherwise(symbol)

            return let(
                F.sha2(F.concat_ws("|", *hash_inputs), 256),
                lambda digest: F.transform(
                    state, lambda symbol, index: shift_symbol(digest, symbol, index)
                ),
            )

        round_numbers = F.lit(list(rounds))
        initial_state = symbols.cast("array<long>")
        return let(
            radices,
            lambda moduli: F.aggregate(
                round_numbers, initial_state, partial(apply_round, moduli)
            ),
        )


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<long>")


def _extract_numbers(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d+"), 0).cast("array<long>")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value`` with ``digits``, preserving all other characters."""
    return F.array_join(
        F.zip_with(
            F.split(value, r"\d"),
            digits,
            lambda prefix, digit: F.concat_ws("", prefix, digit),
        ),
        "",
    )


def _permute_digits(value: Column, cipher: FeistelCipher) -> Column:
    return _replace_digits(
        value,
        cipher(
            _extract_digits(value),
            F.array_repeat(F.lit(10), F.size(_extract_digits(value))),
        ),
    )


def _luhn_remainder(value: Column) -> Column:
    weighted_digits = F.transform(
        F.reverse(_extract_digits(value)),
        lambda digit, index: F.when(index % 2 == 0, digit)
        .when(digit < 5, 2 * digit)
        .otherwise(2 * digit - 9),
    )
    return (
        F.aggregate(
            weighted_digits, F.lit(0).cast("long"), lambda total, digit: total + digit
        )
        % 10
    )


def _permute_card(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""
    body = F.concat(
        F.left(value, F.lit(1)),
        _permute_digits(F.substring(value, 2, F.length(value) - 2), cipher),
    )
    card_number = let(
        body,
        lambda payload: F.concat(
            payload, F.pmod(-_luhn_remainder(F.concat(payload, F.lit("0"))), F.lit(10))
        ),
    )
    return F.when(_luhn_remainder(value) == 0, card_number)


def _permute_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IBAN, preserving the country code and all letters and recomputing the two check digits."""

    def mod97(*parts: Column) -> Column:
        characters = F.regexp_extract_all(F.concat(*parts), F.lit(r"\w"), 0)
        numbers = F.transform(
            characters, lambda character: F.conv(character, 36, 10).cast("int")
        )
        return F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )

    def format_iban(account: Column) -> Column:
        return F.format_string(
            "%s%02d%s", country, 98 - mod97(account, country, F.lit("00")), account
        )

    country = F.left(value, F.lit(2))
    original_account = F.substr(value, F.lit(5))
    is_valid = mod97(original_account, F.left(value, F.lit(4))) == 1
    return F.when(is_valid, let(_permute_digits(original_account, cipher), format_iban))


def _permute_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a phone number, preserving a delimited country code or, failing that, the first digit after ``+``."""
    country_code = F.regexp_extract(value, r"^\+(?:\d{1,3}(?!\d)|\d)", 0)
    number = _permute_digits(F.substr(value, F.length(country_code) + 1), cipher)
    return F.when(
        F.size(_extract_digits(value)).between(8, 15), F.concat(country_code, number)
    )


def _permute_ssn(value: Column, cipher: FeistelCipher) -> Column:
    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] + 1 >= _UNUSED_AREA).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    area, group, serial = (_extract_numbers(value)[index] for index in range(3))
    symbols = F.array(
        area - 1 - (area > _UNUSED_AREA).cast("int"), group - 1, serial - 1
    )
    is_valid = (
        area.between(1, 899) & (area != _UNUSED_AREA) & (group > 0) & (serial > 0)
    )
    return F.when(is_valid, let(cipher(symbols, F.lit(list(_SSN_RADICES))), format_ssn))


def _permute_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving each octet's digit count (0-9, 10-99 or 100-255)."""
    octets = _extract_numbers(value)
    lower_bounds = F.transform(
        octets, lambda octet: F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = F.transform(
        octets,
        lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
    )
    permuted = cipher(
        F.zip_with(octets, lower_bounds, lambda octet, low: octet - low), radices
    )
    address = F.array_join(
        F.zip_with(
            permuted, lower_bounds, lambda symbol, low: (symbol + low).cast("string")
        ),
        ".",
    )
    return F.when((F.array_max(octets) <= 255) & ~value.rlike(r"\b0\d"), address)


def _permute_date(layout: str, value: Column, cipher: FeistelCipher) -> Column:
    high_radix, low_radix = _DAY_RADICES

    def permute_and_format(day_offset: Column) -> Column:
        permuted = cipher(
            F.array(F.floor(day_offset / low_radix), day_offset % low_radix),
            F.lit(list(_DAY_RADICES)),
        )
        new_offset = let(
            permuted, lambda symbols: (symbols[0] * low_radix + symbols[1]).cast("int")
        )
        return F.when(
            day_offset.between(0, high_radix * low_radix - 1),
            F.date_format(F.date_add(F.lit(_FIRST_DAY), new_offset), layout),
        )

    year, month, day = (
        F.substring(value, layout.index(field) + 1, len(field))
        for field in ("yyyy", "MM", "dd")
    )
    return let(
        F.datediff(
            F.concat_ws("-", year, month, day).try_cast("date"), F.lit(_FIRST_DAY)
        ),
        permute_and_format,
    )


def _permute_slashed_date(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a slash-separated date, parsing it as month-first where possible.

    Unambiguous day-first dates map only to unambiguous day-first dates, so their pseudonyms never collide with
    month-first ones. They are therefore consistent across occurrences, but not with the same date in other formats.
    """
    day_first_dates = F.split(F.lit(" ".join(_DAY_FIRST_ONLY_DATES)), " ")
    year_offset = _extract_numbers(value)[2] - _FIRST_DAY.year
    date_index = F.array_position(day_first_dates, F.left(value, F.lit(5))) - 1
    leap_index = F.floor(year_offset / 4) - 1
    regular_day = let(
        cipher(
            F.array(date_index, year_offset),
            F.lit([len(_DAY_FIRST_ONLY_DATES), _YEARS]),
        ),
        lambda permuted: F.format_string(
            "%s/%d",
            F.get(day_first_dates, permuted[0].cast("int")),
            _FIRST_DAY.year + permuted[1],
        ),
    )
    leap_day = let(
        cipher(
            F.array(F.floor(leap_index / _LEAP_RADIX), leap_index % _LEAP_RADIX),
            F.lit([_LEAP_RADIX] * 2),
        ),
        lambda permuted: F.format_string(
            "29/02/%d",
            _FIRST_DAY.year + 4 * (permuted[0] * _LEAP_RADIX + permuted[1] + 1),
        ),
    )
    is_leap_day = value.startswith("29/02") & (year_offset % 4 == 0) & (leap_index >= 0)
    day_first_pseudonym = F.when(date_index >= 0, regular_day).when(
        is_leap_day, leap_day
    )
    return F.coalesce(
        _permute_date("MM/dd/yyyy", value, cipher),
        F.when(year_offset.between(0, _YEARS - 1), day_first_pseudonym),
    )


def _permute_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the letters and digits in the local part, preserving case, other characters and the domain."""

    def map_char_class(
        code: Column, digit: int, upper: int, lower: int, default: Column | int
    ) -> Column:
        in_class = [
            code.between(ord(first), ord(last)) for first, last in ("09", "AZ", "az")
        ]
        return (
            F.when(in_class[0], digit)
            .when(in_class[1], upper)
            .when(in_class[2], lower)
            .otherwise(default)
        )

    codes = F.transform(
        F.split(F.substring_index(value, "@", 1), ""),
        lambda character: F.ascii(character),
    )
    lower_bounds = F.transform(
        codes, lambda code: map_char_class(code, ord("0"), ord("A"), ord("a"), code)
    )
    radices = F.transform(codes, lambda code: map_char_class(code, 10, 26, 26, 1))
    permuted = cipher(
        F.zip_with(codes, lower_bounds, lambda code, low: code - low), radices
    )
    local_part = F.array_join(
        F.zip_with(permuted, lower_bounds, lambda symbol, low: F.char(symbol + low)), ""
    )
    return F.concat_ws("@", local_part, F.substring_index(value, "@", -1))


# (kind, regex, function returning the pseudonym or null if the value is invalid). Earlier patterns take precedence.
_PII_FORMATS: tuple[tuple[str, str, Callable[[Column, FeistelCipher], Column]], ...] = (
    (
        "email",
        r"[A-Za-z0-9][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    (
        "iban",
        r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z]{4})?(?: \d{4}){2,7}(?: \d{1,3})?)",
        _permute_iban,
    ),
    (
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
        _permute_phone,
    ),
    ("phone", r"\+\d{8,15}|\+\d{1,3}(?:[ -]\d{1,4}){1,4}[ -]\d{2,8}", _permute_phone),
    (
        "card",
        r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        _permute_card,
    ),
    ("ssn", r"\d{3}-\d{2}-\d{4}", _permute_ssn),
    ("ipv4", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _permute_ipv4),
    ("date", r"\d{4}-\d{2}-\d{2}", partial(_permute_date, "yyyy-MM-dd")),
    ("date", r"\d{4}/\d{2}/\d{2}(?!/\d{4})", partial(_permute_date, "yyyy/MM/dd")),
    ("date", r"\d{2}/\d{2}/\d{4}", _permute_slashed_date),
    ("date", r"\d{2}\.\d{2}\.\d{4}", partial(_permute_date, "dd.MM.yyyy")),
)
PII_KINDS = tuple(dict.fromkeys(kind for kind, _, _ in _PII_FORMATS))
# A match must not be adjacent to an ASCII letter or digit, except for a time suffix following a date.
_CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9])(?:{'|'.join(pattern for _, pattern, _ in _PII_FORMATS)})(?:(?![A-Za-z0-9])|(?=T\d\d:))"


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and list the replaced kinds, in order, in ``pii_kinds``.

    Covers email addresses, IBANs, phone, card and social security numbers, IPv4 addresses and dates from
    1900 to 2099. Invalid values and surrounding text are left unchanged, and text length is preserved. Null
    text stays null with an empty list. Rows are processed independently, so IDs and duplicates have no effect.

    The key appears in the query plan: treat event logs as secrets, or redact the key with
    ``spark.sql.redaction.string.regex``. Short values have few possible pseudonyms and may map to themselves.
    """
    return _replace_pii(docs, FeistelCipher(key))


def depseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Undo ``pseudonymise`` with the same key."""
    return _replace_pii(docs, FeistelCipher(key, inverse=True))


def _replace_pii(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    if not cipher.key:
        raise ValueError("The key must not be empty")

    def build_replacement(value: Column) -> Column:
        branches = []
        for kind, pattern, permute in _PII_FORMATS:
            fields = {
                "kind": F.lit(kind),
                "new": permute(value, replace(cipher, tweak=kind)),
                "old": value,
            }
            branches.append(
                F.when(
                    value.rlike(f"^(?:{pattern})$"), F.struct(*alias_columns(fields))
                )
            )
        return F.coalesce(*branches)

    def append_replacement(prefix: Column, value: Column) -> Column:
        return F.concat_ws("", prefix, F.coalesce(value["new"], value["old"]))

    text = F.col("text")
    replacements = F.col("pii_kinds")
    candidates = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0)
    ).otherwise(F.array())
    segments = F.zip_with(
        F.split(text, _CANDIDATE_PATTERN), replacements, append_replacement
    )
    return docs.withColumn(
        "pii_kinds", F.transform(candidates, build_replacement)
    ).withColumns(
        {
            "text": F.when(
                F.size(replacements) > 0, F.array_join(segments, "")
            ).otherwise(text),
            "pii_kinds": F.filter(replacements, lambda value: value["new"].isNotNull())[
                "kind"
            ],
        }
    )
