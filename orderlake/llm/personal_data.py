"""Replace personal data (PII) with format-preserving pseudonyms, using built-in Spark functions.

A regex finds candidates, each PII type validates its matches, and a keyed Feistel network maps the
valid ones to other valid values: a card number still passes its checksum and a date still exists.
Equal values get equal pseudonyms in every document, regardless of punctuation, without a lookup
table or a shuffle. Distinct values never collide.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.sql_text import anchor_pattern
from orderlake.llm.expressions import (
    split_characters,
    split_on_matches,
    let,
    get_matches,
    replace_matches,
    total,
    with_struct_fields,
)
from orderlake.llm.feistel import Feistel

# Each character of an email address or IBAN is replaced within its alphabet. Others are unchanged.
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
# There are exactly 17 * 4,297 days from 1900 to 2099, so a date is a two-digit mixed-radix number.
FIRST_DAY = "1900-01-01"
DAY_RADICES = (17, 4297)
MONTHS = "January February March April May June July August September October November December"
# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class PiiType:
    """A type of personal data. ``pseudonym`` returns null for a match that fails validation."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Feistel], Column]


def pseudonymize(docs: DataFrame, key: str, inverse: bool = False) -> DataFrame:
    """Pseudonymize the personal data throughout each ``text`` and record the replaced spans.

    ``personal_data`` lists the ``kind``, 0-based ``start`` and ``length`` of each replaced value in
    the original text, and overwrites any column of that name. Matches that fail checksum, range or
    date validation are unchanged, as is all other text. When matches overlap, the first takes
    precedence even if it is invalid. Null text stays null, with no spans. Rows are processed
    independently, so null and duplicate ids have no effect. Empty input gives an empty result.

    ``inverse`` restores the original values, with email addresses lowercased and IPv6 addresses
    lowercased and compressed. Values derived from the key appear in the query plan, so protect
    event logs as carefully as the key itself.
    """
    cipher = Feistel(key, inverse)
    text = F.col("text")

    def pseudonymize_match(value: Column) -> Column:
        def try_pii_type(pii_type: PiiType) -> Column:
            def tag_with_type(pseudonym: Column) -> Column:
                outcome = F.struct(
                    F.lit(pii_type.name).alias("kind"), pseudonym.alias("new")
                )
                return F.when(pseudonym.isNotNull(), outcome)

            is_match = value.rlike(anchor_pattern(pii_type.pattern))
            return F.when(
                is_match, let(pii_type.pseudonym(value, cipher), tag_with_type)
            )

        return F.coalesce(*map(try_pii_type, PII_TYPES))

    def apply_replacements(segments: Column, outcomes: Column) -> Column:
        values = F.zip_with(
            outcomes,
            segments["values"],
            lambda outcome, original: F.coalesce(outcome["new"], original),
        )
        spans = F.array_compact(
            F.zip_with(outcomes, get_matches(segments), _build_span)
        )
        return F.struct(
            replace_matches(segments, values).alias("text"),
            spans.alias("personal_data"),
        )

    def pseudonymize_segments(segments: Column) -> Column:
        return let(
            F.transform(segments["values"], pseudonymize_match),
            partial(apply_replacements, segments),
        )

    return with_struct_fields(
        docs, let(split_on_matches(text, _CANDIDATE_PATTERN), pseudonymize_segments)
    )


def _build_span(outcome: Column, match: Column) -> Column:
    kind = outcome["kind"].alias("kind")
    start = match["start"].alias("start")
    length = F.length(match["value"]).alias("length")
    return F.when(outcome.isNotNull(), F.struct(kind, start, length))


def _pseudonymize_email(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize an email address, preserving the top-level domain."""
    address = F.lower(value)
    without_tld = F.regexp_replace(address, r"\.[^.]+\z", "")
    tld = F.substring_index(address, ".", -1)
    return F.concat_ws(".", _permute_letters(without_tld, cipher, "email"), tld)


def _pseudonymize_iban(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    compact = F.replace(value, F.lit(" "))
    country, check_digits, account = (
        F.substring(compact, *span) for span in ((1, 2), (3, 2), (5, 40))
    )

    def format_iban(new_account: Column) -> Column:
        new_check_digits = F.lpad(
            98 - _modulo_97(F.concat(new_account, country, F.lit("00"))), 2, "0"
        )
        return _replace_symbols(
            value,
            "[A-Z0-9]",
            split_characters(F.concat(country, new_check_digits, new_account)),
        )

    is_valid = _modulo_97(F.concat(account, country, check_digits)) == 1
    return F.when(is_valid, let(_permute_letters(account, cipher, "iban"), format_iban))


def _pseudonymize_card(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize a card number, keeping the two-digit network prefix and recomputing the Luhn digit."""

    def append_check_digit(payload: Column) -> Column:
        return F.array_append(
            payload, F.pmod(-_luhn_sum(F.array_append(payload, 0)), 10).cast("int")
        )

    def permute_card(digits: Column) -> Column:
        middle = _permute_digits(F.slice(digits, 3, F.size(digits) - 3), cipher, "card")
        new_digits = let(F.concat(F.slice(digits, 1, 2), middle), append_check_digit)
        return F.when(
            _luhn_sum(digits) % 10 == 0, _replace_symbols(value, r"\d", new_digits)
        )

    return let(_extract_numbers(value, r"\d"), permute_card)


def _pseudonymize_phone(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize the last ten digits, so a number maps consistently with or without its country code."""

    def permute_phone(digits: Column) -> Column:
        prefix_length = F.greatest(
            F.size(digits) - 10, value.startswith("+").cast("int")
        )
        national = _permute_digits(
            F.slice(digits, prefix_length + 1, 10), cipher, "phone"
        )
        pseudonym = _replace_symbols(
            value, r"\d", F.concat(F.slice(digits, 1, prefix_length), national)
        )
        return F.when(F.size(digits).between(8, 15), pseudonym)

    return let(_extract_numbers(value, r"\d"), permute_phone)


def _pseudonymize_ssn(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize an SSN. Valid areas are 001 to 899 except 666; group and serial are nonzero."""

    def format_ssn(permuted: Column) -> Column:
        area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, permuted[1] + 1, permuted[2] + 1)

    def permute_ssn(parts: Column) -> Column:
        area, group, serial = parts[0], parts[1], parts[2]
        is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
        symbols = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
        return F.when(
            is_valid,
            let(cipher.permute(symbols, F.lit([898, 99, 9999]), "ssn"), format_ssn),
        )

    return let(_extract_numbers(value, r"\d+"), permute_ssn)


def _pseudonymize_ipv4(value: Column, cipher: Feistel) -> Column:
    octets = _extract_numbers(value, r"\d+")
    new_octets = cipher.permute(octets, F.lit([256] * 4), "ip").cast("array<string>")
    return F.when(F.array_max(octets) < 256, F.array_join(new_octets, "."))


def _pseudonymize_ipv6(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize an IPv6 address, expanding ``::`` and preserving the first (registry) group."""

    def parse_groups(side: int) -> Column:
        half = F.coalesce(F.get(F.split(value, "::"), side), F.lit(""))
        hex_groups = F.regexp_extract_all(half, F.lit(r"\w+"), 0)
        return F.transform(hex_groups, lambda group: F.conv(group, 16, 10).cast("int"))

    head, tail = parse_groups(0), parse_groups(1)
    n_omitted = 8 - F.size(head) - F.size(tail)
    expanded = F.concat(head, F.array_repeat(F.lit(0), n_omitted), tail)
    permuted = cipher.permute(F.slice(expanded, 2, 7), F.lit([1 << 16] * 7), "ipv6")
    new_groups = F.transform(
        F.concat(F.slice(head, 1, 1), permuted), lambda group: F.lower(F.hex(group))
    )
    compressed = F.regexp_replace(
        F.array_join(new_groups, ":"), r"\A(.*?)(?::0){2,}:", "$1::"
    )
    return F.when(n_omitted >= value.contains("::").cast("int"), compressed)


def _pseudonymize_date(value: Column, cipher: Feistel) -> Column:
    """Map a valid date from 1900 to 2099 to another, using the first format that parses the input."""
    first_day, (high_radix, low_radix) = F.lit(FIRST_DAY).cast("date"), DAY_RADICES

    def permute_date(parsed_dates: Column) -> Column:
        day_offset = F.datediff(F.get(F.array_compact(parsed_dates), 0), first_day)
        symbols = F.array(F.floor(day_offset / low_radix), day_offset % low_radix)

        def format_date(permuted: Column) -> Column:
            day = F.date_add(first_day, permuted[0] * low_radix + permuted[1])
            formats = enumerate(DATE_FORMATS)
            return F.coalesce(
                *(
                    F.when(parsed_dates[i].isNotNull(), fmt.write(day))
                    for i, fmt in formats
                )
            )

        permuted = cipher.permute(symbols, F.lit(list(DAY_RADICES)), "date")
        return F.when(
            day_offset.between(0, high_radix * low_radix - 1),
            let(permuted, format_date),
        )

    return let(F.array(*(fmt.read(value) for fmt in DATE_FORMATS)), permute_date)


class DateFormat:
    """A date format defined by a sequence of fields and literal separators."""

    _FIELDS = {
        "yyyy": r"\d{4}",
        "MM": r"\d\d?",
        "MMMM": MONTHS.replace(" ", "|"),
        "dd": r"\d\d?",
        "d": r"\d\d?",
    }

    def __init__(self, *parts: str):
        self._parts = parts
        self.pattern = "".join(
            f"({self._FIELDS[part]})" if part in self._FIELDS else rf"\Q{part}\E"
            for part in parts
        )

    def read(self, value: Column) -> Column:
        """Parse ``value`` as a date in this format, returning null if it is invalid."""
        fields = [part for part in self._parts if part in self._FIELDS]
        extracted = {
            field[0]: F.regexp_extract(value, anchor_pattern(self.pattern), group)
            for group, field in enumerate(fields, 1)
        }
        if "MMMM" in fields:
            extracted["M"] = F.array_position(F.lit(MONTHS.split()), extracted["M"])
        return F.concat_ws(
            "-", extracted["y"], extracted["M"], extracted["d"]
        ).try_cast("date")

    def write(self, day: Column) -> Column:
        """Render a date as a string in this format."""
        fields = {
            "yyyy": F.year(day),
            "MM": F.lpad(F.month(day), 2, "0"),
            "MMMM": F.element_at(F.lit(MONTHS.split()), F.month(day)),
            "dd": F.lpad(F.day(day), 2, "0"),
            "d": F.day(day),
        }
        return F.concat(*(F.lit(fields.get(part, part)) for part in self._parts))


def _extract_numbers(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _replace_symbols(value: Column, pattern: str, symbols: Column) -> Column:
    """Replace the matches of ``pattern`` in ``value`` with ``symbols``, preserving punctuation."""
    return let(
        split_on_matches(value, pattern),
        lambda segments: replace_matches(segments, symbols),
    )


def _permute_digits(digits: Column, cipher: Feistel, tweak: str) -> Column:
    return cipher.permute(digits, F.array_repeat(F.lit(10), F.size(digits)), tweak)


def _permute_letters(text: Column, cipher: Feistel, tweak: str) -> Column:
    def encode_letter(letter: Column) -> Column:
        matching_alphabets = F.filter(
            F.lit(list(ALPHABETS)), lambda alphabet: alphabet.contains(letter)
        )
        alphabet = F.coalesce(F.get(matching_alphabets, 0), letter)
        index = F.position(letter, alphabet) - 1
        return F.struct(alphabet.alias("alphabet"), index.alias("place"))

    def permute_and_decode(letters: Column) -> Column:
        radices = F.transform(letters["alphabet"], lambda alphabet: F.length(alphabet))
        indices = cipher.permute(letters["place"], radices, tweak)
        new_letters = F.zip_with(
            letters["alphabet"],
            indices,
            lambda alphabet, i: F.substring(alphabet, i + 1, 1),
        )
        return F.array_join(new_letters, "")

    return let(F.transform(split_characters(text), encode_letter), permute_and_decode)


def _luhn_sum(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])

    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        return F.when(index_from_right % 2 == 1, doubled[digit]).otherwise(digit)

    return total(F.transform(F.reverse(digits), weight_digit))


def _modulo_97(text: Column) -> Column:
    """Return ``text`` as a number modulo 97, with the letters A to Z replaced by 10 to 35."""
    values = F.transform(split_characters(text), lambda letter: F.conv(letter, 36, 10))
    return F.aggregate(
        values, F.lit(0), lambda acc, x: F.concat(acc, x).cast("int") % 97
    )


DATE_FORMATS = (
    DateFormat("yyyy", "-", "MM", "-", "dd"),
    DateFormat("yyyy", "/", "MM", "/", "dd"),
    DateFormat("dd", ".", "MM", ".", "yyyy"),
    DateFormat("MM", "/", "dd", "/", "yyyy"),
    DateFormat("dd", "/", "MM", "/", "yyyy"),
    DateFormat("MMMM", " ", "d", ", ", "yyyy"),
    DateFormat("d", " ", "MMMM", " ", "yyyy"),
)
# Match each country's exact IBAN length, so that a following word cannot break the checksum.
_REGISTERED_IBAN_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
# A grouped card number cannot start with a year, and a code followed by a card number is not an IBAN.
_CARD_PATTERN = (
    r"\d{13,19}|(?!19|20)(?:\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})"
)
_OTHER_IBAN_PATTERN = rf"[A-Z]{{2}}\d\d(?! (?:{_CARD_PATTERN})(?! ?\d))(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
_HEX_GROUP_PATTERN = "(?::[0-9A-Fa-f]{1,4})"
_PUBLIC_IPV6_PATTERN = f"[23][0-9A-Fa-f]{{3}}(?:{_HEX_GROUP_PATTERN}{{7}}|{_HEX_GROUP_PATTERN}{{0,5}}:{_HEX_GROUP_PATTERN}{{1,6}})"
_NORTH_AMERICAN_PHONE_PATTERN = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
)
_INTERNATIONAL_PHONE_PATTERN = r"\+\d(?:\)?[ .-]?\(?\d){7,14}"
# Prefer a phone match that does not consume part of a following IP address or date.
_PHONE_PATTERN = rf"{_NORTH_AMERICAN_PHONE_PATTERN}|{_INTERNATIONAL_PHONE_PATTERN}(?![./-]\d)|{_INTERNATIONAL_PHONE_PATTERN}"
PII_TYPES = (
    PiiType(
        "email",
        r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
    ),
    PiiType(
        "iban",
        rf"(?=[A-Z]{{2}}\d)(?:{_REGISTERED_IBAN_PATTERN}|{_OTHER_IBAN_PATTERN})",
        _pseudonymize_iban,
    ),
    PiiType("card", _CARD_PATTERN, _pseudonymize_card),
    PiiType(
        "ip_address", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ipv4
    ),
    PiiType("ip_address", _PUBLIC_IPV6_PATTERN, _pseudonymize_ipv6),
    PiiType("social_security", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiType("date", "|".join(fmt.pattern for fmt in DATE_FORMATS), _pseudonymize_date),
    PiiType("phone", _PHONE_PATTERN, _pseudonymize_phone),
)
# A candidate must not be part of a longer ASCII word or number, but a time may follow a date.
_CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9])(?:{'|'.join(pii_type.pattern for pii_type in PII_TYPES)})(?=T\d\d:|[^A-Za-z0-9]|\z)"
