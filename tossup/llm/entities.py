"""PII detection patterns and format-preserving surrogate generators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tossup.llm import credentials
from tossup.llm.expressions import case_when, is_full_match, let, extract_matches
from tossup.llm.name_lists import (
    GENDER_ENDINGS,
    GIVEN_NAMES,
    HAN_GIVEN,
    HAN_SURNAMES,
    HAN_TITLES,
    INFLECTION_ENDINGS,
)

# Classes of interchangeable characters: digits, and each alphabet's vowels and consonants.
_ALPHABETS = (
    ("[0-9]", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghjklmnprstvwz"),
    ("[аеёиоуыэюя]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхчш"),
    ("[αάεέηήιίοόυύωώ]", "αεηιουω"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
)
# Code point ranges for scripts without vowel and consonant classes.
_SCRIPT_RANGES = {
    "Arabic": (0x0627, 0x063A),
    "Devanagari": (0x0915, 0x0939),
    "Han": (0x4E00, 0x4FFF),
    "Hangul": (0xAC00, 0xADFF),
    "Hebrew": (0x05D0, 0x05EA),
    "Hiragana": (0x3041, 0x3093),
    "Katakana": (0x30A1, 0x30F3),
}
_ALL_CLASSES = (
    *_ALPHABETS,
    *(
        (rf"\p{{Is{script}}}", "".join(map(chr, range(first, last + 1))))
        for script, (first, last) in _SCRIPT_RANGES.items()
    ),
    (r"[\p{L}\p{N}]", "abcdefghijklmnopqrstuvwxyz"),
)
_HEX_CLASSES = (("[0-9]", "0123456789"), ("[a-f]", "abcdef"))
# From this attempt on, surrogates may exceed the format's length to avoid further collisions.
FALLBACK_ATTEMPT_THRESHOLD = 8
# Number of attempts to pick a given name from the lists before generating a synthetic one.
_NAME_LIST_ATTEMPTS = 4
_INITIALS = (ascii_lowercase, "абвгдежзиклмнопрстуфхцчшэюя", "αβγδεζηθικλμνξοπρστυφχψω")
# Keywords that precede card numbers, and those that precede other numbers of the same length.
_CARD_KEYWORDS = "amex|card|carte|cc|karte|mastercard|pan|tarjeta|visa"
_NON_CARD_KEYWORDS = (
    "epoch|id|invoice|order|ref|reference|serial|time|timestamp|tracking|ts"
)

RandomFn = Callable[[Column], Column]


@dataclass(frozen=True)
class EntityKind:
    """Detection and replacement rules for one entity type.

    ``pattern`` matches a mention. Its identity is the lowercased mention with ``layout`` matches
    removed. ``draw`` generates a surrogate from the identity, a keyed random function and the
    attempt number. The optional ``is_meant`` takes a match and the preceding text and rejects
    false positives.
    """

    name: str
    pattern: str
    draw: Callable[[Column, RandomFn, Column], Column]
    layout: str = "^$"
    is_meant: Callable[[Column, Column], Column] | None = None


def _randomize_chars(
    text: Column,
    seed: Column,
    attempt: Column,
    classes: Sequence[tuple[str, str]] = _ALL_CLASSES,
) -> Column:
    """Replace each letter or digit with a random one of its class, keeping other characters."""

    def randomize(seed: Column) -> Column:
        def replace_char(character: Column, i: Column) -> Column:
            alphabet = case_when(
                (character.rlike(pattern), letters) for pattern, letters in classes
            )
            char_hash = F.xxhash64(seed, i)
            replacement = let(
                alphabet,
                lambda a: a.substr(
                    _to_bounded_int(char_hash, F.length(a)) + 1, F.lit(1)
                ),
            )
            return F.coalesce(replacement, character)

        padded = F.concat(
            text,
            F.repeat(F.right(text, F.lit(2)), attempt - FALLBACK_ATTEMPT_THRESHOLD + 1),
        )
        return F.concat_ws("", F.transform(_split_chars(padded), replace_char))

    return let(seed, randomize)


def _make_affix_preserving_generator(
    start: str = "", end: str = "", classes: Sequence[tuple[str, str]] = _ALL_CLASSES
) -> Callable:
    """Build a generator that keeps an identity's prefix and suffix and seeds only on its stem."""

    def generate(identity: Column, random: RandomFn, attempt: Column) -> Column:
        prefix, stem, suffix = (
            F.regexp_extract(identity, f"(?s)^({start})(.+?)({end})$", i)
            for i in (1, 2, 3)
        )
        return F.concat(
            prefix, _randomize_chars(stem, random(stem), attempt, classes), suffix
        )

    return generate


def _generate_card_number(
    identity: Column, random: RandomFn, attempt: Column
) -> Column:
    """Generate a card number for the same network with a valid check digit."""
    account = _randomize_chars(
        F.regexp_replace(identity, "^.|.$", ""), random(identity), attempt
    )
    return let(F.concat(F.left(identity, F.lit(1)), account), _append_luhn_digit)


def _is_card(found: Column, before: Column) -> Column:
    """Return whether a number follows a card keyword or is a plausible card number.

    Unlike timestamps, card numbers do not start with 0 or 1. An invalid check digit may be a typo,
    so it only rules out a number that follows a non-card keyword.
    """

    def follows_keyword(keywords: str) -> Column:
        return before.rlike(rf"(?i)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})\D{{0,16}}\z")

    digits = F.regexp_replace(found, r"\D", "")
    is_valid = digits == _append_luhn_digit(F.regexp_replace(digits, ".$", ""))
    is_plausible = digits.rlike("^[2-9]") & (
        is_valid | ~follows_keyword(_NON_CARD_KEYWORDS)
    )
    return follows_keyword(_CARD_KEYWORDS) | is_plausible


def _is_unmasked(found: Column, before: Column) -> Column:
    return F.regexp_replace(found, _CREDENTIAL_PREFIX, "").rlike(r"[\p{L}\p{N}]")


def _append_luhn_digit(body: Column) -> Column:
    weighted = F.transform(
        _split_chars(F.reverse(body)), lambda d, i: d.cast("int") * (2 - i % 2)
    )
    total = F.aggregate(
        weighted, F.lit(0), lambda acc, d: acc + F.when(d > 9, d - 9).otherwise(d)
    )
    return F.concat(body, F.pmod(-total, F.lit(10)))


def _generate_iban(identity: Column, random: RandomFn, attempt: Column) -> Column:
    """Generate an IBAN for the same country with valid check digits."""
    country = F.left(identity, F.lit(2))

    def build_iban(account: Column) -> Column:
        values = F.transform(
            _split_chars(F.concat(account, country, F.lit("00"))),
            lambda character: F.conv(character, 36, 10).cast("int"),
        )
        remainder = F.aggregate(
            values,
            F.lit(0),
            lambda acc, v: (acc * F.when(v > 9, 100).otherwise(10) + v) % 97,
        )
        return F.concat(country, F.format_string("%02d", 98 - remainder), account)

    return let(
        _randomize_chars(F.substr(identity, F.lit(5)), random(identity), attempt),
        build_iban,
    )


def _generate_ipv4(identity: Column, random: RandomFn, attempt: Column) -> Column:
    """Generate a valid IPv4 address, preserving octet widths until the fallback threshold."""

    def generate_octet(original: Column, i: Column) -> Column:
        width = F.when(
            attempt < FALLBACK_ATTEMPT_THRESHOLD, F.length(original)
        ).otherwise(0)
        min_value = F.lit([1, 1, 10, 100])[width]
        count = F.lit([254, 9, 90, 155])[width]
        return (
            min_value + _to_bounded_int(F.xxhash64(random(identity), i), count)
        ).cast("string")

    return F.concat_ws(".", F.transform(F.split(identity, r"\."), generate_octet))


def _generate_name(identity: Column, random: RandomFn, attempt: Column) -> Column:
    """Replace a known given name with another of the same script and gender.

    Later attempts fall back to a synthetic name with a suffix typical of that group. Any other
    word is randomized, except for a suffix that marks gender or descent.
    """
    name_lists = {
        group: " ".join(names).lower() for group, names in GIVEN_NAMES.items()
    }
    in_group = {
        group: is_full_match(names.replace(" ", "|"), identity)
        for group, names in name_lists.items()
    }
    candidates = case_when(
        (in_group[group], names) for group, names in name_lists.items()
    )
    suffix = case_when(
        (in_group[group], suffix) for group, suffix in GENDER_ENDINGS.items()
    )
    stem = F.left(identity, F.greatest(F.length(identity) - F.length(suffix), F.lit(3)))
    return (
        F.when(
            suffix.isNull(),
            _make_affix_preserving_generator(end=f"{INFLECTION_ENDINGS}|")(
                identity, random, attempt
            ),
        )
        .when(
            attempt < _NAME_LIST_ATTEMPTS, _random_choice(candidates, random(identity))
        )
        .otherwise(F.concat(_randomize_chars(stem, random(identity), attempt), suffix))
    )


def _generate_initial(identity: Column, random: RandomFn, attempt: Column) -> Column:
    """Rotate an initial within its alphabet by a keyed offset, so that initials never collide."""

    def rotate(letters: str) -> Column:
        offset = _to_bounded_int(
            F.xxhash64(random(F.lit(letters))), F.lit(len(letters) - 1)
        )
        index = (F.position(identity, F.lit(letters)) + offset) % len(letters)
        return F.substr(F.lit(letters), index + 1, F.lit(1))

    return case_when(
        (F.lit(alphabet).contains(identity), rotate(alphabet)) for alphabet in _INITIALS
    )


def _generate_han_name(identity: Column, random: RandomFn, attempt: Column) -> Column:
    """Generate a common surname and same-gender given name, falling back to random characters."""
    female, male = (" ".join(HAN_GIVEN[gender]) for gender in ("female", "male"))
    given_chars = F.when(
        F.lit(female).contains(F.right(identity, F.lit(1))), female
    ).otherwise(male)
    char_pools = enumerate([F.lit(" ".join(HAN_SURNAMES)), given_chars, given_chars])
    seed = random(identity)
    name = F.concat(
        *(_random_choice(pool, F.concat(seed, F.lit(i))) for i, pool in char_pools)
    )
    listed_name = F.when(
        attempt < _NAME_LIST_ATTEMPTS, F.left(name, F.length(identity))
    )
    return listed_name.otherwise(_randomize_chars(identity, seed, attempt))


def substitute_email_names(
    surrogate: Column, address: Column, name_map: Column
) -> Column:
    """Update a surrogate email to use the ``name_map`` replacements for names in ``address``."""

    def split_local_part(text: Column) -> Column:
        return extract_matches(F.substring_index(text, "@", 1), r"\p{L}+|\P{L}+")

    def choose_token(original: Column, randomized: Column) -> Column:
        return F.coalesce(F.try_element_at(name_map, original), randomized)

    local_part = F.concat_ws(
        "",
        F.zip_with(
            split_local_part(address), split_local_part(surrogate), choose_token
        ),
    )
    substituted = F.concat_ws("@", local_part, F.substring_index(surrogate, "@", -1))
    return F.when(name_map.isNull(), surrogate).otherwise(substituted)


def _random_choice(choices: Column, seed: Column) -> Column:
    """Pick one word from a space-separated list, based on ``seed``."""
    return let(
        F.split(choices, " "),
        lambda words: words[_to_bounded_int(F.xxhash64(seed), F.size(words))],
    )


def _to_bounded_int(number: Column, bound: Column) -> Column:
    return F.pmod(number, bound).cast("int")


def _split_chars(text: Column) -> Column:
    """Split a text into an array of strings, one per code point."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV6_GROUP = r"(?::\p{XDigit}{1,4})"
# A public or local IPv6 address, in full or compressed (::) form.
_IPV6 = (
    r"(?:[23]\p{XDigit}|[fF][c-eC-E])\p{XDigit}{2}"
    rf"(?:{_IPV6_GROUP}{{7}}|{_IPV6_GROUP}{{0,5}}:{_IPV6_GROUP}{{1,6}})"
)

# An assignment to a credential-like name. A bare "key" gives too many false positives.
_SECRET_ASSIGNMENT = (
    rf"(?=[A-Za-z0-9_-]{{1,64}}+{credentials.ASSIGNMENT_OPERATOR})(?!(?i:key)\b)[A-Za-z0-9_-]*"
    rf"(?i:{credentials.SENSITIVE_NAME_PATTERN}){credentials.ASSIGNMENT_OPERATOR}"
)
# To exclude prose and code expressions, the value must be quoted, contain a digit or directly
# follow an equals sign, and must not be a placeholder or function call.
_LITERAL = r"(?:[\"']|(?<=\w=)|(?=[^\s\"',;\d]{0,64}+\d))(?![$<{%=]|[\w.]{1,64}+[(\[])"
# Maps each prefix pattern to its credential pattern. A URL password match includes the host.
_CREDENTIALS = {
    credentials.PRIVATE_KEY_PREFIX: credentials.PRIVATE_KEY,
    credentials.URL_PASSWORD_PREFIX: rf"{credentials.URL_PASSWORD}@[\w.-]*\w",
    _SECRET_ASSIGNMENT + _LITERAL: credentials.ASSIGNED_VALUE,
    r"Bearer (?=[^\s\d]{0,64}+\d)": r"[\w.+/-]{16,}",
}
_CREDENTIAL_PREFIX = f"^(?:{'|'.join(_CREDENTIALS)})"
_NATIONAL_PHONE = (
    r"(?:\(0\d{2,4}\) ?|0\d{2,4}[ /-])\d{3,4}[ -]?\d{3,4}|0\d(?:[ .]\d\d){4}"
)

# Person name tokens, detected by `tossup.llm.people`.
NAME = EntityKind("name", ".+", _generate_name)
INITIAL = EntityKind("initial", ".", _generate_initial)
# A common surname followed by either given-name characters or an honorific.
HAN_NAME = EntityKind(
    "han_name",
    rf"(?=\p{{InCJKUnifiedIdeographs}})[{HAN_SURNAMES}](?:[{''.join(HAN_GIVEN.values())}]{{1,2}}"
    rf"|\p{{IsHan}}{{0,2}}?(?={'|'.join(HAN_TITLES)}))",
    _generate_han_name,
)
EMAIL = EntityKind(
    "email",
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,253}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    _make_affix_preserving_generator(end=r"\.\p{L}+"),
)
# Entity types detected by format. If several match, the first takes precedence.
STRUCTURED_KINDS = (
    EMAIL,
    EntityKind(
        "credential",
        "|".join([*map("".join, _CREDENTIALS.items()), credentials.PROVIDER_KEY]),
        _make_affix_preserving_generator(
            start=f"akia|asia|eyj|{credentials.PROVIDER_PREFIXES.lower()}|"
        ),
        _CREDENTIAL_PREFIX,
        _is_unmasked,
    ),
    EntityKind("ssn", r"\d{3}-\d{2}-\d{4}", _make_affix_preserving_generator(), "-"),
    EntityKind(
        "card",
        r"\d{4}(?:\d{11,12}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        _generate_card_number,
        "[ -]",
        _is_card,
    ),
    EntityKind(
        "ip_address", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", _generate_ipv4
    ),
    EntityKind(
        "ipv6_address",
        _IPV6,
        _make_affix_preserving_generator(start="[^:]+", classes=_HEX_CLASSES),
    ),
    EntityKind(
        "mac_address",
        r"\p{XDigit}{2}(?:(?::\p{XDigit}{2}){5}|(?![-\d]{15})(?:-\p{XDigit}{2}){5})",
        _make_affix_preserving_generator(classes=_HEX_CLASSES),
        "[:-]",
    ),
    EntityKind(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}"
        f"|{_NATIONAL_PHONE}",
        _make_affix_preserving_generator(start=r"\+\d\d|0|"),
        r"^\+?1(?=(?:\D*\d){10}$)|[ .()-]",
    ),
    EntityKind(
        "iban",
        r"[A-Z]{2}\d{2}(?= ?[A-Z]{0,4} ?\d{4})(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?",
        _generate_iban,
        " ",
    ),
)
