"""PII entity kinds, with their detection patterns and format-preserving surrogate generators.

Everything here is a native column expression. A *mention* is the matched text, its *value* is the normalised
form shared by all its variants, and a *seed* is a keyed hash that fully determines the surrogate's random choices.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.llm.names import (
    ALL_GIVEN_NAMES,
    GENDERED_ENDING,
    INTRODUCTIONS,
    PARTICLES,
    NAME_ALPHABETS,
    TITLES,
    build_given_name_mapping,
)

WORD_START = r"(?<![\p{L}\d])"
WORD_END = r"(?![\p{L}\d])"

_NAME_WORD = r"(?:[DO]['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_HEX_GROUP = r"(?::\p{XDigit}{1,4}+)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# Prefixes preserved when a secret is replaced: the config assignment or the issuer's token prefix.
_SECRET_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api[_-]?key)["']?(?: ?= ?["']?|: ?["']|: (?=[^\s\d]{0,64}\d))"""
_ISSUER_PREFIX = r"(?:AKIA|ASIA|gh[opsu]_|xox[bp]-|sk_live_)"
# Replacement alphabets for non-Latin scripts.
_ALPHABETS = {
    "Cyrillic": "абвгдежзиклмнопрстуфхцчш",
    "Greek": "αβγδεζηθικλμνξοπρτυφχψω",
    "Arabic": "ابتثجحخدذرزسشصضطعغفقكلمنهوي",
    "Devanagari": "कखगघचछजझटठडढतथदधनपफबभमयरलवशसह",
    "Han": "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林",
}


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words))})"


_GIVEN_NAME = _regex_alternation(ALL_GIVEN_NAMES)
_TITLE = _regex_alternation(TITLES)
_LOWER_CASE_INITIALS = "".join(
    sorted({title[0] for title in TITLES if title.islower()})
)
_PARTICLES = f"(?:{_regex_alternation(PARTICLES)} ){{0,2}}"
_NAME_PART = rf"(?:\p{{Lu}}\. ){{0,2}}{_PARTICLES}{_NAME_WORD}"
_NAME_AFTER_CUE = f"{_NAME_PART}(?: {_NAME_PART})?"
# The lookaheads reject most positions before the long alternations are tried.
PERSON_PATTERN = (
    rf"(?=[\p{{Lu}}{_LOWER_CASE_INITIALS}]){WORD_START}"
    rf"(?:(?=\p{{L}}++\.? {_PARTICLES}\p{{Lu}})"
    rf"(?:(?:{_TITLE} ){{1,2}}{_NAME_AFTER_CUE}|(?:{_GIVEN_NAME} ){{1,2}}{_NAME_PART})"
    rf"|(?<=\p{{L}} )(?<=(?iu:{_regex_alternation(INTRODUCTIONS)}) ){_NAME_AFTER_CUE}){WORD_END}"
)


def extract_name_words(text: Column) -> Column:
    """Extract the distinct words of person names in the text, excluding titles, initials and particles."""
    person_mentions = F.array_join(
        F.regexp_extract_all(text, F.lit(PERSON_PATTERN), 0), " "
    )
    titles = [title.rstrip(".") for title in TITLES]
    return F.array_except(
        F.regexp_extract_all(person_mentions, F.lit(_NAME_WORD), 0), F.lit(titles)
    )


@dataclass(frozen=True)
class EntityKind:
    """Detection and replacement rules for one kind of PII.

    ``value`` normalises a mention, ``draw`` generates a surrogate from a value, a seed and the number of failed
    attempts, and ``render`` formats the surrogate like the original mention. The values of a ``closed`` kind
    come from a fixed list and replace each other. ``hint`` is a cheap prefilter regex that matches within every
    mention. ``genuine`` filters out false positives of ``pattern``.
    """

    name: str
    pattern: str
    draw: Callable[[Column, Column, int], Column]
    value: Callable[[Column], Column] = lambda mention: mention
    render: Callable[[Column, Column], Column] = lambda mention, stand_in: stand_in
    closed: bool = False
    hint: str = r"\d"
    genuine: Callable[[Column], Column] = lambda mention: F.lit(True)


def _seeded_randint(
    seed: Column, position: Column | int, upper_bound: Column | int
) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(position)), upper_bound).cast("int")


def _seeded_choice(
    alphabet: Column | str, seed: Column, position: Column | int
) -> Column:
    return F.substr(
        F.lit(alphabet),
        _seeded_randint(seed, position, F.length(F.lit(alphabet))) + 1,
        F.lit(1),
    )


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(F.transform(F.split(text, ""), func), "")


def _randomise_characters(
    text: Column, seed: Column, latin_alphabet: str = string.ascii_lowercase
) -> Column:
    """Replace digits with random digits, and letters with random letters of the same script and case."""

    def replace_character(character: Column, position: Column) -> Column:
        alphabets = (
            F.when(character.rlike(rf"\p{{Is{script}}}"), letters)
            for script, letters in _ALPHABETS.items()
        )
        letter = _seeded_choice(
            F.coalesce(*alphabets, F.lit(latin_alphabet)), seed, position
        )
        return (
            F.when(
                character.between("0", "9"),
                _seeded_choice(string.digits, seed, position),
            )
            .when(
                character.between("a", "z"),
                _seeded_choice(latin_alphabet, seed, position),
            )
            .when(character.rlike(r"\p{Lu}"), F.upper(letter))
            .when(character.rlike(r"\p{L}"), letter)
            .otherwise(character)
        )

    return _map_characters(text, replace_character)


def _extend_on_collision(value: Column, attempt: int) -> Column:
    """Pad the value after repeated collisions, since short values can run out of unique surrogates."""
    return F.concat(F.lit("a" * (attempt // 3)), value)


def _normalise_identifier(mention: Column) -> Column:
    return F.regexp_replace(mention, "[^0-9A-Z]", "")


def _match_format(mention: Column, stand_in: Column) -> Column:
    """Replace the mention's trailing digits and uppercase letters with the surrogate's, preserving separators."""

    def replace_character(character: Column, position: Column) -> Column:
        offset_from_end = F.length(
            _normalise_identifier(F.substr(mention, position + 1))
        )
        should_replace = character.rlike("[0-9A-Z]") & (
            offset_from_end <= F.length(stand_in)
        )
        return F.when(
            should_replace, F.substr(stand_in, -offset_from_end, F.lit(1))
        ).otherwise(character)

    return _map_characters(mention, replace_character)


def _match_case(mention: Column, stand_in: Column) -> Column:
    return F.when(mention == F.upper(mention), F.upper(stand_in)).otherwise(stand_in)


def _generate_hexadecimal(value: Column, seed: Column, attempt: int) -> Column:
    return _randomise_characters(value, seed, "abcdef")


def _generate_email(value: Column, seed: Column, attempt: int) -> Column:
    without_tld = F.regexp_replace(value, r"[^.]+$", "")
    return F.concat(
        _randomise_characters(_extend_on_collision(without_tld, attempt), seed),
        F.substring_index(value, ".", -1),
    )


def _generate_secret(value: Column, seed: Column, attempt: int) -> Column:
    value = _extend_on_collision(value, attempt)
    return F.when(
        value.rlike(r"^\p{XDigit}+$"), _randomise_characters(value, seed, "abcdef")
    ).otherwise(_randomise_characters(value, seed))


def _extract_secret_prefix(mention: Column) -> Column:
    return F.regexp_extract(
        mention, f"^(?:{_SECRET_ASSIGNMENT})?(?:{_ISSUER_PREFIX}(?=.{{8}}))?", 0
    )


def _generate_ip_address(value: Column, seed: Column, attempt: int) -> Column:
    return F.concat_ws(
        ".",
        *(
            _seeded_randint(seed, i, octet_max) + 1
            for i, octet_max in enumerate([223, 254, 254, 254])
        ),
    )


def _append_luhn_digit(payload: Column) -> Column:
    terms = F.transform(
        F.split(F.reverse(payload), ""),
        lambda digit, i: F.when(
            i % 2 == 0, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term.cast("int"))
    return F.concat(payload, F.pmod(-total, 10).cast("string"))


def _is_card_number(mention: Column) -> Column:
    """Accept digits grouped like a card number even if mistyped. Ungrouped digits must pass the Luhn check."""
    digits = F.regexp_replace(mention, r"\D", "")
    return (digits != mention) | (
        digits == _append_luhn_digit(F.left(digits, F.length(digits) - 1))
    )


def _generate_card_number(value: Column, seed: Column, attempt: int) -> Column:
    """Generate a card number with the same length and network digit, and a valid Luhn check digit."""
    return _append_luhn_digit(
        F.concat(
            F.left(value, F.lit(1)),
            _randomise_characters(F.substr(value, F.lit(3)), seed),
        )
    )


def _generate_iban(value: Column, seed: Column, attempt: int) -> Column:
    """Generate an IBAN with the same country code and format, and valid check digits."""

    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    country = F.left(value, F.lit(2))
    account = _randomise_characters(F.substr(value, F.lit(5)), seed)
    check_digits = 98 - F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _generate_number(value: Column, seed: Column, attempt: int) -> Column:
    """Generate a number of the same length. Keep a leading 0, or else start with 2-8 to avoid reserved prefixes."""
    first_digit = F.when(value.startswith("0"), "0").otherwise(
        _seeded_choice("2345678", seed, -1)
    )
    return F.concat(first_digit, _randomise_characters(F.substr(value, F.lit(2)), seed))


def _extract_national_number(mention: Column) -> Column:
    return F.right(
        _normalise_identifier(F.regexp_replace(mention, r"^\+\d{1,3}(?=\D)", "")),
        F.lit(10),
    )


def _generate_family_name(value: Column, seed: Column, attempt: int) -> Column:
    """Generate a three-syllable name in the same script, adding syllables after repeated collisions."""
    names = []
    for script, alphabet in NAME_ALPHABETS.items():
        letter_sets = [alphabet.consonants, alphabet.vowels] * (3 + attempt // 2) + [
            alphabet.finals
        ]
        name = F.concat(
            *(
                _seeded_choice(letters, seed, position)
                for position, letters in enumerate(letter_sets)
            )
        )
        names.append(
            name
            if script == "Latin"
            else F.when(value.rlike(rf"\p{{Is{script}}}"), name)
        )
    return F.initcap(F.coalesce(*names))


# Entity kinds detected by their format. Earlier entries take precedence when patterns overlap.
FORMATTED_KINDS = (
    EntityKind(
        "email",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@[\p{L}\d-]++(?:\.[\p{L}\d-]++){0,8}\.\p{L}{2,}+",
        _generate_email,
        value=F.lower,
        render=_match_case,
        hint="@",
    ),
    EntityKind(
        "secret",
        rf"""{_SECRET_ASSIGNMENT}[^\s"',;]{{5,}}[^\s"',;.]|{_ISSUER_PREFIX}[A-Za-z\d-]{{16,}}+""",
        _generate_secret,
        value=lambda mention: F.substr(
            mention, F.length(_extract_secret_prefix(mention)) + 1
        ),
        render=lambda mention, stand_in: F.concat(
            _extract_secret_prefix(mention), stand_in
        ),
        # A single character class matches much faster than an alternation.
        hint="[-=:_I](?<=[=:_]|A[KS]I|xox.-)",
    ),
    EntityKind(
        "ip_address",
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
        _generate_ip_address,
    ),
    EntityKind(
        "ipv6_address",
        rf"\p{{XDigit}}{{4}}(?:{_HEX_GROUP}{{7}}|{_HEX_GROUP}{{1,5}}:{_HEX_GROUP}{{1,5}})",
        _generate_hexadecimal,
        F.lower,
        _match_case,
        hint=f"{_HEX_GROUP}:",
    ),
    EntityKind(
        "mac_address",
        r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}",
        _generate_hexadecimal,
        F.lower,
        _match_case,
        hint=f"{_HEX_GROUP}:",
    ),
    EntityKind(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,6}(?: ?[A-Z\d]{0,3}\d){1,2}",
        _generate_iban,
        _normalise_identifier,
        _match_format,
    ),
    EntityKind(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _generate_card_number,
        _normalise_identifier,
        _match_format,
        genuine=_is_card_number,
    ),
    EntityKind(
        "national_id",
        r"\d{3}-\d\d-\d{4}",
        _generate_number,
        _normalise_identifier,
        _match_format,
    ),
    EntityKind(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]\(?\d(?:\)?[ .-]?\d){6,11}|\+\d{10,14}",
        _generate_number,
        _extract_national_number,
        _match_format,
    ),
)


def build_entity_kinds(key: str) -> tuple[EntityKind, ...]:
    """Return the formatted entity kinds, followed by the given name and family name kinds."""
    given_name_map = F.create_map(
        *map(F.lit, chain.from_iterable(build_given_name_mapping(key).items()))
    )
    suffix_pattern = f"(?<=..){GENDERED_ENDING}"
    return (
        *FORMATTED_KINDS,
        EntityKind(
            "given_name",
            _GIVEN_NAME,
            lambda value, seed, attempt: given_name_map[value],
            closed=True,
        ),
        EntityKind(
            "family_name",
            _NAME_WORD,
            _generate_family_name,
            value=lambda mention: F.regexp_replace(mention, suffix_pattern, ""),
            render=lambda mention, stand_in: F.concat(
                stand_in, F.regexp_extract(mention, suffix_pattern, 0)
            ),
        ),
    )
