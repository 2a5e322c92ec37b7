"""Detect personally identifiable information (PII) and credentials in text."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator, Mapping

import regex

# Gazetteer of common names by script, used to distinguish names from other capitalised words and to infer gender.
NAMES = {
    "female_name": {
        "LATIN": "Alice Ana Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer "
        "Julia Laura Linda Lisa Lucia Maria Marie Mary Olivia Patricia Sarah Sofia Sophie Susan Ursula".split(),
        "CYRILLIC": "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    },
    "male_name": {
        "LATIN": "Andrew Antonio Bob Carlos Charles Daniel David George Hans Jacques James Javier John Joseph Juan "
        "Klaus Luis Marco Matthew Michael Miguel Paul Pedro Peter Pierre Richard Robert Stefan Thomas William".split(),
        "CYRILLIC": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    },
    "family_name": {
        "LATIN": "Baker Becker Bernard Brown Clark Davis Dubois Evans Fischer Garcia Johnson Lopez Martin Meyer Miller "
        "Moreau Novak Romero Rossi Schmidt Silva Smith Taylor Torres Wagner Walker Weber Wilson".split(),
        "CYRILLIC": "Волков Иванов Козлов Кузнецов Лебедев Морозов Новиков Петров Смирнов Соколов".split(),
        "CJK": list("王李张刘陈杨黄赵吴周"),
    },
}
# Honorifics, keyed by the kind of given name that follows them.
_TITLES = {
    "female_name": "Frau Madame Miss Mme Mrs Ms Señora Sra Госпожа".split(),
    "male_name": "Herr Monsieur Mr Señor Sr Господин".split(),
    "given_name": "Dr Prof".split(),
}
TITLE_TO_KIND = {title: kind for kind, titles in _TITLES.items() for title in titles}
NAME_TO_KIND = {
    name: kind
    for kind in ("female_name", "male_name")
    for names in NAMES[kind].values()
    for name in names
}
# Words indicating that a name refers to a place, an organisation or a document.
NON_PERSON_WORDS = frozenset(
    "Academy Act Agency Airport Association Avenue Bank Bay Beach Boulevard Bridge Center Centre City College Commons "
    "Company Corp Corporation Council County Department District Foundation Group Hospital Hotel Inc Institute Island "
    "Kingdom Lake Las Library Licence License Los Ltd Ministry Mount Museum New Office Policy Province Republic River "
    "Road Saint San Santa School Service Society Square States Station Street Team University Valley".split()
)

# Entity kinds whose value is their alphanumeric characters; separators are only formatting.
FORMATTED_NUMBER_KINDS = frozenset({"card", "iban", "national_id", "phone"})

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# Capture group 1 is the span to replace. Overlaps are resolved by earliest start, then longest match.
_FORMATS = {
    "email": r"(?<![\w.%+-])[.%+-]*+([\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,})",
    "secret": r"""(?i:(?:token|secret|password|passwd|api[_-]?key)["']?\s?[=:]\s?)"""
    r"""(?|"([^"\n]{8,})"|'([^'\n]{8,})'|["']?([^\s"']{7,}[^\s"'.,;)]))""",
    "access_key": r"\b(?|A[KS]IA([A-Z0-9]{16})|(?:gh[oprsu]_|xox[abp]-|[rs]k[-_](?:live_|test_)?)([\w-]{20,}))\b",
    "iban": r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
    "card": r"(?<!\w|\d\.)([0-9]{13,19}|[0-9]{4}([ -])(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{5}))(?!\w|\.\d)",
    "national_id": r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
    "phone": r"(?<!\w)(?|(\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}|(?<!\d )\d{3} \d{3} \d{4}(?! \d))"
    r"|\+(?:\d{1,3}[ .-]|[17]|\d\d)(\(?\d(?:\)?[ .-]?\d){6,11}))(?!\d)",
    "ipv4": rf"(?<!\w|\d\.)((?:{_OCTET}\.){{3}}{_OCTET})(?!\w|\.\d)",
    "ipv6": r"(?<![\w:])([0-9A-Fa-f]{4}:(?:[0-9A-Fa-f]{0,4}:){1,6}[0-9A-Fa-f]{1,4})(?![\w:])",
}
_FORMAT_PATTERNS = {kind: regex.compile(pattern) for kind, pattern in _FORMATS.items()}
# Every format requires a digit, one of these symbols or an access key prefix, so many lines can be skipped.
_FORMAT_PREFILTER = re.compile(r"[0-9@=:_I-](?:(?<!I)|(?<=A[KS]I))")
CAPITALISED = r"\p{Lu}(?<!\w.)(?:\p{Ll}*+['’-]?\p{Lu})?\p{Ll}++(?!\w)"
ALL_CAPS = r"\p{Lu}(?<!\w.)\p{Lu}++(?!\w)"
_NAME_WORD = regex.compile(rf"(?=\p{{Lu}})(?:{CAPITALISED}|{ALL_CAPS})")
_NAME_PARTS, _PARTS_IN_CAPITALS = (
    regex.compile(rf"(?: (?:\p{{Lu}}\. )?(?P<part>{word})){{1,2}}")
    for word in (CAPITALISED, ALL_CAPS)
)
_FAMILY_NAMES = frozenset(
    name for names in NAMES["family_name"].values() for name in names
)
# A Chinese family name followed by an honorific.
_CHINESE_TITLED_SURNAME = re.compile(
    f"[{''.join(NAMES['family_name']['CJK'])}](?=先生|女士|小姐)"
)
# Feminine suffix of Slavic family names. It is excluded from the mention to preserve gender and family relationships.
_FEMININE_ENDING = re.compile("(?<=ов|ев|ин)а$")


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum remainder, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _normalise_name_case(name: str) -> str:
    return name.capitalize() if name.isupper() else name


def canonicalise_mention(kind: str, mention: str) -> str | None:
    """Return the canonical value of a mention, or None if it fails validation for its kind."""
    value = (
        "".join(filter(str.isalnum, mention))
        if kind in FORMATTED_NUMBER_KINDS
        else mention
    )
    # Skip the Luhn check for 16-digit numbers so that mistyped card numbers are still detected.
    if kind == "card" and len(value) != 16 and luhn_remainder(value) != 0:
        return None
    if kind == "iban" and iban_remainder(value) != 1:
        return None
    if kind == "ipv6":
        try:
            return str(ipaddress.IPv6Address(value))
        except ValueError:
            return None
    if kind.endswith("_name"):
        return _normalise_name_case(value)
    return value.lower() if kind == "email" else value


def _find_structured_mentions(text: str) -> Iterator[tuple[int, int, str]]:
    line_end = 0
    while prefilter_match := _FORMAT_PREFILTER.search(text, line_end):
        line_start = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.start()) + 1 or len(text)
        for kind, pattern in _FORMAT_PATTERNS.items():
            yield from (
                (*match.span(1), kind)
                for match in pattern.finditer(text, line_start, line_end)
            )


def _find_gazetteer_names(
    text: str, words: list[regex.Match]
) -> Iterator[tuple[str, str]]:
    """Yield ``(part, kind)`` for each part of a name that has a title or a given name from the gazetteer."""
    for previous, word in zip([None, *words], words, strict=False):
        is_title, name = word[0] in TITLE_TO_KIND, _normalise_name_case(word[0])
        if not is_title and name not in NAME_TO_KIND:
            continue
        previous_word, separator = (
            (_normalise_name_case(previous[0]), text[previous.end() : word.start()])
            if previous
            else ("", "")
        )
        pattern = _PARTS_IN_CAPITALS if word[0].isupper() else _NAME_PARTS
        parts_match = pattern.match(
            text, word.end() + (is_title and text.startswith(".", word.end()))
        )
        remaining_parts = (
            [_normalise_name_case(part) for part in parts_match.captures("part")]
            if parts_match
            else []
        )
        if not remaining_parts and separator == ", " and previous_word in _FAMILY_NAMES:
            remaining_parts = [previous_word]
        is_non_person = (
            separator == " " and previous_word in NON_PERSON_WORDS
        ) or not NON_PERSON_WORDS.isdisjoint(remaining_parts)
        parts = [part for part in [name, *remaining_parts] if part not in TITLE_TO_KIND]
        if (
            remaining_parts
            and parts
            and len(set(parts)) == len(parts)
            and (is_title or not is_non_person)
        ):
            default_kind = TITLE_TO_KIND[name] if is_title else NAME_TO_KIND[name]
            yield from (
                (given_name, NAME_TO_KIND.get(given_name, default_kind))
                for given_name in parts[:-1]
            )
            yield parts[-1], "family_name"


def _find_name_mentions(
    text: str, known_names: Mapping[str, str]
) -> Iterator[tuple[int, int, str]]:
    """Yield ``(start, end, kind)`` for each occurrence of a name part from ``known_names`` or a gazetteer match."""
    yield from (
        (*match.span(), "family_name")
        for match in _CHINESE_TITLED_SURNAME.finditer(text)
    )
    words = list(_NAME_WORD.finditer(text))
    part_to_kind = dict(known_names)
    for part, kind in _find_gazetteer_names(text, words):
        part_to_kind.setdefault(part, kind)
    for word in words if part_to_kind else ():
        if kind := part_to_kind.get(_normalise_name_case(word[0])):
            is_feminine = (
                kind == "family_name"
                and _FEMININE_ENDING.search(word[0].lower()) is not None
            )
            yield word.start(), word.end() - is_feminine, kind


def find_mentions(
    text: str, names: Mapping[str, str] | None = None
) -> list[tuple[int, int, str, str]]:
    """Return non-overlapping mentions in text order as ``(start, end, kind, canonical_value)`` tuples.

    ``names`` maps additional name parts known for this text to their kinds.
    """
    mentions, last_end = [], 0
    spans = [*_find_structured_mentions(text), *_find_name_mentions(text, names or {})]
    for start, end, kind in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= last_end and (value := canonicalise_mention(kind, text[start:end])):
            mentions.append((start, end, kind, value))
            last_end = end
    return mentions
