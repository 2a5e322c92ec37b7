"""Pseudonymise personal data with keyed surrogates that preserve kind, gender, script and format.

Mentions are deduplicated into the corpus's distinct entities. Each entity gets a candidate surrogate seeded by a keyed
hash of its value. Candidates that collide with a real value or an assigned surrogate are rejected and regenerated.
Every mention of an entity therefore maps to the same surrogate across documents, and no two entities share one.
"""

from __future__ import annotations

import hmac
import ipaddress
import random
import string
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.chunks import DOC_KEY_FIELD, map_chunks
from riskloom.llm.corpus import select_keyed_text
from riskloom.llm.entities import (
    FORMATTED_NUMBER_KINDS,
    NAMES,
    find_mentions,
    iban_remainder,
    luhn_remainder,
)
from riskloom.llm.joins import join_lookup, broadcast_if_small
from riskloom.llm.names import learn_names
from riskloom.operators.frames import aggregate, union_all
from riskloom.runtime import store

MAX_ATTEMPTS = 64
# Expand an entity's candidate space (e.g. to longer names) each time it has had this many collisions.
_ATTEMPTS_PER_SPACE = 2
# Synthetic names combine syllables of these consonants and vowels with a suffix typical of their kind.
_SYLLABLE_LETTERS = {
    "LATIN": ("bdfghjklmnprstv", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
}
_NAME_SUFFIXES = {
    "female_name": {
        "LATIN": "bella lia lina lla na nette nia ra rina ssa",
        "CYRILLIC": "лина лия мила на рина",
    },
    "male_name": {
        "LATIN": "bert dan do lan lio mir mon nold rick vin",
        "CYRILLIC": "дим лий мир рий слав",
    },
    "family_name": {
        "LATIN": "berg ford ley man rez ski son ton tti well",
        "CYRILLIC": "кин ков лев нов ров",
    },
}


class SurrogatesExhaustedError(RuntimeError):
    """Raised when the corpus has too many values of one format to assign each a unique surrogate."""


def _get_unicode_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]


def _randomise_characters(value: str, rng: random.Random) -> str:
    """Replace each letter and digit with a random one of the same script and case."""

    def get_alphabet(character: str) -> str:
        for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
            if character in alphabet:
                return alphabet
        block_start = ord(character) & ~127
        char_class = (_get_unicode_script(character), unicodedata.category(character))
        block_chars = map(chr, range(block_start, block_start + 128))
        return "".join(
            other
            for other in block_chars
            if (_get_unicode_script(other), unicodedata.category(other)) == char_class
        )

    return "".join(
        rng.choice(get_alphabet(character)) if character.isalnum() else character
        for character in value
    )


def _randomise_hex(value: str, rng: random.Random) -> str:
    digits = "".join(
        rng.choice("123456789abcdef") if character.isalnum() else character
        for character in value
    )
    return digits.upper() if value.isupper() else digits


def _generate_name(
    kind: str, value: str, rng: random.Random, expansion_level: int
) -> str:
    """Sample a known name of the same kind and script, or generate longer synthetic ones as ``expansion_level`` grows."""
    script = _get_unicode_script(value[0])
    kind = rng.choice(["female_name", "male_name"]) if kind == "given_name" else kind
    if script not in NAMES[kind]:
        return _randomise_characters(value + value[-1] * expansion_level, rng)
    if not expansion_level or script not in _SYLLABLE_LETTERS:
        return "".join(
            rng.choice(NAMES[kind][script]) for _ in range(expansion_level + 1)
        )
    stem_letters = [
        rng.choice(letters) for letters in _SYLLABLE_LETTERS[script] * expansion_level
    ]
    return "".join(
        [*stem_letters, rng.choice(_NAME_SUFFIXES[kind][script].split())]
    ).capitalize()


def generate_surrogate(secret: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate an entity's deterministic surrogate for the given attempt, in canonical form with valid check digits."""
    rng = random.Random(
        hmac.digest(secret, f"{kind}\0{attempt}\0{value}".encode(), "sha256")
    )
    expansion_level = attempt // _ATTEMPTS_PER_SPACE
    if kind.endswith("_name"):
        return _generate_name(kind, value, rng, expansion_level)
    if kind == "email":
        address, _, tld = value.rpartition(".")
        return f"{_randomise_characters('a' * expansion_level + address, rng)}.{tld}"
    if kind == "card":
        digits = value[0] + _randomise_characters(value[1:-1], rng)
        return digits + str(-luhn_remainder(digits + "0") % 10)
    if kind == "iban":
        account = _randomise_characters(value[4:], rng)
        return (
            f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02}{account}"
        )
    if kind == "ipv4":
        octet_ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
        return ".".join(
            str(
                rng.choice(
                    range(1, 255) if expansion_level else octet_ranges[len(octet)]
                )
            )
            for octet in value.split(".")
        )
    if kind == "ipv6":
        return str(ipaddress.IPv6Address(_randomise_hex(value, rng)))
    if kind == "secret" and set(value) <= set(string.hexdigits) and not value.isdigit():
        return _randomise_hex(value, rng)
    return _randomise_characters(value, rng)


def format_surrogate(kind: str, mention: str, surrogate: str) -> str:
    """Format a surrogate to match the layout and case of the original mention."""
    if kind in FORMATTED_NUMBER_KINDS:
        characters = iter(surrogate)
        return "".join(
            next(characters) if character.isalnum() else character
            for character in mention
        )
    return surrogate.upper() if mention.isupper() else surrogate


def detect_mentions(docs_df: DataFrame) -> DataFrame:
    """Return one row per mention: ``doc_key``, ``start`` and ``stop`` in code points, ``kind`` and canonical ``value``."""

    def extract_mentions(chunk: pa.RecordBatch) -> list:
        name_lookups = (
            {name["word"]: name["kind"] for name in doc_names or ()}
            for doc_names in chunk.column("names").to_pylist()
        )
        mentions = map(find_mentions, chunk.column("text").to_pylist(), name_lookups)
        flat_mentions = [
            (row, *mention)
            for row, doc_mentions in enumerate(mentions)
            for mention in doc_mentions
        ]
        row_indices, *fields = (
            [mention[i] for mention in flat_mentions] for i in range(5)
        )
        return [
            chunk.column("doc_key").take(pa.array(row_indices, pa.int64())),
            *fields,
        ]

    texts_df = select_keyed_text(docs_df)
    texts_df = texts_df.join(
        broadcast_if_small(learn_names(texts_df)), "doc_key", "left"
    )
    return map_chunks(
        texts_df,
        extract_mentions,
        f"{DOC_KEY_FIELD}, start int, stop int, kind string, value string",
    )


def _generate_candidates(
    entities_df: DataFrame, secret: bytes, attempt: int
) -> DataFrame:
    def generate_for_chunk(chunk: pa.RecordBatch) -> tuple:
        kinds = chunk.column("kind").to_pylist()
        values = chunk.column("text").to_pylist()
        return (
            kinds,
            values,
            [
                generate_surrogate(secret, *entity, attempt)
                for entity in zip(kinds, values, strict=True)
            ],
        )

    schema = "kind string, value string, surrogate string"
    return map_chunks(
        entities_df.selectExpr("kind", "value AS text"), generate_for_chunk, schema
    )


def assign_surrogates(entities_df: DataFrame, secret: bytes) -> DataFrame:
    """Add a unique ``surrogate`` to distinct ``kind`` and ``value`` rows, never reusing any entity's real value.

    If several entities generate the same candidate in one attempt, it goes to the first in kind and value order.
    """
    assigned_dfs: list[DataFrame] = []
    pending_df = entities_df
    for attempt in range(MAX_ATTEMPTS):
        candidates_df = store(_generate_candidates(pending_df, secret, attempt))
        reserved_df = union_all(
            [
                entities_df.selectExpr("value AS surrogate"),
                *(df.select("surrogate") for df in assigned_dfs),
            ]
        )
        claims_df = union_all(
            [
                candidates_df.selectExpr(
                    "surrogate", "struct(kind, value) AS claimant"
                ),
                reserved_df,
            ]
        )
        agg_exprs = {
            "claims": "count(*)",
            "winner": "IF(count(claimant) = count(*), min(claimant), NULL)",
        }
        collisions_df = aggregate(claims_df, ["surrogate"], agg_exprs).filter(
            "claims > 1"
        )
        flagged_df = join_lookup(candidates_df, collisions_df, "surrogate", "left")
        is_accepted = "claims IS NULL OR winner <=> struct(kind, value)"
        assigned_dfs.append(
            flagged_df.filter(is_accepted).select("kind", "value", "surrogate")
        )
        pending_df = flagged_df.filter(f"NOT ({is_accepted})")
        if pending_df.isEmpty():
            return union_all(assigned_dfs)
    raise SurrogatesExhaustedError(
        f"{pending_df.count()} entities found no free surrogate in {MAX_ATTEMPTS} draws"
    )


def replace_personal_data(docs_df: DataFrame, secret: bytes | None = None) -> DataFrame:
    """Return each row's ``doc_key``, pseudonymised ``text`` and the replaced ``kinds``, one per mention.

    Texts without mentions are unchanged, and null texts become empty strings. With the same ``secret``, an entity gets
    the same surrogate across corpora, barring collisions. If omitted, the secret is derived from a digest of all
    entities. Reruns are then deterministic, but a corpus with very few entities is vulnerable to brute-force guessing.
    """
    mentions_df = store(detect_mentions(docs_df))
    entities_df = store(mentions_df.select("kind", "value").distinct())
    if secret is None:
        digests = entities_df.selectExpr(
            *(f"bit_xor(xxhash64({salt}, kind, value))" for salt in range(4))
        ).first()
        secret = repr(tuple(digests)).encode()

    def apply_edits(chunk: pa.RecordBatch) -> tuple:
        texts = chunk.column("text").to_pylist()
        edits = [doc_edits or [] for doc_edits in chunk.column("edits").to_pylist()]
        for row, text in enumerate(texts):
            segments, cursor = [], 0
            for start, stop, kind, surrogate in (edit.values() for edit in edits[row]):
                segments += text[cursor:start], format_surrogate(
                    kind, text[start:stop], surrogate
                )
                cursor = stop
            texts[row] = "".join([*segments, text[cursor:]])
        return (
            chunk.column("doc_key"),
            texts,
            [[edit["kind"] for edit in doc_edits] for doc_edits in edits],
        )

    surrogates_df = assign_surrogates(entities_df, secret).selectExpr(
        "struct(kind, value) AS entity", "surrogate"
    )
    replacements_df = join_lookup(
        mentions_df.selectExpr("*", "struct(kind, value) AS entity"),
        surrogates_df,
        "entity",
    )
    edits_df = aggregate(
        replacements_df,
        ["doc_key"],
        {"edits": "sort_array(collect_set(struct(start, stop, kind, surrogate)))"},
    )
    joined_df = select_keyed_text(docs_df).join(
        broadcast_if_small(edits_df), "doc_key", "left"
    )
    return map_chunks(
        joined_df, apply_edits, f"{DOC_KEY_FIELD}, text string, kinds array<string>"
    )
