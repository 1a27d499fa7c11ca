"""Regex patterns and feature extraction for candidate PII spans.

Every pattern runs in linear time and uses no stack for repetitions, so a very long run of letters
or digits can't stall or crash a task. Offsets are in code points, with the end exclusive.
"""

import operator
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    conv,
    flatten,
    left,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    substring,
    transform,
    when,
)

from tagtally.llm.columns import let, named_struct, prefix_scan

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 16
# Format features use at most this many leading characters. The span itself is never truncated.
_FORMAT_SAMPLE = 128
# Prefixes of well-known keys and tokens.
_KEY_PREFIX = (
    "^(?:A[KS]IA|AIza|gh[opsu]_|glpat-|hf_|[ps]k[_-]|xox[abps]-|eyJ|-----BEGIN)"
)


class CandidatePattern(NamedTuple):
    """A regex for one kind of PII, run only on texts that pass its ``trigger`` prefilter."""

    kind: str
    trigger: str
    pattern: str
    # Validated matches of a base pattern count as PII regardless of the model score.
    is_base: bool = False


_TRIGGERS = {
    "digit": lambda text: text.rlike("[0-9]"),
    "at_sign": lambda text: text.contains("@"),
    "assignment": lambda text: text.contains("=") | text.contains(":"),
    "armour": lambda text: text.contains("PRIVATE KEY"),
    "colon": lambda text: text.contains(":"),
    "spelled": lambda text: text.rlike(r"[@\[(]")
    | text.contains(" dot ")
    | text.contains(" DOT "),
}

_AT = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"

CANDIDATE_PATTERNS = (
    # A leftmost match starts a run of local-part characters or follows the previous match.
    # Anchoring it there avoids retrying at every letter of a word.
    CandidatePattern(
        "email",
        "at_sign",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_base=True,
    ),
    CandidatePattern(
        "ip", "digit", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", is_base=True
    ),
    CandidatePattern("card", "digit", r"[0-9](?:[ -]?[0-9]){15,}+", is_base=True),
    CandidatePattern("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", is_base=True),
    CandidatePattern(
        "email",
        "spelled",
        rf"(?i)(?<![\p{{L}}\d._%+-])[\p{{L}}\d._%+-]{{1,64}}+{_AT}"
        rf"[\p{{L}}\d-]{{1,63}}+(?:{_DOT}[\p{{L}}\d-]{{1,63}}+){{1,5}}+",
    ),
    CandidatePattern("ip", "digit", r"(?<!\d)\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}(?!\d)"),
    CandidatePattern(
        "ip",
        "colon",
        r"(?i)(?<![\w:])[\da-f]{1,4}(?::[\da-f]{0,4}){1,6}:[\da-f]{1,4}\b",
    ),
    CandidatePattern("card", "digit", r"(?<!\d)\d{13,19}(?!\d)"),
    CandidatePattern(
        "card",
        "digit",
        r"(?<![\d-])\d{4}([ .-])(?:(?:\d{4}\1){2}\d{4}|\d{6}\1\d{5})(?!\d)",
    ),
    CandidatePattern(
        "phone",
        "digit",
        r"(?=[\d(+])(?<![\w+])(?:\+\d{1,3}[ .-]?|1[ .-])?"
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    ),
    CandidatePattern(
        "phone",
        "digit",
        r"(?=[\d(+])(?<![\w+])(?:\+\d{1,3} ?|\(\d{2,5}\) ?)?\d(?:[ ./-]?\d){6,13}(?!\d)",
    ),
    CandidatePattern("ssn", "digit", r"(?<!\d)\d{3}([ -]?)\d{2}\1\d{4}(?!\d)"),
    CandidatePattern(
        "iban",
        "digit",
        r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b",
    ),
    CandidatePattern(
        "secret",
        "digit",
        r"(?<![\w+/-])(?=[\w+/-]{20})(?:eyJ[\w-]++\.[\w-]++\.|(?=[A-Za-z_+/-]*+\d))[\w+/-]++=*+",
    ),
    CandidatePattern(
        "secret",
        "assignment",
        r"(?i)(?<=[=: \"'])(?<=(?:passwor[dt]|passwd|pwd|secret) ?[=:] ?[\"']?)[^\s\"']{6,}+",
    ),
    CandidatePattern(
        "secret",
        "armour",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----[\w+/=\s]++(?:-----END [A-Z ]{1,32}-----)?",
    ),
)

# Context keywords for each kind of PII in English, German, French and Spanish, then keywords that
# precede non-PII numbers, and units that follow quantities.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|kontakt|courriel|correo",
    "ip": "ip|ipv[46]|address|host|server|client|adresse|dirección|from",
    "card": "card|visa|mastercard|amex|credit|debit|paid|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|call|fax|mobile|cell|telefon|handy|tél|téléphone|teléfono|móvil",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "secret": r"\w*(?:token|secret|key|passwor[dt]|passwd|pwd)|bearer|credentials?|clé|clave",
}
NON_PII_KEYWORDS = (
    "order|invoice|isbn|serial|version|build|ref|sku|part|tracking|ticket|id|total|price|date|time"
    "|timestamp|mac|ratio|pages|rechnung|bestellung|facture|commande|factura|pedido"
    "|commit|sha|sha1|sha256|md5|checksum|digest|hash|uuid|file"
)
UNITS = "%|€|(?:usd|eur|euros?|dollars|km|kg|ms|bytes|people|views|units)\\b"


def find_candidates(text: Column) -> Column:
    """Return all pattern matches, each with its ``value`` and ``before``/``after`` context."""

    def apply_patterns(triggered: Column) -> Column:
        matches = (
            when(triggered[rule.trigger], _find_pattern_matches(text, rule))
            for rule in CANDIDATE_PATTERNS
        )
        return flatten(transform(array_compact(array(*matches)), _locate_matches))

    return let(
        named_struct(
            **{name: predicate(text) for name, predicate in _TRIGGERS.items()}
        ),
        apply_patterns,
    )


def _find_pattern_matches(text: Column, rule: CandidatePattern) -> Column:
    """Return a pattern's matches and the text segments around them, or null if there are none."""
    return let(
        regexp_extract_all(text, lit(rule.pattern), 0),
        lambda values: when(
            size(values) > 0,
            named_struct(
                kind=lit(rule.kind),
                is_base=lit(rule.is_base),
                values=values,
                gaps=split(text, rule.pattern),
            ),
        ),
    )


def _locate_matches(matches: Column) -> Column:
    values, gaps = matches["values"], matches.gaps
    offset_deltas = transform(values, lambda value, i: length(gaps[i]) + length(value))
    return transform(
        prefix_scan(offset_deltas, operator.add),
        lambda end, i: named_struct(
            kind=matches.kind,
            is_base=matches.is_base,
            start=end - length(values[i]),
            end=end,
            value=values[i],
            before=substring(gaps[i], -_CONTEXT_BEFORE, _CONTEXT_BEFORE),
            after=substring(gaps[i + 1], 1, _CONTEXT_AFTER),
        ),
    )


def is_validated_match(candidate: Column) -> Column:
    """Return whether a candidate comes from a base pattern and passes validation for its kind."""
    digits = _digits(candidate.value)
    octet = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"
    is_valid = (
        when(
            candidate.kind == "ip",
            candidate.value.rlike(rf"^(?:{octet}\.){{3}}{octet}$"),
        )
        .when(
            candidate.kind == "card",
            length(digits).between(16, 19) & _passes_luhn(digits),
        )
        .when(candidate.kind == "phone", length(digits).between(8, 15))
        .otherwise(True)
    )
    return candidate.is_base & is_valid


def features(candidate: Column) -> Column:
    """Return a candidate's format and context features as an integer array."""
    value = left(candidate.value, lit(_FORMAT_SAMPLE))
    before, after = candidate.before, candidate.after
    digits = _digits(value)

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?iU)\b(?:{keywords})\b")

    has_context_keyword = coalesce(
        *(
            when(candidate.kind == kind, is_preceded_by(keywords))
            for kind, keywords in CONTEXT_KEYWORDS.items()
        )
    )
    over_255 = value.rlike(r"25[6-9]|2[6-9]\d|[3-9]\d\d")
    is_valid_ip = when(value.contains(":"), value.rlike("::|(?::.*){7}")).otherwise(
        ~over_255
    )
    is_valid = (
        when(candidate.kind == "card", _passes_luhn(digits))
        .when(candidate.kind == "iban", _passes_mod_97(value))
        .when(
            candidate.kind == "ssn", digits.rlike(r"^(?!000|666|9)...(?!00)..(?!0000)")
        )
        .when(candidate.kind == "ip", is_valid_ip)
        .otherwise(True)
    )
    feature_columns = [
        *(candidate.kind == kind for kind in KINDS),
        is_valid,
        length(value),
        length(digits),
        F.ascii(digits),
        length(regexp_extract(value, r"\d+", 0)),
        length(regexp_extract(value, r"\w*$", 0)),
        *(
            count_matches(pattern)
            for pattern in (r"\d+", " ", "-", r"\.", "/", ":", r"[\[(]", "@")
        ),
        value.startswith("+"),
        value.contains("::"),
        value.rlike(r"(?i)\bdot\b"),
        value.rlike(r"\b(?:19|20)\d\d\b"),
        value.rlike(r"\b\d{3}\D{1,2}\d{3}\D\d{4}$"),
        value.rlike(_KEY_PREFIX),
        value.rlike("^[0-9a-f-]+$"),
        10 * _entropy(value),
        count_matches("[a-z][A-Z0-9]|[A-Z][0-9]|[0-9][A-Za-z]") * 100 / length(value),
        before.rlike(r"[=:] ?[\"']?\z"),
        has_context_keyword,
        is_preceded_by(NON_PII_KEYWORDS),
        before.rlike(r"(?:[\w#$€/=]|\w[.:-]|[\d)] )\z"),
        after.rlike(r"^(?:\w|[.,:/-]\w| \d)"),
        after.rlike(f"(?i)^ ?(?:{UNITS})"),
    ]
    return array(*(feature.cast("int") for feature in feature_columns))


def _entropy(value: Column) -> Column:
    """Return the Shannon entropy of the value in bits per character."""

    def surprisal(char: Column) -> Column:
        return -log2(1 - length(replace(value, char)) / length(value))

    total = aggregate(
        split(value, ""), lit(0.0), lambda acc, char: acc + surprisal(char)
    )
    return total / length(value)


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        regexp_extract_all(reverse(digits), lit("."), 0),
        lambda c, i: when(i % 2 == 0, c.cast("int")).otherwise(doubled[c.cast("int")]),
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _passes_mod_97(iban: Column) -> Column:
    rotated = regexp_replace(iban, "^(....)(.*)", "$2$1")
    numbers = transform(
        regexp_extract_all(rotated, lit(r"\w"), 0),
        lambda c: conv(c, 36, 10).cast("int"),
    )
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )
    return remainder == 1
