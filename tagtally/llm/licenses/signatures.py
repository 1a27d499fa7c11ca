"""Ordered license rules: ``signatures.txt`` plus generated Creative Commons and SPDX rules."""

import re
from collections.abc import Iterable, Iterator
from importlib.resources import files
from string import Template
from typing import NamedTuple

# Priority and confidence for each kind of evidence. A denial, such as "not licensed under ...",
# has no license label and only suppresses overlapping matches.
KINDS = {
    "denial": (5, 0.0),
    "tag": (4, 1.0),
    "text": (3, 0.95),
    "link": (3, 0.9),
    "notice": (3, 0.85),
    "name": (2, 0.6),
    "hint": (1, 0.3),
}

_ABBREVIATIONS = {
    "license": "licen[sc]e",
    "version": r" (?:\W )?(?:version |ver |v |v)?",
    "under": "(?:licen[sc]ed|released|distributed|published|available|provided) under"
    "(?: the terms of)?(?: the| an?)?+",
    "words": r"(?: \S+){0,16}?",
    "noncommercial": "non ?commercial",
    "noderivatives": "no ?deriv(?:s|atives|ative works)",
    "sharealike": "share ?alike",
}

# Creative Commons license elements other than attribution, and the published versions.
_CC_ELEMENTS = {"nc": "$noncommercial", "nd": "$noderivatives", "sa": "$sharealike"}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


class Signature(NamedTuple):
    """A license rule whose ``pattern`` matches whole lowercase words separated by single spaces.

    The rule only runs on texts containing one of its ``keywords``, so every match must include one.
    ``terms`` is the license category, such as permissive, copyleft or noncommercial.
    """

    label: str | None
    terms: str
    priority: int
    confidence: float
    keywords: tuple[str, ...]
    pattern: str


def build_signature(
    label: str | None, terms: str, kind: str, keywords: str, pattern: str
) -> Signature:
    """Build a signature from ``|``-separated keywords and a pattern, expanding abbreviations."""
    expanded = Template(pattern).substitute(_ABBREVIATIONS)
    return Signature(label, terms, *KINDS[kind], tuple(keywords.split("|")), expanded)


def read_signatures(lines: Iterable[str]) -> Iterator[Signature]:
    """Parse signatures from lines in the ``signatures.txt`` format."""
    label, terms = "-", ""
    for line in map(str.strip, lines):
        if line.startswith("["):
            label, terms = line.strip("[]").split()
        elif line and not line.startswith("#"):
            yield build_signature(
                None if label == "-" else label, terms, *line.split(maxsplit=2)
            )


def _build_cc_signatures(label: str, terms: str) -> Iterator[Signature]:
    elements = label.split("-")[2:]
    short_name = " ".join(["by", *elements])
    long_name = " ".join(["attribution", *map(_CC_ELEMENTS.get, elements)])
    for version in _CC_VERSIONS:
        label_and_terms = (f"{label}-{version}", terms)
        version_words = version.replace(".", " ")
        link = f"creativecommons org licenses {short_name} {version_words}"
        yield build_signature(*label_and_terms, "link", "creativecommons", link)
        notice = (
            f"(?:cc {short_name}|{long_name})(?: $license)?${{version}}{version_words}"
        )
        yield build_signature(*label_and_terms, "notice", "cc|attribution", notice)


def _build_spdx_signature(label: str, terms: str) -> Signature:
    identifier = re.sub("[-.]", " ", label)
    return build_signature(
        label, terms, "tag", "spdx", f"spdx license identifier {identifier}"
    )


def _load_standard_signatures() -> tuple[Signature, ...]:
    content = files(__package__).joinpath("signatures.txt").read_text(encoding="utf-8")
    rules = list(read_signatures(content.splitlines()))

    def get_licenses() -> list[tuple[str, str]]:
        return list({rule.label: rule.terms for rule in rules if rule.label}.items())

    for label, terms in get_licenses():
        if label.startswith("cc-by"):
            rules += _build_cc_signatures(label, terms)
    spdx_rules = (
        _build_spdx_signature(label, terms)
        for label, terms in get_licenses()
        if terms != "proprietary"
    )
    return (*rules, *spdx_rules)


SIGNATURES = _load_standard_signatures()
