"""Synthetic training sentences for the default model, for users without their own labelled data.

Each sentence contains a random value in a common PII format or a similar-looking non-PII value,
with either context keywords or neutral text around it.
"""

import string
from collections.abc import Callable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    explode,
    length,
    lit,
    split,
    struct,
    when,
)


def _parse_list(text: str) -> list[str]:
    return [
        entry.strip() for line in text.strip().splitlines() for entry in line.split("|")
    ]


# Template placeholders: # = digit, N = digit 2-9, x = hex digit, A = uppercase letter, b = 0-255,
# y = year, m = month, w = word, T = top-level domain, X = eight hex digits, Z = eight alphanumeric
# characters, P = well-known key prefix, J = JWT prefix. All other characters are literals.
_FORMATS = {
    "email": """
        w [at] w [dot] T | w (at) w (dot) T | w(at)w.T | w.w[at]w.T | w at w dot T | w## @ w.T
        wéw@w.T | w.w@w.T | w.##@w#.w.T""",
    "ip": """
        b.b.b.b | b[.]b[.]b[.]b | b.b.b[.]b | 2xxx:xxxx:xxx:x:xxxx:xxxx:xx:xxxx | 2xxx:xxx::xxxx:x
        fe80::xxxx:xxxx:xxxx:xxxx | 2xxx:xxx::# | 2xxx:xxx:xxxx::xxxx:xxx:xxxx""",
    "card": """
        4############### | 5### #### #### #### | 4###-####-####-#### | 6011.####.####.####
        37## ###### ##### | 34############# | 4############""",
    "phone": """
        (N##) N##-#### | N##-N##-#### | N##.N##.#### | 1-8##-N##-####
        +1 (N##) N##-#### | +## ## #### #### | +########### | 0# ## ## ## ## | 0#.##.##.##.##
        0## ####### | 0###/###### | (0##) #### #### | 0## #### #### | 6## ## ## ##""",
    "ssn": "1##-N#-N### | 4##-N#-N### | 0N#-N#-N###",
    "iban": """
        DE00 #### #### #### #### ## | ES00#################### | FR00 #### #### #### #### #### ###
        GB00AAAA############## | GB00 AAAA #### #### #### ## | LU00 AAAA #### #### ##""",
    "secret": "PZZZZ | PZZZ | PAA#AAAA#AAAA#AAAA | P##########-ZZZ | JZZZ.ZZZZ.ZZZZZ | PZZZZZZ",
}
# Formats that count as PII only when the context indicates it.
_AMBIGUOUS = {
    "phone": "N##N###### | N##-#### | N## ### ### | N## N## ####",
    "ssn": "2##N#N### | 4##N#N### | 5## N# N### | 1## N# ####",
    "secret": "XXXX | XXXXX | XXXXXXXX | ZZZ | ZZZZ | ZZ/Z+ZZ | ZZZZZ== | X-xxxx-4xxx-xxxx-Xxxxx",
}
_PASSWORDS = _parse_list("w### | Aw#! | w-w-w | Z | w_y | A#w$Z")
_KEY_PREFIXES = "AKIA AIza ghp_ glpat- hf_ sk_live_ sk- xoxb-".split()
# Dates and times, which are non-PII regardless of the preceding context.
_DATETIME_FORMATS = _parse_list("y-m-m | m.m.y | m/m/y | y-y | y-m-m m:m:m | m:m:m")
# Dates and times, amounts, product codes and other false positives of the candidate patterns.
_NON_PII_FORMATS = _DATETIME_FORMATS + _parse_list("""
    y y y | y y y y | ymm | #:#:#
    #.####### | N ### ### | N#.###.### | N####.## | N##.9##.###.### | N# N# N# N# N#
    978-#-###-#####-# | 978########## | 1######### | 1############ | 1.N#.N###.N##
    xx:xx:xx:xx:xx:xx | AA## AAAA #### | AA############ | N###-#### | N####-####
    9### #### #### #### | 8############### | ###-#######-####### | w at w.w | w @ N#.##
    1## ### #### | ### ## y | ## ### #### | N00 N00 N000 | N# N## N# N## | N### N### N###
    #.## #.## #.## | w/y/m/w-w-w | w_w_w_y | w-w-w-#### | AwAwAw#Aw | /w/w/w#/w_w
    """) + _parse_list("|".join(_AMBIGUOUS.values()))
# PII formats that are negatives when the context identifies them as something else.
_HARD_NEGATIVE_FORMATS = _parse_list("N##-N##-#### | 1##-N#-N### | 0## #######")

_PII_PREFIXES = {
    "email": [
        "Email: ",
        "You can write to ",
        "Kontakt: ",
        "Mon courriel est ",
        "Correo ",
    ],
    "ip": [
        "Login from ",
        "The client address is ",
        "IP: ",
        "Adresse IP ",
        "Der Server ",
    ],
    "card": [
        "Paid with Visa ",
        "My card number is ",
        "Kreditkarte: ",
        "Carte ",
        "Tarjeta n.º ",
    ],
    "phone": [
        "Call me on ",
        "Tel. ",
        "Phone: ",
        "Fax ",
        "Mein Handy: ",
        "Tél : ",
        "Teléfono ",
    ],
    "ssn": ["SSN: ", "Their social security number is ", "Taxpayer number "],
    "iban": ["IBAN ", "Please transfer it to ", "Konto: ", "Sur le compte ", "Cuenta "],
    "secret": [
        'token = "',
        "API_KEY=",
        "Bearer ",
        '"secret": "',
        "the access key is ",
        "Clave: ",
    ],
}
_NON_PII_PREFIXES = (
    "Order #|Invoice no. |ISBN |Serial number: |Build |Tracking code |id=|Total: $|Timestamp |"
    "Date: |Part |Rechnung Nr. |Commande |Pedido |commit |sha256: |Checksum = |uuid: |File "
).split("|")
_NEUTRAL_PREFIXES = ["", "w w ", "w, w w ", "w. w ", "w\n", "w (", "w: "]
# Generic sentence openers that give no signal about the value that follows.
_PLAIN_PREFIXES = (
    "We counted |It was |The values are |See |Sizes: |as shown in |Readings of |Row 4: |name = |"
    "Es waren |Il y avait |Los datos: "
).split("|")
_SUFFIXES = ["", ".", " w w.", ", w w", "\nw", ". w", ") w", '" w']
_UNITS = [" people", " EUR", " km", " views", " bytes", "%"]


def generate_example_sentences(
    spark: SparkSession, count: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``)."""
    rng = Random(seed)
    # Serialize the rows into a single literal to avoid starting Python workers on the executors.
    serialized = "\x1e".join("\x1f".join(_generate_sentence(rng)) for _ in range(count))
    records = spark.range(1, numPartitions=1).select(
        explode(split(lit(serialized), "\x1e"))
    )
    kind, prefix, value, suffix = (split("col", "\x1f")[i] for i in range(4))
    span = struct(
        kind.alias("kind"),
        length(prefix).alias("start"),
        (length(prefix) + length(value)).alias("end"),
    )
    spans = array_compact(array(when(kind != "", span)))
    return records.select(
        concat(prefix, value, suffix).alias("text"), spans.alias("spans")
    )


def _generate_sentence(rng: Random) -> tuple[str, str, str, str]:
    """Return a random ``(kind, prefix, value, suffix)``, where ``kind`` is empty for non-PII."""

    def generate_from(templates: list[str]) -> str:
        return _fill_template(rng.choice(templates), rng)

    def sample_neutral_prefix() -> str:
        return (
            rng.choice(_PLAIN_PREFIXES)
            if rng.random() < 0.4
            else generate_from(_NEUTRAL_PREFIXES)
        )

    has_keyword = rng.random() < 0.5
    secret_draw = rng.random()
    if secret_draw < 0.02:
        keyword_prefix = rng.choice(["password: ", "PWD=", "Passwort: ", "secret = '"])
        return (
            "secret",
            keyword_prefix,
            generate_from(_PASSWORDS),
            generate_from(["", " w", "\nw", "'"]),
        )
    if secret_draw < 0.03:
        header, footer = (
            f"-----{marker} PRIVATE KEY-----" for marker in ("BEGIN", "END")
        )
        private_key = header + generate_from(["\nZZZ/ZZZZ+Z\nZZZZ==\n"]) + footer
        return "secret", sample_neutral_prefix(), private_key, generate_from(_SUFFIXES)
    if rng.random() < 0.5:
        kind = rng.choice([*_FORMATS, "phone"])
        ambiguous_formats = _parse_list(_AMBIGUOUS.get(kind, "")) if has_keyword else []
        value = generate_from(_parse_list(_FORMATS[kind]) + ambiguous_formats)
        prefix = (
            rng.choice(_PII_PREFIXES[kind]) if has_keyword else sample_neutral_prefix()
        )
        if kind in _CHECK_DIGITS:
            # A valid check digit distinguishes these values from unrelated adjacent numbers.
            prefix += generate_from(["", "", "## "])
            return (
                kind,
                prefix,
                _CHECK_DIGITS[kind](value),
                generate_from([*_SUFFIXES, " m/## w"]),
            )
        return kind, prefix, value, generate_from(_SUFFIXES)
    if has_keyword:
        return (
            "",
            rng.choice(_NON_PII_PREFIXES),
            generate_from(_NON_PII_FORMATS + _HARD_NEGATIVE_FORMATS),
            generate_from(_SUFFIXES),
        )
    if rng.random() < 0.25:
        keyword_prefix = rng.choice(rng.choice(list(_PII_PREFIXES.values())))
        return (
            "",
            keyword_prefix,
            generate_from(_DATETIME_FORMATS),
            generate_from(_SUFFIXES),
        )
    suffix = rng.choice(_UNITS) if rng.random() < 0.2 else generate_from(_SUFFIXES)
    return "", sample_neutral_prefix(), generate_from(_NON_PII_FORMATS), suffix


def _fill_template(template: str, rng: Random) -> str:
    generators: dict[str, Callable[[], object]] = {
        "#": lambda: rng.randint(0, 9),
        "N": lambda: rng.randint(2, 9),
        "x": lambda: rng.choice("0123456789abcdef"),
        "A": lambda: rng.choice(string.ascii_uppercase),
        "b": lambda: rng.randint(0, 255),
        "y": lambda: rng.randint(1950, 2030),
        "m": lambda: f"{rng.randint(1, 12):02d}",
        "w": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9))),
        "T": lambda: rng.choice(["com", "org", "net", "de", "fr", "es", "info"]),
        "X": lambda: f"{rng.getrandbits(32):08x}",
        "Z": lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=8)),
        "J": lambda: "eyJ",
        "P": lambda: rng.choice(_KEY_PREFIXES),
    }
    return "".join(str(generators[c]()) if c in generators else c for c in template)


def _with_luhn_digit(card: str) -> str:
    digits = [int(c) for c in reversed(card[:-1]) if c.isdigit()]
    total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2])
    return f"{card[:-1]}{-total % 10}"


def _with_iban_digits(iban: str) -> str:
    number = int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4] if c != " "))
    return f"{iban[:2]}{98 - number % 97:02d}{iban[4:]}"


_CHECK_DIGITS = {"card": _with_luhn_digit, "iban": _with_iban_digits}
