"""Feature extraction for PII candidates, based on their format and surrounding text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, length, lit, regexp_count

from tallyhouse.llm.privacy.patterns import CANDIDATE_KINDS

# Keywords that typically precede a PII or non-PII value, in English, German, French and Spanish.
_PII_KEYWORDS = (
    "account|acct|bearer|birth|born|call|card|carte|cell|clave|compte|contraseña|credential|cuenta|dob|fax|"
    "iban|karte|key|konto|mastercard|mobile?|pass(?:e|port|wd|word|wort)|phone|pwd|secret|security|ssn|"
    "tarjeta|t[eé]l|telefon|teléfono|t[eé]l[eé]phone|token|visa"
)
_NON_PII_KEYWORDS = (
    "article|bestellung|build|checksum|commande|commit|date|doi|ean|hash|invoice|isbn|md5|order|pedido|"
    "population|price|ref|serial|sha[0-9]*|sku|time|timestamp|total|tracking|version"
)


def _build_keyword_pattern(keywords: str) -> str:
    """Build a regex matching any keyword with at most two filler words between it and the candidate."""
    return rf"(?iu)(?<!\p{{L}})(?:{keywords})(?:\P{{L}}+(?:is|me|at|on|no|nr|number|id|of)){{0,2}}\P{{L}}*\z"


# Each feature counts the matches of a pattern in the candidate's `value`, `before` or `after` field.
_COUNT_FEATURES = {
    "digits": ("value", "[0-9]"),
    "digit_groups": ("value", "[0-9]+"),
    "groups_of_three": ("value", "(?<![0-9])[0-9]{3}(?![0-9])"),
    "groups_of_four": ("value", "(?<![0-9])[0-9]{4}(?![0-9])"),
    "leading_digits": ("value", r"\G[0-9]"),
    "capitals": ("value", r"\p{Lu}"),
    "small_letters": ("value", r"\p{Ll}"),
    "letters_beyond_hex": ("value", "[G-Zg-z]"),
    "class_changes": ("value", "[a-z](?=[A-Z0-9])|[0-9](?=[A-Za-z])"),
    "spaces": ("value", " "),
    "dots": ("value", r"\."),
    "dashes": ("value", "-"),
    "colons": ("value", ":"),
    "path_marks": ("value", "[/_]"),
    "dialling_marks": ("value", r"^[+0]|\([0-9]+\)"),
    "year_first_or_last": (
        "value",
        r"^\(?(?:19|20)[0-9]{2}[^0-9]|[^0-9](?:19|20)[0-9]{2}\z",
    ),
    "issuer_prefix": (
        "value",
        "^(?:AKIA|ASIA|AIza|eyJ|gh[pousr]_|[sr]k[-_]|xox[abp]-)",
    ),
    "private_cue": ("before", _build_keyword_pattern(_PII_KEYWORDS)),
    "harmless_cue": ("before", _build_keyword_pattern(_NON_PII_KEYWORDS)),
    "assigned": ("before", r"""[=:] ?["']?\z"""),
    "inside_a_word": ("before", r"[\p{L}0-9/_-]\z"),
    "runs_on": ("after", r"^[\p{L}0-9/_-]"),
    "unit": ("after", r"(?i)^ (?:€|eur|usd|km|kg|bytes|people)(?!\p{L})"),
}


def features(candidate: Column) -> Column:
    """Build the feature vector for a span found by a candidate matcher."""
    values = [
        length(candidate.value),
        *(candidate.kind == kind for kind in CANDIDATE_KINDS),
        *(
            regexp_count(candidate[field], lit(pattern))
            for field, pattern in _COUNT_FEATURES.values()
        ),
    ]
    return array(*(value.cast("double") for value in values))
