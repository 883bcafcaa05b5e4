"""PII candidate patterns and the labeling functions that vote on the matched spans.

Each labeling function reads a candidate's ``kind``, ``value`` and preceding context (``before``), and returns
1 (PII), -1 (not PII) or 0 (abstain). None is assumed to be reliable. The word lists are English-only.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)


@dataclass(frozen=True)
class CandidateFinder:
    """A regex for PII candidates, applied only to texts that match the prefilter character class ``needs``.

    A match from a ``base`` finder that passes :func:`is_valid_value` is treated as PII regardless of the votes.
    """

    kind: str
    needs: str
    pattern: str
    base: bool = False


# Possessive quantifiers and anchoring at the start of a run keep matching linear and avoid stack overflow on long runs.
FINDERS = (
    CandidateFinder(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        True,
    ),
    CandidateFinder("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", True),
    CandidateFinder("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", True),
    CandidateFinder("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", True),
    CandidateFinder(
        "email",
        r"[\[(]",
        r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
    ),
    CandidateFinder(
        "phone",
        "[0-9]",
        r"(?<![\w+(.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
    ),
    CandidateFinder("ssn", "[0-9]", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    CandidateFinder(
        "birthdate",
        "[0-9]",
        r"\b(?:[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})\b",
    ),
    CandidateFinder(
        "secret",
        "[0-9]",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
    ),
    CandidateFinder(
        "address",
        "[0-9]",
        r"\b[0-9]{1,5} (?:[A-Z][a-z]++ ){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive)\b",
    ),
    CandidateFinder(
        "name", r"\p{Lu}", r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?: \p{Lu}\p{Ll}++)++"
    ),
)

KINDS = tuple(dict.fromkeys(finder.kind for finder in FINDERS))

# Typical format of each PII kind.
_TYPICAL_FORMATS = {
    "email": r"[A-Za-z0-9].*[.\]) ][A-Za-z]{2,}",
    "ip": r"[1-9][0-9]{0,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}",
    "card": r"[0-9]{15,16}|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}",
    "ssn": r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    "address": r"[1-9].*",
}

# Gazetteers of common given names, email providers, card issuer prefixes and access key prefixes.
_GIVEN_NAMES = (
    "Ahmed Alice Ana Andrew Anna Barbara Bob Carlos Charles Daniel David Elizabeth Emily Emma Fatima George Hans "
    "James Jane Jean Jennifer Jessica John José Joseph Juan Julia Karen Laura Linda Lisa Luis Maria Marie Mark "
    "Mary Matthew Michael Mohammed Olivia Patricia Paul Peter Pierre Priya Richard Robert Sarah Sofia Susan "
    "Thomas Wei William"
)
_KNOWN_VALUES = {
    "email": r"(?i)@(?:gmail|gmx|hotmail|icloud|mail|outlook|proton|yahoo)",
    "card": r"^(?:3[47]|4|5[1-5]|6011|65)",
    "secret": r"^(?:AIza|AKIA|gh[opsu]_|glpat-|sk[_-]|xox[abp]-)",
    "name": rf"\b(?:{'|'.join(_GIVEN_NAMES.split())}) ",
}

# Non-personal values: role-based mailboxes, reserved IP ranges, and organization or place names.
_NON_PERSONAL_VALUES = {
    "email": r"(?i)^(?:admin|info|no-?reply|postmaster|sales|support)\b",
    "ip": r"^(?:0|10|127|192\.168|255)\.",
    "name": r"\b(?:Avenue|Bank|City|College|Company|Corp|County|Inc|License|Museum|Road|Street|University)\b",
}

# Context keywords: positive cues precede each PII kind, negative cues precede non-personal numbers or codes.
_POSITIVE_CUES = {
    "email": "contact|e-?mail|mailto|write to",
    "ip": "address|client|host|ip|logged in",
    "card": "amex|card|credit|debit|mastercard|visa",
    "phone": "call|cell|fax|mobile|phone|tel",
    "ssn": "social security|ssn",
    "birthdate": "birth|birthday|born|dob",
    "secret": "api_?key|bearer|key|passwd|password|secret|token",
    "address": "address|lives? at|ship to",
    "name": "dear|dr|mr|mrs|ms|name|prof|signed",
}
_NEGATIVE_CUES = (
    "build|checksum|commit|invoice|isbn|md5|order|serial|sha[0-9]*|sku|tracking|version"
)


def extract_digits() -> Column:
    """Return the ``value`` column with all non-digit characters removed."""
    return regexp_replace("value", "[^0-9]+", "")


def is_valid_value() -> Column:
    """Return whether ``value`` passes validation for its kind, or null if the kind has no validation rule."""
    has_valid_octets = forall(
        split("value", r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    checks = {
        "email": lit(True),
        "ip": has_valid_octets,
        "card": length(extract_digits()).between(14, 19)
        & _passes_luhn(extract_digits()),
        "phone": length(extract_digits()).between(10, 15),
    }
    return _select_by_kind(checks)


def build_labeling_functions() -> dict[str, Column]:
    """Return a vote column per labeling function: three regex-based, two gazetteer-based and two context-based."""
    value = col("value")

    def preceded_by(cues: str) -> Column:
        return col("before").rlike(rf"(?i)(?<![a-z])(?:{cues})\b\W*(?:\w+\W+){{0,2}}$")

    def vote(
        positive: Column | bool = False, negative: Column | bool = False
    ) -> Column:
        return when(lit(positive), 1).when(lit(negative), -1).otherwise(0)

    return {
        "usual_form": vote(
            _select_by_kind(
                {
                    kind: value.rlike(f"^(?:{regex})$")
                    for kind, regex in _TYPICAL_FORMATS.items()
                }
            )
        ),
        "validity": vote(is_valid_value(), ~is_valid_value()),
        "monotony": vote(
            negative=value.rlike(r"^\W*(\w)(?:\W*+\1)++$|\b(\p{L}++) \2\b")
        ),
        "known_value": vote(
            _select_by_kind(
                {kind: value.rlike(regex) for kind, regex in _KNOWN_VALUES.items()}
            )
        ),
        "impersonal_value": vote(
            negative=_select_by_kind(
                {
                    kind: value.rlike(regex)
                    for kind, regex in _NON_PERSONAL_VALUES.items()
                }
            )
        ),
        "cue": vote(
            _select_by_kind(
                {kind: preceded_by(cues) for kind, cues in _POSITIVE_CUES.items()}
            )
        ),
        "counter_cue": vote(negative=preceded_by(_NEGATIVE_CUES)),
    }


def _select_by_kind(exprs_by_kind: Mapping[str, Column]) -> Column:
    return coalesce(
        *(when(col("kind") == kind, expr) for kind, expr in exprs_by_kind.items())
    )


def _passes_luhn(number: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return (
        aggregate(
            transform(split(reverse(number), ""), luhn_term),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )
