"""Licence scanning by sentences and rules (German et al., 2010), with built-in functions only.

Each sentence that touches on licensing is normalised and, if all of it is a known sentence, gives
that one's identifier. Ordered rules are then matched against the sequence. So a notice with a
word or a clause added, missing or out of place is reported as unrecognised, not mistaken for the
original. All of it happens within a row: there is no shuffle, and no row is heavier than its text.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from peerlens.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    GRANT_PATTERN,
    NAMED_LICENSES,
    NAMING_SENTENCES,
    RULES,
    SENTENCES,
    LicenseRule,
)

NO_LICENSE = "none"
UNRECOGNISED = "unrecognised"

# The words, capitals and all, with which a notice opens a line even if no stop came before.
_SENTENCE_STARTS = (
    "Copyright|All [Rr]ights|SPDX|Licen[sc]e[d:]|Dual|Released|Distributed|Permission|Everyone"
    "|Redistribution|This (?:work|file|program|library|software) is"
)
_SENTENCE_ENDS = (
    r"(?<=[.!?])(?<!\b[vV]\.|\b(?:Inc|Ltd)\.(?= [a-z]))[\x22\x27)]*\s",
    r"(?<=conditions:|restrictions:|met:)",
    rf"(?<=\n)[^\p{{L}}\p{{N}}\n]*+(?:\n|(?={_SENTENCE_STARTS}))",
)
_SENTENCE_END = rf"[.!?:\n](?:{'|'.join(_SENTENCE_ENDS)})"
_TAG_LINE = r":(?<=Identifier:|Licen[sc]e:)[^\n]++"
# An unknown sentence with such words may grant a further licence, or restrict a known one.
_OTHER_TERMS = f" (?:{GRANT_PATTERN}(?! (?:the|this) license )|non ?commercial) "
_UNKNOWN = "other"
_UNKNOWN_LICENSE = "other_license"
_UNKNOWN_TERMS = "other_terms"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Per row: ``doc_id``, its ``licenses``, their most restrictive ``category``, ``sentence_ids``.

    Licences are listed once each, in the order of the rules. "All rights reserved" is part of a
    notice if it stands directly ahead of it or after its copyright line. Without a licence, the
    category is ``unrecognised`` if the text speaks of one and otherwise ``none``, as for a null or
    empty text. Nor is a text called permissive if it also has terms that are not understood.

    Every row is scanned whole, however long, repeated or without an id as well. An empty table
    gives an empty one, and other columns are ignored.
    """
    text = f"regexp_replace(coalesce(text, ''), r'{_TAG_LINE}', '$0\\n')"
    has_cue = " OR ".join(f"contains(s, '{cue}')" for cue in LICENSE_KEYWORDS)
    cued = f"filter(transform(split({text}, r'{_SENTENCE_END}'), s -> lower(s)), s -> {has_cue})"
    normalised = f"transform({cued}, s -> {_normalised_sql()})"
    identified = (
        f"flatten(transform({normalised}, s -> {_sentence_ids_sql(sentences)}))"
    )
    category = f"""CASE
        WHEN strictness > {CATEGORIES.index("permissive")}
            OR strictness >= 0 AND NOT array_contains(sentence_ids, '{_UNKNOWN_TERMS}')
            THEN {_array_sql(CATEGORIES)}[strictness]
        WHEN exists(sentence_ids, id -> id NOT IN ('{_UNKNOWN}', 'copyright')) THEN '{UNRECOGNISED}'
        ELSE '{NO_LICENSE}' END AS category"""
    return (
        docs.selectExpr("doc_id", f"{identified} AS sentence_ids")
        .selectExpr("*", f"{_matched_rules_sql(rules)} AS matched")
        .selectExpr("*", "array_max(matched.strictness) AS strictness")
        .selectExpr(
            "doc_id",
            "array_distinct(matched.license) licenses",
            category,
            "sentence_ids",
        )
    )


def _normalised_sql() -> str:
    """The lower-case sentence ``s`` in its normal form, with a blank at either end."""
    plain = r"regexp_replace(concat(' ', s, ' '), r'[^\p{L}\p{N}]+', ' ')"
    form = f"replace({plain}, 'licenc', 'licens')"
    for name, _, spellings in NAMED_LICENSES:
        form = f"regexp_replace({form}, ' {spellings}(?= )', ' <{name}>')"
    return form


def _sentence_ids_sql(sentences: Mapping[str, str]) -> str:
    """The identifier of the normalised sentence ``s``, or one for each licence that it names."""
    named = (
        "transform(regexp_extract_all(s, '<([^>]+)>'), name -> '{}_' || name)".format
    )
    cases = [
        *(
            (f"^ (?:{pattern}) $", f"array('{name}')")
            for name, pattern in sentences.items()
        ),
        *(
            (f"^ (?:{pattern}) $", named(kind))
            for kind, pattern in NAMING_SENTENCES.items()
        ),
        (_OTHER_TERMS, f"array('{_UNKNOWN_TERMS}')"),
        (" licens", f"array('{_UNKNOWN_LICENSE}')"),
        (f" (?:{'|'.join(LICENSE_KEYWORDS)})", f"array('{_UNKNOWN}')"),
    ]
    branches = " ".join(
        f"WHEN s RLIKE r'{pattern}' THEN {ids}" for pattern, ids in cases
    )
    return f"CASE {branches} ELSE array() END"


def _matched_rules_sql(rules: Sequence[LicenseRule]) -> str:
    """Fold the rules over ``sentence_ids``; each that matches blanks out its sentences."""
    table = ", ".join(
        f"struct('{''.join(f'<{s}>' for s in rule.sentences)}' AS pattern,"
        f" '{rule.license}' AS license, {CATEGORIES.index(rule.category)} AS strictness)"
        for rule in rules
    )
    blanked = "replace(state.rest, rule.pattern, '|')"
    for reservation in ("<rights_reserved>|", "<copyright><rights_reserved>"):
        blanked = f"replace({blanked}, '{reservation}', '|')"
    return f"""aggregate(
        if(size(sentence_ids) > 0, array({table}), array()),
        struct(
            concat('<', array_join(sentence_ids, '><'), '>') AS rest,
            CAST(array() AS array<struct<pattern string, license string, strictness int>>) AS hits
        ),
        (state, rule) -> if(
            contains(state.rest, rule.pattern),
            struct({blanked} AS rest, array_append(state.hits, rule) AS hits),
            state
        ),
        state -> state.hits
    )"""


def _array_sql(values: Sequence[str]) -> str:
    return f"array({', '.join(map(repr, values))})"
