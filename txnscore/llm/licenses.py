"""Licence detection by sentence matching.

The method follows German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification of Source
Code Files" (2010). A text is split into sentences, each is normalised and mapped to the known sentences it contains,
and the resulting sequence is matched against ordered rules. The patterns and rules are defined in ``license_rules``.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from txnscore.llm.documents import with_arrow_columns
from txnscore.llm.license_rules import CUES, RESERVED, RULES, SENTENCES, TERMS, Rule

# Maximum number of unrelated sentences, such as clause numbers, allowed between consecutive sentences of a rule.
MAX_SENTENCES_BETWEEN = 2

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "terms": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )
)
_CUES = re.compile(CUES)
_SENTENCE = re.compile(
    r"\S.*?(?:(?<!\b[vV])\.(?=\s)|(?=\n[ \t\r#*/]*\n)|\Z)", re.DOTALL
)
_WORD = re.compile(r"[0-9]+(?:\.[0-9]+)*|[a-z][a-z0-9]*")
_VERSION_WORDING = re.compile(
    r"(?:\bversion|\bv\.?|(?<=gpl)v)\s*(?=[0-9])|(?<=[0-9])\.0\b|\bversion\b"
)
_KNOWN_SENTENCE_PATTERN = re.compile(
    r"\b(?:" + "|".join(f"({pattern})" for pattern in SENTENCES.values()) + r")\b"
)
_IDENTIFIERS = list(SENTENCES)


class _Sentence(NamedTuple):
    identifier: str
    number: int
    start: int
    end: int


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect licences in each document's full text, without a shuffle, and add these columns:

    - ``findings``: each ``license`` and its ``terms``, with the ``start`` of its first sentence and the ``end`` of its
      last as code point offsets. Case, punctuation, comment markers and line breaks are ignored. Negated grants are
      not reported.
    - ``licenses``: the distinct licence names, sorted.
    - ``terms``: the most restrictive terms found. ``reserved`` applies only if no licence is granted, since open
      licences often begin with "All rights reserved".

    Text that is null, empty or has no licence notice gets no findings and null terms. Duplicate rows get the same
    result.
    """

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        prefiltered = (
            pc.if_else(pc.match_substring_regex(texts, CUES), texts, "")
            .fill_null("")
            .to_pylist()
        )
        return [
            pa.array(
                [
                    [*_apply_rules([*_find_known_sentences(text)], rules)]
                    for text in prefiltered
                ],
                _FINDINGS_TYPE,
            )
        ]

    def rank_terms(terms: Column) -> Column:
        return F.struct(
            F.array_position(F.lit([RESERVED, *TERMS]), terms), terms.alias("terms")
        )

    scanned = with_arrow_columns(
        docs,
        scan_batch,
        f"findings {from_arrow_type(_FINDINGS_TYPE).simpleString()}",
        "text",
    )
    strictest = F.array_max(F.transform("findings.terms", rank_terms))["terms"]
    return scanned.withColumns(
        {
            "licenses": F.sort_array(F.array_distinct("findings.license")),
            "terms": strictest,
        }
    )


def _find_known_sentences(text: str) -> Iterator[_Sentence]:
    for index, sentence in enumerate(_SENTENCE.finditer(text)):
        if _CUES.search(sentence[0]):
            for match in _KNOWN_SENTENCE_PATTERN.finditer(_normalise(sentence[0])):
                yield _Sentence(
                    _IDENTIFIERS[match.lastindex - 1], index, *sentence.span()
                )


def _normalise(sentence: str) -> str:
    return " ".join(
        _WORD.findall(
            _VERSION_WORDING.sub(" ", sentence.lower().replace("licenc", "licens"))
        )
    )


def _apply_rules(
    sentences: list[_Sentence], rules: Sequence[Rule]
) -> Iterator[tuple[str, str, int, int]]:
    """Yield findings from the known sentences. At each position, the first matching rule consumes its sentences."""
    pos = 0
    while pos < len(sentences):
        rule = next(
            (
                rule
                for rule in rules
                if _matches_rule(rule, sentences[pos : pos + len(rule.sentences)])
            ),
            None,
        )
        next_pos = pos + (len(rule.sentences) if rule else 1)
        if rule:
            yield rule.license, rule.terms, sentences[pos].start, sentences[
                next_pos - 1
            ].end
        pos = next_pos


def _matches_rule(rule: Rule, sentences: list[_Sentence]) -> bool:
    gaps = (
        current.number - previous.number - 1
        for previous, current in zip(sentences, sentences[1:])
    )
    identifiers = tuple(sentence.identifier for sentence in sentences)
    return identifiers == rule.sentences and all(
        gap <= MAX_SENTENCES_BETWEEN for gap in gaps
    )
