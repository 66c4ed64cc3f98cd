"""Detect credentials in text using built-in Spark functions, without a shuffle.

Three regex patterns match secrets with a known format. Other secrets are detected by entropy: a window slides over each
long run of characters from one class, and the run is reported if any window has high Shannon entropy.
"""

import math
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.functions.expressions import typed_literal
from txnscore.llm.documents import text_or_empty


class CharacterClass(NamedTuple):
    """Runs of ``alphabet`` are reported as ``kind`` if any ``window`` reaches ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


# Twenty random characters have about 3.35 bits of entropy each in hexadecimal, and 4.05 in standard or URL-safe Base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
)

# Common high-entropy false positives: numbers, words and paths, UUIDs, placeholders and alphabet sequences.
ALLOW_LIST = (
    r"[0-9_/+-]+",
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[_/+-])++",
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?i).*(?:example|sample|dummy|placeholder|changeme|xxxxx|abcdefg|0123456).*",
)

PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
MIN_ASSIGNED_CHARS = 8

_UNITS_PER_BIT = 1 << 24


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``, an array of structs with ``kind``, ``start``, ``end`` and, for entropy hits, peak ``entropy``.

    A span covers an entire match or run. Offsets are zero-based code points with an exclusive end; the secret value is
    never included. Spans of the same kind do not overlap, but spans of different kinds may. They are sorted by start,
    then by the order of their kinds in ``PATTERNS`` and ``classes``.

    Runs that fully match an ``allow_list`` pattern are excluded from entropy detection. Matches of ``PATTERNS`` are
    reported regardless. Null or empty texts have no secrets, and duplicate rows get identical results.
    """
    findings = [(kind, _pattern_spans(kind)) for kind in PATTERNS]
    findings += [
        (char_class.kind, _entropy_spans(char_class, allow_list))
        for char_class in classes
    ]
    labelled = [
        _label_spans(spans, kind, precedence)
        for precedence, (kind, spans) in enumerate(findings)
    ]
    return docs.withColumn("secrets", F.sort_array(F.concat(*labelled))["secret"])


def _label_spans(spans: Column, kind: str, precedence: int) -> Column:
    def label_span(span: Column) -> Column:
        secret = F.struct(
            F.lit(kind).alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "entropy")),
        )
        return F.struct(
            span["start"].alias("start"),
            F.lit(precedence).alias("precedence"),
            secret.alias("secret"),
        )

    return F.transform(spans, label_span)


def _pattern_spans(kind: str) -> Column:
    def has_long_value(span: Column) -> Column:
        return (
            F.length(F.regexp_extract(span["value"], PATTERNS[kind], 2))
            >= MIN_ASSIGNED_CHARS
        )

    spans = _find_matches(PATTERNS[kind])
    return F.filter(spans, has_long_value) if kind == "assign" else spans


def _entropy_spans(char_class: CharacterClass, allow_list: Sequence[str]) -> Column:
    allow_pattern = "|".join(rf"\A(?:{pattern})\z" for pattern in allow_list) or "(?!)"
    runs = _find_matches(
        f"{_character_set(char_class.alphabet)}{{{char_class.window},}}"
    )
    candidates = F.filter(runs, lambda run: ~run["value"].rlike(allow_pattern))
    scored = F.transform(
        candidates,
        lambda run: run.withField("entropy", _peak_entropy(run["value"], char_class)),
    )
    return F.filter(scored, lambda run: run["entropy"] >= char_class.min_bits)


def _peak_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy over all sliding windows of a run.

    A single pass maintains per-character counts. When a character enters or leaves the window, only its term in the sum
    is updated. Terms are fixed-point integers, so rounding error does not accumulate over long runs.
    """
    window = char_class.window
    probabilities = (count / window for count in range(1, window + 1))
    terms = typed_literal(
        [0, *(round(-p * math.log2(p) * _UNITS_PER_BIT) for p in probabilities)],
        "array<int>",
    )

    def make_event(symbol: Column, delta: int, completes_window: Column) -> Column:
        return F.struct(
            symbol.alias("symbol"),
            F.lit(delta).alias("change"),
            completes_window.alias("completes"),
        )

    def build_events(codes: Column) -> Column:
        def slide_window(code: Column, i: Column) -> Column:
            return F.array(
                make_event(F.get(codes, i - window), -1, F.lit(False)),
                make_event(code, 1, i >= window - 1),
            )

        return F.filter(
            F.flatten(F.transform(codes, slide_window)),
            lambda event: event["symbol"].isNotNull(),
        )

    def make_state(counts: Column, entropy: Column, peak: Column) -> Column:
        return F.struct(
            counts.alias("counts"), entropy.alias("entropy"), peak.alias("peak")
        )

    def update_state(acc: Column, event: Column) -> Column:
        old_count = acc["counts"][event["symbol"]]
        new_count = old_count + event["change"]
        counts = F.transform(
            acc["counts"],
            lambda count, i: F.when(i == event["symbol"], new_count).otherwise(count),
        )
        entropy = acc["entropy"] - terms[old_count] + terms[new_count]
        return make_state(
            counts,
            entropy,
            F.greatest(acc["peak"], F.when(event["completes"], entropy)),
        )

    codes = F.transform(
        F.split(run, ""), lambda char: F.position(char, F.lit(char_class.alphabet)) - 1
    )
    initial_state = make_state(
        F.array_repeat(F.lit(0), len(char_class.alphabet)), F.lit(0), F.lit(0)
    )
    return (
        F.aggregate(_let(codes, build_events), initial_state, update_state)["peak"]
        / _UNITS_PER_BIT
    )


def _find_matches(pattern: str) -> Column:
    """Find the leftmost non-overlapping matches in the text. Offsets are prefix sums of the gap and match lengths."""

    def make_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        null_entropy = F.lit(None).cast("double")
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            null_entropy.alias("entropy"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text_or_empty(), pattern), 1, F.size(matches))
        ends = _prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            )
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, make_span)
        ).otherwise(F.array())

    return _let(
        F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0), locate_matches
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending to an array would be quadratic in the match count."""

    def scan(totals: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            totals,
            lambda total, i: total + F.coalesce(F.get(totals, i - stride), F.lit(0)),
        )

    return _let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr) + 1).cast("int")), arr, scan
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, regardless of how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _character_set(alphabet: str) -> str:
    """Build a regex character class from ranges, which Java matches much faster than a list of single characters."""
    codes = set(map(ord, alphabet))
    starts, ends = (
        sorted(code for code in codes if code + step not in codes) for step in (-1, 1)
    )
    return (
        "["
        + "".join(rf"\x{{{start:x}}}-\x{{{end:x}}}" for start, end in zip(starts, ends))
        + "]"
    )
