"""Detect and redact PII with validated regex rules and a semi-Markov conditional random field.

The rules match standard formats. The model scores whole candidate spans by shape, checksum and surrounding words,
and adds what the rules miss: obfuscated addresses, national phone formats, IDs and secrets.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby, islice, pairwise
from operator import add, itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    concat,
    greatest,
    lit,
    sort_array,
    struct,
    substr,
    transform,
    upper,
)

from starmill.llm.arrays import make_text_udf
from starmill.llm.documents import with_struct_fields
from starmill.llm.pii_rules import (
    RULE_KINDS,
    Span,
    extract_digits,
    is_ip_address,
    luhn_checksum,
    find_rule_spans,
)
from starmill.llm.semi_crf import Segment, SemiMarkovModel, fit_semi_markov

KINDS = (*RULE_KINDS, "national_id", "secret")
SPANS = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"

MAX_ENTITY_TOKENS = 5
CONTEXT_TOKENS = 3
CONTEXT_CHARS = 200

# Every entity contains a trigger: a digit, a literal or obfuscated at sign, a key prefix, or the first character of
# an assigned value. Text far from any trigger has only one possible segmentation, so it needs no decoding.
PII_TRIGGER = re.compile(
    r"""[0-9@\[(A=:](?:(?<=[0-9@])|(?<=[\[(])at[\])]|(?<=A)KIA|(?<=[=:]) ?["']?(\w))"""
)
TOKEN = re.compile(
    r"""
    [\[(] \w{1,4} [\])]                             # a disguise, such as [at]
    | [\w+@] (?:
        [\w%+@/-] | \[(?:\.|at)\] | \.(?=\w)        # a word, with what addresses and numbers hold inside
        | (?<=[0-9a-f]) ::? (?=[0-9a-f]{1,4}\b)     # the colons of an IPv6 address
    )*+
    | \S
    """,
    re.VERBOSE,
)
SHAPES = [
    (re.compile(r"[^\W\dA-Z_]"), "a"),
    (re.compile("[A-Z]"), "A"),
    (re.compile(r"\d"), "9"),
]
ALPHANUMERIC = re.compile(r"[^\W_]+")


def fit_pii_model(
    examples: Iterable[tuple[str, Sequence[Span]]], max_examples: int = 20_000
) -> SemiMarkovModel:
    """Train on up to ``max_examples`` short texts with labelled spans, e.g. from ``generate_synthetic_examples``.

    Labelled spans that are not valid candidates, because they lack a trigger or split a token, are ignored.
    """
    labelled = [
        (window, window.entities(spans))
        for text, spans in islice(examples, max_examples)
        for window in _iter_candidate_windows(text)
    ]
    return fit_semi_markov(labelled, len(KINDS) + 1)


def find_pii(docs: DataFrame, model: SemiMarkovModel) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and exclusive ``end`` (in code points) of each PII match.

    Spans are sorted by kind in ``KINDS`` order, then by start. Rule matches (``by_rule``) are always retained and may
    overlap across kinds; model predictions are added only if they overlap no rule match. Null or empty text has no
    spans. Rows are processed independently, without a shuffle.
    """
    spans = make_text_udf(lambda: partial(_all_spans, model=model), SPANS)
    return with_struct_fields(docs, struct(spans.alias("spans")))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans are fully redacted."""
    sorted_spans = sort_array(
        transform(spans, lambda span: struct(span["start"], span["end"], span["kind"]))
    )

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = text.substr(acc["end"] + 1, span["start"] - acc["end"])
        redacted = concat(
            acc["text"], preceding_text, lit("["), upper(span["kind"]), lit("]")
        )
        return struct(
            redacted.alias("text"), greatest(acc["end"], span["end"]).alias("end")
        )

    def append_remaining_text(acc: Column) -> Column:
        return concat(acc["text"], substr(text, acc["end"] + 1))

    typed_spans = sorted_spans.cast("array<struct<start: int, end: int, kind: string>>")
    return aggregate(
        typed_spans,
        struct(lit("").alias("text"), lit(0).alias("end")),
        redact_span,
        append_remaining_text,
    )


def predict_spans(text: str, model: SemiMarkovModel) -> Iterator[Span]:
    """Yield the entity spans in the highest-scoring segmentation of the text."""
    for window in _iter_candidate_windows(text):
        for segment, label in model.decode(window).items():
            yield Span(KINDS[label - 1], *window.characters(*segment))


def _all_spans(text: str, model: SemiMarkovModel) -> list[tuple[str, int, int, bool]]:
    if not PII_TRIGGER.search(text):
        return []
    rule_spans = find_rule_spans(text)
    rule_mask = bytearray(len(text))
    for _, start, end in rule_spans:
        rule_mask[start:end] = b"\x01" * (end - start)
    model_spans = [
        span
        for span in predict_spans(text, model)
        if not any(rule_mask[span.start : span.end])
    ]
    spans = [(*span, True) for span in rule_spans] + [
        (*span, False) for span in model_spans
    ]
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


class _Token(NamedTuple):
    """A lowercased token and its word shapes, fine to coarse: ``Ab12-x`` gives ``Aa99-a``, ``Aa9-a`` and ``x-x``."""

    text: str
    shape: str
    brief: str
    skeleton: str


def _featurize_token(token: str) -> _Token:
    shape = token
    for pattern, symbol in SHAPES:
        shape = pattern.sub(symbol, shape)
    short_shape = "".join(symbol for symbol, _ in groupby(shape))
    return _Token(token.lower(), shape, short_shape, ALPHANUMERIC.sub("x", short_shape))


class _CandidateWindow:
    """A window of tokens around a cluster of triggers. Implements the ``Lattice`` protocol."""

    def __init__(self, text: str, trigger_ends: Sequence[int]) -> None:
        matches = TOKEN.finditer(
            text,
            max(trigger_ends[0] - CONTEXT_CHARS, 0),
            trigger_ends[-1] + CONTEXT_CHARS,
        )
        offsets = [token.span() for token in matches]
        trigger_indices = {
            bisect_left(offsets, end, key=itemgetter(1)) for end in trigger_ends
        }
        window_start = max(
            min(trigger_indices) - MAX_ENTITY_TOKENS - CONTEXT_TOKENS + 1, 0
        )
        self._places = offsets[
            window_start : max(trigger_indices) + MAX_ENTITY_TOKENS + 1
        ]
        self.length = len(self._places)
        self._clues_before = [
            0,
            *accumulate(
                window_start + i in trigger_indices for i in range(self.length)
            ),
        ]
        self._tokens = [
            _featurize_token(text[start:end]) for start, end in self._places
        ]
        self._gaps = [
            "",
            *(" " * (end < start) for (_, end), (start, _) in pairwise(self._places)),
        ]

    def characters(self, start: int, end: int) -> tuple[int, int]:
        """Convert a token range to character offsets in the text."""
        return self._places[start][0], self._places[end - 1][1]

    def entities(self, spans: Iterable[Span]) -> dict[Segment, int]:
        """Map each candidate segment that exactly matches one of the spans to its label."""
        labels = {(span.start, span.end): KINDS.index(span.kind) + 1 for span in spans}
        candidates = (
            (start, end)
            for end in range(1, self.length + 1)
            for start in self.starts(end)
        )
        return {
            segment: label
            for segment in candidates
            if (label := labels.get(self.characters(*segment)))
        }

    def starts(self, end: int) -> list[int]:
        """Return the start indices of segments ending at ``end`` that fit the length limit and contain a trigger."""
        possible_starts = range(max(end - MAX_ENTITY_TOKENS, 0), end)
        return [
            start
            for start in possible_starts
            if self._clues_before[start] < self._clues_before[end]
        ]

    def features(self, start: int, end: int) -> list[str]:
        """Extract span-level and context features for a candidate segment."""
        tokens, gaps = self._tokens, self._gaps
        span_tokens = tokens[start:end]
        separators = ["", *gaps[start + 1 : end]]
        text, shape, short_shape, skeleton = (
            "".join(map(add, separators, values)) for values in zip(*span_tokens)
        )
        char_classes = "".join(symbol for symbol in "aA9" if symbol in short_shape)
        features = [
            "bias",
            f"skeleton {skeleton} {char_classes}",
            f"size {end - start} {min(len(text) // 4, 12)} {char_classes}",
            f"first {span_tokens[0].brief[:4]}",
            f"last {span_tokens[-1].brief[-4:]}",
            f"prefix {text[:3]} {end - start}",
            f"suffix {text[-3:]}",
            (
                f"after {gaps[end]}{tokens[end].brief[:3]}"
                if end < self.length
                else "after"
            ),
            (
                f"before {tokens[start - 1].brief[-3:]}{gaps[start]}"
                if start
                else "before"
            ),
        ]
        if char_classes == "9":
            digits = extract_digits(text)
            features += [
                f"shape {shape}",
                f"digits {len(digits)} {len(digits) > 12 and luhn_checksum(digits) == 0}",
                f"address {skeleton} {is_ip_address(text)}",
            ]
        left_context = tokens[max(start - CONTEXT_TOKENS, 0) : start]
        return features + [
            f"cue {token.text} {char_classes == 'a'} {end - start == 1}"
            for token in left_context
        ]


def _iter_candidate_windows(text: str) -> Iterator[_CandidateWindow]:
    trigger_ends = []
    for trigger in PII_TRIGGER.finditer(text):
        if trigger_ends and trigger.end() - trigger_ends[-1] > 2 * CONTEXT_CHARS:
            yield _CandidateWindow(text, trigger_ends)
            trigger_ends = []
        trigger_ends.append(trigger.end())
    if trigger_ends:
        yield _CandidateWindow(text, trigger_ends)
