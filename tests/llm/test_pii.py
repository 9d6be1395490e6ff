"""Test PII detection and redaction. All addresses, numbers and keys are synthetic."""

import re
from hashlib import sha256
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col

from starmill.llm.documents import read_corpus_table
from starmill.llm.pii import find_pii, fit_pii_model, predict_spans, redact_spans
from starmill.llm.pii_examples import generate_synthetic_examples
from starmill.llm.pii_rules import find_rule_spans
from starmill.llm.queries import personal_data
from starmill.llm.semi_crf import OUTSIDE, Lattice, SemiMarkovModel, fit_semi_markov
from tests.llm.made_up import DOCUMENTS_SCHEMA


def passes_luhn(digits: str) -> bool:
    doubled = [int(digit) * 2 for digit in digits[-2::-2]]
    return (
        sum(map(int, digits[::-2])) + sum(value - 9 * (value > 9) for value in doubled)
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 8 <= len(digits) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_pii_model(
        generate_synthetic_examples(read_corpus_table(spark, small_dir))
    )


def test_linear_scans_match_reference_regexes():
    rng, seen_kinds = Random(0), set()
    parts = [
        "a",
        "b.c",
        "@",
        "@",
        ".",
        ".1",
        ".256",
        ".007",
        "_",
        " ",
        "-",
        "+1",
        "(",
        "0",
        "4242",
        "42424242",
        "é",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 16)))
        assert find_rule_spans(text) == find_reference_spans(text), text
        seen_kinds.update(span.kind for span in find_rule_spans(text))
    assert seen_kinds == set(REFERENCE_RULES)


def enumerate_segmentations(lattice: Lattice, n_labels: int, start: int = 0):
    if start == lattice.length:
        yield []
        return
    ends = [
        end
        for end in range(start + 1, lattice.length + 1)
        if start in lattice.starts(end)
    ]
    for end, label in [
        (start + 1, OUTSIDE),
        *((end, label) for end in ends for label in range(1, n_labels)),
    ]:
        yield from (
            [(start, end, label), *rest]
            for rest in enumerate_segmentations(lattice, n_labels, end)
        )


def score_segmentation(
    model: SemiMarkovModel, lattice: Lattice, segments: list
) -> float:
    labels = [OUTSIDE, *(label for _, _, label in segments)]
    emission_score = sum(
        model.scores(lattice.features(start, end))[label]
        for start, end, label in segments
        if label
    )
    return emission_score + model.transitions[labels[:-1], labels[1:]].sum()


LATTICE = SimpleNamespace(
    length=5,
    starts=lambda end: range(max(end - 3, 0), end),
    features=lambda start, end: [f"start {start}", f"size {end - start}"],
)


def test_decode_returns_highest_scoring_segmentation():
    feature_names = [
        *(f"start {start}" for start in range(5)),
        *(f"size {size}" for size in (1, 2, 3)),
    ]
    for seed in range(20):
        normal = np.random.default_rng(seed).normal
        model = SemiMarkovModel(
            {name: i for i, name in enumerate(feature_names)},
            normal(size=(8, 3)),
            normal(size=(3, 3)),
        )
        _, best = max(
            (score_segmentation(model, LATTICE, segments), segments)
            for segments in enumerate_segmentations(LATTICE, 3)
        )
        assert model.decode(LATTICE) == {
            (start, end): label for start, end, label in best if label
        }


def test_fitted_probabilities_match_frequencies_of_conflicting_labels():
    gold_spans = [{(0, 2): 1}] * 3 + [{(0, 3): 2}]
    model = fit_semi_markov(
        [(LATTICE, spans) for spans in gold_spans * 10], 3, steps=500, penalty=0
    )
    weights = sorted(
        np.exp(score_segmentation(model, LATTICE, segments))
        for segments in enumerate_segmentations(LATTICE, 3)
    )
    assert np.array(weights[-2:]) / sum(weights) == pytest.approx(
        [0.25, 0.75], abs=0.02
    )


def test_exact_match_accuracy_on_held_out_examples(spark, medium_dir, model):
    held_out = generate_synthetic_examples(
        read_corpus_table(spark, medium_dir), per_format=10, seed=1
    )
    assert (
        np.mean([list(predict_spans(text, model)) == spans for text, spans in held_out])
        >= 0.98
    )


def test_redacts_rule_and_model_spans_without_false_positives(frame, model):
    expected = {
        "😀 Write to ada.77@mail.example.org or 10.0.0.7, please.": "😀 Write to [EMAIL] or [IP], please.",
        "Her number is (415) 555-0132 and her id 078-05-1120.": "Her number is [PHONE] and her id [NATIONAL_ID].",
        "Ask jonas[at]example.net for password=9f3b27c41d08ae65b2 now": "Ask [EMAIL] for password=[SECRET] now",
        "Pay with 4242 4242 4242 4242, not 4242424242424241.": "Pay with [CARD], not 4242424242424241.",
        "Version 2.0 came on 2021-03-04 at 10:30:15.": "Version 2.0 came on 2021-03-04 at 10:30:15.",
        "Both at once: a@10.0.0.7 here": "Both at once: [EMAIL][IP] here",
        None: None,
    }
    result = find_pii(frame(DOCUMENTS_SCHEMA, list(enumerate(expected))), model)
    assert (
        dict(result.select("text", redact_spans(col("text"), col("spans"))).collect())
        == expected
    )


def test_report_counts_and_includes_reference_spans(spark, medium_dir):
    texts = dict(
        read_corpus_table(spark, medium_dir).select("doc_id", "text").collect()
    )
    for row in personal_data(spark, medium_dir).collect():
        spans = find_reference_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not texts
