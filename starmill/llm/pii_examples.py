"""Generate synthetic training examples for the PII model when a corpus has no labels.

Random values of each PII kind, along with hard negatives that only resemble PII, are inserted into passages sampled
from the corpus. None of the values is real.
"""

import random
import re
import string
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract, xxhash64

from starmill.llm.pii_rules import Span, extract_digits, luhn_checksum

# Template syntax: <9:2-4> is two to four digits. The other alphabets are letters (a, A), hex digits (h), uppercase
# alphanumerics (K) and alphanumerics (k). <o> is a decimal octet, <l> a valid Luhn check digit and <w> an invalid one.
# If a template includes surrounding context, braces mark the value to label.
FORMATS = {
    "email": [
        "<a:3-9>.<9:2>@<a:4-7><9:1>.<a:5-8>.com",
        "<a:3-9>@<a:4-9>.org",
        "<a:3-7>.<a:3-9>@<a:4-9>.<a:2>",
        "<a:3-9> [at] <a:4-9> [dot] com",
        "<a:3-7>.<a:3-7> (at) <a:4-9> (dot) org",
        "<a:3-9>[at]<a:4-9>.net",
        "<a:3-9> [at] <a:4-9>.com",
        "<a:3-9> @ <a:4-9>.com",
    ],
    "ip": [
        "<o>.<o>.<o>.<o>",
        "<o>[.]<o>[.]<o>[.]<o>",
        "2001:<h:3-4>:<h:4>:<h:1-4>:<h:4>:<h:2-4>:<h:4>:<h:1-4>",
        "2001:<h:3-4>:<h:4>::<h:2-4>:<h:4>",
    ],
    "card": [
        "<9:15><l>",
        "<9:4> <9:4> <9:4> <9:3><l>",
        "<9:4>-<9:4>-<9:4>-<9:3><l>",
        "<9:4>.<9:4>.<9:4>.<9:3><l>",
        "37<9:2> <9:6> <9:4><l>",
        "34<9:12><l>",
    ],
    "phone": [
        "+1 (<9:3>) <9:3>-<9:4>",
        "+<9:2> <9:2-3> <9:3-4> <9:4>",
        "(<9:3>) <9:3>-<9:4>",
        "(<9:2>) <9:4-5>-<9:4>",
        "<9:3>-<9:3>-<9:4>",
        "<9:3>.<9:3>.<9:4>",
        "tel: {0<9:2-3> <9:3-4> <9:4>}",
        "phone {0<9:9-10>}",
        "call {<9:3> <9:3> <9:4>}",
    ],
    "national_id": [
        "<9:3>-<9:2>-<9:4>",
        "<9:3>.<9:3>.<9:3>-<9:2>",
        "SSN: {<9:3> <9:2> <9:4>}",
    ],
    "secret": [
        "AKIA<K:16>",
        "ghp_<k:36>",
        "sk-<k:32-48>",
        'token = "{<h:32-64>}"',
        "token={<k:20-40>}",
        "password={<h:10-24>}",
        "password: {<k:8-16>}",
        "api_key = '{<k:24-40>}'",
        "secret: {<h:32>}",
    ],
    None: [
        "<9:1-6>",
        "<9:1-3>.<9:1-2>",
        "<9:1>.<9:1-2>.<9:1-2>",
        "<o>.3<9:2>.<o>.9<9:2>",
        "<9:15><w>",
        "<9:4> <9:4> <9:4> <9:3><w>",
        "<9:4>-<9:4>-<9:4>-<9:3><w>",
        "20<9:2>-<9:2>-<9:2>",
        "<9:2>.<9:2>.20<9:2>",
        "<9:2>/<9:2>/19<9:2>",
        "<9:2>:<9:2>:<9:2>",
        "19<9:2>-20<9:2>",
        "(20<9:2>) <9:1-3>-<9:2-3>",
        "<9:1-3>,<9:3>,<9:3>",
        "<9:1-4> <9:1-3> <9:1-2>",
        "order <9:7-13>",
        "ISBN 978-<9:1>-<9:3>-<9:5>-<9:1>",
        "commit <h:40>",
        "<h:7-32>",
        "<a:3-8>=<9:1-5>",
        'id = "<h:8-32>"',
        "<A:2-4>-<9:1-4>",
        "<a:3-8><9:1-3>",
        "@<a:4-10>",
        "<a:4-8> @ <9:1-2>",
        "token: <a:2-7>",
    ],
}
ALPHABETS = {
    "9": string.digits,
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "h": string.digits + "abcdef",
    "K": string.ascii_uppercase + string.digits,
    "k": string.ascii_letters + string.digits,
}
PLACEHOLDER = re.compile(r"<(\w):(\d+)(?:-(\d+))?>")
PLAIN_PASSAGE = r"(?<!\S)(?:\p{L}{1,30}[,.]? ){8}"


def generate_synthetic_examples(
    docs: DataFrame, per_format: int = 30, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``per_format`` short texts with labelled spans for each format.

    Each example uses a plain-text passage from a hash-based sample of the documents as context. Only that sample is
    collected to the driver, and it has no more rows than there are examples.
    """
    templates = [
        (kind, template) for kind, variants in FORMATS.items() for template in variants
    ] * per_format
    passages = docs.select(
        regexp_extract("text", PLAIN_PASSAGE, 0).alias("passage")
    ).filter(col("passage") != "")
    sample = (
        passages.distinct()
        .orderBy(xxhash64(lit(seed), "passage"), "passage")
        .take(len(templates))
    )
    contexts = islice(cycle([row.passage for row in sample] or [""]), len(templates))
    rng = random.Random(seed)
    return [
        _build_example(kind, template, context.split(), rng)
        for (kind, template), context in zip(templates, contexts)
    ]


def _build_example(
    kind: str | None, template: str, words: list[str], rng: random.Random
) -> tuple[str, list[Span]]:
    prefix, value, suffix = re.split(
        "[{}]", _fill_template(template if "{" in template else f"{{{template}}}", rng)
    )
    insert_pos = rng.randint(0, len(words))
    before = "".join(f"{word} " for word in words[:insert_pos]) + prefix
    after = (
        suffix
        + rng.choice(["", "", ",", "."])
        + "".join(f" {word}" for word in words[insert_pos:])
    )
    return before + value + after, (
        [Span(kind, len(before), len(before) + len(value))] if kind else []
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                ALPHABETS[match[1]],
                k=rng.randint(int(match[2]), int(match[3] or match[2])),
            )
        )

    value = re.sub(
        "<o>",
        lambda _: str(rng.randrange(256)),
        PLACEHOLDER.sub(expand_placeholder, template),
    )
    check_digit = -luhn_checksum(extract_digits(value) + "0") % 10
    return value.replace("<l>", str(check_digit)).replace(
        "<w>", str((check_digit + rng.randint(1, 9)) % 10)
    )
