"""Synthetic text generators for tests."""

from random import Random

DOCUMENTS_SCHEMA = "doc_id long, text string"


def words(rng: Random, count: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return [
        "".join(rng.choices("aeioubdklmnrstéñ", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def sentence(rng: Random, n_words: int = 8) -> str:
    return " ".join(words(rng, n_words)).capitalize() + "."


def generate_prose(rng: Random, n_lines: int, sentences_per_line: int = 3) -> str:
    return "\n".join(
        " ".join(sentence(rng) for _ in range(sentences_per_line))
        for _ in range(n_lines)
    )


def apply_random_edits(
    rng: Random, text: str, n_edits: int, alphabet: str = "xyz 😀"
) -> str:
    """Apply ``n_edits`` random character insertions, deletions or substitutions to the text."""
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        n_inserted, n_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = text[:pos] + rng.choice(alphabet) * n_inserted + text[pos + n_deleted :]
    return text


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents covering null IDs and texts, blank and very long texts, and duplicate rows, texts and IDs."""
    rng = Random(0)
    duplicate_row_text = generate_prose(rng, 4)
    shared_text = generate_prose(rng, 4)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, generate_prose(rng, 1500)),
        (5, duplicate_row_text),
        (5, duplicate_row_text),
        (7, shared_text),
        (6, shared_text),
        (None, shared_text),
        (None, generate_prose(rng, 4)),
        (None, None),
        (8, generate_prose(rng, 4)),
        (8, generate_prose(rng, 4)),
        (9, "a" * 100_000),
        (-10, "\x00😀▁ \r\n"),
    ]
