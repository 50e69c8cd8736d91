"""Small made-up documents with nulls, empty and repeated rows, a very long text and clashing column names."""

import random

SCHEMA = "doc_id bigint, text string, score double, piece string"


def documents() -> list:
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=60)) + "." for _ in range(12)]
    near = base[0].split()
    near[30] = "changed"
    texts = [*base, base[1], " ".join(near), None, "", "   ", "one two", "ONE two", " ".join(rng.choices(words, k=9000))]
    rows = [(k, t, 1.0, "x") for k, t in enumerate(texts)]
    return [*rows, rows[3], (None, base[2], None, None)]
