"""Small made-up corpora for the tests."""

import random

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"


def words(seed: int, n: int, alphabet: str = "abcdefghij") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(alphabet) for _ in range(draw.randint(1, 7))) for _ in range(n)]


def text(seed: int, n: int) -> str:
    return " ".join(words(seed, n))


def odd_rows() -> list[tuple]:
    """Nulls, empty and blank texts, ties, copies, near copies, a repeated row and a long text; made up for the tests."""
    base = text(1, 120)
    near = base.split()
    near[60] = "changed"
    rows = [(1, base), (2, base.upper()), (3, " ".join(near)), (4, None), (5, ""), (6, " \t\n"), (7, "one two"),
            (8, "One  TWO"), (9, text(9, 6000)), (10, "é ß 漢字 \U0001f600 İ"), (11, text(11, 300) + " " + base),
            (12, "no " * 500), (13, text(13, 90)), (13, text(13, 90)), (-5, "x"), (2 ** 60, text(14, 50))]
    return [(i, t, [None, "a", "b", ""][k % 4], ["en", None][k % 2], None) for k, (i, t) in enumerate(rows)]
