"""Small made-up corpora for the tests, and plain Python versions of what the operators promise."""

import random
import re

WORD = re.compile("[^\x20\x09-\x0D]+")
BLANKS = " \t\n\x0b\x0c\r"
TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéo") for _ in range(rng.randint(1, 7))) for _ in range(words))


def odd_texts() -> dict[int, str | None]:
    """Made-up texts with copies, near copies, shared lines and passages, and NULL, empty and very long ones."""
    line, passage = prose(900, 12), prose(901, 120)
    texts: list[str | None] = [None, "", " \t\n ", "one", "One", "a b c d", "a b c d", prose(1, 12_000)]
    texts += [prose(i, 60) for i in range(2, 8)] * 2
    texts += [prose(2, 60).replace(" ", "  ", 3).upper().replace("É", "é"), prose(3, 60) + " more", "x " * 500, "Ab\u0085ß " * 300]
    texts += [f"{prose(20 + i, 5)}\n {line.title() if i % 2 else line}\t\n{prose(40 + i, 9)}\n{line}" for i in range(7)]
    texts += [f"{prose(60 + i, 20)} {passage} {prose(80 + i, 20)}" for i in range(4)]
    return dict(enumerate(texts))


def groups(ids: list[int], linked) -> dict[int, int]:
    """The least id connected with each id."""
    label = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and linked(a, b) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label
