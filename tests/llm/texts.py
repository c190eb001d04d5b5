"""Texts made up for the tests: invented words, copies, odd and empty rows."""

import random

SCHEMA = "doc_id long, text string"


def documents(seed=5, n=120):
    """Rows with copies, near copies, shared lines, empty, null and long texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéüñ", k=rng.randint(2, 7))) for _ in range(300)]
    text = lambda k: " ".join(rng.choices(words, k=k))
    shared = [text(9) for _ in range(6)]
    out = []
    for i in range(n):
        lines = [text(rng.randint(1, 40)) for _ in range(rng.randint(1, 6))]
        if i % 3 == 0:
            line = rng.choice(shared)
            capitals = "".join(c.upper() if c.isascii() else c for c in line)
            lines.insert(rng.randrange(len(lines) + 1), f"  {capitals if i % 2 else line}\t")
        if i % 10 == 4 and out:
            lines = (out[-3][1] or "x").split("\n")
            lines[-1] += " " + text(1) * (i % 4)
        out.append((i * 7 % 101 if i % 11 == 0 else i, "\n".join(lines)))
    out += [(900, None), (901, ""), (902, " \n\t\n"), (903, "one"), (904, "one two"), (None, text(30)), (None, None)]
    out += [(905, text(20000)), (906, "word " * 5000), (907, "é" * 30000), out[5], out[5], (out[6][0], out[7][1])]
    return out
