"""Repaired conversations against a plain search over all edits."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from placerank.llm.conversation_repair import repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, cost string"


def plain_repair(turns: list[tuple[int | None, str, str]]) -> tuple:
    """Faults, price, letters and hash of one conversation; ``turns`` are in order."""
    seen, faults = set(), []
    for _, role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(at: int, end: str, inserts: int) -> tuple[int, str, tuple[str, ...]] | None:
        options = [(0, "", ())] if at == len(turns) and end in ("", "a") else []

        def then(price: int, letter: str, line: str | None, moved: int, left: int):
            role = line[0] if line else ""
            if line is None or end + role in ("s", "u", "su", "ua", "au"):
                rest = best(at + moved, role if line else end, left)
                if rest:
                    options.append((price + rest[0], letter + rest[1], (() if line is None else (line,)) + rest[2]))

        if inserts:
            then(5, "I", "user:", 0, inserts - 1)
            then(5, "I", "assistant:", 0, inserts - 1)
        if at < len(turns):
            _, role, text = turns[at]
            then(2, "D", None, 1, 2)
            if faults[at] not in ("blank", "duplicate"):
                more = 5 * (faults[at] == "truncated")
                if role:
                    then(more, "K", f"{role}:{text}", 1, 2)
                then(more + 1, "R", f"user:{text}", 1, 2)
                then(more + 1, "R", f"assistant:{text}", 1, 2)
        return min(options, default=None)

    cost, letters, lines = best(0, "", 2)
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = zip(turns[:-1], turns[1:], strict=True)
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairs), cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_repairs_equal_a_full_search(spark):
    # The turns are made up for the test.
    draw = random.Random(4)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", ""]
    texts = ["Yes.", "No!", "Why?", "cut off", "so . \n", " ", "", "é 😀.", "word " * 3000 + "end."]
    talks = {c: [(t, draw.choice(roles), draw.choice(texts)) for t in sorted(draw.sample(range(40), draw.randint(1, 13)))] for c in range(250)}
    talks[300] = [(t, "user" if t % 2 else "assistant", f"Turn {t}.") for t in range(60)]
    talks[301] = [(None, "user", "Why?"), (None, "user", "Why?")]
    talks[302] = [(2**40, "system", "Yes.")]
    rows = [(c, *turn, "mine", "mine") for c, turns in talks.items() for turn in turns]
    rows += [(303, 0, None, None, "", ""), (None, 1, "user", "Yes.", "", "")]
    talks[303], talks[304] = [(0, "", "")], []
    draw.shuffle(rows)
    found = repaired_conversations(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in talks for _ in range(2)], "conv_id long")
    ).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == {c: plain_repair(turns) for c, turns in talks.items()}
    assert len(found) == len(talks)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repaired_conversations(empty, empty).count() == 0


def test_long_conversation(spark):
    turns = [(1, t, "user" if t % 2 == 0 else "assistant", "Yes." if t == 0 else f"Turn {t}.", "", "") for t in range(30_001)]
    got = repaired_conversations(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(1,)], "conv_id long")).first()
    assert (got.cost, got.illegal, got.audit) == (2, 0, "K" * 30_000 + "D")
