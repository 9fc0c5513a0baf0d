"""Repair of the turn structure of conversations with the cheapest edits.

A well-formed conversation has an optional system turn and then turns of user and
assistant by turns.  Turns can be kept, given another role or deleted, and empty ones
inserted, each at a price.  The state of a repaired beginning (nothing, or the role it
ends with) is all that the rest depends on, so the prices of finishing from each state
form a short vector, and its differences are bounded.

That leaves few different vectors.  For every vector and every possible block of
``BLOCK`` turns a table holds the vector before the block and the price added (the
Four-Russians method), so a conversation is priced by one lookup per block, from its
end.  The blocks are then expanded turn by turn, and the edits read off from the start,
the first in the alphabet where several are cheapest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placerank.llm.tables import saved

RESPEAK, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
BLOCK = 4

#: What a repaired beginning ends with, and the state after one more turn by its role.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
FINISHED = (NOTHING, ASSISTANT)
NEVER = 1 << 20

#: Kinds of turns: the one that must go, then each role with a whole or a truncated text.
ROLES = "sua?"
MUST_GO, KINDS = 0, 1 + 2 * len(ROLES)


def _edits(state: int, kind: int, rest: tuple[int, ...]) -> Iterator[tuple[int, str, int]]:
    """Price, letter and next state of every edit of a turn; ``rest`` prices what follows it."""
    yield DELETE + rest[state], "D", state
    if kind != MUST_GO:
        role, cut = ROLES[(kind - 1) // 2], CUT_SHORT * ((kind - 1) % 2)
        if (state, role) in AFTER:
            yield cut + rest[AFTER[state, role]], "K", AFTER[state, role]
        for role in "ua":
            if (state, role) in AFTER:
                yield RESPEAK + cut + rest[AFTER[state, role]], "R", AFTER[state, role]


def _with_inserts(prices: list[int]) -> tuple[int, ...]:
    for _ in AFTER:
        for (state, role), then in AFTER.items():
            if role != "s":
                prices[state] = min(prices[state], INSERT + prices[then])
    return tuple(prices)


class BlockTables:
    """All price vectors, and their changes by single turns and by blocks of turns."""

    def __init__(self) -> None:
        end = _with_inserts([0 if s in FINISHED else NEVER for s in range(4)])
        self.vectors, number, self.step, self.price = [end], {end: 0}, [], []
        for vector in self.vectors:  # grows while new vectors turn up
            for kind in range(KINDS):
                before = _with_inserts([min(p for p, _, _ in _edits(s, kind, vector)) for s in range(4)])
                low = min(before)
                before = tuple(p - low for p in before)
                if before not in number:
                    number[before] = len(self.vectors)
                    self.vectors.append(before)
                self.step.append(number[before])
                self.price.append(low)
        shape = len(self.vectors), KINDS
        self.step, self.price = np.array(self.step).reshape(shape), np.array(self.price).reshape(shape)
        blocks = np.array(list(product(range(KINDS), repeat=BLOCK)))
        self.block_step = np.repeat(np.arange(len(self.vectors))[:, None], len(blocks), axis=1)
        self.block_price = np.zeros_like(self.block_step)
        for kind in blocks.T[::-1]:
            self.block_price += self.price[self.block_step, kind]
            self.block_step = self.step[self.block_step, kind]
        self.edits = cache(self._first_edits)

    def _first_edits(self, vector: int, kind: int, state: int) -> tuple[str, int]:
        """The letters up to and with a turn's own edit, and the state after it.

        ``vector`` prices what follows the turn.  Of equally cheap edits the first
        letter in the alphabet wins; each letter has one outcome.
        """
        after, letters = self.vectors[vector], ""
        before = _with_inserts([min(p for p, _, _ in _edits(s, kind, after)) for s in range(4)])
        while True:
            choices = {letter: then for price, letter, then in _edits(state, kind, after) if price == before[state]}
            choices |= {
                "I": then for (s, role), then in AFTER.items() if s == state and role != "s" and INSERT + before[then] == before[state]
            }
            letter = min(choices)
            letters, state = letters + letter, choices[letter]
            if letter != "I":
                return letters, state

    def repair(self, kinds: np.ndarray) -> tuple[int, str]:
        """The lowest price of a conversation's edits, and their letters in order."""
        codes = np.zeros(len(kinds) // BLOCK, dtype=np.int64)
        odd = len(kinds) % BLOCK  # the first few turns are stepped through one by one
        for column in kinds[odd:].reshape(-1, BLOCK).T:
            codes = codes * KINDS + column
        vector, total, ends = 0, 0, np.zeros(len(codes), dtype=np.int64)
        for n in range(len(codes) - 1, -1, -1):
            ends[n] = vector
            total += self.block_price[vector, codes[n]]
            vector = self.block_step[vector, codes[n]]
        after = np.zeros(len(kinds), dtype=np.int64)
        for n in range(odd - 1, -1, -1):
            after[n] = vector
            total += self.price[vector, kinds[n]]
            vector = self.step[vector, kinds[n]]
        for k in range(BLOCK - 1, -1, -1):  # all blocks at once, from their last turns
            after[odd + k :: BLOCK] = ends
            ends = self.step[ends, kinds[odd + k :: BLOCK]]
        letters, state = [], NOTHING
        for turn in zip(after.tolist(), kinds.tolist(), strict=True):
            own, state = self.edits(*turn, state)
            letters.append(own)
        while state not in FINISHED:
            letters.append("I")
            state = AFTER[state, "u" if (state, "u") in AFTER else "a"]
        return int(total + self.vectors[vector][NOTHING]), "".join(letters)


@cache
def tables() -> BlockTables:
    return BlockTables()


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, bool]]:
    """Cut sorted batches by conversation: its id, a stretch of its rows, and whether it is the first."""
    last = None
    for batch in batches:
        ids = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)] if len(ids) else [0]
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            yield int(ids[low]), batch.slice(low, high - low), ids[low] != last
            last = ids[low]


#: Faults of turns, and neighbours that are in order: each role's number times 4 plus the next one's.
WHOLE, BLANK, DUPLICATE, TRUNCATED = range(4)
IN_ORDER = [4 * ROLES.index(a) + ROLES.index(b) for a, b in ("su", "ua", "au")]


class _Turns:
    """What one conversation's turns come to; each turn takes a byte."""

    def __init__(self, conv: int):
        self.conv, self.signs, self.low, self.high, self.numbers = conv, [], None, None, 0

    def add(self, numbers: pa.Array, signs: pa.Array) -> None:
        self.signs.append(signs.to_numpy().astype(np.uint8))
        known = numbers.drop_null().to_numpy()
        if len(known):
            self.numbers += int((known[1:] != known[:-1]).sum()) + (known[0] != self.high)
            self.low, self.high = known[0] if self.low is None else self.low, known[-1]

    def result(self) -> tuple:
        role, fault = np.divmod(np.concatenate(self.signs), 4)
        gaps = 0 if self.low is None else int(self.high) - int(self.low) + 1 - int(self.numbers)
        counts = [int((fault == f).sum()) for f in (BLANK, DUPLICATE, TRUNCATED)]
        illegal = int((~np.isin(4 * role[:-1] + role[1:], IN_ORDER)).sum())
        kinds = np.where((fault == BLANK) | (fault == DUPLICATE), MUST_GO, 1 + 2 * role + (fault == TRUNCATED))
        return self.conv, gaps, *counts, illegal, *tables().repair(kinds)


COLUMNS = {c: pa.int64() for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")} | {"audit": pa.string()}
#: Conversations that are returned in one batch.
BATCH = 1000


def _batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), columns.values(), strict=True)], names=list(columns))


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the faults of every conversation and find its cheapest edits."""
    turns, done = None, []
    for conv, part, first in _stretches(batches):
        if first:
            if turns:
                done.append(turns.result())
            if len(done) >= BATCH:
                yield _batch(done, COLUMNS)
                done = []
            turns = _Turns(conv)
        turns.add(part.column(1), part.column(2))
    if turns:
        yield _batch([*done, turns.result()], COLUMNS)


class _Writer:
    """Applies the edits of one conversation to its turns, and hashes the lines."""

    def __init__(self, letters: str):
        self.letters, self.at, self.state, self.hash, self.begun = letters, 0, NOTHING, hashlib.sha256(), False

    def _write(self, role: str, text: str) -> None:
        self.state = AFTER[self.state, role[0]]
        self.hash.update(("\n" * self.begun + f"{role}:{text}").encode())
        self.begun = True

    def _next_role(self) -> str:
        return "assistant" if self.state == USER else "user"

    def insert(self) -> None:
        while self.letters[self.at : self.at + 1] == "I":
            self._write(self._next_role(), "")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self.insert()
        letter = self.letters[self.at]
        if letter != "D":
            self._write(role if letter == "K" else self._next_role(), text)
        self.at += 1

    def digest(self) -> str:
        self.insert()
        return self.hash.hexdigest()


HASHED = {"conv_id": pa.int64(), "repaired_sha256": pa.string()}


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash every repaired conversation; the letters of its edits come first, then its turns."""
    writer, conv, done = None, None, []
    for own, part, first in _stretches(batches):
        rows = zip(*(part.column(k).to_pylist() for k in (1, 2, 3)), strict=True)
        if first:
            if writer:
                done.append((conv, writer.digest()))
            if len(done) >= BATCH:
                yield _batch(done, HASHED)
                done = []
            conv, writer = own, _Writer(next(rows)[0])
        for _, role, text in rows:
            writer.turn(role, text)
    if writer:
        yield _batch([*done, (conv, writer.digest())], HASHED)


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Find the faults of conversations and the cheapest edits that mend them.

    ``turns`` needs ``conv_id`` (integer), ``turn``, ``role`` and ``text``; the column
    ``conv_id`` of ``conversations`` names those to report.  Returns one row for each:

    * ``gaps``: turn numbers missing between the first and the last one;
    * ``blank, duplicate, truncated``: turns without text, with the role and text of an
      earlier one, or not ending in ``.``, ``!`` or ``?``, each counted by its first fault;
    * ``illegal``: neighbours that aren't system and user, user and assistant, or
      assistant and user;
    * ``cost, audit``: the price of the cheapest edits and their initials in order (Keep,
      Rerole, Delete, Insert), the first in the alphabet where several are cheapest;
    * ``repaired_sha256``: hash of the repaired turns, a line ``role:text`` each.

    Blank and duplicate turns are deleted.  Turns are taken by number, null first, and
    equal numbers by role and a hash of the text.  Null roles and texts count as empty
    ones.  Repeated rows are duplicates.  Conversations without turns get zeros, no edits
    and the hash of nothing; an empty table gives an empty result.  Turns without a
    ``conv_id`` take no part.  The hash needs the turns of a conversation in order, so one
    task reads them as a stream; it holds a batch of turns and a letter for each edit,
    however long the conversation and its texts are.
    """
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    )
    turns = turns.withColumn("mark", F.md5("text"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "mark").orderBy(F.asc_nulls_first("turn")))
    narrow = turns.select("conv_id", "turn", "role", "mark", last.alias("last")).withColumn("copy", copy)
    fault = (
        F.when(F.col("last") == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
        .when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(WHOLE)
    )
    role = F.when(F.col("role").rlike("^[sua]"), F.instr(F.lit(ROLES), F.substring("role", 1, 1)) - 1).otherwise(len(ROLES) - 1)
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("mark")]
    audited = saved(
        narrow.repartition("conv_id").sortWithinPartitions("conv_id", *order, "copy")
        .select("conv_id", "turn", (role * 4 + fault).alias("sign"))
        .mapInArrow(_audit, ", ".join(f"{c} {'string' if c == 'audit' else 'long'}" for c in COLUMNS)),
        "audits",
    )
    letters = audited.select("conv_id", F.col("audit").alias("letters"), *[F.lit(None).cast(t).alias(c) for c, t in turns.dtypes[1:]])
    hashed = (
        turns.withColumn("letters", F.lit(None).cast("string")).unionByName(letters)
        .repartition("conv_id").sortWithinPartitions("conv_id", F.desc_nulls_last("letters"), *order)
        .select("conv_id", "letters", "role", "text")
        .mapInArrow(_apply, "conv_id long, repaired_sha256 string")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in list(COLUMNS)[1:-1]]
    return (
        conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        .join(audited, "conv_id", "left").join(hashed, "conv_id", "left")
        .select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
    )
