"""Broken conversations and their cheapest repair.

A conversation should be an optional system turn and then user and assistant in
turn. Its rows are reduced to a signature of one letter each, for the role and
the fault. What it costs to repair the rest of a conversation from some row on
depends on nothing but the rest of its signature and the last role kept, so
conversations that end alike share that work: signatures are sorted from their
ends, which puts all that share a suffix next to each other, and every suffix
is a node of an automaton whose costs and first edits are worked out once. Of
that automaton a task holds just the path of the signature at hand.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postsift.session import scratch_path

# A row's letter in a signature: one line for each fault, by the initial of the role (s, u, a or another).
SOUND = "suao"
TRUNCATED = "SUAO"
BLANK = "bcde"
DUPLICATE = "pqrt"
LETTERS = SOUND + TRUNCATED + BLANK + DUPLICATE

# States of the grammar by the last role kept: 0 none yet, 1 system, 2 user, 3 assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
_ROLE = {letter: (SYSTEM, USER, ASSISTANT, None)[i % 4] for i, letter in enumerate(LETTERS)}
#: What an edit adds or renames a turn to in each state.
WANTED = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

# Edits in the order of their letters; a row can be kept, get another role or go, and a turn can be added before it.
EDITS = ".DIKR"
DONE, DELETE, INSERT, KEEP, REROLE = range(5)
COSTS = (0, 2, 5, 0, 1)
LEFT_TRUNCATED = 5


def _batches(rows: Iterable[tuple], schema: StructType, most_chars: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows in Arrow batches that a few long texts can't blow up."""
    arrow, held, chars = to_arrow_schema(schema), [], 0
    for row in rows:
        held.append(row)
        chars += 50 + sum(len(x) for x in row if isinstance(x, str))
        if chars > most_chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow, strict=True)], schema=arrow)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow, strict=True)], schema=arrow)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _first(row: tuple):
    return row[0]


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, f"conversation-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _read(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("bigint"), role.alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def _letter() -> Column:
    """A row's letter from its faults and role."""
    fault = (
        F.when(F.col("blank"), BLANK).when(F.col("nth") > 1, DUPLICATE).when(F.col("cut"), TRUNCATED).otherwise(SOUND)
    )
    role = F.instr(F.lit("sua"), F.substring("role", 1, 1))
    return F.substring(fault, F.when((role > 0) & (F.col("role") != ""), role).otherwise(4), F.lit(1))


def signatures(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``signature`` and ``gaps``, the turns missing between its first and last.

    A row is blank without a character other than white space, else a duplicate
    if its role and text stand earlier in the conversation, else truncated if
    its last such character doesn't end a sentence. Long conversations pass
    through a task row by row; only a letter of each row is held.
    """
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    rows = (
        _read(turns)
        .select(
            "conv_id", "turn", "role", "digest",
            (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
            (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"),
        )
        .withColumn("nth", F.row_number().over(seen))
        .withColumn("letter", _letter())
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "digest", "nth")
        .select("conv_id", "turn", "letter")
    )
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL("signature string, gaps bigint")])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for conversation, group in groupby(_rows(batches), _first):
                letters, first, last, distinct = bytearray(), None, None, 0
                for _, turn, letter in group:
                    letters += letter.encode()
                    if turn is not None and turn != last:
                        first, last, distinct = turn if first is None else first, turn, distinct + 1
                yield conversation, letters.decode(), 0 if last is None else last - first + 1 - distinct

        return _batches(found(), schema)

    return rows.mapInArrow(summed, schema)


class SuffixPath:
    """The automaton's nodes for all suffixes of one signature, kept for the next one as far as both end alike.

    For every suffix and state there is one number: the least cost of repairing
    the suffix times eight, plus the first edit that leads to it. As edits are
    numbered by their letters, the smallest number also gives the least letter,
    and as an edit leaves no choice of what follows, the least text of edits.
    """

    def __init__(self):
        self.signature = ""
        self.nodes = array("q")
        self.made = 0
        self._add([DONE, None, None, DONE])

    def _add(self, node: list[int | None]) -> None:
        """Adds a node after allowing for a turn put in front; two in a row are the most that can help."""
        for _ in range(2):
            for state, wanted in enumerate(WANTED):
                if node[wanted] is not None:
                    added = (node[wanted] // 8 + COSTS[INSERT]) * 8 + INSERT
                    node[state] = added if node[state] is None else min(node[state], added)
        self.nodes.extend(node)
        self.made += 1

    def move(self, signature: str) -> None:
        """Makes this the path of ``signature``."""
        same, most = 0, min(len(signature), len(self.signature))
        while same < most and signature[-1 - same] == self.signature[-1 - same]:
            same += 1
        del self.nodes[4 * (same + 1) :]
        for i in range(len(signature) - same - 1, -1, -1):
            letter, after = signature[i], [x // 8 for x in self.nodes[-4:]]
            node = [(cost + COSTS[DELETE]) * 8 + DELETE for cost in after]
            if letter not in BLANK + DUPLICATE:
                more = LEFT_TRUNCATED * (letter in TRUNCATED)
                for state, wanted in enumerate(WANTED):
                    node[state] = min(node[state], (after[wanted] + COSTS[REROLE] + more) * 8 + REROLE)
                    role = _ROLE[letter]
                    if role == wanted or (role == SYSTEM and state == START):
                        node[state] = min(node[state], (after[role] + more) * 8 + KEEP)
            self._add(node)
        self.signature = signature

    def repair(self) -> tuple[int, str]:
        """The least cost of repairing the whole signature, and the edits in order."""
        left, state, edits = len(self.signature), START, bytearray()
        cost = self.nodes[4 * left] // 8
        while edit := self.nodes[4 * left + state] % 8:
            edits += EDITS[edit].encode()
            if edit != DELETE:
                state = _ROLE[self.signature[-left]] if edit == KEEP else WANTED[state]
            left -= edit != INSERT
        return cost, edits.decode()


def cheapest_repairs(signed: DataFrame) -> DataFrame:
    """``signed`` with the ``cost`` and the ``edits`` that repair each ``signature``.

    ``edits`` has a letter for each row, K for kept, R for given the role that is
    due, D for deleted, and an I wherever an empty turn is added; of equally
    cheap ones the least text. Rows with a common signature may be any share of
    the table, as they are spread by ``conv_id``.
    """
    schema = StructType([*signed.schema, *StructType.fromDDL("cost bigint, edits string")])
    at = signed.columns.index("signature")

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            path = SuffixPath()
            for signature, group in groupby(_rows(batches), lambda row: row[at]):
                path.move(signature)
                repair = path.repair()
                yield from (row + repair for row in group)

        return _batches(found(), schema)

    # Only where a task's share begins and ends is judged by the last letters alone.
    backwards = F.reverse("signature")
    spread = signed.repartitionByRange(F.substring(backwards, 1, 64), "conv_id")
    return spread.sortWithinPartitions(backwards).mapInArrow(repaired, schema)


def _count(letters: str) -> Column:
    return F.length("signature") - F.length(F.translate("signature", letters, ""))


def diagnose(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (``conv_id, turn, role, text``) and its cheapest repair.

    Returns ``conv_id``, the numbers of missing turns (``gaps``), of ``blank``,
    ``duplicate`` and ``truncated`` rows and of neighbours whose roles don't
    follow each other (``illegal``), and ``cost`` and ``edits`` as described at
    ``cheapest_repairs``. Null roles and texts count as one space, rows without a
    turn come first, and rows of one turn stand by role and text digest. Rows
    without a ``conv_id`` form one conversation. Further columns are ignored.
    """
    found = _written(cheapest_repairs(_written(signatures(turns), "signatures")), "repairs")
    roles = F.translate("signature", LETTERS, SOUND * 4)
    legal = sum(((F.length(roles) - F.length(F.replace(roles, F.lit(pair), F.lit("")))) / 2 for pair in ("su", "ua", "au")), F.lit(0))
    counts = {"blank": _count(BLANK), "duplicate": _count(DUPLICATE), "truncated": _count(TRUNCATED)}
    counts["illegal"] = F.greatest(F.length(roles) - 1, F.lit(0)) - legal
    return found.select("conv_id", "gaps", *[c.cast("bigint").alias(name) for name, c in counts.items()], "cost", "edits")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations of ``turns`` after the ``edits`` that ``diagnose`` found for them.

    Returns ``conv_id, place, role, text, edit``, with ``place`` from 0. A
    conversation's rows stand in one partition and in order, so that they can be
    written or joined into one text without another sort. Texts pass through a
    task one by one, whatever the length of the conversation.
    """
    rows = _read(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "digest", "text")
    none = F.lit(None)
    plans = repairs.select(
        "conv_id", F.lit(0).alias("kind"), none.cast("bigint").alias("turn"), none.cast("string").alias("role"),
        none.cast("string").alias("digest"), F.col("edits").alias("text"),
    )
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL("place bigint, role string, text string, edit string")])

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for conversation, group in groupby(_rows(batches), _first):
                edits, place, state = next(group)[-1], 0, START
                for edit in edits:
                    role, text = (None, "") if edit == "I" else next(group)[-2:]
                    if edit == "D":
                        continue
                    if edit == "K":
                        state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                    else:
                        state = WANTED[state]
                        role = ROLE_NAMES[state]
                    yield conversation, place, role, text, edit
                    place += 1

        return _batches(found(), schema)

    together = plans.unionAll(rows).repartition("conv_id")
    ordered = together.sortWithinPartitions("conv_id", "kind", "turn", "role", "digest").select("conv_id", "role", "text")
    return ordered.mapInArrow(edited, schema)
