"""Repair the structure of conversations with as few edits as possible.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  Rows can be kept, given another role, deleted, or inserted.

Which edits are cheapest depends only on each row's role and fault, so a
conversation is reduced to a signature of two letters a row.  Signatures are read
from their end into an automaton whose nodes are endings: conversations that end
alike share nodes, and the cheapest way to the end is worked out once per node
and state of the grammar.  Following those choices from the start gives the
edits of any conversation.  Signatures are dealt out by their endings, so that
those with the same ending meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwright.runtime import materialize, shuffle_partitions

SPACES = " \t\n\x0b\x0c\r"
TURNS_PER_PIECE = 1000
MAX_NODES = 1_000_000  # endings that a task remembers

# The grammar's states: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
COMPLETE = (START, ASSISTANT)
EXPECTED = (USER, USER, ASSISTANT, USER)  # the state after the turn that has to follow, system turns aside
ROLES = {USER: "user", ASSISTANT: "assistant"}
RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # what edits cost, and a truncated row that stays


class Endings:
    """The automaton: a node is a row's two letters and the node after it; node 0 is the end."""

    def __init__(self):
        self._nodes: dict[tuple[str, int], int] = {}
        self._after = [0]
        self._best = [self._insert([(0, "") if q in COMPLETE else (1 << 60, "") for q in range(4)])]

    def __len__(self) -> int:
        return len(self._after)

    @staticmethod
    def _insert(best: list[tuple[int, str]]) -> list[tuple[int, str]]:
        """Let turns be inserted before a node, two at most, as more would only repeat a state."""
        for _ in range(2):
            best = [min(b, (INSERT + best[EXPECTED[q]][0], "I")) for q, b in enumerate(best)]
        return best

    def node(self, row: str, after: int) -> int:
        """The node of a row before an ending; its choices are made when it is first met."""
        at = self._nodes.get((row, after))
        if at is None:
            then, (role, fault) = self._best[after], row
            best = [(DELETE + then[q][0], "D") for q in range(4)]
            if fault in ".t":
                stays = TRUNCATED if fault == "t" else 0
                for q in range(4):
                    best[q] = min(best[q], (RELABEL + stays + then[EXPECTED[q]][0], "R"))
                    if role in NEXT[q]:
                        best[q] = min(best[q], (stays + then[NEXT[q][role]][0], "K"))
            at = self._nodes[row, after] = len(self._after)
            self._after.append(after)
            self._best.append(self._insert(best))
        return at

    def edits(self, signature: str) -> tuple[int, str]:
        """The cost and the letters of a signature's cheapest edits; among equals the first in ASCII order.

        In a given state each letter leads to one place only, so the first
        letter that differs decides, and choosing the least at each node does.
        """
        at = 0
        for k in range(len(signature) - 2, -1, -2):
            at = self.node(signature[k:k + 2], at)
        state, letters, row, cost = START, [], 0, self._best[at][START][0]
        while letter := self._best[at][state][1]:
            letters.append(letter)
            if letter == "K":
                state = NEXT[state][signature[row]]
            elif letter != "D":
                state = EXPECTED[state]
            if letter != "I":
                at, row = self._after[at], row + 2
        return cost, "".join(letters)


def signatures(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id (as text), gaps, and the signature of its rows in order of turn.

    A row's letters are its role's initial (`?` unless s, u or a) and its first fault:
    b blank, d the same role and text as an earlier row, t no end mark, or `.` for none.
    Rows of one turn are ordered by role and text.  Long conversations are
    put together from pieces of `TURNS_PER_PIECE` turns.
    """
    rows = _rows(conversations)
    seen = F.rtrim("text", F.lit(SPACES))
    initial = F.substring("role", 1, 1)
    kinds = rows.groupBy("conv", "turn", "role", "digest").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.first(F.when(seen == "", "b").when(F.right(seen, F.lit(1)).isin(".", "!", "?"), ".").otherwise("t"))
        .alias("fault"))
    earlier = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
    again = F.concat(role, F.when(F.col("fault") == "b", "b").otherwise("d"))
    kinds = kinds.withColumn("letters", F.concat(
        F.when(earlier, again).otherwise(F.concat(role, "fault")),
        F.repeat(again, F.col("copies") - 1)))
    order = F.struct(F.col("turn").isNotNull().alias("known"), "turn", "role", "digest", "letters")
    part = F.floor(F.col("turn") / TURNS_PER_PIECE)
    pieces = kinds.groupBy("conv", part.alias("part")).agg(
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"),
        F.array_join(F.transform(F.sort_array(F.collect_list(order)), lambda r: r["letters"]), "").alias("letters"))
    order = F.struct(F.col("part").isNotNull().alias("known"), "part", "letters")
    return pieces.groupBy("conv").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        F.array_join(F.transform(F.sort_array(F.collect_list(order)), lambda p: p["letters"]), "").alias("signature"))


def _rows(conversations: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    return conversations.select(
        F.col("conv_id").cast("string").alias("conv"), F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"), text.alias("text"),
        F.md5(text).alias("digest"))


def _audit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    endings = Endings()
    for f in frames:
        out = []
        for conv, gaps, signature in zip(f.conv, f.gaps, f.signature):
            if len(endings) > MAX_NODES:
                endings = Endings()
            roles, faults = signature[::2], signature[1::2]
            legal = sum(map(roles.count, ("su", "ua", "au")))
            out.append((conv, gaps, *map(faults.count, "bdt"), max(len(roles) - 1, 0) - legal, *endings.edits(signature)))
        yield pd.DataFrame(out, columns=["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def audits(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation and the cheapest edits that mend it.

    `conversations` has conv_id, turn, role and text; a null role or text is read as one
    space, other columns are ignored, and no rows give no rows.  Returns conv (the
    id as text), gaps (turns missing between the first and the last), the rows found
    blank, duplicate or truncated, illegal (neighbours in an order the grammar lacks),
    and cost and audit: one letter an edit, K keep, R other role, D delete, I insert.
    """
    ending = F.reverse("signature")
    return materialize(signatures(conversations).repartitionByRange(
        shuffle_partitions(conversations.sparkSession), ending, "conv").mapInPandas(
        _audit, "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"))


def _apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    audit, at, state, position = "", 0, START, 0
    for f in frames:
        out = []
        for conv, role, text, found in zip(f.conv, f.role, f.text, f.audit):
            if found is not None:  # comes before its conversation's rows
                audit, at, state, position = found, 0, START, 0
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    state = NEXT[state][role[0]] if edit == "K" else EXPECTED[state]
                    out.append((conv, position, role if edit == "K" else ROLES[state], text))
                    position += 1
            while audit[at:at + 1] == "I":
                state, at = EXPECTED[state], at + 1
                out.append((conv, position, ROLES[state], ""))
                position += 1
        yield pd.DataFrame(out, columns=["conv", "position", "role", "text"])


def repaired(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """The conversations after the edits that `audits` found: conv, position (from 0), role, text.

    A conversation's rows lie together in one partition, in order, and are read
    one batch at a time.  A conversation without a sound row has none left.
    """
    rows = _rows(conversations).withColumn("audit", F.lit(None).cast("string"))
    both = rows.unionByName(found.select("conv", "audit"), allowMissingColumns=True)
    return (both.repartition(shuffle_partitions(conversations.sparkSession), "conv")
            .sortWithinPartitions("conv", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "digest")
            .select("conv", "role", "text", "audit")
            .mapInPandas(_apply, "conv string, position long, role string, text string"))
