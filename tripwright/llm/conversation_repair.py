"""Cheapest repair of chat conversations whose roles are out of order.

A repaired conversation has an optional system message and then pairs of user
and assistant messages. Messages are kept, given another role, deleted or
inserted; the costs are below. Among the cheapest repairs, the one whose edit
letters come first in ASCII order is taken.

The costs of finishing from each state are computed backwards over the
messages. Only about the square root of their number is kept; the walk forward
computes each stretch between two kept ones again and takes, message by
message, the first letter that still leads to the lowest cost.

A conversation of any length is spread over the cluster: it is cut into blocks,
and a block is summed up by its cheapest cost from every state to every other.
Chaining these small tables gives each block its costs at the end and its
state at the start, after which all blocks are walked side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.workspace import stored

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK_ROWS = 4_096

# States by what came last: nothing, system, user, assistant. Conversations may end in the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = (USER, USER, ASSISTANT, USER)
_ROLE = {USER: "user", ASSISTANT: "assistant"}
_FAR = 1 << 60
END = (0, 2 * INSERT, INSERT, 0)

# A message's code is 4 * initial + fault; initials are s, u, a and any other.
_FAULTS = ("none", "truncated", "duplicate", "blank")
_LEGAL = {(0, 1), (1, 2), (2, 1)}


def _kept(state: int, initial: int) -> int | None:
    """State after keeping a message of this initial, if that is allowed."""
    if initial == 0:
        return SYSTEM if state == START else None
    wanted = {1: USER, 2: ASSISTANT}.get(initial)
    return wanted if wanted == _NEXT[state] else None


def _options(code: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one message in ASCII order: letter, cost and next state. Inserts are apart."""
    initial, fault = divmod(code, 4)
    yield "D", DELETE, state
    if fault < 2:
        after = _kept(state, initial)
        if after is not None:
            yield "K", fault * TRUNCATED, after
        yield "R", RELABEL + fault * TRUNCATED, _NEXT[state]


@lru_cache(65_536)
def _before(code: int, costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs of finishing from each state before a message, from those after it."""
    best = [min(cost + costs[after] for _, cost, after in _options(code, state)) for state in range(4)]
    # Up to three inserts can precede a message before a state comes up again.
    for _ in range(3):
        best = [min(best[s], INSERT + best[_NEXT[s]]) for s in range(4)]
    return tuple(best)


def walk(codes: Sequence[int], state: int, after: tuple[int, ...], last: bool = True) -> tuple[str, int]:
    """The first cheapest edits in ASCII order, and the state they end in.

    ``after`` holds the costs of what follows; behind the ``last`` message,
    inserts complete the conversation.
    """
    stretch, costs = isqrt(len(codes)) + 1, tuple(after)
    saved = {}
    for i in range(len(codes) - 1, -1, -1):
        if (i + 1) % stretch == 0:
            saved[i + 1] = costs
        costs = _before(codes[i], costs)
    edits = []
    for start in range(0, len(codes), stretch):
        end = min(start + stretch, len(codes))
        table = [saved.get(end, tuple(after))]
        for i in range(end - 1, start - 1, -1):
            table.append(_before(codes[i], table[-1]))
        for i in range(start, end):
            here, there = table[end - i], table[end - i - 1]
            while True:
                tight = [("I", _NEXT[state])] if here[state] == INSERT + here[_NEXT[state]] else []
                tight += [(e, s) for e, cost, s in _options(codes[i], state) if here[state] == cost + there[s]]
                edit, state = min(tight)
                edits.append(edit)
                if edit != "I":
                    break
    while last and state not in (START, ASSISTANT):
        edits.append("I")
        state = _NEXT[state]
    return "".join(edits), state


def _per_row(df: DataFrame, schema: str, make: Callable[..., Iterator[tuple]]) -> DataFrame:
    """Rows that ``make`` yields for each row of ``df``."""
    names = [part.strip().split(" ")[0] for part in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Arrays as lists of Python's own integers, which don't overflow.
            columns = ([v.tolist() if isinstance(v, np.ndarray) else v for v in batch[c]] for c in batch.columns)
            yield pd.DataFrame([out for row in zip(*columns, strict=True) for out in make(*row)], columns=names)

    return df.mapInPandas(run, schema)


def _block_table(conv: int, first: int, codes: Sequence[int]) -> Iterator[tuple]:
    """A block's cheapest cost from every state to every other, and what its neighbours need to know."""
    columns = []
    for end in range(4):
        costs = tuple(0 if s == end else _FAR for s in range(4))
        for code in reversed(codes):
            costs = _before(code, costs)
        columns.append(costs)
    initials = [c // 4 for c in codes]
    illegal = sum(pair not in _LEGAL for pair in zip(initials, initials[1:]))
    yield conv, first, [columns[e][s] for s in range(4) for e in range(4)], initials[0], initials[-1], illegal


def _chain_costs(conv: int, blocks: Sequence[dict]) -> Iterator[tuple]:
    """Costs after each block of a conversation, and its illegal neighbours with the one before."""
    after = END
    for k in range(len(blocks) - 1, -1, -1):
        block = blocks[k]
        table = block["table"]
        costs = tuple(min(table[4 * s + e] + after[e] for e in range(4)) for s in range(4))
        edge = k > 0 and (blocks[k - 1]["tail"], block["head"]) not in _LEGAL
        yield conv, block["first"], list(after), k == 0, k == len(blocks) - 1, block["illegal"] + edge, 0 if k else costs[START]
        after = costs


def _chain_states(conv: int, blocks: Sequence[dict]) -> Iterator[tuple]:
    """The state in which each block of a conversation begins."""
    state = START
    for block in blocks:
        yield block["first"], state
        state = block["exits"][state]


def _edits(first: int, codes: Sequence[int], keys: Sequence[str], after: Sequence[int], last: bool, state: int) -> Iterator[tuple]:
    at = 0
    letters, _ = walk(codes, state, tuple(after), last)
    for step, edit in enumerate(letters):
        role, key = None, None
        if edit in "IR":
            role = _ROLE[_NEXT[state]]
        if edit != "I":
            key = keys[at]
        if edit == "K":
            state = _kept(state, codes[at] // 4)
        elif edit != "D":
            state = _NEXT[state]
        at += edit != "I"
        yield first, step, edit, role, key


def _message_key(conv: Column, role: Column, text: Column) -> Column:
    conv = F.coalesce(conv.cast("string"), F.lit("\0"))
    return F.sha2(F.concat_ws(":", F.char_length(conv), conv, F.char_length(role), role, text).cast("binary"), 256)


def repair_conversations(
    messages: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and the edits that repair it.

    The first result has a row per conversation: ``conv_id``, ``gaps`` (missing
    turn numbers), messages that are ``blank``, else ``duplicate`` (role and
    text seen earlier), else ``truncated`` (not ending in ``.``, ``!`` or
    ``?``), ``illegal`` neighbours and the repair's ``cost``. The second has a
    row per edit: ``conv_id``, ``position`` (sortable within the conversation),
    ``edit`` (D, I, K or R) and the resulting ``role`` and ``text``, both NULL for
    deleted messages. Blank messages and duplicates are always deleted.

    Messages stand by turn, unknown turns first; those of one turn by role and
    then by a hash of the text. NULL roles and texts count as empty, and rows
    with a NULL conversation ID are one conversation. An empty table gives two
    empty results.
    """
    said, who = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    source = messages.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), who.alias("role"), said.alias("text"))
    source = source.withColumn("key", _message_key(F.col("conv_id"), F.col("role"), F.col("text")))
    end = F.rtrim(F.translate("text", "\t\n\x0b\f\r", "     "))
    order = ["conv_id", "turn", "role", "key", "copy"]
    ordered = stored(
        source.select(
            "conv_id",
            "turn",
            "role",
            "key",
            F.monotonically_increasing_id().alias("copy"),
            F.when(end == "", 3).when(~F.right(end, F.lit(1)).isin(".", "!", "?"), 1).otherwise(0).alias("fault"),
            F.when(F.startswith("role", F.lit("s")), 0)
            .when(F.startswith("role", F.lit("u")), 1)
            .when(F.startswith("role", F.lit("a")), 2)
            .otherwise(3)
            .alias("initial"),
        )
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("conv_id", "turn", "key", "fault", "initial")
        .withColumn("pos", F.monotonically_increasing_id()),
        "ordered-messages",
    )
    firsts = ordered.groupBy("key").agg(F.min("pos").alias("pos")).select("pos", F.lit(True).alias("new"))
    fault = F.when((F.col("fault") < 3) & F.col("new").isNull(), 2).otherwise(F.col("fault"))
    judged = ordered.join(firsts, "pos", "left").withColumn("fault", fault)
    blocks = stored(
        judged.groupBy("conv_id", F.floor(F.col("pos") / block_rows).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("pos", (F.col("initial") * 4 + F.col("fault")).alias("code"), "key"))).alias("m"))
        .select("conv_id", F.col("m")[0]["pos"].alias("first"), F.col("m.code").alias("codes"), F.col("m.key").alias("keys")),
        "message-blocks",
    )

    kind = source.schema["conv_id"].dataType.simpleString()
    known = blocks.select(F.xxhash64("conv_id").alias("conv"), "first", "codes")
    tables = _per_row(known, "conv bigint, first bigint, table array<bigint>, head int, tail int, illegal int", _block_table)
    listed = F.sort_array(F.collect_list(F.struct("first", "table", "head", "tail", "illegal"))).alias("blocks")
    chained = stored(
        _per_row(
            tables.groupBy("conv").agg(listed),
            "conv bigint, first bigint, after array<bigint>, opens boolean, last boolean, illegal bigint, cost bigint",
            _chain_costs,
        ),
        "block-costs",
    )

    def exits(conv: int, first: int, codes: Sequence[int], after: Sequence[int], last: bool) -> Iterator[tuple]:
        yield conv, first, [walk(codes, state, tuple(after), last)[1] for state in range(4)]

    long = chained.where("NOT (opens AND last)").select("conv", "first", "after", "last")
    walked = _per_row(
        blocks.select("first", "codes").join(long, "first").select("conv", "first", "codes", "after", "last"),
        "conv bigint, first bigint, exits array<int>",
        exits,
    )
    states = _per_row(
        walked.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("first", "exits"))).alias("blocks")),
        "first bigint, state int",
        _chain_states,
    )
    ready = (
        blocks.select("first", "codes", "keys")
        .join(chained.select("first", "after", "last"), "first")
        .join(states, "first", "left")
        .select("first", "codes", "keys", "after", "last", F.coalesce("state", F.lit(START)).alias("state"))
    )
    steps = _per_row(ready, "first bigint, step int, edit string, new_role string, key string", _edits)

    of_block = blocks.select("first", "conv_id")
    # A message that is not deleted is the only one of its key that is left.
    contents = source.groupBy("key").agg(F.first("role").alias("old_role"), F.first("text").alias("old_text"))
    # Steps without a text get keys of their own, so that they don't meet in one task.
    left = steps.withColumn("key", F.when(F.col("edit").isin("K", "R"), F.col("key")).otherwise(F.concat_ws(":", "first", "step")))
    edits = (
        left.join(contents, "key", "left")
        .join(of_block, "first")
        .select(
            F.col("conv_id").cast(kind).alias("conv_id"),
            F.struct("first", "step").alias("position"),
            "edit",
            F.coalesce("new_role", "old_role").alias("role"),
            F.when(F.col("edit") == "I", "").otherwise(F.col("old_text")).alias("text"),
        )
    )
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = judged.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"),
        *[F.count_if(F.col("fault") == _FAULTS.index(name)).alias(name) for name in ("blank", "duplicate", "truncated")],
    )
    costs = chained.join(of_block, "first").groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"))
    same = counts["conv_id"].eqNullSafe(costs["conv_id"])
    faults = counts.join(costs, same).select(counts["conv_id"], "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return faults, edits
