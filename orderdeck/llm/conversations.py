"""Repairing the structure of conversations by alignment with the grammar of turns.

A well-formed conversation is an optional system turn and then pairs of a
user and an assistant turn. Turns are aligned with the alternating string of
roles by edit distance (Wagner and Fischer), for all its feasible lengths at
once; cells that must cost more than a repair already known are left out
(Ukkonen's band). Of the cheapest repairs, the one whose audit trail comes
first in order of letters is taken.

Conversations are cut into blocks of ``BLOCK`` turns, each aligned for every
state of the grammar at its ends. Joining two neighbouring blocks only
compares these few repairs, so one very long conversation is spread over
tasks like many short ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderdeck.llm.places import sorted_groups, with_places
from orderdeck.session import fresh_location
from orderdeck.sources.storage import persist_table

BLOCK = 64
WHITE = r"[\x20\x09-\x0D]"
# What a repair costs: no letter D, I, K or R of an audit trail stands for anything else.
DELETE, INSERT, KEEP, REROLE, TRUNCATED = 3, 2, 0, 2, 1
# States of the grammar, by the role that came last: none yet, system, user, assistant.
STATES = "-sua"
NEXT = {"-": "u", "s": "u", "a": "u", "u": "a"}
FINAL = "-a"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
Repair = tuple[int, str]  # cost and audit trail
# A turn is told by its role (s, u, a or ?) and what is wrong with it.
FINE, BLANK, DUPLICATE, CUT_OFF = ".", "b", "d", "t"


def _align(turns: tuple[str, ...], last: str) -> dict[str, Repair]:
    """Cheapest repair of ``turns`` to an alternating string that ends in ``last``, by the role it starts with."""
    n = len(turns)
    fixed = [turn[1] in (BLANK, DUPLICATE) for turn in turns]
    keep = [TRUNCATED * (turn[1] == CUT_OFF) for turn in turns]
    first_of = lambda chars: last if chars % 2 else ("a" if last == "u" else "u")

    def known(start: str) -> int:
        """Cost of a repair that is easy to find: no insertion but at the end."""
        cost, role = 0, start
        for i, turn in enumerate(turns):
            if fixed[i]:
                cost += DELETE
            else:
                cost += keep[i] + REROLE * (turn[0] != role)
                role = NEXT[role]
        return cost + INSERT * (2 if role == start else 1) + INSERT

    most = max(known("u"), known("a"))
    # cost[i][k]: turns from i on against the last k roles; a cell this far off the diagonal costs more than ``most``.
    cost: list[dict[int, int]] = [{} for _ in range(n + 1)]
    for i in range(n, -1, -1):
        left, row = n - i, cost[i]
        for k in range(max(0, left - most // DELETE), left + most // INSERT + 1):
            options = [0] if i == n and k == 0 else []
            if k - 1 in row:
                options.append(row[k - 1] + INSERT)
            if i < n and k in cost[i + 1]:
                options.append(cost[i + 1][k] + DELETE)
            if i < n and not fixed[i] and k - 1 in cost[i + 1]:
                options.append(cost[i + 1][k - 1] + keep[i] + (KEEP if turns[i][0] == first_of(k) else REROLE))
            if options:
                row[k] = min(options)

    def trail(k: int) -> str:
        """The audit trail of the cheapest way from the first turn, least letters first."""
        i, letters = 0, []
        while i < n or k:
            here = cost[i][k]
            if i < n and cost[i + 1].get(k, here) + DELETE == here:
                letters.append("D")
                i += 1
            elif k and cost[i].get(k - 1, here) + INSERT == here:
                letters.append("I")
                k -= 1
            else:
                letters.append("K" if turns[i][0] == first_of(k) else "R")
                i, k = i + 1, k - 1
        return "".join(letters)

    found = {}
    for start in "ua":
        lengths = [k for k in cost[0] if k and first_of(k) == start]
        least = min(cost[0][k] for k in lengths)
        found[start] = least, min(trail(k) for k in lengths if cost[0][k] == least)
    return found


@lru_cache(maxsize=20_000)
def align_block(turns: tuple[str, ...]) -> dict[str, Repair]:
    """The best repair of a block for each pair of states (before it and after it) that has one."""
    best: dict[str, Repair] = {}

    def offer(states: str, cost: int, trail: str) -> None:
        best[states] = min(best.get(states, (cost, trail)), (cost, trail))

    none = DELETE * len(turns), "D" * len(turns)
    ends = {last: _align(turns, last) for last in "ua"}
    for before in STATES:
        offer(before + before, *none)
        for last in "ua":
            offer(before + last, *ends[last][NEXT[before]])
    for i, turn in enumerate(turns):
        if turn[0] == "s" and turn[1] not in (BLANK, DUPLICATE):
            paid, trail, rest = DELETE * i + TRUNCATED * (turn[1] == CUT_OFF), "D" * i + "K", turns[i + 1:]
            offer("-s", paid + DELETE * len(rest), trail + "D" * len(rest))
            for last in "ua":
                more, letters = _align(rest, last)["u"]
                offer("-" + last, paid + more, trail + letters)
    return best


def join_blocks(one: dict[str, Repair], two: dict[str, Repair]) -> dict[str, Repair]:
    """The best repairs of two blocks in a row."""
    best: dict[str, Repair] = {}
    for a, (cost, trail) in one.items():
        for b, (more, letters) in two.items():
            if a[1] == b[0]:
                found = cost + more, trail + letters
                best[a[0] + b[1]] = min(best.get(a[0] + b[1], found), found)
    return best


_PAIRS = [a + b for a in STATES for b in STATES]


def _packed(repairs: dict[str, Repair]) -> list[dict]:
    return [{"states": s, "cost": repairs[s][0], "trail": repairs[s][1]} for s in _PAIRS if s in repairs]


_REPAIRS = pa.list_(pa.struct([("states", pa.string()), ("cost", pa.int64()), ("trail", pa.string())]))
_REPAIRS_TYPE = "array<struct<states:string,cost:long,trail:string>>"


def _aligned(codes: Column) -> Column:
    """:func:`align_block` of a column of blocks."""
    @F.arrow_udf(_REPAIRS_TYPE)
    def align(blocks: pa.Array) -> pa.Array:
        return pa.array([_packed(align_block(tuple(block.as_py()))) for block in blocks], _REPAIRS)

    return align(codes)


def _joined(repairs: Column) -> Column:
    """:func:`join_blocks` over all blocks of a list."""
    @F.arrow_udf(_REPAIRS_TYPE)
    def join(groups: pa.Array) -> pa.Array:
        as_dict = lambda block: {r["states"]: (r["cost"], r["trail"]) for r in block}
        return pa.array([_packed(reduce(join_blocks, map(as_dict, group.as_py()))) for group in groups], _REPAIRS)

    return join(repairs)


def _marked(turns: DataFrame) -> DataFrame:
    """Every turn in its place, without its text: ``conv_id``, ``turn``, ``place``, ``group_rows``, ``role``, ``fault``."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), f"{WHITE}+$", "")
    role = F.coalesce("role", F.lit(" "))
    fault = F.when(text == "", BLANK).when(~F.substring(text, -1, 1).isin(".", "!", "?"), CUT_OFF).otherwise(FINE)
    narrow = turns.select("conv_id", "turn", F.when(F.substring(role, 1, 1).isin("s", "u", "a"), F.substring(role, 1, 1)).otherwise("?").alias("role"),
                          fault.alias("fault"), _same(turns).alias("same"))
    stored, spans = sorted_groups(narrow, "conv_id", [F.col("turn").asc_nulls_first(), F.col("same")])
    return persist_table(with_places(stored, spans, "conv_id"), fresh_location(turns.sparkSession, "turns"))


def _same(turns: DataFrame) -> Column:
    """A digest of role and text; a null counts as one space."""
    return F.unhex(F.substring(F.sha2(F.concat_ws("\n", F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))), 256), 1, 32))


def _with_duplicates(marked: DataFrame) -> DataFrame:
    """Mark turns whose role and text the conversation had before."""
    first = marked.groupBy("conv_id", "same").agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1")
    first = persist_table(first.select(F.col("conv_id").alias("_conv"), F.col("same").alias("_same"), "first"), fresh_location(marked.sparkSession, "repeated-turns"))
    again = marked["conv_id"].eqNullSafe(first["_conv"]) & (marked["same"] == first["_same"])
    return marked.join(first, again, "left").withColumn(
        "fault", F.when((F.col("fault") != BLANK) & (F.col("place") > F.col("first")), DUPLICATE).otherwise(F.col("fault"))).drop("_conv", "_same", "first")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and the cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not read. A conversation's turns are taken by ``turn``, nulls first;
    turns of one number follow a digest of role and text. A null role or text
    counts as one space. Returns a row per ``conv_id`` (null is one, too):

    - ``gaps``: numbers missing between the first and the last turn
    - ``blank``, ``duplicate``, ``truncated``: turns by their first fault: no
      text, role and text seen before, no closing ``.``, ``!`` or ``?``
    - ``illegal``: neighbours that are not system-user, user-assistant or assistant-user
    - ``cost`` and ``audit``: the repair, a letter per step: K keeps a turn, R
      gives it the other role, D deletes it, I inserts an empty one

    An empty table gives no rows.
    """
    spark = turns.sparkSession
    marked = _with_duplicates(_marked(turns))
    most = marked.agg(F.max("group_rows")).first()[0] or 0
    turn = F.struct("place", F.concat("role", "fault").alias("code"), "turn")
    blocks = marked.groupBy("conv_id", F.expr(f"place div {BLOCK}").alias("block")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    codes, numbers = F.col("turns.code"), F.array_distinct(F.array_compact(F.col("turns.turn")))
    count = lambda fault: F.size(F.filter(codes, lambda c: F.substring(c, 2, 1) == fault)).cast("long")
    roles = F.transform(codes, lambda c: F.substring(c, 1, 1))
    parts = blocks.select(
        "conv_id", "block", _aligned(codes).alias("repairs"), count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"), count(CUT_OFF).alias("truncated"),
        _illegal(roles).alias("illegal"), F.element_at(roles, 1).alias("first_role"), F.element_at(roles, -1).alias("last_role"),
        F.size(numbers).cast("long").alias("numbers"), F.array_min(numbers).alias("first_turn"), F.array_max(numbers).alias("last_turn"))
    while True:
        parts = persist_table(parts, fresh_location(spark, "conversation-blocks"))
        most = -(-most // BLOCK)
        if most <= 1:
            break
        parts = _merge(parts)
    whole = F.filter("repairs", lambda r: r.states.isin(*["-" + last for last in FINAL]))
    best = F.array_min(F.transform(whole, lambda r: F.struct(r.cost.alias("cost"), r.trail.alias("trail"))))
    return parts.select("conv_id", F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("numbers"), F.lit(0)).cast("long").alias("gaps"),
                        "blank", "duplicate", "truncated", "illegal", best.cost.alias("cost"), best.trail.alias("audit"))


def _illegal(roles: Column) -> Column:
    pairs = F.zip_with(F.slice(roles, F.lit(1), F.size(roles) - 1), F.slice(roles, F.lit(2), F.size(roles)), lambda a, b: F.concat(a, b))
    return F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long")


def _merge(parts: DataFrame) -> DataFrame:
    """Join up to ``BLOCK`` neighbouring blocks into one."""
    grouped = parts.groupBy("conv_id", F.expr(f"block div {BLOCK}").alias("joined")).agg(
        F.sort_array(F.collect_list(F.struct("block", "first_role", "last_role", "numbers", "first_turn", "last_turn"))).alias("ends"),
        F.array_sort(F.collect_list(F.struct("block", "repairs")), lambda a, b: (a.block - b.block).cast("int")).alias("found"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")])
    ends = F.col("ends")
    neighbours = lambda test: F.size(F.filter(F.zip_with(F.slice(ends, F.lit(1), F.size(ends) - 1), F.slice(ends, F.lit(2), F.size(ends)), test), lambda x: x))
    return grouped.select(
        "conv_id", F.col("joined").alias("block"), _joined(F.col("found.repairs")).alias("repairs"), "blank", "duplicate", "truncated",
        (F.col("illegal") + neighbours(lambda a, b: ~F.concat(a.last_role, b.first_role).isin("su", "ua", "au"))).alias("illegal"),
        ends[0].first_role.alias("first_role"), F.element_at(ends, -1).last_role.alias("last_role"),
        # A number that two blocks share was counted in both.
        (F.aggregate(ends, F.lit(0).cast("long"), lambda n, e: n + e.numbers)
         - neighbours(lambda a, b: F.coalesce(a.last_turn == b.first_turn, F.lit(False)))).cast("long").alias("numbers"),
        F.array_min(F.col("ends.first_turn")).alias("first_turn"), F.array_max(F.col("ends.last_turn")).alias("last_turn"))


def _repair(turns: Iterator[tuple], audit: str) -> Iterator[tuple[str, str, str]]:
    """Role, text and audit letter of each turn after the repair."""
    last = "-"
    for letter in audit:
        if letter == "I":
            last = NEXT[last]
            yield ROLES[last], "", letter
            continue
        role, text = next(turns)
        if letter == "K":
            last = role[:1]
            yield role, text, letter
        elif letter == "R":
            last = NEXT[last]
            yield ROLES[last], text, letter


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple[str, str, str]]]]:
    """Each conversation of a sorted task with its repaired turns; texts pass by one at a time."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))))
    ahead = next(rows, None)

    def own() -> Iterator[tuple[str, str]]:
        nonlocal ahead
        while (row := next(rows, None)) is not None and row[1] is None:
            yield row[2], row[3]
        ahead = row

    while ahead is not None:
        conv_id, audit = ahead[:2]
        ahead, turns = None, own()
        yield conv_id, _repair(turns, audit)
        for _ in turns:  # whatever the reader left, up to the next conversation
            pass


def _with_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Turns in order, each conversation led by a row with its audit trail."""
    texts = turns.select("conv_id", F.lit(None).cast("string").alias("audit"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
                         "turn", _same(turns).alias("same"))
    both = audits.select("conv_id", "audit").unionByName(texts, allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").desc_nulls_last(), F.col("turn").asc_nulls_first(), "same").drop("turn", "same")


def _in_batches(rows: Iterator[dict], schema: pa.Schema, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Rows in batches of up to a thousand, or about ``most`` characters of text."""
    found, size = [], 0
    for row in rows:
        found.append(row)
        size += len(row.get("text", ""))
        if len(found) == 1000 or size > most:
            yield pa.RecordBatch.from_pylist(found, schema)
            found, size = [], 0
    yield pa.RecordBatch.from_pylist(found, schema)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (from 0), ``role``, ``text`` and the audit letter of each turn.

    ``audits`` is what :func:`audit_conversations` found for these turns.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(({"conv_id": conv_id, "turn": place, "role": role, "text": text, "edit": letter}
                                for conv_id, rows in _conversations(batches) for place, (role, text, letter) in enumerate(rows)), schema)

    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
    return _with_audits(turns, audits).mapInArrow(repair, "conv_id long, turn long, role string, text string, edit string")


def _digest(turns: Iterator[tuple[str, str, str]]) -> str:
    sha, gap = hashlib.sha256(), ""
    for role, text, _ in turns:
        sha.update(f"{gap}{role}:{text}".encode())
        gap = "\n"
    return sha.hexdigest()


def repaired_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, as lines of ``role:text``.

    A digest needs its text in order, so a conversation's texts pass through
    one task, though never all at once.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(({"conv_id": conv_id, "repaired_sha256": _digest(rows)} for conv_id, rows in _conversations(batches)), schema)

    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    return _with_audits(turns, audits).mapInArrow(digest, "conv_id long, repaired_sha256 string")
