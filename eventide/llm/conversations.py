"""Repair conversations whose turns are missing, doubled, empty, cut off or under the wrong role.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn. The turns of a damaged one are aligned to each such role string of a feasible length by
edit distance, within a band that the best repair so far allows; the cheapest edits win, and
of equally cheap ones those whose audit comes first in the alphabet.

Edits and their letters in an audit: keep a turn (``K``, free), give it the role user or
assistant (``R``, 1), delete it (``D``, 2; blank and repeated turns must go), insert an empty
user or assistant turn (``I``, 5). A cut-off turn that stays costs 5 more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventide.session import materialize

BLANKS = " \t\n\v\f\r"
DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
#: Longer conversations are aligned in blocks of so many turns, which are then joined exactly.
BLOCK_TURNS = 12
#: A turn in one letter: its role's initial (``x`` for others), upper case if it is cut off, ``-`` if it must go.
MUST_GO = "-"
_ROLES = {"u": "user", "a": "assistant"}
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_NEVER = 1 << 60


def _targets(last: str, longest: int) -> Iterator[str]:
    """Role strings of up to ``longest`` turns that may follow a turn of role ``last`` (empty at the start)."""
    pairs = "ua" * (longest // 2 + 1)
    if last == "":
        yield from ("s" + pairs[:n] for n in range(longest))
    for n in range(longest + 1):
        yield pairs[last == "u":][:n]


def _drift(k: int) -> int:
    """The least that it costs to come ``k`` roles ahead of the turns, or ``-k`` behind."""
    return INSERT * k if k > 0 else -DELETE * k


def _align(turns: str, target: str, most: int, closing: bool) -> tuple[int, str] | None:
    """The cheapest edits that turn ``turns`` into ``target`` and the first audit among them, if they cost ``most`` at most.

    Row ``i`` and column ``j`` hold the cost of the turns from ``i`` on against the roles
    from ``j`` on. Unless ``closing``, no turn is inserted after the last one.
    """
    n, m = len(turns), len(target)
    band = [k for k in range(-n, m + 1) if _drift(k) + _drift(m - n - k) <= most]
    if not band:
        return None
    low, high = band[0], band[-1]
    costs = [[_NEVER] * (m + 2) for _ in range(n + 2)]

    def edits(i: int, j: int) -> Iterator[tuple[str, int, int, int]]:
        """Letter, cost and next cell of each edit that is possible here, in alphabetical order."""
        if i < n:
            yield "D", DELETE + costs[i + 1][j], i + 1, j
        if j < m and target[j] != "s" and (i < n or closing):
            yield "I", INSERT + costs[i][j + 1], i, j + 1
        if i < n and j < m and turns[i] != MUST_GO:
            stays = (CUT_OFF if turns[i].isupper() else 0) + costs[i + 1][j + 1]
            if turns[i].lower() == target[j]:
                yield "K", stays, i + 1, j + 1
            elif target[j] != "s":
                yield "R", REROLE + stays, i + 1, j + 1

    for i in range(n, -1, -1):
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            costs[i][j] = 0 if (i, j) == (n, m) else min((cost for _, cost, _, _ in edits(i, j)), default=_NEVER)
    if costs[0][0] > most:
        return None
    audit, i, j = [], 0, 0
    while (i, j) != (n, m):
        letter, i, j = next((letter, a, b) for letter, cost, a, b in edits(i, j) if cost == costs[i][j])
        audit.append(letter)
    return costs[0][0], "".join(audit)


@lru_cache(maxsize=200_000)
def _block(turns: str, last: str, closing: bool) -> dict[str, tuple[int, str]]:
    """For each role that the repaired turns can end with: the least cost and the first audit.

    ``last`` is the role before them. If ``closing``, only complete conversations count, under ``end``.
    """
    staying = len(turns) - turns.count(MUST_GO)
    best: dict[str, tuple[int, str]] = {}
    for target in sorted(_targets(last, len(turns) + 2 * closing + 1), key=lambda t: abs(len(t) - staying)):
        end = target[-1:] or last
        if closing:
            if end not in ("", "a"):
                continue
            end = "end"
        incumbent = best.get(end, (DELETE * len(turns) + INSERT * (len(target) + 1), ""))
        found = _align(turns, target, incumbent[0], closing)
        if found and (end not in best or found < incumbent):
            best[end] = found
    return best


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and audit of the best repair of a conversation given as one letter per turn (see ``MUST_GO``)."""
    cuts = range(0, max(1, len(turns)), BLOCK_TURNS)
    blocks = [turns[a:a + BLOCK_TURNS] for a in cuts]
    ahead = [{"end": 0}]  # from each role before a block, what the rest costs at least; last block first
    for k, block in enumerate(reversed(blocks)):
        ahead.append({last: min((cost + ahead[-1].get(end, _NEVER) for end, (cost, _) in _block(block, last, k == 0).items()), default=_NEVER)
                      for last in _NEXT})
    total, last, audit = ahead[-1][""], "", []
    for k, block in enumerate(blocks):
        rest, wanted = ahead[-2 - k], ahead[-1 - k][last]
        # no audit of a block begins another one's, so the first of them is the first for the whole
        part, last = min((part, end) for end, (cost, part) in _block(block, last, k == len(blocks) - 1).items()
                         if cost + rest.get(end, _NEVER) == wanted)
        audit.append(part)
    return total, "".join(audit)


def _in_order(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` with nulls in the last two as one space."""
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Parts of batches sorted by ``conv_id`` that lie in one conversation each, and whether it begins there."""
    last = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id")
        same = pc.fill_null(pc.equal(ids[1:], ids[:-1]), False).to_numpy(zero_copy_only=False)
        null = ids.is_null().to_numpy(zero_copy_only=False)
        same = same | null[1:] & null[:-1]
        cuts = [0, *(np.flatnonzero(~same) + 1).tolist(), len(ids)]
        for a, b in zip(cuts, cuts[1:]):
            yield a > 0 or last != [ids[0].as_py()], batch.slice(a, b - a)
        last = [ids[-1].as_py()]


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation with its faults and the cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` (same role and text as an
    earlier turn) and ``truncated`` (no closing mark) count turns by their first fault, and
    ``illegal`` neighbours whose roles may not follow each other. ``cost`` and ``audit``
    describe the repair. Turns are taken by number (null first), then role, then text. A turn's
    text never leaves the JVM, and a task holds one letter per turn of one conversation.
    """
    copy = F.row_number().over(W.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    closed = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)).isin(".", "!", "?")
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    fault = (F.when(F.length(F.trim("text", F.lit(BLANKS))) == 0, 1).when(copy, 2).when(~closed, 3).otherwise(0))
    rows = (_in_order(turns).repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "turn", F.ascii(initial).cast("byte").alias("role"), F.col("fault").cast("byte").alias("fault")))
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    kinds = pa.schema([_id_field(turns), *((n, pa.int64()) for n in names), ("audit", pa.string())])

    def audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, roles, faults, known, distinct = [], [], [], [], 0

        def close() -> None:
            role, fault = np.concatenate(roles), np.concatenate(faults)
            legal = sum(((role[:-1] == ord(a)) & (role[1:] == ord(b))).sum() for a, b in ("su", "ua", "au"))
            letters = np.where((fault == 1) | (fault == 2), ord(MUST_GO), role - 32 * (fault == 3)).astype(np.uint8)
            cost, audit = cheapest_repair(letters.tobytes().decode("ascii"))
            gaps = known[-1] - known[0] + 1 - distinct if known else 0
            done.append((conv_id, gaps, *((fault == k).sum() for k in (1, 2, 3)), len(role) - 1 - legal, cost, audit))

        def flush() -> pa.RecordBatch:
            rows = [dict(zip(kinds.names, row)) for row in done]
            done.clear()
            return pa.RecordBatch.from_pylist(rows, schema=kinds)

        for begins, part in _segments(batches):
            if begins:
                if roles:
                    close()
                if len(done) >= 5000:
                    yield flush()
                conv_id, roles, faults, known, distinct = part.column("conv_id")[0].as_py(), [], [], [], 0
            roles.append(part.column("role").to_numpy())
            faults.append(part.column("fault").to_numpy())
            numbers = part.column("turn").drop_null().to_numpy()
            if len(numbers):
                distinct += int((np.diff(numbers) != 0).sum()) + (not known or known[-1] != int(numbers[0]))
                known = [known[0] if known else int(numbers[0]), int(numbers[-1])]
        if roles:
            close()
        yield flush()

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(audits, f"conv_id {id_type}, " + ", ".join(f"{n} long" for n in names) + ", audit string")


def _id_field(turns: DataFrame) -> pa.Field:
    """The Arrow field of ``conv_id``."""
    return pa.field("conv_id", pa.string() if turns.schema["conv_id"].dataType.simpleString() == "string" else pa.int64())


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``turn`` (from 0), ``role`` and ``text``, in order within each conversation.

    ``audits`` comes from :func:`audit_conversations` of the same turns. Conversations stream
    through their tasks; only the audit of one is held at a time.
    """
    order = ["conv_id", "part", "number", "role", "text"]
    rows = _in_order(turns).select("conv_id", F.lit(1).alias("part"), F.col("turn").alias("number"), "role", "text")
    edits = audits.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("number"), F.lit("").alias("role"), F.col("audit").alias("text"))
    kinds = pa.schema([_id_field(turns), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, last, turn = "", 0, "", 0
        for begins, part in _segments(batches):
            conv_id, out = part.column("conv_id")[0].as_py(), []
            roles, texts = part.column("role").to_pylist(), part.column("text").to_pylist()
            if begins:
                audit, at, last, turn = texts[0], 0, "", 0
                system = (len(audit) - audit.count("D")) % 2 == 1  # an odd number of turns begins with the system's
                roles, texts = roles[1:], texts[1:]
            for role, text in [*zip(roles, texts), (None, None)]:
                while at < len(audit) and audit[at] == "I":
                    last = _NEXT[last]
                    out.append((_ROLES[last], ""))
                    at += 1
                if role is None:
                    break
                if audit[at] != "D":
                    last = "s" if system and last == "" else _NEXT[last]
                    out.append((role if audit[at] == "K" else _ROLES[last], text))
                at += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array([conv_id] * len(out), kinds.field(0).type), pa.array(range(turn, turn + len(out)), pa.int64()),
                                                  *(pa.array(c, pa.string()) for c in zip(*out))], schema=kinds)
                turn += len(out)

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return (edits.unionByName(rows).repartition("conv_id").sortWithinPartitions(*order)
            .mapInArrow(apply, f"conv_id {id_type}, turn long, role string, text string"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256`` of the turns as returned by :func:`repair_conversations`: ``role:text``, joined by newlines."""
    kinds = pa.schema([_id_field(repaired), ("repaired_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests = [], []
        for begins, part in _segments(batches):
            if begins:
                if len(ids) >= 5000:
                    yield pa.RecordBatch.from_arrays([pa.array(ids, kinds.field(0).type), pa.array([d.hexdigest() for d in digests])], schema=kinds)
                    ids, digests = [], []
                ids.append(part.column("conv_id")[0].as_py())
                digests.append(hashlib.sha256())
            text = "\n".join(f"{role}:{text}" for role, text in zip(part.column("role").to_pylist(), part.column("text").to_pylist()))
            digests[-1].update(("" if begins else "\n").encode() + text.encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, kinds.field(0).type), pa.array([d.hexdigest() for d in digests], pa.string())], schema=kinds)

    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(digest, f"conv_id {id_type}, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The audit of every conversation with a digest of its repaired turns."""
    audits = materialize(audit_conversations(turns))
    digests = conversation_digests(repair_conversations(turns, audits))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return (audits.join(digests, "conv_id", "left")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing)))
