"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from eventide.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, part int, number string"
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}


def search(turns: str) -> tuple[int, str]:
    """Cost and audit of the best of all possible edits of at most the cost of deleting everything."""
    best, todo = (2 * len(turns), "D" * len(turns)), [(0, 0, "", "")]
    while todo:
        cost, i, last, audit = todo.pop()
        if cost > best[0]:
            continue
        if i == len(turns) and last in ("", "a"):
            best = min(best, (cost, audit))
        todo.append((cost + 5, i, FOLLOWS[last], audit + "I"))
        if i < len(turns):
            todo.append((cost + 2, i + 1, last, audit + "D"))
            role, more = turns[i].lower(), 5 if turns[i].isupper() else 0
            if role != "-":
                todo.append((cost + more + (role != FOLLOWS[last]), i + 1, FOLLOWS[last], audit + ("K" if role == FOLLOWS[last] else "R")))
            if role == "s" and last == "":
                todo.append((cost + more, i + 1, "s", audit + "K"))
    return best


@pytest.mark.parametrize("block", [1, 3, 12])
def test_repairs_are_the_best_of_all(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
    conversations._block.cache_clear()
    rng = random.Random(block)
    for n in range(8):
        for _ in range(60):
            turns = "".join(rng.choices("suaxSUAX-", weights=[4, 16, 16, 4, 1, 4, 4, 1, 4], k=n))
            assert conversations.cheapest_repair(turns) == search(turns), turns
    conversations._block.cache_clear()


def expected(rows: list[tuple]) -> tuple:
    rows = sorted(((turn is not None, turn or 0, role or " ", " " if text is None else text) for turn, role, text in rows))
    counts, seen, letters = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), ""
    for _, _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        letters += "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    roles = [role[:1] for _, _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    known = [turn for has, turn, _, _ in rows if has]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    cost, audit = search(letters)
    left, last, out, system = iter(rows), "", [], (len(audit) - audit.count("D")) % 2
    for letter in audit:
        _, _, role, text = (None, None, None, "") if letter == "I" else next(left)
        if letter != "D":
            last = "s" if system and not last else FOLLOWS[last]
            out.append(f"{role if letter == 'K' else {'u': 'user', 'a': 'assistant'}[last]}:{text}")
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_reports_match_a_plain_version(spark):
    rng, rows = random.Random(3), []
    texts = ["Yes.", "No!", "Why?\n", "", " \t", None, "cut off", "Right. ", "é☃."]
    for conv in range(60):
        for turn in range(rng.randint(1, 7)):
            row = (conv, rng.choice([turn, turn, turn, turn + 2, None]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(texts))
            rows += [row] * rng.choice([1, 1, 1, 2])
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(turns).collect()}
    assert found == {conv: expected([r[1:] for r in rows if r[0] == conv]) for conv in range(60)}
    assert conversations.repair_report(turns.limit(0)).count() == 0


def test_long_conversations_and_their_texts(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(25_000) if i % 1000 != 999]
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    audits = conversations.audit_conversations(turns).cache()
    report = audits.first()
    assert (report.gaps, report.illegal) == (24, 24) and len(report.audit) - report.audit.count("I") == len(rows)
    repaired = conversations.repair_conversations(turns, audits).orderBy("turn").collect()
    assert [r.role for r in repaired[:4]] == ["user", "assistant"] * 2 and len(repaired) % 2 == 0
    assert {r.text for r in repaired} <= {r[3] for r in rows} | {""}
