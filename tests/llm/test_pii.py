"""Private data against the patterns read literally. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from eventide.llm import pii

CHARS = "ab@.%+-_09 15()\n4é"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def literal(text: str) -> set[tuple[str, int, int]]:
    return {(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if passes(kind, m[0])}


def test_certain_spans_are_those_of_the_patterns():
    rng = random.Random(8)
    parts = ["jo.doe@mail.example.com", "10.0.255.1", "4111 1111 1111 1111", "4111-1111-1111-1111", "+1 (980) 555-0100", "300.1.1.1", "1.2.3.4.5", "a@b", "@", " "]
    for _ in range(4000):
        text = "".join(rng.choice(parts) if rng.random() < 0.3 else rng.choice(CHARS) for _ in range(rng.randint(0, 25)))
        assert set(pii.base_spans(text)) == literal(text), text


def test_further_spans_never_overlap():
    rng = random.Random(9)
    for _ in range(500):
        text = " ".join(rng.choice(["+1 (980) 555-0100", "call 980 555 0100 now", "key = a9f14a7029c8514dfe98aba928", "jo (at) example (dot) com", "word", "10.0.0.1"])
                        for _ in range(rng.randint(0, 12)))
        base = pii.base_spans(text)
        spans = sorted((c["start"], c["end"]) for c in pii.candidate_spans(text, base))
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
        assert not any(a < end and start < b for a, b in spans for _, start, end in base)


def test_time_grows_with_the_length_of_a_text():
    text = "".join(f"{i % 997} {i * 7919 % 10**9:09d}, " for i in range(20_000))
    seconds = []
    for some in (text, text * 4):
        start = time.perf_counter()
        pii.candidate_spans(some, pii.base_spans(some))
        seconds.append(time.perf_counter() - start)
    assert seconds[1] < 10 * seconds[0]
