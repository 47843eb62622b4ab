"""Conversation repair against a shortest-path search over made-up chat turns."""

import heapq
import random
from hashlib import sha256

from tripgrid.llm.turn_repair import AT_END, LETTERS, OPTIONS, THEN, cheapest_edits, conversation_digests, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def shortest(letters):
    """Cost and initials of the cheapest edits, by Dijkstra's algorithm."""
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, audit, k, state = heapq.heappop(heap)
        if k == len(letters) and AT_END[state] == 0:
            return audit
        if (k, state) in done:
            continue
        done.add((k, state))
        heapq.heappush(heap, (cost + 3, audit + "I", k, THEN[state]))
        for name, price, to in OPTIONS[letters[k]][state] if k < len(letters) else ():
            heapq.heappush(heap, (cost + price, audit + name, k + 1, to))


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(3)
    for size in [0, 1, 2, 3, *range(4, 60)]:
        letters = "".join(rng.choices(list(LETTERS), k=size))
        assert "".join(name for name, _ in cheapest_edits(letters)) == shortest(letters)


def repaired(spark, rows):
    messages, found = repair_turns(spark.createDataFrame(rows, SCHEMA))
    texts = sorted(map(tuple, messages.collect()), key=repr)
    return texts, {r.conv_id: tuple(r)[1:] for r in found.collect()}, {r.conv_id: r.sha256 for r in conversation_digests(messages).collect()}


def test_faults_and_repairs(spark):
    rows = [
        # A good conversation, whose order in the table does not matter.
        (1, 1, "assistant", "Yes."), (1, 0, "user", "Really?"),
        # Two users in a row, one of them cut off, and a gap.
        (2, 0, "system", "Be kind."), (2, 1, "user", "Hello!"), (2, 5, "user", "and then"),
        # The same message twice, an empty one, and a role that is not known.
        (3, 0, "user", "Hi."), (3, 0, "user", "Hi."), (3, 1, "assistant", " \t"), (3, 2, None, "Good."),
        (4, None, None, None), (None, None, "user", "Alone."),
    ]
    texts, found, digests = repaired(spark, rows)
    assert found[1] == (0, 0, 0, 0, 0, 0, "KK")
    assert found[2] == (3, 0, 0, 1, 1, 6, "KKR")
    assert found[3] == (0, 1, 1, 0, 2, 11, "KDDR")
    assert found[4] == (0, 1, 0, 0, 0, 4, "D")
    assert found[None] == (0, 0, 0, 0, 0, 3, "KI")
    assert [t for t in texts if t[0] == 3] == [(3, 0, "user", "Hi."), (3, 1, "assistant", "Good.")]
    assert digests[1] == sha256(b"user:Really?\nassistant:Yes.").hexdigest()
    assert digests[None] == sha256(b"user:Alone.\nassistant:").hexdigest()
    assert 4 not in digests


def test_one_long_conversation_over_many_ranges(spark):
    roles = ["user", "assistant", "user", "system"]
    rows = [(7, k, roles[k % 4], f"Text {k % 50}.") for k in range(3000)]
    _, found, _ = repaired(spark, rows)
    seen, letters = set(), []
    for _, _, role, text in rows:
        letters.append(next(x for x, v in LETTERS.items() if v == (role[0], "duplicate" if (role, text) in seen else "")))
        seen.add((role, text))
    assert found[7][0] == 0
    assert found[7][-1] == shortest("".join(letters))


def test_no_messages(spark):
    assert repaired(spark, []) == ([], {}, {})
