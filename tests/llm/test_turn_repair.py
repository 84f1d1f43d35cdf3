"""Conversation repair against a direct search over all edits. All turns are made up for the test."""

import functools
import random
import re

import pytest

from lexiforge.llm import turn_repair


def cheapest(rows):
    """Least of the cheapest edits for (role, text) rows, with their cost and the repaired lines."""
    seen, kinds = set(), []
    for role, text in rows:
        blank = not re.search(r"[^ \t-\r]", text)
        gone = blank or (role, text) in seen
        seen.add((role, text))
        kinds.append((gone, not gone and not re.search(r"[.!?][ \t-\r]*\Z", text)))

    @functools.cache
    def rest(i, said):
        # said: the last role's initial; "" for none yet
        options = []
        expected = "a" if said == "u" else "u"
        if i == len(rows) and said in ("", "a"):
            options.append((0, "", ()))
        if i < len(rows):
            (role, text), (gone, broken) = rows[i], kinds[i]
            cost, audit, lines = rest(i + 1, said)
            options.append((cost + 4, "D" + audit, lines))
            if not gone:
                if role[:1] == expected or (role[:1] == "s" and said == ""):
                    cost, audit, lines = rest(i + 1, role[:1])
                    options.append((cost + 3 * broken, "K" + audit, (f"{role}:{text}", *lines)))
                cost, audit, lines = rest(i + 1, expected)
                options.append((cost + 3 + 3 * broken, "R" + audit, (f"{'user' if expected == 'u' else 'assistant'}:{text}", *lines)))
        # Insertions of up to two turns; more would repeat a state.
        options += inserts(i, said)
        return min(options)

    def inserts(i, said, depth=2):
        if not depth:
            return []
        expected = "a" if said == "u" else "u"
        name = "user:" if expected == "u" else "assistant:"
        after = [o for o in direct(i, expected)] + inserts(i, expected, depth - 1)
        return [(cost + 3, "I" + audit, (name, *lines)) for cost, audit, lines in after]

    def direct(i, said):
        expected = "a" if said == "u" else "u"
        found = [(0, "", ())] if i == len(rows) and said == "a" else []
        if i < len(rows):
            (role, text), (gone, broken) = rows[i], kinds[i]
            cost, audit, lines = rest(i + 1, said)
            found.append((cost + 4, "D" + audit, lines))
            if not gone:
                if role[:1] == expected:
                    cost, audit, lines = rest(i + 1, expected)
                    found.append((cost + 3 * broken, "K" + audit, (f"{role}:{text}", *lines)))
                cost, audit, lines = rest(i + 1, expected)
                found.append((cost + 3 + 3 * broken, "R" + audit, (f"{'user' if expected == 'u' else 'assistant'}:{text}", *lines)))
        return found

    return rest(0, "")


def conversations(seed, n):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "and then", " ", "", "So it is. ", "One.", "Two.", "Three", "Four. "]
    for c in range(n):
        yield c, [(t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), rng.choice(texts)) for t in range(rng.randint(1, 14))]


@pytest.mark.parametrize("chunk_turns", [1, 3, 256])
def test_like_a_direct_search(spark, chunk_turns):
    made = dict(conversations(chunk_turns, 120))
    frame = spark.createDataFrame([(c, *row) for c, rows in made.items() for row in rows], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in turn_repair.report(frame, chunk_turns=chunk_turns).collect()}
    assert set(got) == set(made)
    for c, rows in made.items():
        cost, audit, lines = cheapest([row[1:] for row in rows])
        assert (got[c].cost, got[c].audit, got[c].repaired) == (cost, audit, "\n".join(lines)), rows
        pairs = [a[1][0] + b[1][0] for a, b in zip(rows, rows[1:])]
        assert got[c].illegal == sum(pair not in ("su", "ua", "au") for pair in pairs) and got[c].gaps == 0


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "Hi."), (1, 5, "assistant", "Yes."), (1, 9, None, None), (1, 5, "assistant", "Yes."), (1, 5, "assistant", "Yes."),
        (2, None, None, None), (2, None, "user", ""), (None, 1, "user", "Lost."), (3, 1, "user", "x" * 1_000_000 + "."), (3, 2, "assistant", "Long."),
    ]
    frame = spark.createDataFrame([(*row, "mine") for row in rows], "conv_id long, turn long, role string, text string, id string")
    got = {r.conv_id: r for r in turn_repair.report(frame).collect()}
    assert set(got) == {1, 2, 3}
    one, two = got[1], got[2]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (3, 1, 2, 0, 3, 12, "KKDDD")
    assert one.repaired == "user:Hi.\nassistant:Yes."
    assert (two.gaps, two.blank, two.cost, two.audit, two.repaired) == (0, 2, 8, "DD", "")
    assert (got[3].audit, len(got[3].repaired)) == ("KK", 1_000_001 + len("user:\nassistant:Long."))
    assert turn_repair.report(frame.limit(0)).collect() == []
