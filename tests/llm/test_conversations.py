"""Conversation repair against an exhaustive search. All chat turns are made up."""

import hashlib
import random
import re

import pytest

from tillroll.llm import conversations

VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
SCHEMA = "conv_id long, turn long, role string, text string, conversation string, part string"


def faults_of(turns):
    seen, found = set(), []
    for role, text in turns:
        marks = VISIBLE.findall(text)
        found.append("blank" if not marks else "duplicate" if (role, text) in seen else None if marks[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def search(turns):
    """Cheapest cost, then first letters, and the result, from every way to edit the turns."""
    faults, known = faults_of(turns), {}

    def best(i, last):
        # last: roles spoken are told apart as "" (none), s, u and a.
        if (i, last) not in known:
            following = "a" if last == "u" else "u"
            ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
            # Inserting up to two turns reaches any role again.
            role, said = last, ()
            for inserted in range(3):
                cost, letters = 2 * inserted, "I" * inserted
                follow = "a" if role == "u" else "u"
                if i == len(turns):
                    if role in ("", "a"):
                        ways.append((cost, letters, said))
                else:
                    name, text = turns[i]
                    steps = [(3, "D", role, ())]
                    if faults[i] not in ("blank", "duplicate"):
                        late = int(faults[i] == "truncated")
                        full = {"u": "user", "a": "assistant"}[follow]
                        steps.append((2 + late, "R", follow, ((full, text),)))
                        if name[:1] == follow or (name[:1] == "s" and role == ""):
                            steps.append((late, "K", name[:1], ((name, text),)))
                    for price, letter, after, kept in steps:
                        rest = best(i + 1, after)
                        ways.append((cost + price + rest[0], letters + letter + rest[1], said + kept + rest[2]))
                role, said = follow, said + (({"u": "user", "a": "assistant"}[follow], ""),)
            known[i, last] = min(ways)
        return known[i, last]

    return best(0, "")


def expected(rows):
    filled = lambda value: " " if value is None else value
    rows = sorted(((t, filled(r), filled(x)) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = [(role, text) for _, role, text in rows]
    numbers = [t for t, _, _ in rows if t is not None]
    cost, audit, result = search(turns)
    faults = faults_of(turns)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    text = "\n".join(f"{role}:{said}" for role, said in result)
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest(),
    )


def invented(count, length):
    random.seed(count + length)
    texts = ["Yes.", "No!", "Why", "Then go? ", "", " \n", None, "é."]
    return [
        (conv, random.choice([None, *range(9)]), random.choice(["user", "assistant", "system", "tool", None, ""] + ["user", "assistant"] * 3),
         random.choice(texts) if random.random() < 0.4 else f"{random.random()}{random.choice('.!?x')}", "x", "y")
        for conv in range(count) for _ in range(random.randrange(1, length))
    ]


@pytest.mark.parametrize("shortest_part, rows", [(1024, invented(120, 9)), (3, invented(12, 60))])
def test_repairs_match_an_exhaustive_search(spark, monkeypatch, shortest_part, rows):
    monkeypatch.setattr(conversations, "SHORTEST_PART", shortest_part)
    rows = rows + [(None, 1, "user", "Lost.", "x", "y")]
    found = conversations.conversation_report(spark.createDataFrame(rows, SCHEMA)).collect()
    grouped = {}
    for conv, *row, _, _ in rows[:-1]:
        grouped.setdefault(conv, []).append(row)
    assert {r["conv_id"]: tuple(r)[1:] for r in found} == {conv: expected(group) for conv, group in grouped.items()}


def test_edits_make_up_the_repaired_conversation(spark):
    said = [(1, 1, "user", "Hello."), (1, 2, "user", "Is it open?"), (1, 3, "assistant", "Yes"), (2, 1, "tool", "")]
    edits = conversations.repair_conversations(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"))
    rows = [(r["conv_id"], r["edit"], r["turn"], r["role"], r["text"]) for r in edits.orderBy("conv_id", "part", "step").collect()]
    assert rows == [
        (1, "K", 1, "user", "Hello."), (1, "I", None, "assistant", ""), (1, "K", 2, "user", "Is it open?"),
        (1, "K", 3, "assistant", "Yes"), (2, "D", 1, "tool", ""),
    ]
    assert conversations.conversation_report(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_long_conversation_with_long_texts(spark):
    said = [(7, t, "assistant" if t % 2 else "user", f"{t} " + "word " * 20_000 + ".") for t in range(40)]
    (row,) = conversations.conversation_report(spark.createDataFrame(said, "conv_id long, turn long, role string, text string")).collect()
    assert (row["cost"], row["audit"]) == (0, "K" * 40)
