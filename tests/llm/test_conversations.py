"""Conversation repair against a search through all lists of edits."""

import hashlib
import re

import numpy as np

from fleetcast.llm.conversation_repair import cheapest_edits, repair_turns, summarize_repairs

SPACE = " \t\n\x0b\x0c\r"


def all_edits(turns):
    """The cheapest edits by trying everything: (cost, letters, lines). ``turns``: role, text, fault."""
    best = (4 * len(turns), "D" * len(turns), [])

    def go(i, cost, letters, lines):
        nonlocal best
        initials = "".join(role[:1] or "?" for role, _ in lines)
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", initials):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            best = min(best, (cost, letters, lines))
        for role in ("user", "assistant"):
            go(i, cost + 3, letters + "I", lines + [(role, "")])
        if i < len(turns):
            role, text, fault = turns[i]
            go(i + 1, cost + 4, letters + "D", lines)
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                go(i + 1, cost + more, letters + "K", lines + [(role, text)])
                for new in ("user", "assistant"):
                    go(i + 1, cost + 3 + more, letters + "R", lines + [(new, text)])

    go(0, 0, "", [])
    return best


def expected(rows):
    """gaps, blank, duplicate, truncated, illegal, cost, audit, digest of one conversation's (turn, role, text)."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
    seen, turns = set(), []
    for _, role, text in rows:
        bare = text.rstrip(SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, letters, lines = all_edits(turns)
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in lines).encode()).hexdigest()
    return (gaps, *(sum(f == k for *_, f in turns) for k in ("blank", "duplicate", "truncated")), illegal, cost, letters, digest)


def made_up_conversations(seed=2, count=150):
    """Made-up turns with every fault, missing values, gaps, and several turns of one number."""
    rng = np.random.default_rng(seed)
    pick = lambda values, p=None: values[rng.choice(len(values), p=p)]
    out = {}
    for c in range(count):
        rows, turn = [], 0
        for i in range(int(rng.integers(1, 5))):
            turn += pick([0, 1, 2], [0.1, 0.8, 0.1])
            role = pick([["user", "assistant"][i % 2], "system", "user", "tool", None, ""], [0.7, 0.1, 0.08, 0.06, 0.03, 0.03])
            text = pick([f"Line {i}.", f"Ends\n{i}! ", "cut off", "", " \x0b", "Été?", None], [0.6, 0.1, 0.1, 0.05, 0.05, 0.05, 0.05])
            rows += [(pick([turn, None], [0.93, 0.07]), role, text)] * pick([1, 2], [0.9, 0.1])
        out[c if c else None] = rows[:5]
    return out


def test_repairs_equal_a_full_search(spark):
    given = made_up_conversations()
    rows = [(c, *row, "extra") for c, turns in given.items() for row in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edits string").repartition(5)
    edited = repair_turns(turns)
    got = {r[0]: tuple(r)[1:] for r in summarize_repairs(edited).collect()}
    assert got == {c: expected(t) for c, t in given.items()}
    initials = {}
    for r in edited.collect():
        initials.setdefault(r.conv_id, []).append(r.role[:1] or "?" if r.edit != "delete" else "")
    assert all(re.fullmatch("(s?(ua)+)?", "".join(x)) for x in initials.values())


def test_long_conversations_and_empty_tables(spark):
    letters = "ua" * 100_000
    assert list(cheapest_edits(iter([letters[::-1], letters[::-1] + "s"]))) == ["K" * 200_000, "K" * 200_001]
    # Made-up turns.
    turns = spark.range(30_000).selectExpr("7 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    (r,) = summarize_repairs(repair_turns(turns)).collect()
    assert (r.conv_id, r.cost, r.audit) == (7, 0, "K" * 30_000)
    assert summarize_repairs(repair_turns(turns.limit(0))).count() == 0
