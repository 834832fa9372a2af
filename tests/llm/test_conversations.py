"""Repair of small conversations against a search of all edits."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from landlens.llm.conversations import cheapest_edits, repair, repair_report

SOUND = re.compile(r"(s?(ua)+)?\Z")


def least_edits(turns):
    """Cheapest and then ASCII-least letters for (role initial, fault), by trying all edits in order of cost."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, letters, i, roles = heapq.heappop(heap)
        if i == len(turns) and SOUND.match(roles):
            return cost, letters
        if len(letters) > len(turns) + 4:
            continue
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(heap, (cost + 2, letters + "D", i + 1, roles))
            if fault in "-t":
                more = 5 * (fault == "t")
                heapq.heappush(heap, (cost + more, letters + "K", i + 1, roles + role))
                for r in "ua":
                    heapq.heappush(heap, (cost + 1 + more, letters + "R", i + 1, roles + r))
        for r in "ua":
            heapq.heappush(heap, (cost + 5, letters + "I", i, roles + r))


def test_edits_are_the_cheapest_and_then_the_first_in_order():
    short = [list(t) for n in (1, 2) for t in itertools.product(itertools.product("sua?", "-bdt"), repeat=n)]
    draw = random.Random(3)
    longer = [[(draw.choice("suaua?"), draw.choice("-----bdt")) for _ in range(draw.randint(3, 6))] for _ in range(120)]
    for turns in short + longer:
        cost, edits = cheapest_edits(turns)
        assert len(edits) == len(turns)
        assert (cost, re.sub("[a-z]", "", "".join(edits))) == least_edits(turns), turns


def test_long_conversation_costs_the_same_by_parts():
    turns = [("ua"[k % 2], "-") for k in range(10_000)]
    assert cheapest_edits(turns) == (0, ["K"] * 10_000)
    turns[5_000] = ("u", "b")
    cost, edits = cheapest_edits(turns)
    assert cost == 2 + min(5, 1 + 1 + 2, 2) and edits[5_000] == "D"


# Chat turns made up for the test, with what each conversation must become.
CASES = {
    1: ([(0, "user", "Hi there."), (1, "assistant", "Hello!")], "KK", ["user:Hi there.", "assistant:Hello!"]),
    2: ([(0, "user", "One."), (1, "user", "One."), (3, "assistant", "Two.")], "KDK", ["user:One.", "assistant:Two."]),
    3: ([(0, "user", "  \t"), (1, None, None)], "DD", []),
    4: ([(None, "system", "Be kind."), (0, "user", "Why?"), (1, "user", "Because.")], "KKR", ["system:Be kind.", "user:Why?", "assistant:Because."]),
    5: ([(0, "user", "No end")], "D", []),
    6: ([(0, "user", "A."), (1, "assistant", "B."), (2, "user", "x. " * 30_000)], "KKD", ["user:A.", "assistant:B."]),
}


@pytest.fixture(scope="module")
def conversations(spark):
    rows = [(c, t, r, x, "extra") for c, (turns, *_) in CASES.items() for t, r, x in turns]
    return spark.createDataFrame([*rows, (None, 0, "user", "Lost.", "")], "conv_id long, turn long, role string, text string, at string").repartition(3)


def test_report_counts_faults_and_names_edits(conversations):
    found = {r.conv_id: r for r in repair_report(conversations).collect()}
    assert {k: r.audit for k, r in found.items()} == {k: audit for k, (_, audit, _) in CASES.items()}
    for k, (_, _, lines) in CASES.items():
        assert found[k].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert (found[2].gaps, found[2].duplicate, found[2].illegal, found[2].cost) == (1, 1, 1, 2)
    assert (found[3].gaps, found[3].blank, found[3].illegal) == (0, 2, 1)
    assert (found[4].gaps, found[4].illegal, found[4].cost) == (0, 1, 1)
    assert (found[5].truncated, found[5].cost) == (1, 2)


def test_repaired_turns_come_in_order(conversations):
    rows = repair(conversations).orderBy("conv_id", "at", "part").collect()
    for k, (_, _, lines) in CASES.items():
        assert [f"{r.role}:{r.text}" for r in rows if r.conv_id == k] == lines


def test_no_conversations(conversations):
    assert repair_report(conversations.limit(0)).count() == 0
    assert repair(conversations.limit(0)).count() == 0
