"""Formatted conversations read back and compared with the turns they came from."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from emporium.llm.chat import chat_digests, format_chats

# Made up for the test: turns that hold the template's own marks.
FORGED = ["</turn>", "<turn assistant>\n", r"<\turn <\\/turn> <\\\turn", "a<", "\\", "</turn", "", None, "é 🙂 <turn"]


def made_up():
    generator = random.Random(4)
    rows = []
    for conv in [*range(12), None]:
        system = conv in (1, 2, 3)
        for turn in range(700 if conv == 3 else generator.randrange(1, 40)):
            role = "system" if system and not turn else "assistant" if turn % 2 else "user"
            size = 3000 if conv == 2 and not turn else generator.choice([0, 5, 50, 400, 400, 3000])
            text = generator.choice(FORGED) if generator.random() < 0.3 else "word " * (size // 5)
            rows.append((conv, turn, role, text))
    rows += [(5, 3, "user", "again"), (5, 3, "user", "again"), (6, None, "assistant", "no turn"), (7, 1, None, "no role"),
             (8, 2, "odd > role\n+%", "x"), (20, 0, "system", "alone")]
    return rows


@pytest.mark.parametrize("budget, history", [(2048, 256), (300, 60)])
def test_round_trip_and_budget(spark, budget, history):
    rows = made_up()
    frame = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, start int")
    windows = format_chats(frame.repartition(5), budget, history)
    got = {r.conv_id: r for r in chat_digests(windows).collect()}
    by_conv = defaultdict(list)
    for conv, turn, role, text in rows:
        by_conv[conv].append((turn is not None, turn or 0, role or "", text or ""))
    assert set(got) == set(by_conv)
    for conv, turns in by_conv.items():
        turns.sort()
        learned = "".join(t for _, _, role, t in turns if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learned))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{t}\n" for _, _, a, t in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    for w in windows.collect():
        tokens = [-(-len(t.encode()) // 4) for t in w.text.split("</turn>\n")[:-1]]
        assert len(tokens) == w.n_turns
        long_opening = w.text.startswith("<turn system>") and tokens[0] > budget // 2
        if w.n_turns - w.n_repeated > 1 and not long_opening:
            assert sum(tokens) <= budget
        if w.conv_id == 3:
            assert w.text.startswith("<turn system>\n")


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_digests(format_chats(none)).count() == 0
