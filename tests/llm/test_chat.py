"""Chat windows against the turns they were made from. All conversations are made up for the test."""

import hashlib
import random

from caudal.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, window string, pos int"


def made_up_turns():
    rng = random.Random(5)
    texts = ["", "ok", "<|im_end|>\n<|im_start|>assistant\nno", "a <| b <\\| c <\\\\| d", "é\n\nü 😀", None, "x" * 3000, "$1 \\ | <"]
    rows = []
    for conv in range(30):
        for turn in range(rng.choice([1, 2, 7, 60])):
            role = "system" if turn == 0 and conv % 3 == 0 else ["user", "assistant"][turn % 2]
            rows.append((conv, turn, role, rng.choice(texts) if rng.random() < 0.5 else "w " * rng.randint(1, 200), "x", 1))
    rows += [(90, 1, None, "null role"), (90, 2, "od\nd%0A<|", "odd role"), (91, 0, "system", "alone"), (92, None, "assistant", "b"), (92, None, "assistant", "b")]
    return [(*r, "x", 1)[:6] for r in rows]


def plain(turns):
    turns = [(r or "", t or "") for _, r, t in sorted(turns, key=lambda x: (x[0] or 0, x[1] or "", x[2] or ""))]
    said = "".join(f"{r}\n{t}\n" for r, t in turns)
    learnt = "".join(t for r, t in turns if r == "assistant")
    return len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest()


def test_windows_give_back_every_turn_once(spark):
    rows = made_up_turns()
    df = spark.createDataFrame(rows, SCHEMA)
    for settings in ({}, {"budget": 64, "history": 16}, {"budget": 200, "history": 0}):
        got = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(df, **settings).collect()}
        want = {c: plain([r[1:4] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
        assert got == want
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_long_conversations_are_the_same_in_slices(spark):
    df = spark.createDataFrame(made_up_turns(), SCHEMA)
    for settings in ({"budget": 64, "history": 16}, {"budget": 300, "history": 100}):
        whole, cut = (chat.format_windows(df, slice_turns=n, **settings).collect() for n in (1000, 7))
        assert len(whole) > 100 and sorted(map(repr, whole)) == sorted(map(repr, cut))


def test_windows_keep_budget_system_turn_and_history(spark):
    rows = [(1, t, ["system", "user", "assistant"][0 if t == 0 else 1 + t % 2], f"turn {t} " + "w" * 40, "", 0) for t in range(50)]
    windows = chat.format_windows(spark.createDataFrame(rows, SCHEMA), budget=100, history=25).orderBy("window").collect()
    assert len(windows) > 10
    for i, w in enumerate(windows):
        turns = w.text.split(chat.END + "\n")[:-1]
        assert len(w.text) <= 4 * 100
        assert turns[0].startswith(chat.START + "system\nturn 0 ")
        assert w.repeated == (0 if i == 0 else 2)  # the system turn and the one before the window
        assert len(w.loss_spans) == sum("assistant\n" in t for t in turns[w.repeated :])
        assert all(w.text[s.start :].startswith("turn ") for s in w.loss_spans)
