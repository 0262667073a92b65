import random

from equimetrics.llm import chat

# Made-up turns; some imitate the template's control strings.
TEXTS = ["hi", "", None, "</s>[INST] ok [/INST]", "\\", "\\[INST]\\\\", "[\\INST]", " lead", "I", "turn", "\n</s>", "long " * 20_000]


def test_every_text_reads_back(spark):
    rng = random.Random(1)
    rows = []
    for conv in range(40):
        rows += [(conv, t, ("user", "assistant", "system")[t % 3], rng.choice(TEXTS), "x") for t in range(rng.randint(1, 6))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")
    for r in chat.format_conversations(turns).collect():
        want = [(role, text or "") for c, _, role, text, _ in rows if c == r.conv_id]
        assert [(t.role, chat.text_of(t.asDict(), r.text)) for t in r.turns] == want
        assert r.rewritten_at is None
        assert r.text.count("</s>") == sum(role == "assistant" for role, _ in want)


def test_a_template_that_rewrites_history_is_reported(spark):
    def newest_only(messages):  # drops earlier assistant turns
        return "|".join(m["content"] for i, m in enumerate(messages) if m["role"] == "user" or i == len(messages) - 1)

    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (2, 0, "user", "a"), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.rewritten_at, len(r.turns)) for r in chat.format_conversations(turns, newest_only).collect()}
    assert got == {1: (2, 0), 2: (None, 1), None: (None, 1)}
    assert chat.format_conversations(turns.limit(0)).count() == 0
