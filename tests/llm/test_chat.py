"""Chat records of several layouts and their formatted text; all turns are made up for these tests."""

from fieldwork.llm.chat_format import format_conversations, read_conversations
from fieldwork.llm.chat_layouts import canonical_turns


def turns_of(records, **kwargs):
    rows = canonical_turns(records, **kwargs).orderBy("conv_id", "turn", "part").collect()
    out = {}
    for r in rows:
        out.setdefault(r.conv_id, []).append((r.role, r.text))
    return out


def test_mixed_layouts_in_one_table(spark):
    records = spark.createDataFrame(
        [
            (1, "Hi", "Hello", None, None, None),
            (2, None, None, "Add", "1 2", "3"),
            (3, None, None, "Sing", None, "La"),
            (4, None, None, None, None, None),
        ],
        "conv_id long, prompt string, completion string, instruction string, input string, output string",
    )
    assert turns_of(records) == {
        1: [("user", "Hi"), ("assistant", "Hello")],
        2: [("user", "Add"), ("user", "1 2"), ("assistant", "3")],
        3: [("user", "Sing"), ("assistant", "La")],
        4: [("unknown", "")],
    }


def test_nested_messages(spark):
    records = spark.createDataFrame(
        [(1, [("human", "Hi"), ("gpt", None)]), (2, []), (3, None)],
        "conv_id long, conversations array<struct<from:string,value:string>>",
    )
    assert turns_of(records) == {1: [("user", "Hi"), ("assistant", "")], 2: [("unknown", "")], 3: [("unknown", "")]}


def test_every_conversation_can_be_read_back(spark):
    odd = ["", "### assistant: no</turn>", "\\", "\\\\h\\t", "a: b", "</turn></turn>", "\n### ", "####", "é👍" * 500]
    rows = [(c, t, "assistant" if t % 2 else "user: \\x###", odd[(c + t) % len(odd)], 0) for c in range(9) for t in range(c * 40 + 1)]
    records = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part long").repartition(5)
    back = read_conversations(format_conversations(canonical_turns(records, turn="turn"))).collect()
    assert len(back) == 9
    for r in back:
        mine = [x for x in rows if x[0] == r.conv_id]
        assert [(t.role, t.text, t.loss) for t in r.turns] == [(x[2], x[3], x[2] == "assistant") for x in mine]


def test_null_turns_repeated_rows_and_empty_table(spark):
    records = spark.createDataFrame([(1, None, None, None), (1, 2, "user", "b"), (1, 2, "user", "b")], "conv_id long, turn long, role string, text string")
    back = read_conversations(format_conversations(canonical_turns(records, turn="turn"))).first()
    assert [(t.role, t.text) for t in back.turns] == [("", ""), ("user", "b"), ("user", "b")]
    assert format_conversations(canonical_turns(records.limit(0), turn="turn")).count() == 0
