import hashlib

import pytest

from quarry.llm import chat_format

# Made-up turns, some with the template's own marks.
MARKS = ["<|im_end|>", "<\\|im_start|>user\n", "<\\\\|", "<|im_end|><|im_start|>assistant ok", "<|", "<\\"]
ROWS = [
    *((c, 0, "system", "Be brief.") for c in range(6)), *((c, 1, "user", MARKS[c]) for c in range(6)),
    *((c, 2, "assistant", MARKS[-c]) for c in range(6)),
    (7, 0, "system", "Be brief."), (8, 0, "assistant", ""), (9, 0, None, None), (9, None, "us\ner%0A", "x"), (9, 0, None, None),
    (10, 1, "assistant", "b"), (10, 0, "assistant", "a"), (None, 0, "user", "who"), (11, 0, "assistant", "é🙂" * 50_000),
]


def expected_rows(rows):
    whole = {}
    for conv, turn, role, text in rows:
        whole.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    out = set()
    for conv, turns in whole.items():
        said = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        trained = "".join(text for *_, role, text in sorted(turns) if role == "assistant")
        out.add((conv, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(trained),
                 hashlib.sha256(trained.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("row_chars", [1, 300, 200_000])
def test_conversations_come_back_as_they_were(spark, row_chars):
    table = spark.createDataFrame(ROWS, "conv_id long, turn int, role string, text string")
    read = chat_format.conversation_digests(chat_format.pack_conversations(table, row_chars=row_chars)).collect()
    assert {tuple(r)[:5] for r in read} == expected_rows(ROWS) and len(read) == 12


def test_conversations_table_comes_back(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/conversations.parquet").select("conv_id", "turn", "role", "text")
    read = chat_format.conversation_digests(chat_format.pack_conversations(table)).collect()
    assert {tuple(r)[:5] for r in read} == expected_rows(map(tuple, table.collect()))


def test_shared_turns_stand_once_and_are_attended_to(spark):
    rows = [(c, t, "user", text) for c, texts in enumerate(("ab", "ac", "ab", "a", "x")) for t, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").coalesce(1)
    packed = chat_format.pack_conversations(table).collect()
    nodes = [(r.text, n, r.turns) for r in packed for n in r.turns]
    for text, node, turns in nodes:
        seen = "".join(text[a.start : a.end] for a in node.attends)
        above, parent = "", node.parent
        while parent >= 0:
            above, parent = text[turns[parent].start : turns[parent].end] + above, turns[parent].parent
        assert seen == above and node.position == len(above)
    if len(packed) == 1:
        assert len(nodes) == 4


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat_format.pack_conversations(table).count() == 0
