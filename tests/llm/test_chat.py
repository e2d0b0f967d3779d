import itertools
import random

import pytest
from pyspark.sql import functions as F

from hirelake.llm import chat, queries

SCHEMA = "conv_id long, turn long, role string, text string, segments string, fault string"
PLAIN = chat.Template(begin="\n\n### ", says=": ", end="<|end|>", learned=("assistant", "tool"))


def read_back(spark, rows, template=chat.Template()):
    chats = chat.format_chats(spark.createDataFrame(rows, SCHEMA), template)
    text = chat.formatted("segments")
    out = chats.select("conv_id", "fault", text.alias("text"), chat.read_turns(text, template).alias("turns"),
                       chat.learned("segments", template).alias("learned"))
    return {r.conv_id: r for r in out.collect()}


@pytest.mark.parametrize("template", [chat.Template(), PLAIN])
def test_control_strings_inside_texts_read_back(spark, template):
    # Made up for the test: texts of markers, their pieces and backslashes in any order.
    pieces = [*template.marks, *(m[:1] for m in template.marks), *(m[1:] for m in template.marks), "\\", "\\\\", "$1", "x", "\n", "é𝄞"]
    draw = random.Random(7)
    text = lambda: "".join(draw.choices(pieces, k=draw.randrange(9)))
    given = {c: [(draw.choice(["user", "assistant", "system", text()]), text()) for _ in range(draw.randrange(1, 6))] for c in range(400)}
    rows = [(c, i, role, said, "", "") for c, turns in given.items() for i, (role, said) in enumerate(turns)]
    draw.shuffle(rows)
    for c, r in read_back(spark, rows, template).items():
        assert [tuple(t) for t in r.turns] == given[c]
        assert r.learned == [said for role, said in given[c] if role in template.learned]
        assert r.text.count(template.end) == len(given[c])


def test_fault_is_the_first_turn_out_of_order(spark):
    roles = ["system", "user", "assistant"]
    orders = [o for n in range(1, 5) for o in itertools.product(roles, repeat=n)]

    def fault(order):
        for i, role in enumerate(order):
            before = order[i - 1] if i else None
            if before not in {"system": [None], "user": [None, "system", "assistant"], "assistant": ["user"]}[role]:
                return i + 1
        return None if order[-1] == "assistant" else len(order) + 1

    found = read_back(spark, [(c, i, role, "t", "", "") for c, order in enumerate(orders) for i, role in enumerate(order)])
    assert {c: r.fault for c, r in found.items()} == {c: fault(order) for c, order in enumerate(orders)}


def test_odd_turns(spark):
    rows = [(1, 2, "assistant", "b", "", ""), (1, 2, "assistant", "a", "", ""), (1, 1, "user", None, "", ""), (1, 1, "user", None, "", ""),
            (1, None, "user", "last", "", ""), (2, 0, None, None, "", ""), (None, 0, "user", "long " * 200_000, "", ""), (None, 1, "assistant", "", "", "")]
    found = read_back(spark, rows)
    assert [tuple(t) for t in found[1].turns] == [("user", ""), ("user", ""), ("assistant", "a"), ("assistant", "b"), ("user", "last")]
    assert [tuple(t) for t in found[2].turns] == [("", "")] and found[2].fault == 1 and found[2].learned == []
    assert len(found[None].turns[0].text) == 1_000_000 and found[None].fault is None
    assert read_back(spark, []) == {}


def test_markers_that_overlap_are_refused():
    for marks in (("<a", "<a>", "x>"), ("ab", "bc", "xy"), ("aba", "xx1", "yy2"), ("\\a", "bb1", "cc2"), ("ab", "ab", "cd")):
        with pytest.raises(ValueError):
            chat.Template(*marks)


def test_digests_cover_turns_and_learned_texts(spark):
    from hashlib import sha256
    rows = [(5, 0, "user", "hé </turn>", "", ""), (5, 1, "assistant", "<says>", "", ""), (5, 2, "user", "", "", ""), (5, 3, "assistant", "ok 𝄞", "", "")]
    r = queries.chat_digests(spark.createDataFrame(rows, SCHEMA)).first()
    said = "".join(f"{role}\n{text}\n" for _, _, role, text, *_ in rows)
    assert (r.n_turns, r.turns_sha256) == (4, sha256(said.encode()).hexdigest())
    assert (r.loss_chars, r.loss_sha256) == (10, sha256("<says>ok 𝄞".encode()).hexdigest())
