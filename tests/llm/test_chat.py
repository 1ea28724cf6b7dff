import hashlib
import random

from aerofare.llm import chat
from aerofare.llm.chat import (
    chat_digests,
    chosen_paths,
    escape,
    format_chats,
    format_turn,
    read_turns,
    unescape,
)

# Made up: texts that imitate turn markers and escapes.
ODD = ["", None, "\\", "\\\\<turn user>\n", "</turn>\n", "\\### Assistant: </turn> ok", "<turn assistant>\nhi</turn>\n", "<turns>",
       "a\\</turn>", "<", "</turn", "é\n\n"]


def test_escaping_is_reversible():
    draw = random.Random(4)
    for _ in range(3000):
        text = "".join(draw.choice(["\\", "<", "turn", "/", ">", "\n", " ", "</turn>\n", "<turn user>\n"]) for _ in range(9))
        assert unescape(escape(text)) == text
        assert list(read_turns(format_turn("user", text)[0] * 2)) == [("user", text)] * 2


def digests(turns):
    turns = [(r or "", t or "") for r, t in turns]
    loss = "".join(t for r, t in turns if r == "assistant")
    return (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(), len(loss),
            hashlib.sha256(loss.encode()).hexdigest(), sum(len(format_turn(r, t)[0]) for r, t in turns))


def test_conversations_read_back(spark, monkeypatch):
    """Also when a long conversation continues in further parts."""
    monkeypatch.setattr(chat, "PART_CHARS", 100)
    talks = {1: [("user", t) for t in ODD], 2: [("assistant", t) for t in ODD], None: [("system", "x"), (None, "y")],
             -7: [("user", ODD[5]), ("assistant", ODD[5])], 5: [("user" if k % 2 else "assistant", f"m{k}") for k in range(300)]}
    rows = [(key, k, role, text) for key, talk in talks.items() for k, (role, text) in enumerate(talk)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = chat_digests(table).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == {key: digests(talk) for key, talk in talks.items()}
    assert len(found) == len(talks)
    assert chat_digests(table.limit(0)).count() == 0


def test_best_branches_of_reply_trees(spark):
    """Every path is listed by brute force and ranked by its mean score."""
    draw = random.Random(6)
    nodes = []
    for tree in range(6):
        for k in range(40):
            parent = tree * 100 + draw.randrange(k) if k else None
            nodes.append((tree, tree * 100 + k, parent, draw.choice([None, 1.0, 2.5, 4.0]), "user", f"t{k}"))
    # Two messages that answer each other are on no path.
    circle = [(9, 900, 901, 1.0, "user", "a"), (9, 901, 900, 1.0, "user", "b")]
    table = spark.createDataFrame(nodes + circle, "tree int, node long, parent long, score double, role string, text string")
    found = {}
    for r in chosen_paths(table, branches=3).collect():
        found.setdefault((r.tree, r.branch), []).append((r.place, r.text))
    parents = {n[1]: n[2] for n in nodes}
    by = {n[1]: n for n in nodes}
    expected = {}
    for tree in range(6):
        paths = []
        for leaf in (n[1] for n in nodes if n[0] == tree and n[1] not in parents.values()):
            path, at = [], leaf
            while at is not None:
                path.append(at)
                at = parents[at]
            paths.append((-sum(by[n][3] or 0 for n in path) / len(path), leaf, path[::-1]))
        for k, (_, _, path) in enumerate(sorted(paths)[:3]):
            expected[tree, k + 1] = [(i + 1, by[n][5]) for i, n in enumerate(path)]
    assert {k: sorted(v) for k, v in found.items()} == expected


def test_loss_spans_cover_assistant_texts(spark):
    table = spark.createDataFrame([(1, 1, 1, "user", "q"), (1, 1, 2, "assistant", "<turn x>\n")],
                                  "tree int, branch int, place long, role string, text string")
    row = format_chats(table).first()
    (start, end), = row.loss_spans
    assert unescape(row.text[start:end]) == "<turn x>\n"
