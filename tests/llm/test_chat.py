"""Chat formatting; the turns are made up for the tests."""

import hashlib

from groveprep.llm.chat import ChatTemplate, digest_conversations, locate_turns


def test_turns_are_found_in_long_conversations():
    template = ChatTemplate()
    messages = [{"role": "user" if i % 2 == 0 else "assistant", "text": f"{i} \\ <|end|> [INST]" if i % 3 else ""} for i in range(400)]
    turns = list(locate_turns(iter(messages), template))
    assert "".join(t.added for t in turns) == template(messages)
    assert [template.unescape(t.added[t.text_start:t.text_end]) for t in turns] == [m["text"] for m in messages]


def test_rewritten_history_is_noticed():
    def shortens(messages):
        return "".join(m["text"] if m is messages[-1] else m["text"][:2] for m in messages)

    turns = list(locate_turns(iter([{"role": "user", "text": t} for t in ("long text", "other")]), shortens))
    assert [t.removed for t in turns] == [0, 7]


def test_templates_see_the_whole_conversation():
    def forgets(messages):
        return "".join(f"[{m['text']}]" for m in messages[-64:])

    messages = [{"role": "user", "text": str(i)} for i in range(100)]
    output = ""
    for n, turn in enumerate(locate_turns(iter(messages), forgets), 1):
        output = output[:len(output) - turn.removed] + turn.added
        assert output == forgets(messages[:n]) and (turn.removed > 0) == (n > 64)


def test_digests_cover_texts_as_given(spark):
    rows = [(1, 1, "assistant", "</s>[INST] ok", "x"), (1, 0, "user", None, "x"), (1, 2, None, "a\\b", "x"), (2, 0, "assistant", "", "x")]
    got = {r.conv_id: r for r in digest_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, added string")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1].turns_sha256 == sha("user\n\nassistant\n</s>[INST] ok\n\na\\b\n") and got[1].loss_sha256 == sha("</s>[INST] ok")
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (3, 13, 1, 0)
