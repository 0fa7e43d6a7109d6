import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickwise.llm.chat_format import conversation_digests, formatted_conversations

COLUMNS = "conv_id long, turn long, role string, text string"
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    out = {}
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        out.setdefault(conv_id, []).append((role or "", text or ""))
    learnt = {c: "".join(t for r, t in turns if r == "assistant") for c, turns in out.items()}
    return sorted([(c, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learnt[c]), sha(learnt[c])) for c, turns in out.items()], key=str)


def described(spark, rows):
    return sorted((tuple(r)[:5] for r in conversation_digests(spark.createDataFrame(rows, COLUMNS)).collect()), key=str)


def test_layout_and_mask(spark):
    rows = [(1, 1, "user", "Are you there?"), (1, 0, "user", "Hello"), (1, 2, "assistant", "Yes <|end|>.")]
    out = formatted_conversations(spark.createDataFrame(rows, COLUMNS)).first()
    assert out.formatted == ("<|message|>user<|text|>Hello<|text|>Are you there?<|end|>"
                             "<|message|>assistant<|text|>Yes <\\|end|>.<|end|>")
    at, learnt = 0, ""
    for skip, keep in out.loss_mask:
        learnt += out.formatted[at + skip:at + skip + keep]
        at += skip + keep
    assert at == len(out.formatted) and learnt == "Yes <\\|end|>."


# Made-up turns: marks of this and other templates inside texts and roles, missing values, ties.
PARTS = st.lists(st.sampled_from(["<|text|>", "<|end|>", "<|message|>", "<", "|", "\\", "<\\|", "é😀", "\n", "a", "</s>[INST]", "$1", ">"]), max_size=6).map("".join)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.sampled_from([0, 1, 2, None]),
                          st.one_of(st.sampled_from(["user", "assistant", None]), PARTS), st.one_of(st.none(), PARTS)), min_size=1, max_size=40))
def test_all_turns_can_be_read_back(spark, rows):
    assert described(spark, rows) == expected(rows)


def test_long_and_empty_tables(spark):
    rows = [(1, i, ["user", "assistant"][i // 3 % 2], f"turn {i} " * 20) for i in range(6000)] + [(2, 0, "assistant", "x" * 2_000_000)]
    assert described(spark, rows) == expected(rows)
    assert conversation_digests(spark.createDataFrame([], COLUMNS)).count() == 0


def test_shared_conversations(spark, odd):
    turns = spark.read.parquet(f"{odd}/conversations.parquet").select("conv_id", "turn", "role", "text")
    assert sorted((tuple(r)[:5] for r in conversation_digests(turns).collect()), key=str) == expected([tuple(r) for r in turns.collect()])
