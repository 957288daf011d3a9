import hashlib
import random

from pyspark.sql import functions as F

from meterlake.llm import chat

KINDS = "conv_id long, turn long, role string, text string, window string, tokens long, start long"


def table(spark, rows):
    """Made-up conversations, with extra columns whose names the operator uses inside."""
    return spark.createDataFrame([(*r, "x", 1, 1) for r in rows], KINDS)


def talk(rng, conv, turns):
    """A made-up conversation that also says what marks turns, and ends texts with backslashes."""
    scraps = ["word ", "é漢", "\n", "\\", "</turn>", "<turn>", "\n</turn>\n", "\\\\<turn>user\n", "🙂", " "]
    first = [(conv, 0, "system", "Answer briefly. " * rng.randrange(3))] * (conv % 2)
    return first + [(conv, t, ("user", "assistant")[t % 2 == 0], "".join(rng.choices(scraps, k=rng.randrange(40))))
                    for t in range(1, turns)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_windows_give_every_turn_back_once(spark):
    rng = random.Random(6)
    rows = [r for conv in range(12) for r in talk(rng, conv, rng.randrange(2, 60))]
    rng.shuffle(rows)
    said = {c: sorted(r for r in rows if r[0] == c) for c in {r[0] for r in rows}}
    for budget, history in ((200, 60), (90, 0), (10**6, 100), (1, 1)):
        got = {r.conv_id: r for r in chat.digests(chat.format_conversations(table(spark, rows), budget, history)).collect()}
        assert set(got) == set(said)
        for conv, turns in said.items():
            learnt = "".join(t for _, _, role, t in turns if role == "assistant")
            r = got[conv]
            assert r.n_turns == len(turns) and r.turns_sha256 == sha("".join(f"{role}\n{t}\n" for _, _, role, t in turns))
            assert r.loss_chars == len(learnt) and r.loss_sha256 == sha(learnt)


def test_windows_keep_the_budget_and_repeat_what_fits(spark):
    rng = random.Random(7)
    rows = [(1, 0, "system", "s " * 6)] + [(1, t, "user" if t % 2 else "assistant", "w " * rng.randrange(1, 12)) for t in range(1, 200)]
    size = {t: text.count(" ") + chat.MARKS for _, t, _, text in rows}
    windows = chat.format_conversations(table(spark, rows), 120, 40).withColumn("turns", chat.read_turns(F.col("text"))).orderBy("window").collect()
    done = 0
    for w in windows:
        texts = [(t.role, t.text) for t in w.turns]
        fresh = len(texts) - w.n_repeated
        assert texts[w.n_repeated:] == [(r[2], r[3]) for r in rows[done:done + fresh]]
        assert texts[0] == ("system", "s " * 6)
        back = w.n_repeated - 1
        if done:
            assert texts[1:w.n_repeated] == [(r[2], r[3]) for r in rows[done - back:done]]
            repeated = sum(size[t] for t in range(done - back, done))
            room = min(40, 120 - size[0] - sum(size[t] for t in range(done, done + fresh)))
            assert repeated <= room and (done - back == 1 or repeated + size[done - back - 1] > room)
        assert sum(t.text.count(" ") + chat.MARKS for t in w.turns) <= 120
        assert [w.text[s.start:s.end] for s in w.loss] == [t for role, t in texts[w.n_repeated:] if role == "assistant"]
        done += fresh
    assert done == len(rows) and len(windows) > 10


def test_odd_rows(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, 1, None, None), (1, None, "a b\n>é", "x"), (None, 3, "assistant", "alone"),
            (2, 5, "assistant", "y" * 100_000 + "\\" * 100_000)]
    got = {r.conv_id: r for r in chat.digests(chat.format_conversations(table(spark, rows), 50, 10)).collect()}
    assert got[1].turns_sha256 == sha("a b\n>é\nx\nuser\na\nuser\na\n\n\n") and got[1].n_turns == 4
    assert got[None].loss_chars == 5 and got[2].loss_chars == 200_000
    assert chat.format_conversations(table(spark, [])).collect() == []
