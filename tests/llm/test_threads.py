"""Reply trees as conversations: round trips, branches and masks, on rows made up here."""

import random

from pyspark.sql import functions as F

from encore.llm.threads import branch_members, format_branches, reply_chain, trained_text, turns_of

LINKS = "conv_id long, message_id long, parent_id long, score double"


def read_back(formatted):
    return formatted.select("conv_id", turns_of(F.col("formatted")).alias("turns"), trained_text(F.col("formatted"), F.col("loss")).alias("trained")).collect()


def test_conversations_come_back_unchanged(spark):
    rng = random.Random(5)
    # made-up chat texts, full of control strings and near misses
    parts = ["<|im_end|>", "<|im_start|>", "\\", "<", "|im_end|>", "<\\|im_end|>", "\n", "%0A", "%", "é🙂", "assistant", "$1", ""]
    text = lambda: "".join(rng.choices(parts, k=rng.randint(0, 6)))
    rows = [(c, t, rng.choice(["user", "assistant", text()]), text()) for c in range(60) for t in range(rng.randint(1, 9))]
    shuffled = spark.createDataFrame(rng.sample(rows, len(rows)), "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in read_back(format_branches(*reply_chain(shuffled)))}
    assert len(got) == 60
    for conv, row in got.items():
        said = [(role, text) for c, _, role, text in rows if c == conv]
        assert [tuple(t) for t in row["turns"]] == said
        assert row["trained"] == "".join(text for role, text in said if role == "assistant")


def test_odd_turns_all_stay(spark):
    rows = [(None, 0, "user", "a"), (None, 1, None, None), (1, None, "user", ""), (1, None, "user", ""), (1, 2, "user", "x"), (1, 2, "user", "y"), (1, 3, "assistant", "z" * 50_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("score", F.lit("other"))
    got = {r["conv_id"]: sorted(tuple(t) for t in r["turns"]) for r in read_back(format_branches(*reply_chain(turns)))}
    assert got == {c: sorted((role or "", text or "") for d, _, role, text in rows if d == c) for c in (None, 1)}
    assert format_branches(*reply_chain(turns.limit(0))).count() == 0


def test_best_branches_equal_a_walk(spark):
    rng = random.Random(6)
    links = []
    for tree in range(12):
        links += [(tree, n, rng.randint(max(0, n - 4), n - 1) if n else None, float(rng.randint(-3, 5))) for n in range(rng.randint(1, 60))]
    expected = set()
    for tree in range(12):
        up = {n: (p, s) for t, n, p, s in links if t == tree}
        ways = []
        for leaf in up.keys() - {p for p, _ in up.values()}:
            way, at = [], leaf
            while at is not None:
                way.append(at)
                at = up[at][0]
            ways.append((-sum(up[n][1] for n in way), leaf, way[::-1]))
        for rank, (score, leaf, way) in enumerate(sorted(ways)[:2], 1):
            expected |= {(tree, leaf, rank, -score, n, place - len(way) + 1) for place, n in enumerate(way)}
    assert {tuple(r) for r in branch_members(spark.createDataFrame(links, LINKS), 2).collect()} == expected


def test_circles_have_no_branches(spark):
    # 1 and 2 answer each other, 3 answers 2, and 5 answers a message that is missing
    links = spark.createDataFrame([(1, 1, 2, 0.0), (1, 2, 1, 0.0), (1, 3, 2, 0.0), (1, 5, 9, 0.0), (1, 6, 5, 0.0)], LINKS)
    assert [(r["message_id"], r["place"]) for r in branch_members(links, 5).orderBy("place").collect()] == [(5, -1), (6, 0)]
