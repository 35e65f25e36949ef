"""Reply trees as training conversations: each chosen branch becomes one formatted text.

A tree's messages name the message that they answer. Branches run from the first message
to one without an answer. Everything is a join, window or aggregation of Spark's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.ordering import top_k_per_group

START, END = "<|im_start|>", "<|im_end|>"
#: A control string with any number of backslashes after its first character.
CONTROL = r"<(\\*)\|(im_start|im_end)\|>"
#: Links of up to this many bytes are sent to every task; beyond it, texts are shuffled to them.
SMALL_LINKS = 10 << 20


def escaped(text: Column) -> Column:
    """The text with one backslash more in each control string, so that none is left as it was."""
    return F.regexp_replace(text, CONTROL, r"<\\$1|$2|>")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL.replace("<", r"<\\", 1), "<$1|$2|>")


def _role_line(role: Column) -> Column:
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_of(line: Column) -> Column:
    return F.replace(F.replace(unescaped(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def turns_of(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``(role, text)``."""
    turns = F.split(formatted, r"<\|im_end\|>\n")

    def read(turn: Column) -> Column:
        role = F.substring_index(F.substring(turn, len(START) + 1, F.length(turn)), "\n", 1)
        text = F.substring(turn, F.length(role) + len(START) + 2, F.length(turn))
        return F.struct(_role_of(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(F.slice(turns, 1, F.size(turns) - 1), read)


def trained_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def reply_chain(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links and messages of plain conversations (``conv_id, turn, role, text``): each turn answers the one before.

    Turns with the same number follow each other in the order of a hash, so only ids are sorted.
    """
    message = F.struct("turn", F.xxhash64("role", "text").alias("key"))
    before = Window.partitionBy("conv_id").orderBy("message_id")
    messages = rows.select("conv_id", message.alias("message_id"), "role", "text")
    links = messages.select("conv_id", "message_id").distinct().withColumn("parent_id", F.lag("message_id").over(before))
    return links, messages


def _same_tree(left: str, right: str) -> Column:
    return F.col(f"{left}.conv_id").eqNullSafe(F.col(f"{right}.conv_id"))


def branch_members(links: DataFrame, branches: int = 1) -> DataFrame:
    """Rows ``(conv_id, branch, rank, score, message_id, place)``: the messages of each tree's best branches.

    ``links`` has ``conv_id, message_id, parent_id, score``. A branch is named by its last
    message and scores the sum of its messages; of equals the one with the smaller
    name comes first. Self-joins double the distance that each message looks up its tree, so
    the rounds grow with the logarithm of the longest branch, and the joins that they
    made then list the messages of the chosen branches, each once.
    """
    nodes = links.groupBy("conv_id", "message_id").agg(F.min("parent_id").alias("parent_id"), F.sum(F.coalesce("score", F.lit(0.0))).alias("score"))
    nodes = nodes.checkpoint()
    known = nodes.alias("n").join(nodes.alias("p"), _same_tree("n", "p") & (F.col("n.parent_id") == F.col("p.message_id")), "left")
    state = known.select("n.conv_id", "n.message_id", F.col("p.message_id").alias("up"), "n.score").checkpoint()
    answered = state.select("conv_id", F.col("up").alias("message_id"))
    jumps, waiting = [], None
    while True:
        ahead = state.where("up is not null")
        count = ahead.count()
        if count in (0, waiting):
            break
        waiting = count
        jumps.append(ahead.select("conv_id", "message_id", "up"))
        further = ahead.alias("a").join(state.alias("b"), _same_tree("a", "b") & (F.col("a.up") == F.col("b.message_id")))
        further = further.select("a.conv_id", "a.message_id", "b.up", (F.col("a.score") + F.col("b.score")).alias("score"))
        state = state.where("up is null").union(further).checkpoint()
    done = state.where("up is null")
    last = done.alias("d").join(answered.alias("a"), _same_tree("d", "a") & (F.col("d.message_id") == F.col("a.message_id")), "left_anti")
    chosen = top_k_per_group(last.select("conv_id", "message_id", "score"), "conv_id", "score", "message_id", branches)
    members = chosen.select(
        "conv_id", F.col("message_id").alias("branch"), F.col("position").alias("rank"), "score", "message_id", F.lit(0).cast("long").alias("place")
    ).checkpoint()
    for distance, jump in reversed([(2**n, jump) for n, jump in enumerate(jumps)]):
        up = members.alias("m").join(jump.alias("j"), _same_tree("m", "j") & (F.col("m.message_id") == F.col("j.message_id")))
        up = up.select("m.conv_id", "branch", "rank", "score", F.col("j.up").alias("message_id"), (F.col("place") - distance).alias("place"))
        members = members.union(up).checkpoint()
    return members


def format_branches(links: DataFrame, messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """Rows ``(conv_id, branch, rank, score, formatted, loss)``, one per chosen branch.

    ``links`` (``conv_id, message_id, parent_id`` and, if there is one, a ``score``) makes the
    trees, and ``messages`` (``conv_id, message_id, role, text``) has what was said. A turn is
    written between control strings, which are escaped where texts or roles hold
    them. ``loss`` has the code points, end exclusive, of each text of ``trained_role``.

    A null role or text is empty, and a null ``conv_id`` is a tree like any other. Rows that share a
    message id are turns one after the other, so repeated rows stay. A message whose
    parent is missing begins a tree's branches; one without an id, or below a circle of answers, is in none.
    A branch is one value, so it has to fit in a task's memory.
    """
    scored = links if "score" in links.columns else links.withColumn("score", F.lit(0.0))
    members = branch_members(scored.select("conv_id", "message_id", "parent_id", F.col("score").cast("double")).where("message_id is not null"), branches)
    if members.count() * 100 <= SMALL_LINKS:
        members = F.broadcast(members)
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    said = messages.select("conv_id", "message_id", role.alias("role"), text.alias("text")).alias("s")
    turns = said.join(members.alias("m"), _same_tree("s", "m") & (F.col("s.message_id") == F.col("m.message_id"))).select(
        "m.conv_id", "branch", "rank", "score", "place", "role", F.concat(F.lit(START), _role_line(F.col("role")), F.lit("\n")).alias("head"), escaped(F.col("text")).alias("body")
    )
    turns = turns.withColumn("size", F.length("head") + F.length("body") + len(END) + 1)
    so_far = Window.partitionBy("conv_id", "branch").orderBy("place", "head", "body").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("until") - len(END) - 1
    turn = F.struct("until", F.concat("head", "body", F.lit(END + "\n")).alias("text"), (end - F.length("body")).alias("start"), end.alias("end"), (F.col("role") == trained_role).alias("trained"))
    joined = (
        turns.withColumn("until", F.sum("size").over(so_far))
        .groupBy("conv_id", "branch")
        .agg(F.first("rank").alias("rank"), F.first("score").alias("score"), F.array_sort(F.collect_list(turn)).alias("turns"))
    )
    loss = F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(t["start"].cast("int").alias("start"), t["end"].cast("int").alias("end")))
    return joined.select("conv_id", "branch", "rank", "score", F.array_join("turns.text", "").alias("formatted"), loss.alias("loss"))
