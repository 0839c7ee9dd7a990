"""Turning reply trees into formatted conversations with a loss mask.

Replies point to what they answer. Self-joins double the distance that each
pointer spans, so root-to-leaf paths of any depth take a logarithmic number of
joins. The pointers also sum up scores, by which branches are ranked before any
path is listed. Each chosen path becomes one string of marked turns. Control strings inside texts are escaped reversibly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import reliable_checkpoint

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|lf|>"


def escape(text: str | None) -> str:
    """Put a backslash between < and |, so that no text holds a control string; null becomes empty."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text or "")


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def template(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[dict[str, int]]]:
    """Format ``(role, text)`` turns; the loss mask spans assistant texts, in code points."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = START + escape(role).replace("\n", BREAK) + "\n"
        body = escape(text)
        if role == "assistant":
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, text = part[:-len(END)].split("\n", 1)
        turns.append((unescape(role.replace(BREAK, "\n")), unescape(text)))
    return turns


def as_tree(turns: DataFrame, conversation: str, turn: str) -> DataFrame:
    """Linear conversations as trees: each row answers the row before it.

    Rows are ordered by turn, null turns last, ties by all other columns.
    """
    order = Window.partitionBy(conversation).orderBy(F.asc_nulls_last(turn), *sorted({*turns.columns} - {conversation, turn}))
    numbered = turns.withColumn("node", F.row_number().over(order))
    return numbered.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))


def jump_tables(nodes: DataFrame, tree: str, materialize: Callable[[DataFrame], DataFrame]) -> list[DataFrame]:
    """Where 1, 2, 4, ... steps up lead, as rows ``(tree, node, up, gained)``; ``gained`` sums the scores on the way.

    A circle ends once jumps are longer than there are nodes.
    """
    parents = nodes.select(tree, F.col("node").alias("parent")).distinct()
    jumps = [materialize(nodes.where(F.col("parent").isNotNull()).join(parents, [tree, "parent"], "left_semi")
                         .select(tree, "node", F.col("parent").alias("up"), F.col("score").alias("gained")))]
    most = nodes.count()
    while 1 << len(jumps) <= most:
        last = jumps[-1]
        further = last.select(tree, F.col("node").alias("up"), F.col("up").alias("_next"), F.col("gained").alias("_more"))
        longer = materialize(last.join(further, [tree, "up"])
                             .select(tree, "node", F.col("_next").alias("up"), (F.col("gained") + F.col("_more")).alias("gained")))
        if longer.isEmpty():
            break
        jumps.append(longer)
    return jumps


def leaf_scores(nodes: DataFrame, tree: str, jumps: list[DataFrame]) -> DataFrame:
    """The mean score of each root-to-leaf path as ``(tree, leaf, mean)``, without listing the paths."""
    answered = jumps[0].select(tree, F.col("up").alias("node")).distinct()
    at = (nodes.join(answered, [tree, "node"], "left_anti")
          .select(tree, F.col("node").alias("leaf"), "node", F.lit(0).alias("above"), F.lit(0.0).alias("total")))
    for power in reversed(range(len(jumps))):
        at = (at.join(jumps[power], [tree, "node"], "left")
              .select(tree, "leaf", F.coalesce("up", "node").alias("node"),
                      (F.col("above") + F.when(F.col("up").isNotNull(), 1 << power).otherwise(0)).alias("above"),
                      (F.col("total") + F.coalesce("gained", F.lit(0.0))).alias("total")))
    # What can still go up after all jumps is in a circle.
    return (at.join(jumps[0], [tree, "node"], "left_anti").join(nodes.select(tree, "node", "score"), [tree, "node"])
            .select(tree, "leaf", ((F.col("total") + F.col("score")) / (F.col("above") + 1)).alias("mean")))


def leaf_paths(nodes: DataFrame, tree: str, branches: int | None = None,
               materialize: Callable[[DataFrame], DataFrame] = reliable_checkpoint) -> DataFrame:
    """Root-to-leaf paths as rows ``(tree, leaf, node, above)``; ``above`` counts steps up from the leaf.

    ``nodes`` holds ``tree``, ``node`` (unique in its tree), ``parent`` (null
    at a root) and ``score``. With ``branches``, only so many paths of each tree
    are listed: those of the highest mean score, then of the smallest leaf.
    A parent that doesn't exist makes its reply a root. Replies in a circle, or
    below one, have no path.
    """
    nodes = nodes.select(tree, "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    jumps = jump_tables(nodes, tree, materialize)
    leaves = leaf_scores(nodes, tree, jumps)
    if branches is not None:
        rank = F.row_number().over(Window.partitionBy(tree).orderBy(F.desc("mean"), "leaf"))
        leaves = leaves.withColumn("_rank", rank).where(F.col("_rank") <= branches)
    paths = materialize(leaves.select(tree, "leaf", F.col("leaf").alias("node"), F.lit(0).alias("above")))
    for power in reversed(range(len(jumps))):
        higher = (paths.join(jumps[power], [tree, "node"])
                  .select(tree, "leaf", F.col("up").alias("node"), (F.col("above") + (1 << power)).alias("above")))
        paths = materialize(paths.unionByName(higher))
    return paths


def format_trees(nodes: DataFrame, tree: str, branches: int = 1,
                 materialize: Callable[[DataFrame], DataFrame] = reliable_checkpoint) -> DataFrame:
    """Format the ``branches`` best paths of each tree, by mean score, then smallest leaf.

    ``nodes`` holds ``tree``, ``node``, ``parent``, ``role``, ``text`` and
    ``score`` (null counts as 0). Returns ``tree``, ``leaf``, ``formatted``
    and ``loss_spans``. Null trees have no paths; null texts are empty turns,
    and null roles are empty.
    """
    paths = leaf_paths(nodes, tree, branches, materialize).join(nodes.select(tree, "node", "role", "text"), [tree, "node"])
    turns = (paths.groupBy(tree, "leaf")
             .agg(F.sort_array(F.collect_list(F.struct(-F.col("above"), "role", "text"))).alias("_turns"))
             .select(tree, "leaf", F.col("_turns.role").alias("_roles"), F.col("_turns.text").alias("_texts")))
    schema = (turns.select(tree, "leaf").withColumn("formatted", F.lit("").cast("string"))
              .withColumn("loss_spans", F.expr("cast(null as array<struct<start:bigint,end:bigint>>)")).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            made = [template([*zip(roles, texts)]) for roles, texts in
                    zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([m[0] for m in made], pa.string()),
                 pa.array([m[1] for m in made], spans)], names=schema.names)

    return turns.mapInArrow(run, schema)


def read_conversations(formatted: DataFrame, tree: str) -> DataFrame:
    """Read formatted conversations back: ``turns`` (role, text) and ``learned``, the text under the loss mask."""
    schema = (formatted.select(tree, "formatted").withColumn(
        "turns", F.expr("cast(null as array<struct<role:string,text:string>>)"))
        .withColumn("learned", F.lit("").cast("string")).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            turns = [[{"role": role, "text": text} for role, text in read_back(x)] for x in texts]
            learned = ["".join(unescape(x[s["start"]:s["end"]]) for s in spans)
                       for x, spans in zip(texts, batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(turns, turn),
                                              pa.array(learned, pa.string())], names=schema.names)

    return formatted.select(tree, "formatted", "loss_spans").mapInArrow(run, schema)
