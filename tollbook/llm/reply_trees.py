"""Select conversations from reply trees using only Spark SQL.

A message is a row of `conv_id`, `message_id`, `parent_id`, `score`, `role` and `text`. Path lengths
and scores are computed by pointer jumping: each self-join doubles the distance covered towards the
root. The same jump tables then expand the best leaves into full paths. Both phases take
O(log depth) joins, exclude the text, and never collect a whole tree in one task.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollbook.llm.columns import null_to_empty
from tollbook.llm.sieve import BloomFilter
from tollbook.operators.skew import skew_join
from tollbook.sources.scratch import materialize, materialize_with_metric

SMALL_TREE_ROWS = 1_000

_NODE_KEY = ["conv_id", "message_id"]
_MAX_TURN = 2**63 - 1


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert transcripts of `conv_id`, `turn`, `role` and `text` to single-path reply trees.

    Each turn's parent is the previous turn, regardless of gaps in the numbering. Rows with a null
    `turn` come last, and rows with the same `turn` are parts of one message.
    """
    messages = turns.select(
        "conv_id",
        F.coalesce("turn", F.lit(_MAX_TURN)).alias("message_id"),
        "role",
        "text",
    )
    turn_window = Window.partitionBy("conv_id").orderBy("message_id")
    parent = F.max("message_id").over(
        turn_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return messages.withColumns({"parent_id": parent, "score": F.lit(0.0)})


def select_best_paths(messages: DataFrame, max_branches: int = 1) -> DataFrame:
    """Return the messages on the top-ranked root-to-leaf paths of each `conv_id`.

    Paths are ranked by mean score, then length, then leaf ID. Each row has the `branch` (1-based
    rank), its `branch_score`, a `message_id` and its 1-based `position` in the path.
    """
    levels = _build_jump_tables(messages)
    rooted = reduce(DataFrame.union, levels).filter(F.isnull("above"))
    parents = levels[0].select("conv_id", F.col("above").alias("message_id")).distinct()
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("branch_score"), F.desc("position"), "message_id"
    )
    path_nodes = (
        rooted.join(parents, _NODE_KEY, "left_anti")
        .withColumns(
            {
                "branch_score": F.col("total") / F.col("length"),
                "position": F.col("length"),
            }
        )
        .withColumn("branch", F.row_number().over(rank_window))
        .filter(F.col("branch") <= max_branches)
        .select("conv_id", "branch", "branch_score", "message_id", "position")
    )
    # Apply the longest jumps first, so the paths stay sparse until the last few joins.
    for level in reversed(levels[:-1]):
        jumps = level.filter(F.isnotnull("above")).select(*_NODE_KEY, "above", "length")
        node = F.struct("message_id", "position")
        ancestor_pos = F.col("position") - F.col("length")
        ancestor = F.struct(
            F.col("above").alias("message_id"), ancestor_pos.alias("position")
        )
        expanded = F.when(F.isnull("above"), F.array(node)).otherwise(
            F.array(node, ancestor)
        )
        path_nodes = path_nodes.join(jumps, _NODE_KEY, "left").select(
            "conv_id", "branch", "branch_score", F.inline(expanded)
        )
    return path_nodes


def attach_path_texts(
    messages: DataFrame, paths: DataFrame, small_tree_rows: int = SMALL_TREE_ROWS
) -> DataFrame:
    """Add `role` and `text` to the output of `select_best_paths`, partitioned by `conv_id`.

    A join would shuffle the texts by message, and formatting the conversation would shuffle them
    again. Instead, texts and paths are unioned and matched in a window, so one shuffle serves both.

    Args:
        small_tree_rows: Row count above which a tree may be too large for one task. Such trees are
            first filtered to their selected messages by a semi join distributed over all tasks.
    """
    texts = messages.dropna(subset=_NODE_KEY).select(
        *_NODE_KEY,
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    positions_agg = F.collect_list(
        F.struct("branch", "branch_score", "position")
    ).alias("places")
    positions = materialize(paths.groupBy(*_NODE_KEY).agg(positions_agg), "places")
    large_trees = (
        texts.groupBy("conv_id").count().filter(F.col("count") > small_tree_rows)
    )
    maybe_large, small = BloomFilter(large_trees, ["conv_id"]).split(texts)
    message_positions = F.first("places", ignorenulls=True).over(
        Window.partitionBy(*_NODE_KEY)
    )
    return (
        small.unionByName(maybe_large.join(positions, _NODE_KEY, "left_semi"))
        .unionByName(positions, allowMissingColumns=True)
        .repartition("conv_id")
        .withColumn("places", message_positions)
        .filter(F.isnotnull("text"))
        .select(*texts.columns, F.inline("places"))
    )


def _build_jump_tables(messages: DataFrame) -> list[DataFrame]:
    """Build jump tables, where table k (from 0) maps each message to its 2**k-th ancestor.

    `above` is the ancestor, and `length` and `total` are the distance and summed score to it. A
    message closer than that to its root has a null `above`, the values for its whole path, and no
    row in later tables. A message with no path to a root is never resolved.
    """
    nodes = (
        messages.dropna(subset=_NODE_KEY)
        .groupBy(*_NODE_KEY)
        .agg(
            F.min("parent_id").alias("above"),
            F.lit(1).cast("bigint").alias("length"),
            F.coalesce(F.max("score").cast("double"), F.lit(0.0)).alias("total"),
        )
    )
    progress = F.array(F.count_if(F.isnull("above")), F.count("above"))
    levels: list[DataFrame] = []
    while True:
        level, (n_resolved, n_pending) = materialize_with_metric(
            nodes, "jumps", progress
        )
        lookup = reduce(
            DataFrame.union, (prev.filter(F.isnull("above")) for prev in levels), level
        )
        levels.append(level)
        # If no message reached its root in this iteration, the remaining ones lead into cycles.
        if not n_resolved or not n_pending:
            return levels
        jumps = lookup.select(
            "conv_id",
            F.col("message_id").alias("above"),
            F.struct("above", "length", "total").alias("onward"),
        )
        joined = skew_join(
            level.filter(F.isnotnull("above")), jumps, ["conv_id", "above"], "inner"
        )
        nodes = joined.select(
            *_NODE_KEY,
            F.col("onward.above").alias("above"),
            (F.col("length") + F.col("onward.length")).alias("length"),
            (F.col("total") + F.col("onward.total")).alias("total"),
        )
