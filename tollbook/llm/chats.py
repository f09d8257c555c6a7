r"""Format conversations for training and parse them back, using only Spark SQL.

A turn is serialized as `<turn>role<says>text</turn>` followed by a newline. If a role or text
contains one of these three control tokens, it is escaped with a backslash after the `<`. A string
that already looks escaped, such as `<\turn>`, gets another backslash. As a result, no control token
appears inside a turn, removing one backslash restores the original, and other text is unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbook.llm.reply_trees import select_best_paths, attach_path_texts

ASSISTANT = "assistant"

_OPEN = "<turn>"
_SAYS = "<says>"
_CLOSE = "</turn>\n"
_CONTROL_TOKEN_SUFFIX = r"(\\*+(?:/?turn|says)>)"
_PAGE_CHARS = 256


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the top `branches` paths per tree, one row each, as ranked by `select_best_paths`.

    Returns `conv_id`, `branch`, `branch_score`, the formatted `text` and `loss_spans`: the `start`
    and `end` of each assistant message within the text, as zero-based code point offsets.

    A null role or text is treated as empty, a null score as 0, and a message without a parent as a
    root. Rows without a `conv_id` or `message_id` are dropped, as are replies with no path to a
    root. Rows that share both ids are parts of one message and are all written, ordered by role and
    then text. Texts are never truncated, other columns are ignored, and empty input yields no rows.
    """
    body = escape(F.col("text"))
    turn = F.concat(
        F.lit(_OPEN), escape(F.col("role")), F.lit(_SAYS), "body", F.lit(_CLOSE)
    )
    cumulative_window = (
        Window.partitionBy("conv_id", "branch")
        .orderBy("position", "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end = F.col("written") - len(_CLOSE)
    span = F.struct((end - F.length("body")).alias("start"), end.alias("end"))
    turns = F.sort_array(F.collect_list(F.struct("written", "turn")))["turn"]
    spans = F.sort_array(F.collect_list(F.when(F.col("role") == ASSISTANT, span)))
    return (
        attach_path_texts(messages, select_best_paths(messages, branches))
        .withColumn("body", body)
        .withColumn("turn", turn)
        .withColumn("written", F.sum(F.length("turn")).over(cumulative_window))
        .groupBy("conv_id", "branch", "branch_score")
        .agg(F.array_join(turns, "").alias("text"), spans.alias("loss_spans"))
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`) structs."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, _SAYS, 1), _OPEN, -1)
        text = F.substring_index(turn, _SAYS, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, _CLOSE), ""), parse_turn)


def extract_loss_texts(formatted: Column, spans: Column) -> Column:
    """Extract and unescape the text of each loss span.

    Spark locates a code point by scanning from the start of the string, so doing that for every
    span of a long conversation would take quadratic time. Instead, the text is split once into
    fixed-size pages, and each span is read from the pages it overlaps.
    """

    def extract_span(pages: Column, span: Column) -> Column:
        first_page, last_page = (
            F.floor(span[bound] / _PAGE_CHARS).cast("int") for bound in ("start", "end")
        )
        page_text = F.array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        start = span["start"] % _PAGE_CHARS
        return unescape(page_text.substr(start + 1, span["end"] - span["start"]))

    def extract_spans(pages: Column) -> Column:
        return F.transform(spans, lambda span: extract_span(pages, span))

    text_pages = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0)
    return F.transform(F.array(text_pages), extract_spans)[0]


def escape(text: Column) -> Column:
    """Escape control tokens so the text can be embedded in a turn."""
    return F.regexp_replace(text, f"<{_CONTROL_TOKEN_SUFFIX}", r"<\\$1")


def unescape(text: Column) -> Column:
    """Restore text escaped by `escape`."""
    return F.regexp_replace(text, rf"<\\{_CONTROL_TOKEN_SUFFIX}", "<$1")
