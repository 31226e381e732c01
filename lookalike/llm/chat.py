r"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged under one header. Each keeps its delimiter so it can be parsed::

    <turn>user<text>Hello<text>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

In roles and texts, backslashes are doubled and delimiters are escaped with a backslash after the ``<``, as in
``<\/turn>``. Content therefore cannot open or close a turn, and removing the escapes restores the original.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.functions.columns import ColumnOrName
from lookalike.llm.corpus import read_corpus_table
from lookalike.operators.joins import skew_join
from lookalike.operators.ordering import with_running_total
from lookalike.sources.tables import materialize

OPEN, TEXT, CLOSE = "<turn>", "<text>", "</turn>"
LOSS_ROLES = ("assistant",)
# Minimum size counted per turn, so that the segment size limit also bounds the number of turns.
_MIN_TURN_BYTES = 1024


def escape(text: ColumnOrName) -> Column:
    """Escape backslashes and delimiters in the text."""
    escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for delimiter in (OPEN, TEXT, CLOSE):
        escaped = F.replace(escaped, F.lit(delimiter), F.lit(f"<\\{delimiter[1:]}"))
    return escaped


def unescape(text: ColumnOrName) -> Column:
    """Remove the escaping added by ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns_df: DataFrame,
    *,
    loss_roles: Sequence[str] = LOSS_ROLES,
    segment_bytes: int = 1 << 20,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``formatted`` text with ``loss_spans``.

    Spans are zero-based, end-exclusive code point offsets that cover exactly the texts of the ``loss_roles``.
    Each conversation yields one row with ``segment`` 0 unless it exceeds ``segment_bytes``. Larger ones are
    flagged as ``divided`` and split at turn boundaries into rows to be concatenated in ``segment`` order.

    A null role or text is treated as an empty string, and a null ``conv_id`` as a regular key. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows are kept as separate turns. Other columns are
    ignored, and empty input produces empty output.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    size = F.greatest(
        F.octet_length(role) + F.octet_length(text), F.lit(_MIN_TURN_BYTES)
    ).alias("size")
    entry = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", role, text
    ).alias("entry")
    segments_df = _collect_segments(
        turns_df.select("conv_id", entry, size), segment_bytes
    )
    parts = _build_text_parts(_merge_adjacent_turns(F.col("turns")), loss_roles).alias(
        "pieces"
    )
    return segments_df.select("conv_id", "segment", "divided", parts).select(
        "conv_id",
        "segment",
        F.array_join("pieces.text", "").alias("formatted"),
        _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
        "divided",
    )


def _collect_segments(entries_df: DataFrame, segment_bytes: int) -> DataFrame:
    """Collect the sorted ``turns`` of each segment. Running totals are only needed to split oversized conversations."""
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = entries_df.withColumn("conversation", F.struct("conv_id"))
    sizes_df = keyed_df.groupBy("conversation").agg(F.sum("size").alias("size"))
    oversized_df = materialize(
        sizes_df.filter(F.col("size") > segment_bytes).select("conversation")
    )
    turns = F.sort_array(F.collect_list("entry")).alias("turns")

    def collect_single_segment(df: DataFrame) -> DataFrame:
        return df.groupBy("conv_id").agg(
            F.expr("0L AS segment"), turns, F.expr("false AS divided")
        )

    if oversized_df.isEmpty():
        return collect_single_segment(entries_df)
    short_df, long_df = (
        skew_join(keyed_df, oversized_df, "conversation", how)
        for how in ("left_anti", "left_semi")
    )
    offsets_df = with_running_total(
        long_df, ["conv_id"], ["entry"], "size", "before", split_ties=True
    )
    split_df = offsets_df.groupBy(
        "conv_id", F.floor(F.col("before") / segment_bytes).alias("segment")
    ).agg(turns)
    return collect_single_segment(short_df).unionByName(
        split_df.withColumn("divided", F.lit(True))
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive sorted turns with the same role into blocks of ``role`` and ``texts``."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last = F.try_element_at(blocks, F.lit(-1))
        extended = F.struct(
            turn["role"].alias("role"),
            F.array_append(last["texts"], turn["text"]).alias("texts"),
        )
        new_block = F.struct(
            turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
        )
        merged_blocks = F.array_append(F.slice(blocks, 1, F.size(blocks) - 1), extended)
        return F.when(last["role"] == turn["role"], merged_blocks).otherwise(
            F.array_append(blocks, new_block)
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role string, texts array<string>>>"),
        append_turn,
    )


def _build_text_parts(blocks: Column, loss_roles: Sequence[str]) -> Column:
    """Build the parts of the formatted text as an array of structs with the ``text`` and a ``loss`` mask flag."""

    def make_part(text: Column | str, loss: Column | bool = False) -> Column:
        return F.array(F.struct(F.lit(text).alias("text"), F.lit(loss).alias("loss")))

    def format_block(block: Column) -> Column:
        is_loss_role = block["role"].isin(*loss_roles)
        body = F.transform(
            block["texts"],
            lambda text: F.concat(
                make_part(TEXT), make_part(escape(text), is_loss_role)
            ),
        )
        return F.concat(
            make_part(OPEN),
            make_part(escape(block["role"])),
            F.flatten(body),
            make_part(f"{CLOSE}\n"),
        )

    return F.flatten(F.transform(blocks, format_block))


def _compute_loss_spans(parts: Column) -> Column:
    def accumulate_spans(acc: Column, part: Column) -> Column:
        end = acc["end"] + F.length(part["text"])
        new_spans = F.array_append(
            acc["spans"], F.struct(acc["end"].alias("start"), end.alias("end"))
        )
        return F.struct(
            end.alias("end"),
            F.when(part["loss"], new_spans).otherwise(acc["spans"]).alias("spans"),
        )

    initial = F.struct(
        F.lit(0).alias("end"),
        F.array().cast("array<struct<start int, end int>>").alias("spans"),
    )
    return F.aggregate(parts, initial, accumulate_spans)["spans"]


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse formatted text back into the original ``role`` and ``text`` of each turn."""

    def parse_block(parts: Column) -> Column:
        role = unescape(F.substr(parts[0], F.lit(len(OPEN) + 1))).alias("role")
        return F.transform(
            F.slice(parts, 2, F.size(parts)),
            lambda text: F.struct(role, unescape(text).alias("text")),
        )

    blocks = F.transform(
        F.split(formatted, f"{CLOSE}\n"), lambda block: F.split(block, TEXT)
    )
    return F.flatten(F.transform(blocks, parse_block))


def extract_loss_text(formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated without a separator."""
    span_texts = F.transform(
        loss_spans, lambda s: F.substr(formatted, s["start"] + 1, s["end"] - s["start"])
    )
    return unescape(F.array_join(span_texts, ""))


def formatted_conversations(
    spark: SparkSession, data_dir: str, *, loss_roles: Sequence[str] = LOSS_ROLES
) -> DataFrame:
    """Format each conversation as training text with loss mask spans."""
    return format_conversations(
        read_corpus_table(spark, data_dir, "conversations"), loss_roles=loss_roles
    )
