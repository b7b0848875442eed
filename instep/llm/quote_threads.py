"""Convert message threads with quoted replies into chat transcripts.

Email and forum replies quote earlier messages with `>` prefixes, one per nesting level. Quoted
passages are normalised, hashed and joined to the earliest message that contains them unquoted.
This identifies each reply's parent, after which the quotes can be stripped. Everything runs in the
JVM, and no step collects an entire thread.

Input columns are `conv_id` (thread id), `turn` (chronological order), `role` and `text`; other
columns are not read. Duplicate rows count once. Ties on `turn` are broken by content hash, and null
turns sort last. Rows with a null `conv_id` form a regular thread, a null role becomes `unknown`,
and null text is treated as empty. Empty input returns no rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from instep.frames import with_columns_evaluated_once, join_lookup
from instep.llm.corpus import materialize, text_or_empty
from instep.llm.graphs import chain_positions

_QUOTE_PREFIX_PATTERN = r"^[ \t>]*>"
_ATTRIBUTION_PATTERN = r"(?i)\b(wrote|writes|said):\s*$"
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+"
_TURN_BLOCK_BITS = 12


def link_quotations(messages: DataFrame, min_share: float = 0.25) -> DataFrame:
    """Link each quote level of each message to the earlier turn it quotes in the same thread.

    Returns `conv_id`, `turn`, `depth`, `quoted_turn` and `share`, the fraction of that level's
    text originating in the quoted turn. The turn with the highest share is selected, with ties
    going to the later turn. Levels whose best share is below `min_share` are treated as external
    quotes and omitted.
    """
    links = _match_quotes_to_sources(_with_lines(_with_message_id(messages)), min_share)
    return links.selectExpr(
        "id.conv_id", "id.turn", "depth", "original.turn AS quoted_turn", "share"
    )


def build_conversations(
    messages: DataFrame, max_messages: int = 64, min_share: float = 0.25
) -> DataFrame:
    """Split each thread into linear conversations where every message replies to the previous one.

    A message's parent is the source of its outermost linked quote, falling back to the previous
    message. The first reply continues the parent's conversation. Each later reply starts a new
    branch, prefixed with a copy of the parent flagged `is_context`.

    Returns `conv_id`, `branch` (the turn that started it), `part`, `messages` and `chat` (the
    messages rendered as ChatML). Branches are split into parts every `max_messages` messages.
    Quotes and their "... wrote:" attribution lines are stripped. Excluding context copies, every
    message appears in exactly one row.
    """
    keyed_df = _with_message_id(messages)
    parsed_df = _with_lines(keyed_df)
    message_ids = materialize(keyed_df.select("id").distinct())
    links_by_message = _match_quotes_to_sources(parsed_df, min_share).groupBy("id")
    quoted_parents = links_by_message.agg(F.min_by("original", "depth").alias("quoted"))
    parents = _with_previous_message(message_ids).join(quoted_parents, "id", "left")
    parents = parents.selectExpr(
        "id", "coalesce(quoted, previous) AS parent", "quoted IS NOT NULL AS by_quote"
    )
    branch_positions = _places(materialize(parents))

    unquoted_df = parsed_df.select(
        "id", "role", _extract_unquoted_text().alias("text")
    ).dropDuplicates(["id"])
    message = F.struct(
        F.col("id.turn").alias("turn"),
        "role",
        "text",
        "reply_to",
        "by_quote",
        "is_context",
    )
    part = F.floor(F.greatest("position", F.lit(0)) / max_messages).alias("part")
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("position", message.alias("message")))
    )
    parts = (
        unquoted_df.join(branch_positions, "id")
        .groupBy("head", part)
        .agg(sorted_messages["message"].alias("messages"))
    )
    return parts.select(
        F.col("head.conv_id").alias("conv_id"),
        F.col("head.turn").alias("branch"),
        "part",
        "messages",
        F.array_join(F.transform("messages", _render_chat_turn), "").alias("chat"),
    )


def _with_message_id(messages: DataFrame) -> DataFrame:
    """Assign each message a composite `id` that sorts in thread order."""
    role = F.coalesce("role", F.lit("unknown"))
    text = text_or_empty()
    turn = F.col("turn")
    message_id = F.struct(
        F.col("conv_id").alias("conv_id"),
        turn.isNull().alias("undated"),
        turn.cast("long").alias("turn"),
        F.xxhash64(role, text).alias("content"),
    )
    return messages.select(
        message_id.alias("id"), role.alias("role"), text.alias("text")
    )


def _with_lines(keyed_df: DataFrame) -> DataFrame:
    """Add a `lines` array holding the quote depth and body of each line."""

    def parse_line(line: Column) -> Column:
        prefix = F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
        depth = F.length(F.translate(prefix, " \t", ""))
        return F.struct(
            depth.alias("depth"), F.substr(line, F.length(prefix) + 1).alias("body")
        )

    return with_columns_evaluated_once(
        keyed_df, lines=F.transform(F.split("text", r"\r?\n"), parse_line)
    )


def _extract_unquoted_text() -> Column:
    """Strip quotes and their attribution lines. Messages without quotes are left unchanged."""

    def is_body_line(line: Column, index: Column) -> Column:
        next_line = F.get("lines", index + 1)
        line_after_next = F.get("lines", index + 2)
        precedes_quote = (next_line["depth"] > 0) | (
            F.trim(next_line["body"]) == ""
        ) & (line_after_next["depth"] > 0)
        is_attribution = F.coalesce(precedes_quote, F.lit(False)) & line["body"].rlike(
            _ATTRIBUTION_PATTERN
        )
        return (line["depth"] == 0) & ~is_attribution

    unquoted_text = F.array_join(F.filter("lines", is_body_line)["body"], "\n")
    cleaned_text = F.btrim(
        F.regexp_replace(unquoted_text, r"\n{3,}", "\n\n"), F.lit("\n")
    )
    return F.when(F.array_max("lines.depth") > 0, cleaned_text).otherwise(F.col("text"))


def _hash_passages(parsed_df: DataFrame) -> DataFrame:
    """Hash every line and sentence of each paragraph, recording its quote depth.

    Line hashes match truncated quotes, and sentence hashes match re-wrapped quotes.
    """

    def get_paragraph_start(line: Column, index: Column) -> Column:
        previous_line = F.get("lines", index - 1)
        is_continuation = (previous_line["depth"] == line["depth"]) & (
            F.trim(previous_line["body"]) != ""
        )
        return F.when(~F.coalesce(is_continuation, F.lit(False)), index)

    def slice_paragraph(start: Column, index: Column) -> Column:
        stop = F.coalesce(F.get("starts", index + 1), F.size("lines"))
        return F.slice("lines", start + 1, stop - start)

    with_starts_df = with_columns_evaluated_once(
        parsed_df, starts=F.array_compact(F.transform("lines", get_paragraph_start))
    )
    paragraphs = with_starts_df.select(
        "id", F.explode(F.transform("starts", slice_paragraph)).alias("lines")
    )
    sentences = F.split(F.array_join("lines.body", " "), _SENTENCE_END_PATTERN)
    passages = F.array_distinct(
        F.transform(F.array_union("lines.body", sentences), _normalise_passage)
    )
    depth = F.col("lines")[0]["depth"].alias("depth")
    passages_df = paragraphs.select(
        "id", depth, F.explode(passages).alias("text")
    ).where("text != ''")
    passage_key = F.struct("id.conv_id", F.xxhash64("text").alias("hash"))
    return passages_df.select(
        "id", "depth", passage_key.alias("passage"), F.length("text").alias("chars")
    )


def _normalise_passage(passage: Column) -> Column:
    """Lowercase and keep only letters and digits. Spaces are removed first, without a regex."""
    return F.lower(
        F.regexp_replace(F.replace(passage, F.lit(" ")), r"[^\p{L}\p{N}]+", "")
    )


def _match_quotes_to_sources(parsed_df: DataFrame, min_share: float) -> DataFrame:
    """Join quotes to their earliest source. One source per passage prevents join fan-out."""
    passages = materialize(_hash_passages(parsed_df))
    sources = (
        passages.where("depth = 0").groupBy("passage").agg(F.min("id").alias("writer"))
    )
    quotes_with_sources = join_lookup(
        passages.where("depth > 0"), sources, ["passage"], "left"
    )
    source_id = F.when(F.col("writer") < F.col("id"), F.col("writer")).alias("original")
    chars_by_source = quotes_with_sources.groupBy("id", "depth", source_id).agg(
        F.sum("chars").alias("chars")
    )
    best_match = F.max(
        F.when(F.col("original").isNotNull(), F.struct("chars", "original"))
    )
    quote_levels = chars_by_source.groupBy("id", "depth").agg(
        best_match["original"].alias("original"),
        (best_match["chars"] / F.sum("chars")).alias("share"),
    )
    return quote_levels.where(F.col("share") >= min_share)


def _with_previous_message(message_ids: DataFrame) -> DataFrame:
    """Add the `previous` message id by windowing across blocks of turns, then within each block."""
    block_number = F.coalesce(
        F.shiftright("id.turn", _TURN_BLOCK_BITS), F.shiftright("id.content", 48)
    )
    ids_with_block = message_ids.withColumn(
        "block", F.struct("id.conv_id", "id.undated", block_number.alias("number"))
    )
    block_last_ids = ids_with_block.groupBy("block").agg(F.max("id").alias("last"))
    previous_block_last_id = F.lag("last").over(
        Window.partitionBy("block.conv_id").orderBy("block")
    )
    ids_with_block = ids_with_block.join(
        block_last_ids.select("block", previous_block_last_id.alias("carried")), "block"
    )
    previous_in_block = F.lag("id").over(Window.partitionBy("block").orderBy("id"))
    return ids_with_block.select(
        "id", F.coalesce(previous_in_block, "carried").alias("previous")
    )


def _places(parents: DataFrame) -> DataFrame:
    """Assign each message its branch `head` and `position`. Context rows have position -1."""
    replies_by_parent = parents.where("parent IS NOT NULL").groupBy("parent")
    first_replies = replies_by_parent.agg(F.min("id")).toDF("previous", "node")
    links = parents.selectExpr("id AS node").join(first_replies, "node", "left")
    positions = (
        chain_positions(links).withColumnRenamed("node", "id").join(parents, "id")
    )
    message_rows = positions.selectExpr(
        "id",
        "head",
        "position",
        "parent.turn AS reply_to",
        "by_quote",
        "false AS is_context",
    )
    branch_heads = positions.where("position = 0 AND parent IS NOT NULL")
    return message_rows.union(
        branch_heads.selectExpr("parent", "head", "-1", "NULL", "false", "true")
    )


def _render_chat_turn(message: Column) -> Column:
    """Render one ChatML turn, escaping embedded markers so a message cannot inject a turn."""
    content = F.concat(message["role"], F.lit("\n"), message["text"])
    escaped_content = F.replace(content, F.lit("<|im_"), F.lit("<| im_"))
    return F.concat(F.lit("<|im_start|>"), escaped_content, F.lit("<|im_end|>\n"))
