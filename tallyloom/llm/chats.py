"""Format conversations as training text with a loss mask, using only native Spark expressions.

Each conversation's turns are collected and sorted, consecutive turns with the same role are merged
into one block, and the blocks are concatenated::

    <turn user>first text<more/>second text</turn>
    <turn assistant>answer</turn>

``&``, ``<`` and ``>`` in roles and texts are escaped as XML entities, so input text cannot inject a
marker and the turns can be parsed back losslessly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_remove,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tallyloom.operators.windows import with_group_windows, position, running_sum
from tallyloom.staging import stage

OPEN = "<turn "
OPEN_END = ">"
MORE = "<more/>"
CLOSE = "</turn>\n"
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))

_TURN_SORT_COLUMNS = ["turn", "role", "text"]


def format_conversations(
    turns_df: DataFrame, loss_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Returns ``conv_id``, ``part`` (zero-based), ``n_parts``, ``offset``, the ``formatted`` text and its
    ``loss_spans``: the ``start`` and ``end`` of each text with role ``loss_role``. Each conversation
    produces one row, unless it has more than ``turns_per_part`` turns, in which case it is split into
    parts that are formatted in parallel, each starting at its ``offset``. Offsets and spans are code
    point positions in the whole conversation, so the concatenated result is independent of part size.

    A null role or text is treated as empty. Null turn numbers sort first, ties are broken by role and
    then text, and duplicate rows are kept. Rows with a null id form a single conversation.
    """
    normalised_df = turns_df.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    )
    part_counts_df = normalised_df.groupBy(col("conv_id").alias("long_id")).agg(
        ceil(count("*") / turns_per_part).alias("n_parts")
    )
    long_ids_df = stage(part_counts_df.filter("n_parts > 1"))
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    single_part_df = (
        normalised_df.join(long_ids_df, join_condition, "left_anti")
        .groupBy("conv_id")
        .agg(_collect_sorted_turns())
    )
    single_part_df = single_part_df.selectExpr(
        "*", "0L AS part", "1L AS n_parts", "string(NULL) AS role_before"
    )
    parts_df = _render_parts(single_part_df, loss_role).withColumn("offset", expr("0L"))
    if not long_ids_df.isEmpty():
        multi_part_df = _render_parts(
            _split_into_parts(
                normalised_df.join(long_ids_df, join_condition), turns_per_part
            ),
            loss_role,
        )
        sized_df = stage(multi_part_df.withColumn("size", length("formatted")))
        offsets_df = with_group_windows(
            sized_df, ["conv_id"], ["part"], offset=running_sum("size")
        )
        parts_df = parts_df.unionByName(
            offsets_df.withColumn("offset", expr("offset - size")).drop("size")
        )
    spans_expr = "transform(loss_spans, span -> struct(offset + span.start AS start, offset + span.end AS end))"
    return parts_df.selectExpr(
        "conv_id",
        "part",
        "n_parts",
        "offset",
        "formatted",
        f"{spans_expr} AS loss_spans",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a complete formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_block(block: Column) -> Column:
        open_tag = substring_index(block, OPEN_END, 1)
        role = _unescape(substr(open_tag, lit(len(OPEN) + 1)))
        texts = split(substr(block, length(open_tag) + len(OPEN_END) + 1), MORE)
        return transform(
            texts,
            lambda text: struct(role.alias("role"), _unescape(text).alias("text")),
        )

    return flatten(transform(array_remove(split(formatted, CLOSE), ""), parse_block))


def extract_masked_texts(
    formatted: Column, loss_spans: Column, offset: Column
) -> Column:
    """Return the unescaped texts covered by the loss mask of a part that starts at ``offset``."""

    def extract_span(span: Column) -> Column:
        return _unescape(
            substr(formatted, span["start"] - offset + 1, span["end"] - span["start"])
        )

    return transform(loss_spans, extract_span)


def digest_conversations(parts_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation by parsing the output of `format_conversations`.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a line feed. ``loss_sha256``
    hashes the masked texts concatenated without a separator. Hashing needs the full text in one row,
    so multi-part conversations are reassembled here; single-part conversations are not shuffled.
    """
    masked_text = array_join(
        extract_masked_texts(col("formatted"), col("loss_spans"), col("offset")), ""
    )
    masked_df = parts_df.withColumn("masked", masked_text)
    reassembled_df = (
        masked_df.filter("n_parts > 1")
        .groupBy("conv_id")
        .agg(
            *(
                expr(f"listagg({name}) WITHIN GROUP (ORDER BY part)").alias(name)
                for name in ("formatted", "masked")
            )
        )
    )
    conversations_df = (
        masked_df.filter("n_parts = 1")
        .select(reassembled_df.columns)
        .union(reassembled_df)
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return (
        conversations_df.withColumn("turns", parse_turns(col("formatted")))
        .withColumn("lines", lines)
        .selectExpr(
            "conv_id",
            "bigint(size(turns)) AS n_turns",
            "sha2(array_join(lines, ''), 256) AS turns_sha256",
            "bigint(length(masked)) AS loss_chars",
            "sha2(masked, 256) AS loss_sha256",
            "bigint(length(formatted)) AS formatted_chars",
        )
    )


def _collect_sorted_turns() -> Column:
    return sort_array(
        collect_list(when(isnotnull("text"), struct(*_TURN_SORT_COLUMNS)))
    ).alias("turns")


def _split_into_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each part's ``turns`` and ``role_before``, taken from a null-text copy of the previous part's last turn."""
    # Add a unique id as a tiebreaker so that even a run of duplicate rows can be split.
    with_id_df = stage(
        turns_df.drop("long_id").withColumn("copy", monotonically_increasing_id())
    )
    numbered_df = with_group_windows(
        with_id_df, ["conv_id"], [*_TURN_SORT_COLUMNS, "copy"], place=position()
    )
    part_expr = f"(place - 1) div {turns_per_part}"
    next_turn_part_expr = f"least(place div {turns_per_part}, n_parts - 1)"
    exploded_df = numbered_df.selectExpr(
        "*", f"explode(sequence({part_expr}, {next_turn_part_expr})) AS part"
    )
    exploded_df = exploded_df.withColumn(
        "text", expr(f"if(part = {part_expr}, text, NULL)")
    )
    role_before = expr("max(role) FILTER (WHERE text IS NULL) AS role_before")
    return exploded_df.groupBy("conv_id", "part", "n_parts").agg(
        _collect_sorted_turns(), role_before
    )


def _render_parts(parts_df: DataFrame, loss_role: str) -> DataFrame:
    """Render each turn as a marker followed by its text, using `MORE` when the previous turn has the same role."""

    def render_turn(turn: Column, idx: Column) -> Column:
        prev_role = coalesce(get("turns", idx - 1)["role"], "role_before")
        open_tag = concat(lit(OPEN), _escape(turn["role"]), lit(OPEN_END))
        prefix = when(prev_role.isNull(), open_tag).when(
            prev_role == turn["role"], MORE
        )
        return concat(prefix.otherwise(concat(lit(CLOSE), open_tag)), turn["text"])

    escaped_turns = transform(
        "turns", lambda turn: turn.withField("text", _escape(turn["text"]))
    )
    end_offsets = _prefix_sums(
        transform("pieces", lambda text: length(text)), F.size("pieces")
    )
    spans = zip_with(
        "turns",
        end_offsets,
        lambda turn, end: when(
            turn["role"] == loss_role,
            struct((end - length(turn["text"])).alias("start"), end.alias("end")),
        ),
    )
    close_tag = when(col("part") == col("n_parts") - 1, CLOSE)
    return (
        parts_df.withColumn("turns", escaped_turns)
        .withColumn("pieces", transform("turns", render_turn))
        .select(
            "conv_id",
            "part",
            "n_parts",
            concat_ws("", "pieces", close_tag).alias("formatted"),
            array_compact(spans).alias("loss_spans"),
        )
    )


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan: each pass adds the partial sum at twice the previous stride."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(acc, lambda x, idx: x + zeroifnull(get(acc, idx - stride)))

    return aggregate(sequence(lit(0), length(F.bin(size)) - 1), values, scan_step)


def _escape(text: Column) -> Column:
    for char, entity in ESCAPES:
        text = replace(text, lit(char), lit(entity))
    return text


def _unescape(text: Column) -> Column:
    for char, entity in reversed(ESCAPES):
        text = replace(text, lit(entity), lit(char))
    return text
