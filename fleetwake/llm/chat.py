r"""Chat formatting: render conversations of typed content parts as training text using only Spark SQL.

    <s>[SYS]Be brief.[/SYS][INST]What is this?
    <|image:1|>[/INST][REPLY]A rover.</s>

Attachments are replaced with numbered placeholders and listed with their URI and expanded token count. Control
tokens in the text are escaped with a backslash after the first character (``<\/s>``). Tokens that already have
backslashes there get one more, which makes escaping reversible. All other text is left unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.llm.frames import let

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
SEGMENT_TURNS = 1024

_BEGIN = "<s>"
_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_OTHER_ROLE = "[ROLE]"
_OTHER_TEXT = "[TEXT]"
_OTHER_END = "[/ROLE]"
_TURN_END = r"\[/(?:SYS|INST|ROLE)\]|</s>"
_CONTROL_TOKEN_SUFFIX = r"\\*+(?:/?s>|\||/?(?:SYS|INST|REPLY|ROLE|TEXT)\])"


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a content part into ``kind, text, uri, tokens``. Subclass it to support another model's encoders.

    Unknown part types become attachments of kind ``file``. Missing sizes default to the minimum.
    """

    image_base_tokens: int = 64
    image_tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def visit(self, part: Column) -> Column:
        kind = F.lower(F.coalesce(part["type"], F.lit("text")))
        return (
            F.when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.attachment("file", part, F.lit(1)))
        )

    def visit_text(self, part: Column) -> Column:
        return _part_struct(
            "text", escape(F.coalesce(part["text"], F.lit(""))), F.lit(None), F.lit(0)
        )

    def visit_image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _ceil_at_least_one(part[dim] / self.image_tile_pixels)
            for dim in ("width", "height")
        )
        return self.attachment(
            "image",
            part,
            self.image_base_tokens + tiles_x * tiles_y * self.tokens_per_tile,
        )

    def visit_audio(self, part: Column) -> Column:
        return self.attachment(
            "audio", part, _ceil_at_least_one(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return self.attachment(
            "document", part, _ceil_at_least_one(part["pages"]) * self.tokens_per_page
        )

    @staticmethod
    def attachment(kind: str, part: Column, tokens: Column) -> Column:
        return _part_struct(kind, F.lit(None), part["uri"], tokens)


def escape(text: Column) -> Column:
    """Escape the chat template's control tokens in ``text``."""
    return F.regexp_replace(text, rf"([<\[])(?={_CONTROL_TOKEN_SUFFIX})", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(?={_CONTROL_TOKEN_SUFFIX})", "$1")


def turn_segment(segment_turns: int = SEGMENT_TURNS) -> Column:
    """Return the ``segment`` number of each ``turn`` within its conversation."""
    return F.expr(f"turn DIV {segment_turns}").alias("segment")


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Apply the chat template to each conversation segment.

    Returns ``conv_id, segment, n_turns, formatted, loss_spans, attachments, attachment_tokens``.

    ``turns_df`` has ``conv_id, turn, role`` and either ``text`` or ``parts`` (structs with any of ``PART_FIELDS``).
    If it has both, ``text`` is the fallback for null ``parts``. Parts are joined with newlines. ``loss_spans``
    (start and end offsets in code points) cover only the assistant's text parts.

    A new segment, and thus a new row, starts every ``segment_turns`` turn numbers, which bounds task memory for
    very long conversations. Turns are ordered by ``turn``, nulls last, then by role and content. Duplicate rows
    produce duplicate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Text is never truncated. Empty input returns no rows, and extra columns of any name are ignored.
    """
    segment_window = Window.partitionBy("conv_id", "segment")
    ordered_df = turns_df.select(
        "conv_id",
        "turn",
        turn_segment(segment_turns),
        F.coalesce("role", F.lit("")).alias("role"),
        _normalize_parts(turns_df).alias("parts"),
    ).withColumn(
        "place",
        F.row_number().over(
            segment_window.orderBy(F.asc_nulls_last("turn"), "role", "parts")
        ),
    )
    parts_df = ordered_df.select(
        "conv_id",
        "segment",
        "role",
        "place",
        F.size("parts").alias("count"),
        F.posexplode("parts"),
    ).withColumn("col", visitor.visit(F.col("col")))

    running_window = segment_window.orderBy("place", "pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered_df = parts_df.select(
        "*",
        "col.*",
        F.count_if(F.col("col.kind") != "text").over(running_window).alias("number"),
    )
    opening, closing = _role_markers(F.col("role"))
    bos_token = F.when(F.col("place") == 1, _BEGIN).otherwise("")
    prefix = F.when(F.col("pos") == 0, F.concat(bos_token, opening)).otherwise("\n")
    body = F.coalesce("text", F.format_string("<|%s:%d|>", "kind", "number"))
    suffix = F.when(F.col("pos") == F.col("count") - 1, closing).otherwise("")
    rendered_df = numbered_df.withColumns(
        {
            "piece": F.concat(prefix, body, suffix),
            "size": F.length(body),
            "after": suffix,
        }
    )
    offsets_df = rendered_df.withColumn(
        "end", F.sum(F.length("piece")).over(running_window) - F.length("after")
    )

    def collect_sorted_sql(fields: str, condition: str = "true") -> str:
        return f"sort_array(collect_list(struct({fields})) FILTER (WHERE {condition}))"

    return offsets_df.groupBy("conv_id", "segment").agg(
        F.max("place").cast("long").alias("n_turns"),
        F.concat_ws("", F.expr(collect_sorted_sql("place, pos, piece"))["piece"]).alias(
            "formatted"
        ),
        F.expr(
            collect_sorted_sql(
                "end - size AS start, end", "role = 'assistant' AND kind = 'text'"
            )
        ).alias("loss_spans"),
        F.expr(
            collect_sorted_sql(
                "number, kind, uri, tokens, end - size AS start, end", "kind != 'text'"
            )
        ).alias("attachments"),
        F.sum("tokens").alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into the ``role`` and unescaped ``text`` of each turn. Placeholders are preserved."""

    def parse_turn(turn: Column) -> Column:
        custom_role_case = F.split(
            F.substr(turn, F.lit(len(_OTHER_ROLE) + 1)), rf"\Q{_OTHER_TEXT}\E"
        )
        known_role_cases = [
            F.when(
                turn.startswith(opening),
                F.array(F.lit(role), F.substr(turn, F.lit(len(opening) + 1))),
            )
            for role, (opening, _) in _MARKERS.items()
        ]
        unescaped = F.transform(
            F.coalesce(*known_role_cases, custom_role_case), unescape
        )
        return let(
            unescaped,
            lambda pair: F.struct(pair[0].alias("role"), pair[1].alias("text")),
        )

    turns = F.split(F.substr(formatted, F.lit(len(_BEGIN) + 1)), _TURN_END)
    return F.transform(F.array_remove(turns, ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate the text covered by ``loss_spans``."""
    span_texts = F.transform(
        loss_spans,
        lambda span: unescape(
            F.substr(formatted, span.start + 1, span.end - span.start)
        ),
    )
    return F.concat_ws("", span_texts)


def _normalize_parts(turns_df: DataFrame) -> Column:
    """Normalize each turn's content to a non-empty array of structs with all of ``PART_FIELDS``."""

    def conform_to_schema(fields: dict[str, Column]) -> Column:
        return F.struct(
            *(
                fields.get(name, F.lit(None)).cast(dtype).alias(name)
                for name, dtype in PART_FIELDS.items()
            )
        )

    text_parts = F.array(
        conform_to_schema({"text": F.col("text")} if "text" in turns_df.columns else {})
    )
    if not dict(turns_df.dtypes).get("parts", "").startswith("array<struct"):
        return text_parts
    input_fields = turns_df.schema["parts"].dataType.elementType.names
    typed_parts = F.transform(
        "parts",
        lambda part: conform_to_schema({name: part[name] for name in input_fields}),
    )
    return F.when(F.size("parts") > 0, typed_parts).otherwise(text_parts)


def _role_markers(role: Column) -> tuple[Column, Column]:
    opening = F.concat(F.lit(_OTHER_ROLE), escape(role), F.lit(_OTHER_TEXT))
    closing = F.lit(_OTHER_END)
    for name, (open_token, close_token) in _MARKERS.items():
        opening = F.when(role == name, open_token).otherwise(opening)
        closing = F.when(role == name, close_token).otherwise(closing)
    return opening, closing


def _part_struct(kind: str, text: Column, uri: Column, tokens: Column) -> Column:
    return F.struct(F.lit(kind), text, uri, tokens).cast(
        "struct<kind string, text string, uri string, tokens long>"
    )


def _ceil_at_least_one(value: Column) -> Column:
    return F.greatest(F.ceil(value), F.lit(1))
