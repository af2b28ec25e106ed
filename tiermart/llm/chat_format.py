"""Format conversations with typed content parts as training text.

Each turn holds ordered parts: text, images, audio clips or documents. A visitor turns every
part into text or a placeholder, records what the placeholder refers to and how many tokens a
model will put in its place, and the turns are framed by control strings::

    <|im_start|>role
    content<|im_end|>

Content that spells a control string is escaped, so ``<|`` occurs in the output only where
this module put it, and the original texts can be read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END = "<|im_start|>", "<|im_end|>"

PART_TYPE = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"


@dataclass(frozen=True)
class TokenCosts:
    """Tokens that a model puts in place of an attachment."""

    image_patch: int = 28  # pixels along a patch's side; one token per patch
    audio_per_second: float = 25.0
    document_per_page: int = 600


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|`` ..., so that no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A content part that holds ``text``."""
    blank = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.struct(F.lit("text").alias("kind"), text.alias("text"), *(F.lit(None).cast(t).alias(c) for c, t in blank.items()))


def _flatten(parts: Column) -> Column:
    """Texts and placeholders of ``parts`` in order. Adjoining texts are escaped as one, as a
    control string may begin in one part and end in the next."""

    def visit(seen: Column, part: Column) -> Column:
        name = F.regexp_replace(F.coalesce(part["kind"], F.lit("unknown")), "[^a-z]", "_")
        return F.when(
            part["kind"] == "text", F.struct(seen["done"].alias("done"), F.concat(seen["open"], F.coalesce(part["text"], F.lit(""))).alias("open"))
        ).otherwise(F.struct(F.concat(seen["done"], escape(seen["open"]), F.lit("<|"), name, F.lit("|>")).alias("done"), F.lit("").alias("open")))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(parts, start, visit, lambda seen: F.concat(seen["done"], escape(seen["open"])))


def _tokens(part: Column, costs: TokenCosts) -> Column:
    def side(c: str) -> Column:
        return F.ceil(part[c] / costs.image_patch)

    return F.coalesce(
        F.when(part["kind"] == "image", side("width") * side("height"))
        .when(part["kind"] == "audio", F.ceil(part["seconds"] * costs.audio_per_second))
        .when(part["kind"] == "document", (part["pages"] * costs.document_per_page).cast("bigint")),
        F.lit(1).cast("bigint"),
    )


def format_conversations(turns: DataFrame, learn_roles: tuple[str, ...] = ("assistant",), costs: TokenCosts = TokenCosts()) -> DataFrame:
    """One formatted text per conversation of ``turns`` (conv_id, turn, role, parts).

    ``parts`` is an array of :data:`PART_TYPE`. Returns conv_id, ``formatted``,
    ``loss_spans`` (start and length, in characters, of the content of every turn whose role is
    in ``learn_roles``) and ``attachments`` (turn index, part index, kind, ref, tokens), both in
    order. A null text, role or array of parts is an empty one; a part of unknown kind or size
    counts as one token. Turns with equal numbers, repeated rows included, all stay, ordered by
    role and content; null numbers come first. Rows with a null conv_id form one conversation.
    Other columns are ignored. A conversation must fit into one row.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART_TYPE}>"))
    role = F.coalesce(F.col("role"), F.lit(""))
    content = _flatten(parts)
    numbered = F.filter(F.transform(parts, lambda p, i: F.struct(i.alias("part"), p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p, costs).alias("tokens"))), lambda a: ~a["kind"].eqNullSafe("text"))
    # A role stays on its line: a newline in it is written as %0A.
    header = F.concat(F.lit(START), escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))), F.lit("\n"))
    framed = turns.select(
        "conv_id", "turn", role.alias("role"), content.alias("content"), numbered.alias("attached"), header.alias("header")
    ).withColumn("piece", F.concat("header", "content", F.lit(END + "\n")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    before = F.coalesce(F.sum(F.char_length("piece")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = framed.withColumns({"n": F.row_number().over(order) - 1, "start": before + F.char_length("header")})
    row = F.struct("n", "piece", "start", F.char_length("content").cast("bigint").alias("length"), F.col("role").isin(*learn_roles).alias("learn"), "attached")
    grouped = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    return grouped.select(
        "conv_id",
        F.array_join(F.col("rows.piece"), "").alias("formatted"),
        F.transform(F.filter("rows", lambda r: r["learn"]), lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"))).alias("loss_spans"),
        F.flatten(F.transform("rows", lambda r: F.transform(r["attached"], lambda a: F.struct(r["n"].alias("turn"), a["part"].alias("part"), a["kind"].alias("kind"), a["ref"].alias("ref"), a["tokens"].alias("tokens"))))).alias("attachments"),
    )


def parse_turns(formatted: Column) -> Column:
    """Array of (role, text) read back from a formatted conversation; attachments show as placeholders."""
    framed = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda x: x != "")

    def turn(x: Column) -> Column:
        role = F.substring_index(x, "\n", 1)
        length = F.char_length(x) - F.char_length(role) - 1 - len(END) - 1
        plain = F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(plain.alias("role"), unescape(F.substring(x, F.char_length(role) + 2, length)).alias("text"))

    return F.transform(framed, turn)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, unescaped span by span."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text ``turns`` (conv_id, turn, role, text) and describe what reads back from the output.

    Per conversation: ``n_turns``, ``turns_sha256`` over role, newline, text, newline of each
    turn, ``loss_chars`` and ``loss_sha256`` of the text under the loss mask, ``formatted_chars``.
    """
    formatted = format_conversations(turns.select("conv_id", "turn", "role", F.array(text_part(F.col("text"))).alias("parts")))
    read = formatted.select("conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    listing = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(listing, 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
