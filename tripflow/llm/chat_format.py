"""Chat formatting of typed content parts, in DataFrame functions only.

A message is a list of typed parts: text, image, audio or document.  A visitor
walks the parts in order.  It writes texts as they are, writes a numbered
placeholder for every attachment, and records the attachment's reference and
the number of tokens the placeholder expands to.

Formatted conversation::

    <|turn|>role<|text|>content<|end|><|turn|>...

Every ``<`` and ``[`` of a role or text is followed by an added backslash.  No
control string, of this template or of others such as ``</s>`` or ``[INST]``,
can therefore come from a text, and removing the backslashes restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: One content part.  ``ref`` names the attachment; ``width`` and ``height``
#: are pixels, ``seconds`` the length of audio, ``pages`` those of a document.
PART_TYPE = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
PATCH_PIXELS, AUDIO_TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 512


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<"), F.lit("<\\")), F.lit("["), F.lit("[\\"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("[\\"), F.lit("[")), F.lit("<\\"), F.lit("<"))


def text_part(text: Column) -> Column:
    """A content part holding only a text; null counts as empty."""
    empty = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.struct(
        F.lit("text").alias("type"),
        F.coalesce(text, F.lit("")).alias("text"),
        *[F.lit(None).cast(kind).alias(name) for name, kind in empty.items()],
    )


def part_tokens(part: Column) -> Column:
    """Tokens an attachment expands to: image patches, audio frames or document pages; unknown sizes count 1."""
    patches = F.ceil(part["width"] / F.lit(PATCH_PIXELS)) * F.ceil(part["height"] / F.lit(PATCH_PIXELS))
    size = (
        F.when(part["type"] == "image", patches)
        .when(part["type"] == "audio", F.ceil(part["seconds"] * F.lit(AUDIO_TOKENS_PER_SECOND)))
        .when(part["type"] == "document", part["pages"].cast("long") * F.lit(TOKENS_PER_PAGE))
    )
    return F.greatest(F.coalesce(size, F.lit(1)), F.lit(1)).cast("long")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def visit(parts: Column, before: Column) -> Column:
    """Parts as one text with placeholders for attachments, numbered after the ``before`` earlier ones."""
    start = F.struct(F.lit("").alias("out"), before.cast("int").alias("seen"))

    def step(state: Column, part: Column) -> Column:
        mark = F.concat(F.lit("<|"), F.regexp_replace(part["type"], r"\W", "_"), F.lit(":"), (state["seen"] + 1).cast("string"), F.lit("|>"))
        return F.struct(
            F.concat(state["out"], F.when(_is_text(part), escape(F.coalesce(part["text"], F.lit("")))).otherwise(mark)).alias("out"),
            (state["seen"] + F.when(_is_text(part), 0).otherwise(1)).alias("seen"),
        )

    return F.aggregate(parts, start, step, lambda s: s["out"])


def format_chats(messages: DataFrame) -> DataFrame:
    """One formatted text per conversation with its loss mask and attachments.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of
    ``PART_TYPE``); other columns are ignored.  Returns ``conv_id``,
    ``formatted``, ``loss_spans`` (start from 0 and length, in code points, of
    every assistant text as it stands in ``formatted``) and ``attachments``
    (number, type, reference and tokens, in order of the placeholders).

    Turns are ordered by ``turn``, null first; equal turns by role and content,
    so repeated rows stand side by side.  A null role, text or list of parts is
    empty.  A null ``conv_id`` is a conversation of its own.  A part of unknown
    type is an attachment of one token.  An empty table gives an empty result.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>"))
    turns = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))
    found = F.filter("parts", lambda p: ~_is_text(p))
    conversation = Window.partitionBy("conv_id")
    content = conversation.orderBy("turn", "role", "parts")
    # Placeholders are numbered through the conversation, so a turn needs the number of attachments before it.
    numbered = turns.withColumn("own", F.size(found)).select(
        "*", F.row_number().over(content).alias("place"), (F.sum("own").over(content.rowsBetween(Window.unboundedPreceding, 0)) - F.col("own")).alias("before")
    )
    attachments = F.transform(
        found,
        lambda p, i: F.struct(
            (F.col("before").cast("int") + i + 1).alias("number"), p["type"].alias("type"), p["ref"].alias("ref"), part_tokens(p).alias("tokens")
        ),
    )
    written = numbered.select(
        "conv_id",
        "place",
        (F.col("role") == "assistant").alias("learn"),
        F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)).alias("head"),
        visit(F.col("parts"), F.col("before")).alias("body"),
        attachments.alias("attachments"),
    )
    length, upto = F.length("head") + F.length("body") + len(END), conversation.orderBy("place")
    placed = written.withColumn("start", (F.sum(length).over(upto) - F.length("body") - len(END)).cast("int"))
    piece = F.struct(
        "place",
        F.concat("head", "body", F.lit(END)).alias("text"),
        "learn",
        F.struct("start", F.length("body").alias("length")).alias("span"),
        "attachments",
    )
    return (
        placed.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
        .select(
            "conv_id",
            F.array_join("pieces.text", "").alias("formatted"),
            F.transform(F.filter("pieces", lambda p: p["learn"]), lambda p: p["span"]).alias("loss_spans"),
            F.flatten("pieces.attachments").alias("attachments"),
        )
    )


def texts_at(text: Column, spans: Column) -> Column:
    """The parts of a text at many spans (start from 0 and length, in code points).

    Places in a text of four bytes a character are found without counting from
    its start.  The byte-order mark before each part is taken off again by the
    decoder, which would otherwise take one that belongs to the part.
    """
    mark = F.unhex(F.lit("0000FEFF"))

    def cut(wide: Column) -> Column:
        return F.transform(
            spans, lambda s: F.decode(F.concat(mark, F.substring(wide, s["start"] * 4 + 1, s["length"] * 4)), "UTF-32")
        )

    # Bound to a name of its own, the wide text is made once and not for every span.
    return F.transform(F.array(F.encode(text, "UTF-32")), cut)[0]


def read_back(chats: DataFrame) -> DataFrame:
    """Turns and learned texts recovered from formatted conversations.

    Adds ``turns`` (role and content, unescaped) and ``loss_text``, all text
    under the loss mask in order.
    """
    bodies = F.filter(F.split("formatted", r"<\|turn\|>"), lambda s: s != "")
    turns = F.transform(
        bodies,
        lambda s: F.struct(
            unescape(F.substring_index(s, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(s, TEXT, -1), END, 1)).alias("content"),
        ),
    )
    learned = F.transform(texts_at(F.col("formatted"), F.col("loss_spans")), unescape)
    return chats.withColumn("turns", turns).withColumn("loss_text", F.array_join(learned, ""))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain text conversations and summarise what reading them back gives.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returns
    per conversation the number of turns, the digest of all roles and texts,
    the length and digest of the text under the loss mask, and the length of
    the formatted text in code points.
    """
    messages = conversations.select("conv_id", "turn", "role", F.array(text_part(F.col("text"))).alias("parts"))
    read = read_back(format_chats(messages))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["content"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
