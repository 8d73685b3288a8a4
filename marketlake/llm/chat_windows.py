r"""Chat conversations as training windows of limited size, with a loss mask.

A conversation is cut between turns. Running sums of the turns' token counts decide where: turns
that start and end inside the same stretch of the budget form a window, and a turn that crosses
into the next stretch forms one by itself. No window therefore exceeds ``budget`` tokens unless a
single turn does. Later windows open with the system turn and with up to ``history`` tokens of the
turns just before them. These repeats are context only: every assistant text is under the loss
mask exactly once.

A turn reads ``### role: text</turn>`` and a line end. Backslashes keep marks inside texts apart
from the template's own: ``\`` becomes ``\\``, ``</turn>`` becomes ``<\/turn>`` and ``### ``
becomes ``#\## ``, so reading back means dropping the backslash of each pair.

A null role or text is empty. Turns with equal numbers are ordered by role and text, null numbers
come first, and repeated rows stay repeated. An empty table gives no windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "### ", "</turn>\n"
HEADER = r"(?s)^### ((?:[^\\:]|\\.)*+): "


def escaped(text: Column) -> Column:
    """``text`` with a backslash inside every mark of the template."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("</turn>"), F.lit("<\\/turn>"))
    return F.replace(text, F.lit("### "), F.lit("#\\## "))


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def estimated_tokens(text: Column) -> Column:
    """Tokens of a turn by rule of thumb: one per four characters and four for the marks."""
    return F.ceil(F.length(text) / 4) + 4


def windows(turns: DataFrame, budget: int = 2048, history: int = 256,
            tokens=estimated_tokens) -> DataFrame:
    """Training windows of ``turns`` (``conv_id, turn, role, text``).

    Columns: ``conv_id``; ``span``, ascending in a conversation; ``text``; ``context_chars``, the
    length of the repeated opening; ``loss``, an array of ``start, length`` in characters of
    ``text``. ``tokens`` gives a turn's token count from its text.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    given = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    header = F.concat(F.lit(TURN_START), F.replace(escaped(F.col("role")), F.lit(":"), F.lit("\\:")),
                      F.lit(": "))
    numbered = given.select(
        "conv_id", "role", F.row_number().over(in_order).alias("place"),
        header.alias("header"), escaped(F.col("text")).alias("body"),
        tokens(F.col("text")).cast("long").alias("tokens"),
    ).withColumns({
        "is_system": (F.col("place") == 1) & (F.col("role") == "system"),
        "turn_text": F.concat("header", "body", F.lit(TURN_END)),
    })

    by_place = Window.partitionBy("conv_id").orderBy("place")
    so_far = by_place.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = F.when(F.col("is_system"), 0).otherwise(F.col("tokens"))
    summed = numbered.withColumns({
        "through": F.sum(counted).over(so_far),
        "system": F.first(F.when(F.col("is_system"), F.struct("turn_text", "tokens")),
                          ignorenulls=True).over(so_far),
    }).withColumns({
        "before": F.col("through") - F.when(F.col("is_system"), 0).otherwise(F.col("tokens")),
        "room": F.greatest(F.lit(budget - history) - F.coalesce("system.tokens", F.lit(0)),
                           F.lit(1)),
    })
    stretch = F.floor(F.col("before") / F.col("room"))
    crosses = F.floor((F.col("through") - 1) / F.col("room")) > stretch
    # The turns that start at most ``history`` tokens before this one.
    recent = Window.partitionBy("conv_id").orderBy("before").rangeBetween(-history, -1)
    placed = summed.withColumn("own_span", 2 * stretch + crosses.cast("int")).withColumns({
        # The system turn belongs to the first window, wherever the turn after it goes.
        "span": F.when(F.col("is_system"), F.coalesce(F.lead("own_span").over(by_place), F.lit(0)))
        .otherwise(F.col("own_span")),
        "recent": F.collect_list(
            F.when(~F.col("is_system"), F.struct("place", "turn_text"))).over(recent),
    })

    in_span = Window.partitionBy("conv_id", "span").orderBy("place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    spans = placed.withColumn(
        "at", F.sum(F.length("turn_text")).over(in_span) - F.length("turn_text")
    ).groupBy("conv_id", "span").agg(
        F.array_sort(F.collect_list(F.struct("place", "turn_text"))).alias("turns"),
        F.min_by(F.struct("place", "system", "recent"), "place").alias("first"),
        F.array_sort(F.collect_list(F.when(F.col("role") == "assistant", F.struct(
            (F.col("at") + F.length("header")).alias("start"),
            F.length("body").alias("length"))))).alias("loss"),
    )
    repeats = F.concat(
        F.when(F.col("first.place") > 1, F.coalesce("first.system.turn_text", F.lit("")))
        .otherwise(""),
        _joined(F.array_sort("first.recent")))
    return spans.withColumn("context", repeats).select(
        "conv_id", "span",
        F.concat("context", _joined(F.col("turns"))).alias("text"),
        F.length("context").alias("context_chars"),
        F.transform("loss", lambda part: F.struct(
            (part["start"] + F.length("context")).alias("start"), part["length"].alias("length"),
        )).alias("loss"),
    )


def _joined(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda turn: turn["turn_text"]), "")


def read_turns(text: Column) -> Column:
    """The turns of formatted text, in order: an array of ``role, text``."""
    def turn(chunk: Column) -> Column:
        header = F.regexp_extract(chunk, HEADER, 0)
        return F.struct(
            unescaped(F.regexp_extract(chunk, HEADER, 1)).alias("role"),
            unescaped(chunk.substr(F.length(header) + 1, F.length(chunk))).alias("text"))

    chunks = F.filter(F.split(text, TURN_END), lambda chunk: chunk != "")
    return F.transform(chunks, turn)


def digests(formatted: DataFrame) -> DataFrame:
    """What the windows of each conversation say when read back.

    ``turns_sha256`` covers role, line end, text and line end of every turn once;
    ``loss_sha256`` and ``loss_chars`` cover the text under the loss mask.
    """
    new_part = F.col("text").substr(F.col("context_chars") + 1, F.length("text"))
    learned = F.transform("loss", lambda part: unescaped(
        F.col("text").substr((part["start"] + 1).cast("int"), part["length"])))
    read = formatted.select(
        "conv_id", "span", F.length("text").alias("chars"), read_turns(new_part).alias("turns"),
        F.array_join(learned, "").alias("learned"),
    ).select(
        "conv_id", "span", "chars", "learned", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", lambda turn: F.concat(
            turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "").alias("said"))
    whole = read.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("span", "said", "learned"))).alias("parts"))
    said = F.array_join(F.transform("parts", lambda part: part["said"]), "")
    learned = F.array_join(F.transform("parts", lambda part: part["learned"]), "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
