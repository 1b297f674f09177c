"""Chat formatting from an event log.

Chat logs record how messages came about: streamed deltas, edits, and answers
that were generated again. The log is partitioned by conversation and
message, sorted by sequence number and folded into the messages as they
stood at last, which are then rendered with turn marks and a loss mask.

One rendered row holds one message, so a conversation of any length stays
spread out; its rows in the order of ``message`` join to the formatted text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Control strings of common chat templates, which a text may hold as plain text.
CONTROLS = [START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_REST = "|".join(rf"\Q{c[1:]}\E" for c in CONTROLS)


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*+)({_REST})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*+)({_REST})", "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """``(conv_id, message, role, text)`` as they stand after all events.

    ``events`` has ``conv_id``, ``message`` (its place in the conversation),
    ``seq``, ``kind``, ``role`` and ``text``. A ``delta`` adds to the message,
    an ``edit`` replaces it, a ``regenerate`` empties it for the deltas that
    follow; other kinds change nothing. Null text is empty. The role is the
    last one given. Events with equal ``seq`` apply in the order of kind and
    text; an event that was delivered twice, equal in all columns, counts once.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit("")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"), "role")
    logs = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i + 1).otherwise(0))
    last = F.greatest(F.array_max(resets), F.lit(1))
    live = F.filter(F.slice("log", last, F.size("log")), lambda e: e["kind"].isin("delta", "edit"))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return logs.select("conv_id", "message", F.try_element_at(roles, F.lit(-1)).alias("role"), F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame, trained: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``(conv_id, message, formatted, loss_start, loss_chars)``, one row for each message.

    The loss mask covers the escaped text of the ``trained`` roles, without
    marks: ``loss_chars`` code points from ``loss_start`` (counted from 0) of
    ``formatted``. A null role is an empty one.
    """
    head = F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    text = escape(F.coalesce("text", F.lit("")))
    learned = F.coalesce(F.col("role").isin(*trained), F.lit(False))
    return messages.select(
        "conv_id", "message", F.concat(head, text, F.lit(END + "\n")).alias("formatted"),
        F.length(head).alias("loss_start"), F.when(learned, F.length(text)).otherwise(0).alias("loss_chars"),
    )


def read_back(rendered: DataFrame) -> DataFrame:
    """Role, text and text under the loss mask of every message, parsed from its formatted form."""
    pattern = rf"(?s)\A\Q{START}\E([^\n]*)\n(.*)\Q{END}\E\n\z"
    masked = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_chars"))
    return rendered.select(
        "conv_id", "message", F.url_decode(F.regexp_extract("formatted", pattern, 1)).alias("role"),
        unescape(F.regexp_extract("formatted", pattern, 2)).alias("text"), unescape(masked).alias("loss_text"), F.length("formatted").alias("chars"),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation as its messages pass by, so that none is held whole."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current: list = []

    def row() -> list:
        conv, n, turns, loss_chars, loss, chars = current
        return [conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]

    for batch in batches:
        done = []
        for conv, role, text, loss, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "loss_text", "chars")), strict=True):
            if not current or current[0] != conv:
                if current:
                    done.append(row())
                current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            current[1] += 1
            current[2].update(f"{role}\n{text}\n".encode())
            current[3] += len(loss)
            current[4].update(loss.encode())
            current[5] += chars
        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in done], schema=_DIGEST)
    if current:
        yield pa.RecordBatch.from_pylist([dict(zip(names, row(), strict=True))], schema=_DIGEST)


_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format the conversations of an event log and digest what can be read back from them."""
    back = read_back(render(final_messages(events))).withColumn("conv_id", F.col("conv_id").cast("long"))
    ordered = back.repartition("conv_id").sortWithinPartitions("conv_id", "message")
    return ordered.mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
