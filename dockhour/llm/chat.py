"""Format conversations for training, with a loss mask over assistant messages.

Each conversation is rendered in parts of bounded length that concatenate to its full text, so even
a heavily skewed conversation is distributed across tasks.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    lit,
    row_number,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockhour.llm.batches import CHUNK_BYTES, split_batch
from dockhour.llm.corpus import sanitize_text
from dockhour.llm.template_compiler import (
    ListSlice,
    compile_template,
    supports_chunked_rendering,
)

TURNS_PER_PART = 256

CHAT_ML = r"""
{%- for message in messages -%}
    {{ '<|im_start|>' }}{{ message.role | escape_role }}{{ '\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.content | escape }}
    {%- endif -%}
    {{ '<|im_end|>' + '\n' }}
{%- endfor -%}
{%- if add_generation_prompt -%}
    {{ '<|im_start|>assistant\n' }}
{%- endif -%}
"""

_ROW_BYTES = 200
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_SPANS = "loss_spans array<struct<start long, end long>>"
_PART_COLUMNS = f"part long, is_whole boolean, n_turns long, text string, {_SPANS}"
_DIGEST_COLUMNS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """Insert a backslash into every ``<|``, including occurrences that are already escaped."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Reverse ``escape`` to recover the original text."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def format_conversations(
    turns: DataFrame,
    template: str = CHAT_ML,
    turns_per_part: int | None = TURNS_PER_PART,
    **variables: object,
) -> DataFrame:
    """Return ``n_turns``, the rendered ``text`` and ``loss_spans`` per ``conv_id`` and ``part``.

    The template receives ``messages`` with ``role`` and ``content``, the ``variables``, and the
    filters ``escape`` and ``escape_role``. Parts are numbered from 0 and cover ``turns_per_part``
    consecutive turn numbers; ``is_whole`` marks single-part conversations. With ``None``, or a
    template that references other turns such as ``messages[0]``, each conversation is rendered as
    one part in one task.

    Rows are ordered by ``turn``, nulls last, with ties broken by role and text; duplicates are
    kept. A null role or text is treated as empty, and long texts are not truncated. Rows with a
    null ``conv_id`` form one conversation. Other columns are ignored; empty input yields no rows.
    """
    render = compile_template(template, {"escape": escape, "escape_role": quote})
    if not supports_chunked_rendering(template, "messages"):
        turns_per_part = None

    def format_part(rows: Iterator[dict]) -> dict:
        rows = list(rows)
        messages = [{"role": row["role"], "content": row["text"]} for row in rows]
        is_whole = len(rows) == rows[0]["total"]
        if not is_whole:
            messages = ListSlice(messages, rows[0]["start"], rows[0]["total"])
        text, spans = render(messages=messages, **variables)
        return {
            "is_whole": is_whole,
            "n_turns": len(rows),
            "text": text,
            "loss_spans": spans,
        }

    sorted_turns = _partition_turns(turns, turns_per_part).sortWithinPartitions(
        "conversation", "block", asc_nulls_last("turn"), "role", "text"
    )
    messages_df = sorted_turns.select(
        "conversation.conv_id", "part", "start", "total", "role", "text"
    )
    return _reduce_sorted_groups(
        messages_df, ["conv_id", "part"], format_part, _PART_COLUMNS
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Parse ``CHAT_ML`` output and hash each conversation's turns and loss-masked text.

    The digests verify that formatting was lossless and that no text injected a turn. Single-part
    conversations are hashed before the shuffle. SHA-256 is sequential, so the parts of a longer
    conversation are streamed through a single task in order.
    """

    def digest_if_whole(parts: Iterator[dict]) -> dict:
        (part,) = parts
        return {"text": "", "digest": _digest([part])} if part["is_whole"] else part

    def finalize_digest(parts: Iterator[dict]) -> dict:
        first_part = next(parts)
        return first_part["digest"] or _digest(chain([first_part], parts))

    parts = formatted.select("conv_id", "part", "is_whole", "text", "loss_spans")
    ddl = f"part long, text string, {_SPANS}, digest struct<{_DIGEST_COLUMNS}>"
    reduced = _reduce_sorted_groups(parts, ["conv_id", "part"], digest_if_whole, ddl)
    sorted_parts = reduced.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return _reduce_sorted_groups(
        sorted_parts, ["conv_id"], finalize_digest, _DIGEST_COLUMNS
    )


def _digest(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = Counter()
    for part in parts:
        text = part["text"]
        turns = [
            f"{unquote(role)}\n{unescape(content)}\n"
            for role, content in _TURN.findall(text)
        ]
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in part["loss_spans"]
        )
        turns_hash.update("".join(turns).encode())
        loss_hash.update(loss_text.encode())
        counts.update(
            n_turns=len(turns), loss_chars=len(loss_text), formatted_chars=len(text)
        )
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _partition_turns(turns: DataFrame, turns_per_part: int | None) -> DataFrame:
    """Repartition turns by conversation and block, adding ``part``, ``start`` and ``total``."""
    block_id = coalesce(floor(col("turn") / (turns_per_part or 1)), lit(2**63 - 1))
    keyed_turns = turns.select(
        struct("conv_id").alias("conversation"),
        (block_id if turns_per_part else lit(0)).alias("block"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    conversation_window = Window.partitionBy("conversation")
    running_window = conversation_window.orderBy("block")
    block_counts = keyed_turns.groupBy("conversation", "block").count()
    offsets = block_counts.select(
        "conversation",
        "block",
        (row_number().over(running_window) - 1).alias("part"),
        (F.sum("count").over(running_window) - col("count")).alias("start"),
        F.sum("count").over(conversation_window).alias("total"),
    )
    return keyed_turns.repartition("conversation", "block").join(
        offsets, ["conversation", "block"], "left"
    )


def _reduce_sorted_groups(
    df: DataFrame,
    keys: list[str],
    reduce_fn: Callable[[Iterator[dict]], dict],
    ddl: str,
) -> DataFrame:
    """Reduce consecutive rows with equal ``keys`` to one row of ``conv_id`` and ``ddl`` columns."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(ddl)])
    arrow_schema = to_arrow_schema(schema)

    def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for chunk in split_batch(batch, pc.binary_length(batch["text"]).to_numpy()):
                yield from chunk.to_pylist()

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for key, group in groupby(
            iter_records(batches), lambda row: [row[name] for name in keys]
        ):
            buffer.append(dict(zip(keys, key)) | reduce_fn(group))
            buffer_size += len(buffer[-1].get("text", "")) + _ROW_BYTES
            if buffer_size >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(reduce_partition, schema)
