"""Format conversations with any chat template and compute the loss mask, treating the template as a black box.

The template is rendered on each successive prefix of the turns. The difference between consecutive outputs is the new
turn's span. Rendering the same prefix with two placeholder texts locates the message text within that span.

If an output no longer starts with the earlier turns unchanged, the template has rewritten history, for example by
dropping earlier reasoning. The earlier spans would be invalid in the new output, so the last output in which they were
valid is emitted as a separate example and a new example begins. Each turn therefore has a span in exactly one example.

Every prefix is rendered from the first turn, so the cost is quadratic in the number of turns. The prefixes of a long
conversation are therefore range-partitioned by length, and each task receives all turns up to the end of its range.

Edge cases: a null role or text is treated as empty. Turns are ordered by ``turn`` with nulls last, then by role and
text; duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form a single conversation. Texts are
never truncated, other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastemine.llm.arrays import batch_by_size
from tastemine.llm.frames import text
from tastemine.llm.parcels import Batches
from tastemine.llm.templates import (
    Message,
    Template,
    parse_chatml,
    render_chatml,
    unescape,
)
from tastemine.operators.ranking import with_position
from tastemine.operators.skew import aggregate_for_skew_join, split_by_group_size
from tastemine.session import repartition_for_workload, get_parallelism

# Conversations with more turns than this are split across tasks. This does not affect the result.
TURNS_PER_PART = 512

_SPAN_TYPE = pa.struct(
    [
        ("role", pa.string()),
        ("start", pa.int64()),
        ("text_start", pa.int64()),
        ("text_end", pa.int64()),
        ("end", pa.int64()),
        ("loss", pa.bool_()),
    ]
)
_EXAMPLES_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("example", pa.int32()),
        ("text", pa.string()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("rewrites_history", pa.bool_()),
    ]
)
# One row per prefix. ``closed`` is the previous output if this prefix rewrote it; ``final`` is the last prefix's output.
_STEPS_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("conv_id", "n_turns", "start", "text_start", "text_end")
        ),
        *((name, pa.string()) for name in ("role", "closed", "final")),
    ]
)
_DIGESTS_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)
_CONVERSATION_KEYS = ["anonymous", "key"]
_OUTPUT_BATCH_CHARS = 2**22


def format_conversations(
    turns: DataFrame,
    template: Template = render_chatml,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, example, text, spans, rewrites_history)``.

    Each span holds a turn's ``role``, its offsets (``start``, ``end``), the offsets of its message text
    (``text_start``, ``text_end``), and whether that text is included in the ``loss`` mask. Offsets are in code points.
    Each conversation produces one row unless the template rewrites history.
    """
    normalized_turns = turns.select(
        F.col("conv_id").isNull().alias("anonymous"),
        F.coalesce(F.col("conv_id").cast("long"), F.lit(0)).alias("key"),
        "turn",
        F.make_valid_utf8(F.coalesce(F.col("role").cast("string"), F.lit(""))).alias(
            "role"
        ),
        F.make_valid_utf8(text()).alias("text"),
    )
    turn_order = [F.asc_nulls_last("turn"), "role", "text"]
    short_convs, long_convs = split_by_group_size(
        normalized_turns, _CONVERSATION_KEYS, part_turns
    )
    conv_id = F.when(~F.col("anonymous"), F.col("key")).alias("conv_id")
    loss_roles = frozenset(loss_roles)
    schema = from_arrow_schema(_EXAMPLES_SCHEMA)
    sorted_turns = repartition_for_workload(
        short_convs, *_CONVERSATION_KEYS
    ).sortWithinPartitions(*_CONVERSATION_KEYS, *turn_order)
    examples = sorted_turns.select(conv_id, "role", "text").mapInArrow(
        partial(_format_batches, template, loss_roles), schema
    )
    if long_convs is None:
        return examples

    n_tasks = get_parallelism(turns.sparkSession)
    turn_counts = aggregate_for_skew_join(
        long_convs, _CONVERSATION_KEYS, F.count("*").alias("total")
    )
    parts = (
        with_position(long_convs, turn_order, _CONVERSATION_KEYS)
        .join(
            turn_counts.withColumn(
                "width", F.greatest(F.ceil(F.col("total") / n_tasks), F.lit(part_turns))
            ),
            _CONVERSATION_KEYS,
        )
        .select(
            conv_id,
            "*",
            F.expr(
                "explode(sequence((position - 1) div width, (total - 1) div width)) AS part"
            ),
        )
        .repartitionById(
            n_tasks,
            F.pmod(F.hash("conv_id") + F.col("part"), F.lit(n_tasks)).cast("int"),
        )
        .sortWithinPartitions("conv_id", "part", "position")
        .selectExpr("conv_id", "part * width AS skipped", "total", "role", "text")
    )
    steps = repartition_for_workload(
        parts.mapInArrow(
            partial(_trace_parts, template), from_arrow_schema(_STEPS_SCHEMA)
        ),
        "conv_id",
    )
    long_examples = steps.sortWithinPartitions("conv_id", "n_turns").mapInArrow(
        partial(_assemble_examples, loss_roles), schema
    )
    return examples.union(long_examples)


def digest_examples(examples: DataFrame) -> DataFrame:
    """Compute validation checksums by parsing the text of ``examples`` rendered with the default template.

    Returns ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``. ``turns_sha256`` covers each
    turn's role and text, each followed by a newline. ``loss_sha256`` covers all unescaped text in the loss mask.
    """
    sorted_examples = examples.repartition("conv_id").sortWithinPartitions(
        "conv_id", "example"
    )
    return sorted_examples.mapInArrow(
        _digest_batches, from_arrow_schema(_DIGESTS_SCHEMA)
    )


def render_incrementally(
    template: Template, messages: Sequence[Message], loss_roles: Collection[str]
) -> Iterator[tuple[str, list[dict]]]:
    """Return an iterator of ``(text, spans)`` for each example generated from one conversation."""
    return map(
        itemgetter("text", "spans"),
        _build_examples(
            _trace_prefixes(template, messages, 0, len(messages)), loss_roles
        ),
    )


def _trace_prefixes(
    template: Template, messages: Sequence[Message], n_skipped: int, total_turns: int
) -> Iterator[dict]:
    """Yield a step per prefix of ``messages`` longer than ``n_skipped``. The full conversation has ``total_turns``."""
    previous = template(messages[:n_skipped]) if n_skipped else ""
    previous_end = (
        _locate_last_message_text(template, messages[:n_skipped], previous)[1]
        if n_skipped
        else 0
    )
    for n_turns in range(n_skipped + 1, len(messages) + 1):
        current = template(messages[:n_turns])
        text_start, text_end = _locate_last_message_text(
            template, messages[:n_turns], current
        )
        # The suffix after the last message text may change, e.g. when a closing token moves to the new end.
        start = min(_common_prefix_length(previous, current), text_start)
        rewrites_history = start < previous_end
        offsets = {
            "start": text_start if rewrites_history else start,
            "text_start": text_start,
            "text_end": text_end,
        }
        outputs = {
            "closed": previous if rewrites_history else None,
            "final": current if n_turns == total_turns else None,
        }
        yield {
            "n_turns": n_turns,
            "role": messages[n_turns - 1].role,
            **offsets,
            **outputs,
        }
        previous, previous_end = current, text_end


def _build_examples(
    steps: Iterable[dict], loss_roles: Collection[str]
) -> Iterator[dict]:
    """Build examples from the complete sequence of steps for one conversation."""
    example_index, spans = 0, []

    def make_example(formatted: str, rewrites_history: bool) -> dict:
        ends = [span["start"] for span in spans[1:]] + [len(formatted)]
        completed_spans = [{**span, "end": end} for span, end in zip(spans, ends)]
        return {
            "example": example_index,
            "text": formatted,
            "spans": completed_spans,
            "rewrites_history": rewrites_history,
        }

    for step in steps:
        if step["closed"] is not None:
            yield make_example(step["closed"], True)
            example_index, spans = example_index + 1, []
        span = {
            name: step[name] for name in ("role", "start", "text_start", "text_end")
        }
        spans.append({**span, "loss": step["role"] in loss_roles})
        if step["final"] is not None:
            yield make_example(step["final"], example_index > 0)


def _locate_last_message_text(
    template: Template, messages: Sequence[Message], rendered: str
) -> tuple[int, int]:
    """Return the start and end offsets of the last message's text in ``rendered``.

    Any prefix or suffix that is unchanged when the text is replaced with a placeholder is attributed to the template.
    """
    outputs = [
        rendered,
        *(
            template([*messages[:-1], messages[-1]._replace(text=placeholder)])
            for placeholder in "01"
        ),
    ]
    start = min(_common_prefix_length(rendered, other) for other in outputs[1:])
    suffix_length = len(commonprefix([output[start:][::-1] for output in outputs]))
    return start, len(rendered) - suffix_length


def _common_prefix_length(first: str, second: str) -> int:
    """Return the common prefix length. Uses binary search because the prefix usually covers most of a long string."""
    low, high = 0, min(len(first), len(second))
    while low < high:
        middle = (low + high + 1) // 2
        if first.startswith(second[low:middle], low):
            low = middle
        else:
            high = middle - 1
    return low


def _format_batches(
    template: Template, loss_roles: Collection[str], batches: Batches
) -> Batches:
    def generate_examples() -> Iterator[dict]:
        for conv_id, turns in _group_rows(batches, "conv_id"):
            messages = _to_messages(turns)
            for example in _build_examples(
                _trace_prefixes(template, messages, 0, len(messages)), loss_roles
            ):
                yield {"conv_id": conv_id, **example}

    return _to_record_batches(generate_examples(), _EXAMPLES_SCHEMA, "text")


def _trace_parts(template: Template, batches: Batches) -> Batches:
    steps = (
        {"conv_id": conv_id, **step}
        for (conv_id, n_skipped, total_turns), turns in _group_rows(
            batches, "conv_id", "skipped", "total"
        )
        for step in _trace_prefixes(
            template, _to_messages(turns), n_skipped, total_turns
        )
    )
    return _to_record_batches(steps, _STEPS_SCHEMA, "closed", "final")


def _assemble_examples(loss_roles: Collection[str], batches: Batches) -> Batches:
    conversations = _group_rows(batches, "conv_id")
    examples = (
        {"conv_id": conv_id, **example}
        for conv_id, steps in conversations
        for example in _build_examples(steps, loss_roles)
    )
    return _to_record_batches(examples, _EXAMPLES_SCHEMA, "text")


def _digest_batches(batches: Batches) -> Batches:
    return _to_record_batches(
        (
            _digest_conversation(*conversation)
            for conversation in _group_rows(batches, "conv_id")
        ),
        _DIGESTS_SCHEMA,
    )


def _digest_conversation(conv_id: int | None, examples: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for example in examples:
        formatted_chars += len(example["text"])
        for message in parse_chatml(example["text"]):
            n_turns += 1
            turns_hash.update(f"{message.role}\n{message.text}\n".encode())
        for span in filter(itemgetter("loss"), example["spans"]):
            loss_text = unescape(example["text"][span["text_start"] : span["text_end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGESTS_SCHEMA.names, values))


def _group_rows(batches: Batches, *keys: str) -> Iterator[tuple]:
    return groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter(*keys)
    )


def _to_messages(turns: Iterable[dict]) -> list[Message]:
    return [Message(turn["role"], turn["text"]) for turn in turns]


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, *text_columns: str
) -> Batches:
    for batch_rows in batch_by_size(
        rows,
        _OUTPUT_BATCH_CHARS,
        lambda row: 256 + sum(len(row[name] or "") for name in text_columns),
    ):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
