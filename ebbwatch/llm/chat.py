"""Render conversations as training text after a minimum-cost repair of their role sequences.

Oversized conversations are split into parts that are processed by separate tasks. The repair is
still globally optimal: each part computes a small matrix of transition costs between automaton
states, and chaining those matrices determines the state at each part boundary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.llm import role_repair
from ebbwatch.llm.role_repair import ASSISTANT, START, SYSTEM, TOOL, USER, RepairCosts
from ebbwatch.llm.workers import prepare_workers
from ebbwatch.operators.ordering import add_running_totals
from ebbwatch.operators.skew import Lookup, join_lookup
from ebbwatch.sources.workspace import spill

PART_BYTES = 1 << 20

# Aliases that chat datasets use for each role.
ROLE_NAMES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human"),
    ASSISTANT: ("assistant", "bot", "gpt", "model"),
    TOOL: ("tool", "function"),
}

# Estimated bytes per turn on top of its text. Also bounds the number of turns per part.
_TURN_OVERHEAD = 256
_RESULT_SCHEMA = (
    "conv_id long, part long, text string, roles array<string>, "
    "assistant_spans array<struct<start: long, end: long>>, "
    "n_turns long, n_merged long, n_relabelled long, n_inserted long, repair_cost long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message format, ChatML by default. Merged turns are joined with `separator`."""

    start_marker: str = "<|im_start|>"
    end_marker: str = "<|im_end|>"
    separator: str = "\n\n"

    def escape(self, content: str) -> str:
        """Insert a space into any markers in `content` to prevent message injection."""
        for marker in self.start_marker, self.end_marker:
            content = content.replace(marker, f"{marker[0]} {marker[1:]}")
        return content


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Repair and render turns (`conv_id`, `turn`, `role`, `text`), one row per conversation.

    A conversation larger than `part_bytes` is split across rows; concatenate their texts in `part`
    order to reconstruct it. Each row has the `text`, the `roles` of its messages, the
    `assistant_spans` to train on (zero-based character offsets, including the end marker and
    excluding inserted messages), and repair metrics.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows and rows with a
    null `conv_id` are dropped. Null text is treated as empty. A role that is null or not in
    `ROLE_NAMES` after trimming and lowercasing is treated as unknown and assigned the best fit.
    """
    prepare_workers(turns.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rendered = [
                _render_part(part, template, costs) for part in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rendered, schema)

    turns = _sortable_turns(turns)
    sizes = turns.groupBy("conv_id").agg(F.sum("size").alias("long_size"))
    oversized_lookup = Lookup.compute(sizes.where(F.col("long_size") > part_bytes))
    turns = join_lookup(turns, oversized_lookup, ["conv_id"], "left", spread_by="turn")
    unsplit_chats = (
        turns.where("long_size IS NULL")
        .groupBy("conv_id")
        .agg(
            _collect_sorted_turns(),
            F.lit(0).alias("part"),
            F.lit(True).alias("is_last"),
        )
    )
    parts = spill(
        _split_into_parts(turns.where("long_size IS NOT NULL"), part_bytes),
        "chat-parts",
    )
    split_chats = parts.join(
        _compute_boundary_states(parts, costs), ["conv_id", "part"]
    )
    return unsplit_chats.unionByName(split_chats, allowMissingColumns=True).mapInArrow(
        render_batches, _RESULT_SCHEMA
    )


def _sortable_turns(turns: DataFrame) -> DataFrame:
    """Return `conv_id`, `size` and a `turn` struct that sorts in conversation order."""
    role_name = F.lower(F.trim("role"))
    role = F.coalesce(
        *(
            F.when(role_name.isin(*aliases), role)
            for role, aliases in ROLE_NAMES.items()
        )
    )
    rank = F.coalesce(
        F.array_position(F.lit(list(ROLE_NAMES)), role), F.lit(len(ROLE_NAMES) + 1)
    )
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").alias("number"),
        rank.alias("rank"),
        role.alias("role"),
        text.alias("text"),
    )
    size = F.octet_length(text) + _TURN_OVERHEAD
    valid_turns = turns.where("conv_id IS NOT NULL")
    return valid_turns.select(
        F.col("conv_id").cast("long"), size.alias("size"), turn.alias("turn")
    )


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_set("turn")).alias("turns")


def _split_into_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Split conversations by size into rows of `conv_id`, `part`, `turns` and `is_last`."""
    distinct_turns = turns.select("conv_id", "size", "turn").distinct()
    return (
        add_running_totals(distinct_turns, ["conv_id"], ["turn"], ["size"])
        .groupBy("conv_id", F.expr(f"(size_running - size) div {part_bytes} AS part"))
        .agg(
            _collect_sorted_turns(),
            F.expr("bool_or(size_running = size_total) AS is_last"),
        )
    )


def _compute_boundary_states(parts: DataFrame, costs: RepairCosts) -> DataFrame:
    """Compute each part's start (`entry`) and end (`leave`) states in the minimum-cost repair."""
    key_cols = ["conv_id", "part"]

    def compute_cost_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrices = [
                role_repair.compute_transition_costs(roles.as_py(), costs)
                for roles in batch["roles"]
            ]
            yield batch.select(key_cols).append_column("transfer", pa.array(matrices))

    def resolve_states(conversation: pa.Table) -> pa.Table:
        conversation = conversation.sort_by("part")
        states = pa.array(
            role_repair.find_boundary_states(
                conversation["transfer"].to_pylist(), costs
            )
        )
        boundaries = conversation.select(key_cols).append_column("entry", states[:-1])
        return boundaries.append_column("leave", states[1:])

    return (
        parts.selectExpr(*key_cols, "turns.role AS roles")
        .mapInArrow(
            compute_cost_matrices,
            "conv_id long, part long, transfer array<array<double>>",
        )
        .groupBy("conv_id")
        .applyInArrow(
            resolve_states, "conv_id long, part long, entry string, leave string"
        )
    )


def _render_part(part: dict, template: ChatTemplate, costs: RepairCosts) -> dict:
    entry_state = part["entry"] or START
    roles = tuple(turn["role"] for turn in part["turns"])
    steps = role_repair.repair(roles, costs, entry_state, part["leave"])
    closing_roles = role_repair.closing_roles(steps[-1].role) if part["is_last"] else ()

    transcript = _TranscriptBuilder(template, entry_state)
    for step, turn in zip(steps, part["turns"]):
        for role in step.inserted:
            transcript.begin(role, is_real=False)
        if not step.merged:
            transcript.begin(step.role, is_real=True)
        transcript.say(template.separator * step.merged + template.escape(turn["text"]))
    for role in closing_roles:
        transcript.begin(role, is_real=False)
    if part["is_last"]:
        transcript.end()

    return {
        "conv_id": part["conv_id"],
        "part": part["part"],
        "text": "".join(transcript.pieces),
        "roles": transcript.roles,
        "assistant_spans": transcript.spans,
        "n_turns": len(steps),
        "n_merged": sum(step.merged for step in steps),
        "n_relabelled": sum(step.role != role for step, role in zip(steps, roles)),
        "n_inserted": sum(len(step.inserted) for step in steps) + len(closing_roles),
        "repair_cost": sum(step.cost for step in steps)
        + costs.insert * len(closing_roles),
    }


class _TranscriptBuilder:
    """Builds the text and training spans of one part, which may start or end mid-message."""

    def __init__(self, template: ChatTemplate, state: str):
        self.pieces: list[str] = []
        self.roles: list[str] = []
        self.spans: list[dict[str, int]] = []
        self._template, self._length = template, 0
        self._in_message = state != START
        self._is_trained = state == ASSISTANT

    def begin(self, role: str, is_real: bool) -> None:
        self.end()
        self.roles.append(role)
        self.say(f"{self._template.start_marker}{role}\n")
        self._in_message, self._is_trained = True, is_real and role == ASSISTANT

    def end(self) -> None:
        if self._in_message:
            self.say(self._template.end_marker)
            self._in_message = self._is_trained = False
            self.say("\n")

    def say(self, text: str) -> None:
        start, self._length = self._length, self._length + len(text)
        self.pieces.append(text)
        if self._is_trained and self.spans and self.spans[-1]["end"] == start:
            self.spans[-1]["end"] = self._length
        elif self._is_trained and text:
            self.spans.append({"start": start, "end": self._length})
