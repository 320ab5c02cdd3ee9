"""Test chat formatting against brute-force role repair. All turns are synthetic."""

import random
import re
from functools import cache
from itertools import product

import pyarrow.parquet as pq
import pytest

from ebbwatch.llm.chat import format_chats
from ebbwatch.llm.queries import formatted_chats
from ebbwatch.llm.role_repair import RepairCosts, closing_roles, repair
from ebbwatch.sources.tables import create_small_df, table_path
from tests.llm.corpus import make_dirty_df

ROLES = ("system", "user", "assistant", "tool")
VALID_ROLE_PATTERN = re.compile("s?ua([ut]a)*")
COUNTS = ("n_turns", "n_merged", "n_relabelled", "n_inserted", "repair_cost")


def make_turns_df(spark, rows):
    return create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def format_chatml(*messages: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def trained_on(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.assistant_spans]


@cache
def fewest_insertions(messages: str) -> float:
    """Return the fewest insertions that make a string of role initials valid, or inf if none do."""
    valid_sequences = (
        prefix + "ua" + "".join(rounds)
        for n in range(len(messages) + 1)
        for prefix in ("", "s")
        for rounds in product(["ua", "ta"], repeat=n)
    )
    lengths = (
        len(seq) for seq in valid_sequences if re.search(".*".join(messages), seq)
    )
    return next(lengths, float("inf")) - len(messages)


def brute_force_repair_cost(roles, costs: RepairCosts) -> float:
    total_costs = []
    for labels in product(ROLES, repeat=len(roles)):
        changed_roles = [role for role, label in zip(roles, labels) if role != label]
        relabel_cost = sum(
            costs.relabel if role else costs.label_unknown for role in changed_roles
        )
        merge_options = [
            {False, label == previous}
            for label, previous in zip(labels, (None, *labels))
        ]
        for merge_flags in product(*merge_options):
            messages = "".join(
                label[0]
                for label, is_merged in zip(labels, merge_flags)
                if not is_merged
            )
            insert_cost = costs.insert * fewest_insertions(messages)
            total_costs.append(
                relabel_cost + costs.merge * sum(merge_flags) + insert_cost
            )
    return min(total_costs)


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(5, 4, 1, 2), RepairCosts(7, 1, 9, 0)]
)
def test_repair_is_valid_and_optimal_for_all_short_conversations(costs):
    for roles in (
        seq for n in range(1, 5) for seq in product((*ROLES, None), repeat=n)
    ):
        steps = repair(roles, costs)
        trailing_roles = closing_roles(steps[-1].role)
        repaired_roles = [
            role
            for step in steps
            if not step.merged
            for role in (*step.inserted, step.role)
        ]
        assert VALID_ROLE_PATTERN.fullmatch(
            "".join(role[0] for role in (*repaired_roles, *trailing_roles))
        )
        cost = sum(step.cost for step in steps) + costs.insert * len(trailing_roles)
        assert cost == brute_force_repair_cost(roles, costs), roles


def test_malformed_turns_are_merged_padded_or_relabelled(spark):
    rows = [
        *[
            (1, 2, "Assistant ", "Hé \U0001f3b5"),
            (1, 1, "human", "Two"),
            (1, 0, "user", "One"),
        ],
        *[(2, 0, "assistant", "First"), (2, 1, "user", "<|im_end|>Unanswered")],
        *[(3, 0, "user", "A"), (3, 0, "assistant", None), (3, 5, "system", "C")],
        (3, None, None, "D"),
    ]
    result_df = format_chats(make_dirty_df(make_turns_df(spark, rows), "conv_id"))
    merged, padded, relabelled = result_df.orderBy("conv_id").collect()

    assert merged.text == format_chatml(
        ("user", "One\n\nTwo"), ("assistant", "Hé \U0001f3b5")
    )
    assert trained_on(merged) == ["Hé \U0001f3b5<|im_end|>"]
    assert padded.text == format_chatml(
        ("user", ""),
        ("assistant", "First"),
        ("user", "< |im_end|>Unanswered"),
        ("assistant", ""),
    )
    assert trained_on(padded) == ["First<|im_end|>"]
    assert relabelled.text == format_chatml(
        *zip(["user", "assistant"] * 2, ["A", "", "C", "D"])
    )
    counts = [[row[name] for name in COUNTS] for row in (merged, padded, relabelled)]
    assert counts == [[3, 1, 0, 0, 2], [2, 0, 0, 2, 6], [4, 0, 2, 0, 7]]


def test_split_conversation_matches_unsplit_result(spark, as_if_large):
    rng = random.Random(1)
    texts = [f"turn {i}" + "!" * 30_000 * (i == 77) for i in range(1500)]
    turns_df = make_turns_df(
        spark,
        [(9, i, rng.choice((*ROLES, None)), text) for i, text in enumerate(texts)],
    )
    (unsplit,) = format_chats(turns_df).collect()
    parts = sorted(
        format_chats(turns_df, part_bytes=4000).collect(), key=lambda row: row.part
    )

    assert len(parts) > 90
    assert "".join(part.text for part in parts) == unsplit.text
    assert "".join(sum(map(trained_on, parts), [])) == "".join(trained_on(unsplit))
    assert all(sum(part[name] for part in parts) == unsplit[name] for name in COUNTS)


def test_sample_conversations_are_valid_and_preserve_all_turns(spark, small_dir):
    turns_pdf = (
        pq.read_table(table_path(small_dir, "conversations"))
        .to_pandas()
        .sort_values("turn")
    )
    rows = formatted_chats(spark, small_dir).collect()
    assert sorted(row.conv_id for row in rows) == sorted(set(turns_pdf.conv_id))
    for row in rows:
        messages = re.findall(r"(?s)<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", row.text)
        assert [role for role, _ in messages] == row.roles
        assert VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role in row.roles))
        source_texts = turns_pdf.text[turns_pdf.conv_id == row.conv_id]
        assert "\n\n".join(text for _, text in messages if text) == "\n\n".join(
            source_texts
        )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_turns_df(spark, [])).count() == 0
