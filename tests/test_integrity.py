"""Tests for declaring integrity rules, validating them, and enforcing them on load. Malformed values are synthetic."""

import json
from decimal import Decimal

import pytest

from keyloom.integrity.checks import (
    profile_cardinality,
    count_violations,
    find_orphan_rows,
    find_duplicate_keys,
)
from keyloom.integrity.cycles import enforce_foreign_keys
from keyloom.integrity.loading import (
    create_table,
    insert_rows,
    summarize_load,
    reload_tables,
)
from keyloom.integrity.rules import (
    Check,
    DataModel,
    ForeignKey,
    NotNull,
    PrimaryKey,
    Table,
    Unique,
)
from tests.comparing import as_dict, as_multiset, values

TEAM = Table(
    "team",
    "id int, lead int",
    [PrimaryKey("pk", "id"), ForeignKey("fk_lead", {"lead": "id"}, "member")],
)
MEMBER = Table(
    "member",
    "id int, team int, fee decimal(3,1)",
    [
        PrimaryKey("pk", "id"),
        ForeignKey("fk_team", {"team": "id"}, "team"),
        Check("ck_fee", "fee >= 0"),
    ],
)
CLUB_MODEL = DataModel(TEAM, MEMBER)
ACYCLIC_CLUB_MODEL = CLUB_MODEL.disable_rule("team", "fk_lead")


def test_altering_rules_by_name_does_not_mutate_original_model():
    def get_enabled_rule_names(model):
        return [rule.name for rule in model["team"].enabled_rules()]

    assert get_enabled_rule_names(ACYCLIC_CLUB_MODEL) == ["pk"]
    assert (
        get_enabled_rule_names(ACYCLIC_CLUB_MODEL.enable_rule("team", "fk_lead"))
        == get_enabled_rule_names(CLUB_MODEL)
        == ["pk", "fk_lead"]
    )
    assert get_enabled_rule_names(
        CLUB_MODEL.drop_rule("team", "pk").add_rule("team", NotNull("nn", "lead"))
    ) == ["fk_lead", "nn"]
    with pytest.raises(KeyError, match="no rule"):
        CLUB_MODEL.disable_rule("team", "ck_fee")
    with pytest.raises(ValueError, match="twice"):
        CLUB_MODEL.add_rule("team", NotNull("pk", "lead"))


def test_load_order_requires_acyclic_foreign_keys():
    assert [table.name for table in ACYCLIC_CLUB_MODEL.parents_first()] == [
        "team",
        "member",
    ]
    assert [
        table.name
        for table in CLUB_MODEL.disable_rule("member", "fk_team").parents_first()
    ] == ["member", "team"]
    with pytest.raises(ValueError, match="break the cycle"):
        CLUB_MODEL.parents_first()


def test_violations_are_counted_per_enabled_rule(frame):
    tables = {
        "team": frame(TEAM.columns, [(1, 1), (1, 8), (None, None), (None, 8)]),
        "member": frame("id int, team int, fee int", [(1, 1, -1), (2, None, None)]),
    }
    counts_df = count_violations(CLUB_MODEL.disable_rule("member", "pk"), tables)
    expected = [
        ("team", "pk", 4),
        ("team", "fk_lead", 2),
        ("member", "fk_team", 0),
        ("member", "ck_fee", 1),
    ]
    assert as_multiset(counts_df) == dict.fromkeys(expected, 1)


def test_composite_key_null_handling(frame):
    df = frame(
        "a int, b int",
        [(1, 2), (2, 1), (1, None), (1, None), (None, None), (None, None)],
    )
    assert as_multiset(find_duplicate_keys(df, ["a", "b"])) == {(1, None, 2): 1}
    assert as_multiset(
        find_orphan_rows(df, frame("y int, x int", [(2, 1)]), {"a": "x", "b": "y"})
    ) == {(2, 1): 1}


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(1, None), (None, 1)], (0, 0, 0, "1:1")),
        ([(1, 1), (1, 1), (2, 2)], (2, 1, 1, "1:1")),
        ([(1, 1), (1, 2)], (2, 2, 1, "1:N")),
        ([(1, 1), (2, 1)], (2, 1, 2, "N:1")),
        ([(1, 1), (1, 2), (2, 1), (3, 1)], (4, 2, 3, "N:N")),
    ],
)
def test_cardinality(frame, pairs, expected):
    assert as_multiset(profile_cardinality(frame("a int, b int", pairs), "a", "b")) == {
        expected: 1
    }


def test_rejected_rows_record_first_violated_rule(frame, warehouse):
    members = [
        ("1", 1, "-1"),
        ("1", 1, "2.25"),
        ("1", 1, "2.25"),
        ("2", None, None),
        (None, 9, "1"),
        ("3", 9, "-1"),
        ("4", 1, "100"),
    ]
    inputs = {
        "team": frame("id int", [1]),
        "member": frame("ID string, team int, fee string", members),
    }
    with warehouse.transaction() as transaction:
        reload_tables(transaction, ACYCLIC_CLUB_MODEL, inputs)

    assert warehouse.read("member").dtypes == [
        ("id", "int"),
        ("team", "int"),
        ("fee", "decimal(3,1)"),
    ]
    assert as_dict(warehouse.read("member")) == {
        1: (1, Decimal("2.3")),
        2: (None, None),
    }
    rejected_df = warehouse.read("member_rejected")
    expected = [(1, "ck_fee"), (1, "pk"), (None, "pk"), (3, "fk_team"), (4, "type_fee")]
    assert as_multiset(rejected_df.select("id", "broken_rule")) == dict.fromkeys(
        expected, 1
    )
    assert json.loads(rejected_df.filter("id = 4").first().raw_values)["fee"] == "100"
    assert as_dict(summarize_load(warehouse.version(), CLUB_MODEL)) == {
        "team": (1, 1, 0),
        "member": (7, 2, 5),
    }


def test_inserts_by_name_and_by_position_reject_existing_keys(frame, warehouse):
    table = Table(
        "t",
        "id bigint, code string, note string",
        [PrimaryKey("pk", "id"), Unique("uq", "code")],
    )
    with warehouse.transaction() as transaction:
        create_table(
            transaction, table, frame("id int, code string", [(1, "7"), (1, None)])
        )
        by_name_df = insert_rows(
            transaction,
            table,
            frame("CODE int, id string", [(8, "1"), (7, "2"), (None, "3")]),
        )
        positional_input_df = frame(
            "x int, y int, z string",
            [(4, None, "b"), (4, 9, "a"), (5, None, None), (6, None, None)],
        )
        by_position_df = insert_rows(
            transaction, table, positional_input_df, by_name=False, prefer=["note"]
        )
        with pytest.raises(ValueError, match="no column x"):
            insert_rows(transaction, table, positional_input_df)
        with pytest.raises(ValueError, match="expected 3 columns"):
            insert_rows(
                transaction, table, positional_input_df.drop("z"), by_name=False
            )

    assert as_dict(by_name_df) == {3: (None, None)}
    assert as_dict(by_position_df) == {4: ("9", "a"), 5: (None, None), 6: (None, None)}
    assert values(warehouse.read("t")) == [1, 1, 3, 4, 5, 6]
    assert as_dict(warehouse.read("t_rejected").select("id", "broken_rule")) == {
        1: "pk",
        2: "uq",
        4: "pk",
    }


def test_rejection_cascades_through_foreign_key_cycle_and_keeps_valid_cycles(
    frame, warehouse
):
    teams = [(1, 10), (2, 20), (3, 21), (4, None)]
    members = [(10, 1, 5), (20, 4, -5), (21, 2, 5), (30, 3, 5), (40, 4, 5)]
    inputs = {
        "team": frame(TEAM.columns, teams),
        "member": frame("id int, team int, fee int", members),
    }
    with warehouse.transaction() as transaction:
        reload_tables(transaction, ACYCLIC_CLUB_MODEL, inputs)
        enforce_foreign_keys(transaction, CLUB_MODEL)

    loaded = {table.name: warehouse.read(table.name) for table in CLUB_MODEL}
    assert values(loaded["team"]) == [1, 4] and values(loaded["member"]) == [10, 40]
    rejected_df = warehouse.read("member_rejected").select("id", "broken_rule")
    assert as_dict(rejected_df) == {20: "ck_fee", 21: "fk_team", 30: "fk_team"}
    assert count_violations(CLUB_MODEL, loaded).filter("violations > 0").isEmpty()


def test_parent_table_failure_aborts_entire_reload(frame, warehouse):
    inputs = {"team": frame("surprise int", [1]), "member": frame("id int", [1])}
    with pytest.raises(
        ValueError, match="surprise"
    ), warehouse.transaction() as transaction:
        reload_tables(transaction, ACYCLIC_CLUB_MODEL, inputs)
    assert warehouse.version().table_names() == []
