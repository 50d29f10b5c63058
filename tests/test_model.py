import pytest

from tableguard.concurrency import with_ancestors
from tableguard.model.rules import FillDefault, Range
from tableguard.model.spec import Field, TableSpec
from tableguard.model.tables import (
    AGENT_NUMBER,
    BANNED_NAME,
    CODE_NAME,
    FIELD_AGENT,
    LEADER_NUMBER,
    MODEL,
)
from tableguard.operators.checks import find_failing_rows
from tableguard.operators.validation import judge
from tests.support.compare import collect_as_map


@pytest.mark.parametrize(
    ("check", "schema", "passing", "failing"),
    [
        (
            FIELD_AGENT.checks_of(Range)[0],
            "salary int",
            [(12000,), (25000,), (None,)],
            [(11999,), (25001,)],
        ),
        (
            LEADER_NUMBER,
            "leader_no int",
            [(0,), (99,), (None,)],
            [(-1,), (13,), (100,)],
        ),
        (AGENT_NUMBER, "agent_no int", [(1,), (99,)], [(0,), (13,), (100,)]),
        (
            CODE_NAME,
            "code_name string",
            [("Q42",), (None,)],
            [("q42",), ("QQ2",), ("Q42\n",), ("Ö42",), ("",)],
        ),
        (
            BANNED_NAME,
            "first_name string, last_name string",
            [("Ysmer", "Brunnivex"), ("Ysmer", None), ("ysmer", "Kvoldrath")],
            [("Ysmer", "Kvoldrath")],
        ),
    ],
)
def test_check_boundaries(spark, check, schema, passing, failing):
    rows = [(index, *values) for index, values in enumerate(failing + passing)]
    failing_df = find_failing_rows(
        spark.createDataFrame(rows, f"row_id bigint, {schema}"), [check]
    )
    assert sorted(row.row_id for row in failing_df.collect()) == list(
        range(len(failing))
    )


def test_model_is_topologically_sorted_and_has_fourteen_foreign_keys():
    assert with_ancestors(MODEL) == list(MODEL)
    assert sum(len(spec.parents) for spec in MODEL) == 14


def test_invalid_specs_raise_value_error():
    with pytest.raises(ValueError, match="plain identifier"):
        Field("two words", "int")
    with pytest.raises(ValueError, match="undeclared"):
        TableSpec("t", (Field("a", "int"),), key=("b",))
    with pytest.raises(ValueError, match="must require"):
        TableSpec(
            "t", (Field("a", "int"), Field("b", "int")), key=("a",), unique=(("b",),)
        )


def test_validation_supports_custom_table_specs(spark):
    shelf_spec = TableSpec("shelf", (Field("shelf_no", "int"),), key=("shelf_no",))
    book_spec = TableSpec(
        "book",
        (Field("isbn", "string", width=3), Field("pages", "int"), *shelf_spec.fields),
        key=("isbn",),
        parents=(shelf_spec,),
        checks=(Range("pages", "pages", 1),),
        repairs=(FillDefault("pages", 100),),
    )
    input_rows = [
        (1, "a", 0, 1),
        (2, "a", None, 1),
        (3, "a", 5, None),
        (4, "long", 0, 9),
        (5, "b", 5, 1),
    ]
    validated_df = judge(
        spark.createDataFrame(input_rows * 2, book_spec.schema),
        book_spec,
        {"shelf": spark.createDataFrame([(1, 1)], shelf_spec.schema)},
        stored=spark.createDataFrame([(1, "b", 5, 1)], book_spec.schema),
        enforced=["pages"],
    )
    assert collect_as_map(validated_df, "row_id", "struct(pages, reasons)") == {
        1: (0, "check:pages"),
        2: (100, ""),
        3: (5, "duplicate:key"),
        4: (0, "limit:isbn,check:pages,orphan:shelf"),
        5: (5, "stored:key"),
    }
