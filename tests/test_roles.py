import pytest
from pyspark.sql.types import StructType

from mailscope.operators.roles import (
    MissingRoleError,
    as_emails,
    canonical_columns,
    find_roles,
)


@pytest.mark.parametrize(
    "schema, text, label",
    [
        ("text string, label long", "text", "label"),
        ("v1 string, v2 string", "v2", "v1"),
        ("` Category ` string, Message string", "Message", " Category "),
        ("email string, body string, class string, spam int", "body", "spam"),
        ("note string, urgent boolean, flag double", "note", "flag"),
        ("id long, `Email Text` string, `Email Type` string", "Email Text", "id"),
        ("category string, msg string", "msg", "category"),
        ("text long, score double", "text", "score"),
    ],
)
def test_infers_text_and_label_columns(spark, schema, text, label):
    assert find_roles(StructType.fromDDL(schema)) == (text, label)


@pytest.mark.parametrize(
    "schema, role", [("a long, b double", "text"), ("a string, b boolean", "label")]
)
def test_missing_role_error_lists_available_columns(spark, schema, role):
    with pytest.raises(MissingRoleError, match=rf"No {role} column among \['a', 'b'\]"):
        find_roles(StructType.fromDDL(schema))


def test_find_roles_skips_key_column_and_accepts_overrides(spark):
    schema = StructType.fromDDL("id long, body string, note string, flag int")
    assert find_roles(schema, key="id") == ("body", "flag")
    assert find_roles(schema, text="note", label="body") == ("note", "body")
    with pytest.raises(MissingRoleError):
        find_roles(schema, text="absent")


def test_conflicting_columns_are_renamed_and_keep_their_values(spark):
    df = spark.createDataFrame(
        [("a", "b", "c", "d", 1, 2)],
        ["Text", "text_orig", "body", "a.b", "label", "spam"],
    )
    renamed_df = canonical_columns(df, find_roles(df.schema))
    assert renamed_df.first().asDict() == {
        "Text_orig_orig": "a",
        "text_orig": "b",
        "text": "c",
        "a.b": "d",
        "label_orig": 1,
        "label": 2,
    }


def test_as_emails_converts_table_to_email_schema(spark):
    df = spark.createDataFrame([("7", "ham", "Hi")], ["msg. no", "v1", "v2"])
    assert as_emails(df, key="msg. no").first().asDict() == {
        "row_id": 7,
        "text": "Hi",
        "label": "ham",
    }
