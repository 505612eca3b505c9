"""The malformed and edge-case lines in this file are synthetic test data."""

import json
import random

from pyspark.sql.functions import array, concat_ws

from tallyhouse.functions.json_lines import JsonMember, parse_json_members
from tests.rows import create_df, values


def read(spark, lines, column) -> dict:
    df = parse_json_members(
        create_df(spark, "line string", [(line,) for line in lines]), "line"
    )
    return dict(values(df.withColumn("result", column), "line", "result"))


def is_one_object(line: str) -> bool:
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


def test_decodes_strings_and_preserves_raw_text_of_other_values(spark):
    expected = {
        r'{"a": " é\n\"\\A😀"}': ' é\n"\\A😀',
        '{"a": ""}': "",
        '{"a": "null"}': "null",
        '{"a": null}': None,
        '{"A": 1}': None,
        "{}": None,
        '{"a": 2.50}': "2.50",
        ' { "x" : "}," , "a" : -1E+3 } ': "-1E+3",
        '{"a": 123456789012345678901234567890.10}': "123456789012345678901234567890.10",
        '{"a": true}': "true",
        '{"x": {"a": 1}, "a": {"b": [1.0, "]"] }}': '{"b": [1.0, "]"] }',
        '{"a": 1, "a": "last"}': "last",
        '{"a": "first", "a": null}': None,
        r'{"\u0061": 0.10}': "0.10",
        '{"x": '
        + "[" * 40
        + "]" * 40
        + ', "a": "after deep nesting"}': "after deep nesting",
        '{"x": "' + r"\n" * 50_000 + '", "a": 1.10}': "1.10",
    }
    assert read(spark, expected, JsonMember("a").text()) == expected


def test_rejects_lines_that_are_not_a_single_json_object(spark):
    lines = [
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1},{"a": 1}',
        '[{"a": 1}]',
        "{'a': 1}",
    ]
    lines += [
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": 1}]}',
        '"a"',
        "{a: 1}",
    ]
    assert read(spark, lines, JsonMember("a").text()) == dict.fromkeys(lines)


def test_validation_matches_strict_parser_on_fuzzed_lines(spark):
    valid_line = '{"a": "x", "b": [1, {"c": "\\"}"}], "d": -0.5e3, "e": null, "f": {}}'
    rng = random.Random(2)
    lines = {valid_line[:end] for end in range(1, len(valid_line) + 1)}
    for _ in range(1500):
        position = rng.randrange(len(valid_line))
        inserted = rng.choice(["", *'{}[]",:\\ 0e'])
        lines.add(
            valid_line[:position] + inserted + valid_line[position + rng.randrange(4) :]
        )
    df = parse_json_members(
        create_df(spark, "line string", [(line,) for line in lines]), "line"
    )
    assert values(df.filter("keys IS NOT NULL"), "line") == sorted(
        filter(is_one_object, lines)
    )


def test_integer_accepts_only_int64_literals(spark):
    expected = {
        "-7": -7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        '"7"': None,
        "7.0": None,
    }
    lines = {f'{{"a": {text}}}': number for text, number in expected.items()}
    assert read(spark, lines, JsonMember("a").integer()) == lines


def test_infers_json_type_from_raw_text(spark):
    expected = {'"1"': "string", '"null"': "string", "-1": "number", "false": "boolean"}
    expected |= {"{}": "object", "[]": "array", "null": "null"}
    lines = {f'{{"a": {text}}}': json_type for text, json_type in expected.items()}
    assert read(spark, lines, JsonMember("a").json_type()) == lines


def test_deeply_nested_value_does_not_affect_other_members(spark):
    nested = '[ {"é,": ' * 100 + '"]}", "n": 1.50' + "}]" * 100
    line = f' {{"deep" : {nested} , "seq": 7, "amount": 2.50, "id": "12345", "last": {{ }} }} '
    members = [JsonMember(name) for name in ("deep", "seq", "amount", "id", "last")]
    typed_values = array(*(concat_ws(" ", m.json_type(), m.text()) for m in members))
    assert read(spark, [line], typed_values)[line] == [
        f"array {nested}",
        *("number 7", "number 2.50", "string 12345", "object { }"),
    ]
    assert read(spark, [line], JsonMember("seq").integer()) == {line: 7}
