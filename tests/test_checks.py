"""CSV loading by header name, rules on whole columns, and check functions of the caller's own."""

import pytest

from larder.operators import quality as q
from larder.plans import quality
from larder.sources.raw import read_csv, read_raw
from tests import fixtures

HEADED = 'note,aisle_id,aisle\n,7,"plain, with comma"\n,12a,wrong id\nx,,no id\n,9,"two\nlines ""quoted"" "\n'


def test_columns_follow_the_header_and_unreadable_rows_are_reported(spark, tmp_path):
    (tmp_path / "aisles.csv").write_text(HEADED)
    rows = read_csv(spark, str(tmp_path / "aisles.csv"), "aisle_id BIGINT, aisle STRING", unreadable="bad").cache()
    good = [(r.aisle_id, r.aisle) for r in rows.where("bad is null").collect()]
    assert good == [(7, "plain, with comma"), (None, "no id"), (9, 'two\nlines "quoted" ')]
    assert [r.bad.strip() for r in rows.where("bad is not null").collect()] == [",12a,wrong id"]
    with pytest.raises(ValueError, match="department"):
        read_csv(spark, str(tmp_path / "aisles.csv"), "department STRING")


def test_rules_on_columns_are_told_apart_from_rules_on_rows(spark):
    rows = spark.createDataFrame([(1, 2), (1, None), (3, 40)], "id INT, x INT")
    texts = {"low": "avg(x) < 30", "once": "count(DISTINCT id) = count(*)", "present": "x is not null", "none": "max(x) > null", "bad": "avg(y) < 1"}
    rules = q.rules_table(spark, [(name, text, "t") for name, text in texts.items()])
    found = q.rules_from(q.collect_rules(rules), "t", rows, levels=("row", "column"))
    got = {r.rule: (r.level, r.failed, r.passed) for r in q.rule_report(rows, found, "t").collect()}
    assert got == {"low": ("column", None, True), "once": ("column", None, False), "present": ("row", 1, False), "none": ("column", None, False)}


def test_rules_call_any_function_of_the_caller(spark, tmp_path):
    folder = fixtures.write_folder(spark, str(tmp_path))
    # Made-up checks: one on accented letters and NULL, one on two columns.
    checks = {
        "accented": lambda names: names.map(lambda t: t is not None and any(ord(c) > 127 for c in t)).astype(bool),
        "same_number": lambda a, b: a == b,
    }
    rules = q.rules_table(spark, [
        ("accents", "accented(concat(product_name, if(product_id = 1, 'é', '')))", "product_validity_check"),
        ("placed", "same_number(aisle_id, department_id)", "product_validity_check"),
    ])
    got = {r.product_id: r.failed_rules for r in quality.product_rule_flags(spark, folder, rules, checks).collect()}
    assert got == {1: [], 2: ["accents"], 3: ["accents", "product_has_name"]}
