import datetime as dt

from pyspark.sql import functions as F

from shoplytics.functions.dates import parse_wallclock
from shoplytics.functions.json import as_integer, as_number, as_text, json_valid, object_fields, strict_json


def test_strict_json_validity(spark):
    # Made-up JSON texts covering valid values and the usual defects.
    cases = [('{"a": 1}', True), ("{'a': 1}", False), ('{"a": 1} x', False), ('{"a": 1', False),
             ("", False), ("null", True), ("[]", True), ("3", True), ("NaN", False),
             ('  {"a": 1}  ', True), ('{"a": 1, "a": 2}', True), ('"s"', True), ('{"a":1}]', False),
             (None, None)]
    df = spark.createDataFrame(cases, "j string, ok boolean")
    got = df.select("ok", json_valid("j").alias("v")).collect()
    assert [r.v for r in got] == [r.ok for r in got]


def test_typed_fields(spark):
    # Made-up documents: wrong JSON types give null.
    df = spark.createDataFrame([('{"n": 5, "s": "x", "f": 1.5}',), ('{"n": "5", "s": 3, "f": "1.5"}',),
                                ("[1]",)], "j string")
    obj = object_fields(strict_json("j"), ["n", "s", "f"])
    rows = df.select(as_integer(obj["n"]).alias("n"), as_text(obj["s"]).alias("s"),
                     as_number(obj["f"]).alias("f")).collect()
    assert [tuple(r) for r in rows] == [(5, "x", 1.5), (None, None, None), (None, None, None)]


def test_wallclock_dates(spark):
    cases = ["2023-05-07 07:49:31", "2023-05-07", "2023-05-07T07:49:31", "2023-05-07T07:49:31+08:00",
             "2023-05-07 07:49:31.000", "2023/05/07", "not-a-date", "", "0000-00-00", "unknown",
             "2023-13-45", "2023-02-29", "2024-02-29T23:59:59.123456Z", "2023-05-07 24:00:00", None]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r.ts for r in df.select(parse_wallclock("t").alias("ts")).collect()]
    d = dt.datetime
    assert got == [d(2023, 5, 7, 7, 49, 31), d(2023, 5, 7), d(2023, 5, 7, 7, 49, 31), d(2023, 5, 7, 7, 49, 31),
                   d(2023, 5, 7, 7, 49, 31), d(2023, 5, 7), None, None, None, None, None, None,
                   d(2024, 2, 29, 23, 59, 59, 123456), None, None]


def _python_valid(text):
    import json

    def reject(_):
        raise ValueError("not JSON")
    try:
        json.loads(text, parse_constant=reject)
        return True
    except ValueError:
        return False


def test_strict_json_matches_python_parser(spark):
    import json
    import random
    rnd = random.Random(11)
    docs = []
    for i in range(300):
        # Made-up purchase-like documents and damaged variants of them.
        doc = {"order_no": f"PO{i}", "avg_price": rnd.choice([1, 2.5, None, "x"]),
               "items": [{"id": rnd.randint(1, 9)} for _ in range(rnd.randint(0, 3))],
               "notes": rnd.choice(["", "a\"b", "中文", "\\n"])}
        text = json.dumps(doc, ensure_ascii=rnd.random() < 0.5)
        kind = rnd.randrange(6)
        if kind == 1:
            text = text[:-1]
        elif kind == 2:
            text = text.replace('"', "'")
        elif kind == 3:
            text = text + " x"
        elif kind == 4:
            text = "  " + text + "\n"
        elif kind == 5:
            text = rnd.choice(["", "null", "[]", "3", "NaN", "[1,]", "{}", '"s"', "tru"])
        docs.append((text,))
    df = spark.createDataFrame(docs, "j string")
    got = [r.v for r in df.select(json_valid("j").alias("v")).collect()]
    assert got == [_python_valid(t) for (t,) in docs]
