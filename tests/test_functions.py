"""Golden cases of the scalar column functions.

The inputs are small hand-written rows; each case states the exact result,
including the rules where Spark's obvious call differs (trailing empty
fields, Java white space, lenient casts, the message rendering's own comma).
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from recordflow.functions import (
    decode_utf8,
    field_at,
    first_field,
    int_bytes,
    is_non_blank,
    lowercase,
    render_message,
    split_fields,
)
from recordflow.operators import facilities as fac
from recordflow.operators.outcomes import REASON
from recordflow.operators.records import decode_records, message_cells, payload_cells, rekey_messages, wrap_messages

SPLIT_CASES = [
    ("a,b", ["a", "b"]),
    ("a,b,,", ["a", "b"]),
    (",a", ["", "a"]),
    ("a,,b", ["a", "", "b"]),
    ("", [""]),
    (",,,", []),
    ("a,\n", ["a", "\n"]),
    ('"x,y",z', ['"x', 'y"', "z"]),
    (None, None),
]


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i INT, s {type_}")


def _by_index(df, col):
    return [r[col] for r in df.orderBy("i").collect()]


def test_split_fields_drops_trailing_empty_fields(spark):
    df = _one_col(spark, [c[0] for c in SPLIT_CASES])
    got = _by_index(df.select("i", split_fields("s").alias("f")), "f")
    assert got == [c[1] for c in SPLIT_CASES]


def test_split_fields_on_tab_and_regex_metacharacters(spark):
    df = _one_col(spark, ["a\tb\t\t", "a|b||", "x.y.."])
    got = [
        r["f"]
        for r in df.select("i", split_fields("s", "\t").alias("f")).orderBy("i").collect()
    ]
    assert got[0] == ["a", "b"]
    pipes = _by_index(df.select("i", split_fields("s", "|").alias("f")), "f")
    assert pipes[1] == ["a", "b"]
    dots = _by_index(df.select("i", split_fields("s", ".").alias("f")), "f")
    assert dots[2] == ["x", "y"]


def test_field_at_missing_field_is_null(spark):
    df = _one_col(spark, ["a,b,c", "a", ",,,"])
    got = _by_index(df.select("i", field_at(split_fields("s"), 2).alias("f")), "f")
    assert got == ["c", None, None]


TITLE_CASES = [
    ("City Hall,1", "city hall"),
    ("CITY HALL,2", "city hall"),
    (" Park ,3", " park "),
    (",4", None),
    (",,,", None),
    ("", None),
    ("\t,5", None),
    ('"A, B",8', '"a'),
    ("NoComma", "nocomma"),
    ("경상남도 CCTV,9", "경상남도 cctv"),
    ("　,10", None),
    (" ,11", " "),
    ("Trailing\r", "trailing"),
]


def test_titles_golden(spark):
    lines = spark.createDataFrame([(i, c[0]) for i, c in enumerate(TITLE_CASES)], "i INT, value STRING")
    got = sorted(r["title"] for r in fac.titles(lines).collect())
    want = sorted(c[1] for c in TITLE_CASES if c[1] is not None)
    assert got == want


def test_first_field_never_null(spark):
    df = _one_col(spark, ["a,b", ",b", "", None, "abc"])
    got = _by_index(df.select("i", first_field("s").alias("f")), "f")
    assert got == ["a", "", "", "", "abc"]


def test_non_blank_follows_java_white_space(spark):
    values = [None, "", " ", "\t", "　", " ", " ", " ", "\x1c", "x", " x "]
    df = _one_col(spark, values)
    got = _by_index(df.select("i", is_non_blank("s").alias("b")), "b")
    assert got == [False, False, False, False, False, True, True, False, False, True, True]


def test_lowercase_is_not_trimmed(spark):
    df = _one_col(spark, [" ABC ", "ÄÖÜ", "경상남도 CCTV", None])
    got = _by_index(df.select("i", lowercase("s").alias("l")), "l")
    assert got == [" abc ", "äöü", "경상남도 cctv", None]


LENIENT_CASES = [
    ("3", 3), (" 3 ", 3), ("+3", 3), ("3.7", 3), ("-3.7", -3), ("3.", 3), (".5", 0),
    ("1e3", None), ("1,000", None), ("", None), ("-", None), (None, None),
    ("2147483647", 2147483647), ("2147483648", None), ("-2147483648", -2147483648),
    ("\t42\n", 42), ("n/a", None), ("0x10", None), ("٣", None), ("00012", 12),
]


def _random_numeric_strings(n: int, seed: int = 7) -> list[str]:
    rng = random.Random(seed)
    alphabet = ["0", "1", "5", "9", ".", "-", "+", " ", "\t", "e", "x", ",", "　", "\x7f"]
    out = []
    for _ in range(n):
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))))
    out += ["99999999999", "-99999999999", "2147483647.9", "-2147483648.9", " .", ". ", "+.", "-.0"]
    return out


def test_decode_utf8_replaces_bad_bytes(spark):
    df = spark.createDataFrame(
        [(0, bytearray(b"a\xffb")), (1, None), (2, bytearray(b"")), (3, bytearray("경".encode()))],
        "i INT, s BINARY",
    )
    got = _by_index(df.select("i", decode_utf8("s").alias("d")), "d")
    assert got == ["a�b", None, "", "경"]


def test_render_message_prints_null(spark):
    df = spark.createDataFrame([(0, None, "r1,cf"), (1, "k", None), (2, " k ", "")], "i INT, a STRING, b STRING")
    got = _by_index(df.select("i", render_message("a", "b").alias("m")), "m")
    assert got == [
        "KafkaMessage(first=null, second=r1,cf)",
        "KafkaMessage(first=k, second=null)",
        "KafkaMessage(first= k , second=)",
    ]


def test_int_bytes_golden(spark):
    df = spark.createDataFrame([(0, 1), (1, 256), (2, 2147483647), (3, -1), (4, 4294967297)], "i INT, n BIGINT")
    got = [bytes(b).hex().upper() for b in _by_index(df.select("i", int_bytes("n").alias("b")), "b")]
    assert got == ["00000001", "00000100", "7FFFFFFF", "FFFFFFFF", "00000001"]
    wide = [bytes(b).hex().upper() for b in _by_index(df.select("i", int_bytes("n", 8).alias("b")), "b")]
    assert wide == ["0000000000000001", "0000000000000100", "000000007FFFFFFF", "FFFFFFFFFFFFFFFF",
                    "0000000100000001"]


# [key, payload, first after re-keying, cell value]; None marks a rejected record.
MESSAGE_CASES = [
    (None, "r1,cf,q,42", "r1", "q"),
    ("k", "r1,cf,q,42,extra", "r1", "q"),
    ("k", "r1,cf,q", "r1", "q)"),
    ("k", "r1,cf,", "r1", ")"),
    ("k", ",cf,,42", "", ""),
    ("a,b", "r1,cf,q,42", "r1", "cf"),
    ("a,b,c", "r1,cf,q,42", "r1", " second=r1"),
    ("k", "r1,cf", "r1", None),
    ("k", "", "", None),
    ("k", ",,,", None, None),
    ("k", None, None, None),
]


def _records(spark, pairs):
    rows = [
        (None if k is None else bytearray(k.encode()), None if v is None else bytearray(v.encode()),
         "t", 0, i)
        for i, (k, v) in enumerate(pairs)
    ]
    raw = spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT")
    return decode_records(raw.withColumn("timestamp", F.current_timestamp()))


def test_message_cells_golden(spark):
    decoded = _records(spark, [(c[0], c[1]) for c in MESSAGE_CASES])
    cells = message_cells(decoded, on_error="reject").orderBy("src_offset").collect()
    got = [None if r[REASON] else r["cell_value"] for r in cells]
    assert got == [c[3] for c in MESSAGE_CASES]
    reasons = [r[REASON] for r in cells]
    assert reasons[-1] == "null_payload" and reasons[-2] == "no_fields"
    assert reasons[-3] == "too_few_fields" and reasons[-4] == "too_few_fields"


def test_message_rekey_golden(spark):
    decoded = _records(spark, [(c[0], c[1]) for c in MESSAGE_CASES])
    msgs = wrap_messages(decoded)
    got = rekey_messages(msgs, on_error="reject").orderBy("src_offset").collect()
    assert [None if r[REASON] else r["first"] for r in got] == [c[2] for c in MESSAGE_CASES]
    assert got[0]["second"] == "KafkaMessage(first=null, second=r1,cf,q,42)"


def test_message_cells_fail_mode_raises(spark):
    decoded = _records(spark, [("k", "r1,cf,q,42"), ("k", None)])
    with pytest.raises(Exception, match="null_payload"):
        message_cells(decoded, on_error="fail").collect()


def test_payload_cells_golden(spark):
    decoded = _records(spark, [("k", "r1,cf,q,42"), ("k", "r1,cf,q"), ("k", "r1, cf ,Q,4,5"), ("k", None)])
    got = payload_cells(decoded, declared_families=["cf"], on_error="reject").orderBy("src_offset").collect()
    assert (got[0]["row_key"], got[0]["family"], got[0]["qualifier"], got[0]["cell_value"]) == ("r1", "cf", "q", "42")
    assert [r[REASON] for r in got] == [None, "too_few_fields", "undeclared_family", "null_payload"]
    assert got[2]["family"] == " cf "


def test_topic_profiles_golden(spark):
    from recordflow.operators.profiles import key_message_counts, payload_field_profile

    decoded = _records(spark, [("k", "a,b,c,d"), ("k", ""), ("k", ",,,"), (None, None), (None, "a,b,,"), ("k ", "x")])
    fields = {(r["n_fields"], r["n"]) for r in payload_field_profile(decoded).collect()}
    assert fields == {(4, 1), (1, 2), (0, 1), (None, 1), (2, 1)}
    keys = {(r["key"], r["n"]) for r in key_message_counts(decoded).collect()}
    assert keys == {("k", 3), (None, 2), ("k ", 1)}
