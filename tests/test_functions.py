"""Scalar functions: folding, LIKE patterns, grade rounding, time conversion, JSON records."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from coursetrail.functions import (access_time, contains_pattern, epoch_to_timestamp, fold, fold_text, full_name,
                                   json_record, name_matches, strict_greatest, to_grade)


def test_fold_text_ignores_case_and_latin_accents():
    assert fold_text("João CONCEIÇÃO") == "joao conceicao"
    assert fold_text("ǢØß") == "æøß"
    # Combining marks stay: decomposed text is not joined up.
    assert fold_text("João") == "joão"
    assert fold_text("ΝΙΚΟΣ") == "νικοσ"


def test_fold_column_matches_python_fold(spark):
    names = ["João", "ÁRVORE", "Çé", "ΝΙΚΟΣ Α", "İz", "Ḿü", "ǅemal", "Zoë  ", "Ωμέγα", "日本"]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    got = [r.f for r in df.select(fold("s").alias("f")).collect()]
    assert got == [fold_text(n) for n in names]


def test_contains_pattern_keeps_wildcards_and_escapes():
    assert contains_pattern("joa") == "%joa%"
    assert contains_pattern("") == "%%"
    assert contains_pattern("%") == "%%%"
    assert contains_pattern("\\%") == "%\\%%"
    assert contains_pattern("\\a") == "%a%"
    assert contains_pattern("a\\\\b") == "%a\\\\b%"
    assert contains_pattern("Cálculo") == "%calculo%"


def test_name_matches_like_semantics(spark):
    df = spark.createDataFrame([("João Silva",), ("Joana Souza",), ("100% Ana",), ("a_b",), ("axb",)], "s string")

    def hits(text):
        return sorted(r.s for r in df.where(name_matches("s", text)).collect())

    assert hits("joa") == ["Joana Souza", "João Silva"]
    assert hits("j_ao") == ["João Silva"]
    assert hits("") == sorted(r.s for r in df.collect())
    assert hits("%") == sorted(r.s for r in df.collect())
    assert hits("\\%") == ["100% Ana"]
    assert hits("a\\_b") == ["a_b"]
    assert hits("\\a") == sorted(r.s for r in df.collect() if "a" in fold_text(r.s))


def test_full_name_is_null_if_a_part_is_null(spark):
    df = spark.createDataFrame([("a", "b"), (None, "b"), ("a", None)], "f string, l string")
    assert [r.n for r in df.select(full_name("f", "l").alias("n")).collect()] == ["a b", None, None]


def test_grade_rounding(spark):
    vals = ["87.125", "999.994", "999.995", "-0.005", "1000", "1234.56789", "88.005", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string").select(F.col("s").cast("decimal(10,5)").alias("g"))
    got = [r.r for r in df.select(to_grade("g").alias("r")).collect()]
    assert got == [Decimal("87.13"), Decimal("999.99"), None, Decimal("-0.01"), None, None, Decimal("88.01"), None]


def test_epoch_conversions(spark):
    df = spark.createDataFrame([(0,), (None,), (-1,), (2147483647,), (2147483648,), (1704067200,)], "x bigint")
    got = df.select(epoch_to_timestamp("x").alias("u"), epoch_to_timestamp("x", "America/Sao_Paulo").alias("sp"),
                    access_time("x").alias("a")).collect()
    assert got[0].u == dt.datetime(1970, 1, 1) and got[0].sp == dt.datetime(1969, 12, 31, 21)
    assert got[0].a == dt.datetime(1970, 1, 1)
    assert got[1].u is None and got[1].a is None
    assert got[2].u == dt.datetime(1969, 12, 31, 23, 59, 59) and got[2].a is None
    assert got[3].a == dt.datetime(2038, 1, 19, 3, 14, 7)
    assert got[4].a is None
    assert got[5].u == dt.datetime(2024, 1, 1)


def test_results_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1704067200,)], "x bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = []
        for zone in ("UTC", "Asia/Tokyo", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            out.append(df.select(epoch_to_timestamp("x", "America/Sao_Paulo").alias("t")).collect()[0].t)
        assert len(set(out)) == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_strict_greatest(spark):
    df = spark.createDataFrame([(1, 2), (None, 2), (3, None)], "a int, b int")
    got = [r.g for r in df.select(strict_greatest(F.col("a"), F.col("b")).alias("g")).collect()]
    assert got == [2, None, None]


def test_json_record_keeps_nulls_and_writes_decimals_as_strings(spark):
    df = spark.createDataFrame([("Cálculo 😀", Decimal("87.13")), (None, Decimal("90.00"))],
                               "course_name string, grade decimal(5,2)")
    got = [json.loads(r.j) for r in df.select(json_record(df).alias("j")).collect()]
    assert got == [{"course_name": "Cálculo 😀", "grade": "87.13"}, {"course_name": None, "grade": "90.00"}]
