"""Copies of the exports without personal data, to try and share the daily sync outside production.

User ids and the users' texts are numbered in an order that only a secret key gives, and the numbers take their
place. Equal values stay equal in all tables and exports, and different ones different, so joins, name groups and the
checks of the sync find as many rows as before.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrail import schemas
from coursetrail.operators.history import assign_ids, id_buckets
from coursetrail.sources.exports import read_source, table_path

USER_CONTEXT = 30
MASKED_TEXTS = ("firstname", "lastname", "email", "city")
#: Where each table names a user.
USER_COLUMNS = {"lms_user": "id", "lms_context": "instanceid", "lms_role_assignments": "userid",
                "lms_user_lastaccess": "userid", "lms_grade_grades": "userid"}

# Texts of eight or more characters are spelt in Latin letters. Shorter ones need more letters to stay apart: the Hangul syllables.
_LATIN, _LATIN_DIGITS = "abcdefghijklmnopqrstuvwxyz", 8
_HANGUL, _HANGUL_DIGITS = "".join(map(chr, range(0xAC00, 0xD7A4))), 3


def _spelt(number: Column, length: Column, letters: str, digits: int) -> Column:
    """``number`` written with ``letters`` as digits, the last ``digits`` of them, in ``length`` characters."""
    places = [F.substring(F.lit(letters), (F.floor(number / F.lit(len(letters) ** k)) % len(letters) + 1).cast("int"), F.lit(1))
              for k in reversed(range(digits))]
    text = F.concat(*places)
    return F.lpad(F.substring(text, F.greatest(F.lit(digits) - length, F.lit(0)) + 1, length), length, letters[0])


def _numbered(values: DataFrame, key: str, first: int) -> tuple[DataFrame, int]:
    """The distinct ``value`` rows with ``number``, from ``first`` on in the order of their keyed hashes; and how many."""
    spark = values.sparkSession
    keyed = values.distinct().withColumn("_keyed", F.sha2(F.concat(F.lit(f"{key}:"), F.col("value").cast("string")), 256))
    rows, n = assign_ids(keyed, ["_keyed"], first, id_buckets(spark))
    return rows.select("value", F.col("id").alias("number")), n


def user_numbers(tables: dict[str, DataFrame], key: str) -> DataFrame:
    """(value, number): a new id for every user id of the tables. Those beyond INT stay beyond it, all others become 1 or more."""
    ids = reduce(DataFrame.unionByName, [
        (tables[t].where(F.col("contextlevel") == USER_CONTEXT) if t == "lms_context" else tables[t]).select(F.col(c).alias("value"))
        for t, c in USER_COLUMNS.items()]).where("value is not null")
    beyond = F.col("value") > schemas.INT_MAX
    return (_numbered(ids.where(~beyond), key, 1)[0]
            .unionByName(_numbered(ids.where(beyond), key, schemas.INT_MAX + 1)[0]))


def text_masks(users: DataFrame, key: str) -> DataFrame:
    """(value, mask): another text of the same length for every name, email and city. Different values get different ones."""
    texts = reduce(DataFrame.unionByName, [users.select(F.col(c).alias("value")) for c in MASKED_TEXTS]).where("value <> ''")
    rows = None
    for short, letters, digits in ((True, _HANGUL, _HANGUL_DIGITS), (False, _LATIN, _LATIN_DIGITS)):
        length = F.length("value")
        some = texts.where((length < _LATIN_DIGITS) if short else (length >= _LATIN_DIGITS))
        # Numbers run on through all lengths, but a text of one letter has room for few: those come first.
        single, n = _numbered(some.where(length == 1), key, 0)
        others, m = _numbered(some.where(length > 1), key, 0)
        for numbered, count, room in ((single, n, len(letters)), (others, m, len(letters) ** (2 if short else digits))):
            if 2 * count > room:
                raise ValueError(f"{count} different texts are too many to mask with texts of the same length")
            mask = _spelt(F.col("number"), length, letters, digits)
            # A text that is its own mask takes a number beyond all others.
            moved = _spelt(F.col("number") + count, length, letters, digits)
            masked = numbered.select("value", F.when(mask == F.col("value"), moved).otherwise(mask).alias("mask"))
            rows = masked if rows is None else rows.unionByName(masked)
    return rows


def masked_rows(name: str, rows: DataFrame, numbers: DataFrame, masks: DataFrame) -> DataFrame:
    """The rows of the source table ``name`` with new user ids (:func:`user_numbers`) and texts (:func:`text_masks`).

    Hash tables of the new values spare sorting the exports' rows. The join by user comes last, as its rows are dealt
    out evenly, while a common name gathers many.
    """
    columns = rows.columns
    for text in MASKED_TEXTS if name == "lms_user" else ():
        rows = (rows.join(masks.hint("shuffle_hash"), F.col(text) == F.col("value"), "left")
                .withColumn(text, F.coalesce("mask", text)).select(*columns))
    if name in USER_COLUMNS:
        user = F.col(USER_COLUMNS[name])
        named = (F.col("contextlevel") == USER_CONTEXT) if name == "lms_context" else F.lit(True)
        rows = (rows.join(numbers.hint("shuffle_hash"), named & (user == F.col("value")), "left")
                .withColumn(USER_COLUMNS[name], F.coalesce("number", user)).select(*columns))
    return rows


def masked_exports(spark: SparkSession, source_dir: str, out_dir: str, key: str) -> DataFrame:
    """Write all exports of ``source_dir`` to the new folder ``out_dir`` with users made unrecognisable; returns the users.

    New ids and texts follow from ``key``, which must stay secret, and from all exports together: copy a folder whole.
    NULL and empty texts stay, as does everything that isn't a user's id, name, email or city.
    """
    tables = {t: read_source(spark, source_dir, t) for t in schemas.SOURCE_TABLES}
    numbers = user_numbers(tables, key).persist(StorageLevel.MEMORY_AND_DISK)
    masks = text_masks(tables["lms_user"], key).persist(StorageLevel.MEMORY_AND_DISK)
    for name, rows in tables.items():
        masked_rows(name, rows, numbers, masks).write.mode("errorifexists").partitionBy("snapshot_at").parquet(table_path(out_dir, name))
    numbers.unpersist()
    masks.unpersist()
    return read_source(spark, out_dir, "lms_user")
