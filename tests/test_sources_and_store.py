"""File sources read back what the sinks write; the fact store holds the
ingest's rows by date and re-runs idempotently; the rejects report stays
exact for a line stored many thousands of times."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from builders import box_row, write_archive
from compare import rows_of
from courtside.operators import facts
from courtside.sources import files


def _rows(df):
    return rows_of(df.toPandas(), df.columns, 9)


def _write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_csv_table_drops_index_column_and_reads_team_folders(spark, scratch_dir):
    root = os.path.join(scratch_dir, "teams")
    _write_text(os.path.join(root, "abc0", "g1.csv"), ",player,pts,mp\n0,Ann Lee,12,30.5\n1,Bo Cruz,x,12.0\n")
    _write_text(os.path.join(root, "xyz0", "g1.csv"), ",player,pts,mp\n0,Cy Dee,7,20.1\n")
    schema = StructType([StructField("player", StringType()), StructField("pts", IntegerType()),
                         StructField("mp", DoubleType()), StructField("team", StringType())])
    got = sorted(tuple(r) for r in files.read_csv_table(spark, root, schema).collect())
    # A malformed cell is null; a column the files lack is null.
    assert got == sorted([("Ann Lee", 12, 30.5, None), ("Bo Cruz", None, 12.0, None), ("Cy Dee", 7, 20.1, None)])


def test_csv_columns_go_by_name_whatever_their_order(spark, scratch_dir):
    root = os.path.join(scratch_dir, "some teams")
    _write_text(os.path.join(root, "a.csv"), "player,pts\nAnn Lee,12\n")
    _write_text(os.path.join(root, "b.csv"), ",pts,mp,player\n0,25,30.5,Bo Cruz\n")
    schema = StructType([StructField("player", StringType()), StructField("pts", IntegerType())])
    assert sorted(tuple(r) for r in files.read_csv_table(spark, root, schema).collect()) == [("Ann Lee", 12), ("Bo Cruz", 25)]


def test_snapshots_take_the_date_from_the_file_name(spark, scratch_dir):
    root = os.path.join(scratch_dir, "dk", "2019-20")
    _write_text(os.path.join(root, "Dec31_DKSal.csv"), "player,salary\nAnn Lee,$7000\n")
    _write_text(os.path.join(root, "Jan01_DKSal.csv"), "player,salary\nAnn Lee,$7100\n")
    _write_text(os.path.join(root, "Feb29_DKSal.csv"), "player,salary\nAnn Lee,$7200\n")
    schema = StructType([StructField("game_date", DateType()), StructField("player", StringType()),
                         StructField("salary", StringType())])
    got = sorted(tuple(r) for r in files.read_snapshots(spark, root, schema, "2019-20").collect())
    assert got == [(dt.date(2019, 12, 31), "Ann Lee", "$7000"), (dt.date(2020, 1, 1), "Ann Lee", "$7100"),
                   (dt.date(2020, 2, 29), "Ann Lee", "$7200")]


def test_vendor_csv_is_dated_and_lower_cased(spark, scratch_dir):
    root = os.path.join(scratch_dir, "vendor")
    _write_text(os.path.join(root, "Jan05_rg.csv"), "Ann Lee,7500,abc0,PG,@ xyz0,40.5,20.0,31.25\n"
                                                   "Bo Cruz,4000,xyz0,C,vs abc0,22.0,8.0,\n")
    got = sorted(tuple(r) for r in files.read_vendor_csv(spark, root, "2021-22").collect())
    assert got == [
        (dt.date(2022, 1, 5), "ann lee", 7500, "abc0", "PG", "@ xyz0", 40.5, 20.0, 31.25),
        (dt.date(2022, 1, 5), "bo cruz", 4000, "xyz0", "C", "vs abc0", 22.0, 8.0, None),
    ]


def test_lookup_round_trip_over_several_files(spark, scratch_dir):
    pairs = spark.range(0, 2500).select(
        F.concat(F.lit("player "), F.col("id").cast("string")).alias("player"),
        (F.col("id") % 7).cast("string").alias("team"),
    )
    # A repeated key keeps its greatest value; a null key is dropped.
    extra = spark.createDataFrame([("player 3", "z"), (None, "q")], "player string, team string")
    path = os.path.join(scratch_dir, "lookup")
    files.write_lookup(pairs.unionByName(extra), "player", "team", path, rows_per_file=1000)
    sizes = [r[0] for r in spark.read.text(path).select(
        F.size(F.from_json("value", "map<string,string>"))).collect()]
    assert len(sizes) == 3 and max(sizes) < 1200
    back = {r["key"]: r["value"] for r in files.read_lookup(spark, path).collect()}
    expected = {f"player {i}": str(i % 7) for i in range(2500)}
    expected["player 3"] = "z"
    assert back == expected


def test_lookup_reads_a_pretty_printed_object(spark, scratch_dir):
    path = os.path.join(scratch_dir, "teams.json")
    _write_text(path, '{\n  "Los Angeles Lakers": "lal0",\n  "BKN": "brk0"\n}\n')
    back = {r["key"]: r["value"] for r in files.read_lookup(spark, path, whole_file=True).collect()}
    assert back == {"Los Angeles Lakers": "lal0", "BKN": "brk0"}


def test_export_csv_reads_back_in_order(spark, scratch_dir):
    df = spark.createDataFrame([("b", 2.5), ("a", 1.0), ("c", None)], "player string, value double")
    path = os.path.join(scratch_dir, "sheet")
    files.export_csv(df, path, [F.desc_nulls_last("value")], single_file=True)
    back = spark.read.option("header", True).schema("player string, value double").csv(path)
    assert [tuple(r) for r in back.collect()] == [("b", 2.5), ("a", 1.0), ("c", None)]


def test_rejects_count_every_surplus_copy_of_a_hot_line(spark, scratch_dir):
    day = dt.date(2022, 1, 5)
    t0, t1 = dt.datetime(2022, 1, 6, 8), dt.datetime(2022, 1, 8, 8)
    cells = [5, 10, 1, 3, 2, 2, 1, 4, 5, 3, 1, 0, 2, 1, 13]
    line = box_row(1, day, "ABC0", "XYZ0", 1, "Ann Lee", "30:00", cells, t0, "+3")
    fixed = box_row(1, day, "ABC0", "XYZ0", 1, "Ann Lee", "30:00", cells[:9] + [4] + cells[10:], t1, "+3")
    other = box_row(1, day, "ABC0", "XYZ0", 2, "Bo Cruz", "12:00", cells, t0, "")
    folder = write_archive(spark, os.path.join(scratch_dir, "arc"), box_lines=[line, fixed, other])
    box = spark.read.parquet(os.path.join(folder, "box_lines.parquet"))
    hot_copies = 25_001
    # The same corrected line stored many times over, and the first fetch twice.
    many = box.where(F.col("fetched_at") == F.lit(t1)).withColumn(
        "__r", F.explode(F.sequence(F.lit(2), F.lit(hot_copies)))).drop("__r")
    twice = box.where((F.col("fetched_at") == F.lit(t0)) & (F.col("row_no") == 1))
    box = box.unionByName(many).unionByName(twice)
    aliases = spark.createDataFrame([], "kind string, alias string, canonical string")
    rejects = facts.box_line_rejects(box, aliases)
    counts = {(r["row_no"], r["reason"]): r["n"] for r in rejects.groupBy("row_no", "reason").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    # Both first-fetch copies and every corrected copy beyond the kept one.
    assert counts == {(1, "superseded"): 2 + hot_copies - 1}
    games = facts.player_games(box, spark.createDataFrame([], "player string, team string, pos string, "
                                                          "listed_at timestamp_ntz"),
                               spark.createDataFrame([], "alias string, canonical string"), aliases)
    assert sorted((r["player"], r["ast"]) for r in games.collect()) == [("ann lee", 4), ("bo cruz", 3)]
