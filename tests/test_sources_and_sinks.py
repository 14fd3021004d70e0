"""Sources, sinks and option building that need no external service."""

import os
import tempfile

from rollstream.sinks.jdbc import jdbc_options
from rollstream.sinks.text import write_delimited, write_tuples
from rollstream.sources.generated import rows, sequence
from rollstream.sources.kafka import kafka_options
from rollstream.sources.tables import text_lines


def test_sequence_is_inclusive(spark):
    assert [r.value for r in sequence(spark, 0, 5).collect()] == [0, 1, 2, 3, 4, 5]


def test_literal_rows(spark):
    df = rows(spark, [(7, "user7"), (8, "user8"), (9, "user9")], "id int, name string")
    assert df.count() == 3 and df.columns == ["id", "name"]


def test_kafka_options_start_at_earliest():
    opts = kafka_options("b1:9092,b2:9092", ["chatter"], group_id="g1",
                         client_properties={"security.protocol": "SSL"})
    assert opts["startingOffsets"] == "earliest"
    assert opts["subscribe"] == "chatter"
    assert opts["kafka.group.id"] == "g1"
    assert opts["kafka.security.protocol"] == "SSL"


def test_jdbc_options():
    # Made-up connection settings for the test.
    opts = jdbc_options("jdbc:postgresql://db/x", "user_test", "org.postgresql.Driver", "u", "p")
    assert opts["batchsize"] == "1000" and opts["dbtable"] == "user_test"


def test_text_round_trip_keeps_lines_exact(spark):
    folder = tempfile.mkdtemp(prefix="rollstream-text-")
    src = os.path.join(folder, "in.txt")
    lines = ["Nella", " Nella", "Nella Orin", "", "nëlla\t"]
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    got = text_lines(spark, src).orderBy("file", "block", "row").collect()
    assert [r.line for r in got] == lines
    out = os.path.join(folder, "out")
    df = spark.createDataFrame([(1, "New York", 2.5)], "id int, place string, x double")
    write_delimited(df, out)
    write_tuples(df, out + "-t")
    read = lambda p: [r.value for r in spark.read.text(p).collect()]
    assert read(out) == ["1 New York 2.5"]
    assert read(out + "-t") == ["(1,New York,2.5)"]


def test_numbered_text_lines_follow_file_order(spark):
    from rollstream.plans import names
    from rollstream.sources.tables import numbered_text_lines

    folder = tempfile.mkdtemp(prefix="rollstream-lines-")
    src = os.path.join(folder, "in")
    os.makedirs(src)
    # Made-up names with the awkward cases: padding, case, tabs, empty lines.
    files = {
        "a.txt": ["Nella", "Orin", "Nella", "", " Nella", "Nuno\t"],
        "b.txt": ["nella", "Nella Orin", "Nella"] * 400,
        "c.txt": ["Nério", "N", ""],
    }
    for name, rows in files.items():
        with open(os.path.join(src, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(rows) + "\n")
    expected = [line for name in sorted(files) for line in files[name]]
    got = numbered_text_lines(spark, src).orderBy("line_id").collect()
    assert [r.line_id for r in got] == list(range(len(expected)))
    assert [r.line for r in got] == expected
    # Files split into many small blocks keep their order too.
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = numbered_text_lines(spark, src).orderBy("line_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line_id for r in got] == list(range(len(expected)))
    assert [r.line for r in got] == expected

    out = os.path.join(folder, "out")
    assert names.write_name_count(spark, src, out, input_format="text")
    counts = sorted(r.value for r in spark.read.text(out).collect())
    assert counts == sorted(["Nella 402", "Nuno\t 1", "Nella Orin 400", "Nério 1", "N 1"])


def test_user_rows_are_loaded_whole(spark, data_dir):
    import pyarrow.parquet as pq

    from rollstream.plans.users import BATCH_SIZE, user_rows
    from rollstream.sources.tables import table_path

    path = table_path(os.path.join(data_dir, "odd"), "user_rows")
    got = sorted(((r.id, r.name) for r in user_rows(spark, path).collect()), key=repr)
    want = sorted(((r["id"], r["name"]) for r in pq.read_table(path).to_pylist()), key=repr)
    assert got == want
    assert any(name is None for _, name in got)
    assert BATCH_SIZE == 1000
