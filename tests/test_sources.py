"""Tests for delimited files, documents and published output directories."""

from contextlib import suppress
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.comparing import assert_same_rows
from tests.conftest import Stopped
from trayline.session import (
    run_in_parallel,
    materialize,
    get_checkpoint_dir,
    temporary_scratch,
)
from trayline.sources.delimited import (
    COMMA,
    TAB,
    Records,
    read_delimited,
    write_delimited,
)
from trayline.sources.documents import (
    document_key,
    read_document_lines,
    write_documents,
)
from trayline.sources.locations import HadoopPath, require_no_path_overlap
from trayline.sources.store import Transaction, Snapshot, publish
from trayline.sources.tables import MissingColumnsError, read_table

MONDAY = date(2024, 4, 15)
TUESDAY = date(2024, 4, 16)

# Synthetic strings covering quoting, escaping and encoding edge cases.
EDGE_CASE_STRINGS = [
    " a ",
    "b,c",
    "d\te",
    '"',
    'f "g"',
    "h\\",
    "i\nj",
    "k\r\nl",
    "m\rn",
    "#o",
    "é🌳",
    "null",
]
EDGE_CASE_STRINGS += ["x" * 9000]


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("seq bigint, school_name string, meals bigint")


def write_text_file(directory: Path, text: str, filename: str = "input.csv") -> str:
    directory.mkdir(exist_ok=True)
    (directory / filename).write_bytes(text.encode())
    return str(directory / filename)


@pytest.fixture(params=[Records.ONE_PER_LINE, Records.MULTI_LINE])
def records(request, configure):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    return request.param


@pytest.mark.parametrize("separator", [COMMA, TAB])
@pytest.mark.parametrize("kind", [Records.MULTI_LINE, Records.AS_WRITTEN])
def test_delimited_round_trip_preserves_text(spark, schema, output, separator, kind):
    rows = [
        (seq, text, seq or None)
        for seq, text in enumerate([*EDGE_CASE_STRINGS, "", None])
    ]
    write_delimited(spark.createDataFrame(rows, schema), output, separator)
    df = read_delimited(spark, output, schema, separator, kind, keep_empty_text=True)
    assert_same_rows(df.collect(), rows)


def test_columns_are_matched_by_normalized_header_name(
    spark, schema, tmp_path, records
):
    text = '\ufeffMeals,,  SCHOOLNAME ,Note,SEQ\r\n7,0,"Oak, East",x,1\r\n,1,"",y,2\r\n'
    df = read_delimited(spark, write_text_file(tmp_path, text), schema, COMMA, records)
    assert df.collect() == [(1, "Oak, East", 7), (2, None, None)]
    assert df.select("school_name").filter("meals = 7").collect() == [("Oak, East",)]


def test_lines_without_seq_are_numbered_in_file_order(spark, schema, tmp_path, records):
    for filename, numbers in (("b.csv", range(101, 401)), ("a.csv", range(1, 101))):
        write_text_file(
            tmp_path,
            "SchoolName,Meals\n" + "".join(f"Oak,{n}\n" for n in numbers),
            filename,
        )
    df = read_delimited(spark, tmp_path, schema, COMMA, records)
    assert sorted(df.collect()) == [(n, "Oak", n) for n in range(1, 401)]


@pytest.mark.parametrize(
    "text",
    [
        "seq,meals,school_name\n1,5,Oak\r\n2,6,Elm\r\n",
        "seq,meals,school_name\r\n1,5,Oak\n2,6,Elm\n",
        "seq,meals,school_name\r\n1,5,Oak\r\n2,6,Elm\n",
        "seq,meals,school_name\n1,5,Oak\n   \n2,6,Elm\n",
    ],
)
def test_irregular_line_endings_do_not_leak_into_fields(spark, schema, tmp_path, text):
    path = write_text_file(tmp_path, text)
    expected = [(1, "Oak", 5), (2, "Elm", 6)]
    assert read_delimited(spark, path, schema).collect() == expected
    with suppress(PySparkException, Py4JJavaError):
        assert (
            read_delimited(spark, path, schema, COMMA, Records.MULTI_LINE).collect()
            == expected
        )


def test_embedded_newline_fails_without_multiline_mode(spark, schema, tmp_path):
    path = write_text_file(tmp_path, 'seq,meals,school_name\n1,5,"Oak\nEast"\n')
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delimited(spark, path, schema).select("school_name").collect()


def test_header_only_file_returns_no_rows(spark, schema, tmp_path):
    assert (
        read_delimited(
            spark, write_text_file(tmp_path, "SchoolName,Meals\n"), schema
        ).collect()
        == []
    )


def test_file_with_unmatched_quote_is_split_across_partitions(
    spark, schema, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    text = 'seq,school_name,meals\n0,12" Oak,1\n' + '1,"Oak, East",2\n' * 500
    df = read_delimited(spark, write_text_file(tmp_path, text), schema)
    assert df.select(F.spark_partition_id()).distinct().count() > 5
    assert dict(df.groupBy("school_name").count().collect()) == {
        '12" Oak': 1,
        "Oak, East": 500,
    }


def test_missing_files_and_columns_raise_errors(spark, schema, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_delimited(spark, tmp_path / "absent.csv", schema)
    path = write_text_file(tmp_path, "seq,school_name\n1,Oak\n")
    with pytest.raises(MissingColumnsError, match="meals"):
        read_delimited(spark, path, schema)
    assert read_delimited(spark, path, schema, optional=["meals"]).collect() == [
        (1, "Oak", None)
    ]
    with pytest.raises(MissingColumnsError):
        read_delimited(spark, write_text_file(tmp_path, "", "blank.csv"), schema)


def test_read_fails_on_malformed_number_or_header_mismatch(spark, schema, tmp_path):
    path = write_text_file(tmp_path / "bad", "seq,school_name,meals\n1,Oak,many\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delimited(spark, path, schema).collect()
    write_text_file(tmp_path / "mixed", "seq,school_name,meals\n1,Oak,2\n", "a.csv")
    write_text_file(tmp_path / "mixed", "meals,school_name,seq\n3,Elm,4\n", "b.csv")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_delimited(spark, tmp_path / "mixed", schema).collect()


@pytest.mark.parametrize("target", ["in", "in/", "x/../in", "in/below", ""])
def test_rejects_output_path_overlapping_input(spark, tmp_path, target):
    with pytest.raises(ValueError, match="overlaps"):
        require_no_path_overlap(spark, f"file:{tmp_path}/{target}", [f"{tmp_path}/in"])
    require_no_path_overlap(spark, f"{tmp_path}/in2", [f"{tmp_path}/in"])


@pytest.mark.parametrize("mounted", [True, False])
def test_writes_one_file_per_document_in_line_order(spark, tmp_path, remote, mounted):
    names = [
        "a/b",
        "a%2Fb",
        "a b",
        "a+b",
        "..",
        "../up",
        ".x",
        "_y",
        "é" * 23,
        *EDGE_CASE_STRINGS,
    ]
    names += ["é" * 200 + middle + "é" * 200 for middle in "12"]
    rows = [
        (name, position, f"{n}.{position}")
        for n, name in enumerate(names)
        for position in (10, 2)
    ]
    lines_df = spark.createDataFrame(rows, ["name", "position", "line"])
    lines_df = lines_df.withColumn("document_key", document_key("name"))
    output_dir = f"{tmp_path if mounted else remote}/my documents, 100%"
    write_documents(lines_df, output_dir)

    files = [file for file in tmp_path.rglob("[!._]*") if file.is_file()]
    expected = [f"{n}.2\n{n}.10\n" for n in range(len(names))]
    assert sorted(file.read_text() for file in files) == sorted(expected)
    actual = read_document_lines(spark, output_dir).collect()
    assert_same_rows(actual, lines_df.select("document_key", "line").collect())


def make_dated_df(spark, *rows):
    return spark.createDataFrame(rows, "day date, value int")


def test_publish_is_atomic_across_tables(spark, output):
    with publish(spark, output) as txn:
        txn.replace("one", make_dated_df(spark, (MONDAY, 1)))
    with pytest.raises(Stopped), publish(spark, output) as txn:
        txn.replace("one", make_dated_df(spark, (MONDAY, 2)))
        txn.replace("two", make_dated_df(spark, (MONDAY, 2)))
        raise Stopped
    snapshot = Snapshot(spark, output)
    assert list(snapshot) == ["one"] and snapshot.read("one").collect() == [(MONDAY, 1)]
    assert snapshot.unused_folders() == txn.folders("one")


def test_partitions_are_appended_replaced_and_cleared_independently(spark, output):
    def commit_and_read(method, *args):
        with publish(spark, output) as txn:
            getattr(txn, method)("table", *args)
        return sorted(Snapshot(spark, output).read("table").collect())

    assert commit_and_read("append", make_dated_df(spark), "day") == []
    commit_and_read("append", make_dated_df(spark, (MONDAY, 1), (TUESDAY, 2)), "day")
    appended = commit_and_read("append", make_dated_df(spark, (MONDAY, 3)), "day")
    assert appended == [(MONDAY, 1), (MONDAY, 3), (TUESDAY, 2)]
    assert Snapshot(spark, output).read("table", [TUESDAY]).collect() == [(TUESDAY, 2)]
    replaced = commit_and_read(
        "replace_partitions", make_dated_df(spark, (MONDAY, 4)), "day", [MONDAY]
    )
    assert replaced == [(MONDAY, 4), (TUESDAY, 2)]
    assert commit_and_read(
        "replace_partitions", make_dated_df(spark), "day", [TUESDAY]
    ) == [(MONDAY, 4)]


def test_second_concurrent_commit_fails(spark, output):
    first_txn = Transaction(spark, output)
    second_txn = Transaction(spark, output)
    first_txn.commit("one")
    with pytest.raises(FileExistsError):
        second_txn.commit("other")
    assert Snapshot(spark, output).labels == ["one"]


def test_checkpoint_dir_follows_session_config(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_checkpoint_dir(spark)


def test_temporary_scratch_removes_only_its_own_tables(spark):
    retained_df = materialize(spark.range(3))
    with temporary_scratch(spark):
        (temp_df,) = run_in_parallel(spark, lambda: materialize(spark.range(3)))
    assert not any(HadoopPath(spark, file).exists() for file in temp_df.inputFiles())
    assert retained_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_read_table_does_not_modify_session_config(spark, odd_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    read_table(session, odd_dir, "schools").count()
    assert session.conf.getAll == original_conf
