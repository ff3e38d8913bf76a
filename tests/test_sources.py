"""CSV extract reading and table store behaviour, on files written here."""

import pytest
from pyspark.sql import types as T

from churnwise.columns import AUDIT_SCHEMA, CSV_COLUMNS
from churnwise.sources.csv_extracts import MissingColumnsError, read_extract_csv
from churnwise.sources.tables import TableStore


def write_csv(path, header, rows):
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(",".join(header) + "\n")
        for row in rows:
            handle.write(",".join(row) + "\n")


def test_csv_binds_by_name_and_keeps_a_lone_space(spark, tmp_path):
    header = list(reversed(CSV_COLUMNS))
    base = {c: "x" for c in CSV_COLUMNS}
    base.update(SeniorCitizen="0", tenure="5", MonthlyCharges="20.5")
    rows = []
    for i, change in enumerate([{"TotalCharges": " "}, {"gender": "NA"}, {"PaymentMethod": '"Bank ""A"" transfer"'},
                                {"customerID": "ID-4"}]):
        record = dict(base, customerID=f"ID-{i}")
        record.update(change)
        rows.append([record[c] for c in header])
    path = str(tmp_path / "extract.csv")
    write_csv(path, header, rows)
    got = read_extract_csv(spark, path).orderBy("line_no").collect()
    assert [r["line_no"] for r in got] == [1, 2, 3, 4]
    assert got[0]["TotalCharges"] == " " and got[0]["tenure"] == 5 and got[0]["MonthlyCharges"] == 20.5
    assert got[1]["gender"] is None
    assert got[2]["PaymentMethod"] == 'Bank "A" transfer'
    assert [r["customerID"] for r in got] == ["ID-0", "ID-1", "ID-2", "ID-4"]


def test_csv_columns_follow_each_files_own_header(spark, tmp_path):
    folder = tmp_path / "landing [new] 100%"
    folder.mkdir()
    record = {c: c for c in CSV_COLUMNS} | dict(SeniorCitizen="0", tenure="5", MonthlyCharges="20.5")
    for name, header in (("a b.csv", CSV_COLUMNS), ("c+d.csv", CSV_COLUMNS[::-1]), ("short.csv", ["Churn", "customerID"])):
        write_csv(str(folder / name), header, [[record[c] for c in header]] * 2)
    (folder / "empty.csv").touch()
    rows = read_extract_csv(spark, str(tmp_path / "landing*")).collect()
    assert sorted(r["line_no"] for r in rows) == [1, 1, 1, 2, 2, 2]
    for row in rows:
        short = row["_source_path"].endswith("short.csv")
        assert row["customerID"] == "customerID" and row["Churn"] == "Churn"
        assert (row["gender"], row["Partner"], row["tenure"]) == ((None,) * 3 if short else ("gender", "Partner", 5))


def test_csv_without_required_column_fails(spark, tmp_path):
    path = str(tmp_path / "bad.csv")
    write_csv(path, ["customerID", "tenure"], [["A", "1"]])
    with pytest.raises(MissingColumnsError):
        read_extract_csv(spark, path)


def test_line_numbers_span_many_blocks(spark, tmp_path):
    header = CSV_COLUMNS
    rows = [[f"ID-{i}" if c == "customerID" else "1" if c in ("SeniorCitizen", "tenure", "MonthlyCharges") else "v"
             for c in header] for i in range(3000)]
    path = str(tmp_path / "big.csv")
    write_csv(path, header, rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert spark.read.option("header", True).csv(path).rdd.getNumPartitions() > 1
        df = read_extract_csv(spark, path)
        got = {r["customerID"]: r["line_no"] for r in df.select("customerID", "line_no").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {f"ID-{i}": i + 1 for i in range(3000)}


def test_table_store_create_modes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    store.create_if_absent("log", AUDIT_SCHEMA)
    assert store.read("log").count() == 0 and store.read("log").schema == AUDIT_SCHEMA
    one = spark.createDataFrame([(1,)], T.StructType([T.StructField("a", T.LongType())]))
    two = spark.createDataFrame([(2,)], T.StructType([T.StructField("a", T.LongType())]))
    store.create_as_select("t", one)
    store.create_as_select("t", two, replace=False)
    assert [r["a"] for r in store.read("t").collect()] == [1]
    store.create_as_select("t", two)
    assert [r["a"] for r in store.read("t").collect()] == [2]


def test_csv_files_land_in_bronze_with_lineage(spark, tmp_path):
    import datetime

    from churnwise.plans import jobs
    header = CSV_COLUMNS
    def row(i):
        return [f"ID-{i}" if c == "customerID" else "1" if c in ("SeniorCitizen", "tenure", "MonthlyCharges")
                else "NA" if c == "gender" else "Yes" for c in header]
    folder = tmp_path / "landing"
    folder.mkdir()
    write_csv(str(folder / "a.csv"), header, [row(i) for i in range(5)])
    write_csv(str(folder / "b.csv"), header, [row(i) for i in range(5, 8)])
    store = TableStore(spark, str(tmp_path / "tables"))
    load_time = datetime.datetime(2025, 1, 2, 3, 4, 5)
    bronze = jobs.csv_ingest_job(spark, str(folder), store, load_time)
    rows = bronze.collect()
    assert len(rows) == 8 and all(r["gender"] is None for r in rows)
    assert {r["_ingested_at"] for r in rows} == {load_time}
    by_file = {}
    for r in rows:
        by_file.setdefault(r["_source_file"].rsplit("/", 1)[-1], []).append((r["_row_id"], r["customerID"]))
    assert sorted(by_file["a.csv"]) == [(i + 1, f"ID-{i}") for i in range(5)]
    audit = store.read(jobs.AUDIT_TABLE).collect()
    assert sorted(r["row_count"] for r in audit) == [3, 5] and {r["column_count"] for r in audit} == {24}
