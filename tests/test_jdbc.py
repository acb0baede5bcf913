"""The database round trip, with Spark's JDBC writer and reader intercepted (no database here)."""

from unittest import mock

from pyspark.sql.readwriter import DataFrameReader, DataFrameWriter

from ledgerlens.sources.jdbc import round_trip


def test_round_trip_writes_then_reads_by_id_ranges(spark):
    df = spark.createDataFrame(
        [(3, "4000000", None), (7, " 4000001", "Beta D'Ouro"), (11, "4000002", "Saúde")],
        "id long, registro_ans string, razao_social string",
    )
    written = {}

    def fake_write(writer, url, table, mode=None, properties=None):
        written.update(url=url, table=table, mode=mode, properties=properties)

    def fake_read(reader, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None,
                  predicates=None, properties=None):
        written.update(column=column, bounds=(lowerBound, upperBound), partitions=numPartitions)
        return df.select("razao_social", "registro_ans", "id")

    # The connection string is made up for the test; nothing connects to it.
    url = "jdbc:postgresql://db.example/registry"
    with mock.patch.object(DataFrameWriter, "jdbc", fake_write), mock.patch.object(DataFrameReader, "jdbc", fake_read):
        back = round_trip(df, url, "insurers", partitions=4, properties={"user": "reader"})
    assert written["mode"] == "overwrite" and written["table"] == "insurers"
    assert written["properties"]["batchsize"] == "10000" and written["properties"]["user"] == "reader"
    assert written["column"] == "id" and written["bounds"] == (3, 11) and written["partitions"] == 4
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
