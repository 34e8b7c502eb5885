"""Relational sources over JDBC, with an embedded in-process Derby database."""

from lossrun.sources.tables import read_jdbc_table


def test_jdbc_round_trip_with_range_partitions(spark, data_dir, tmp_path):
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    xref = spark.read.parquet(f"{data_dir}/sf0.001/group_xref.parquet")
    # upper-case column names, as relational sources often report them
    upper = xref.toDF(*[c.upper() for c in xref.columns])
    upper.write.jdbc(url, "CUSTOMER_GROUPS", mode="overwrite", properties=props)
    lo, hi = xref.agg({"grpuid": "min"}).first()[0], xref.agg({"grpuid": "max"}).first()[0]
    got = read_jdbc_table(
        spark, url, "CUSTOMER_GROUPS", "group_xref", props, partition_column="GRPUID", lower_bound=lo, upper_bound=hi, num_partitions=4
    )
    assert got.columns == ["system", "grpnum", "grpuid", "prmsystem", "prmgrpnum", "prmgrpname"]
    assert got.rdd.getNumPartitions() == 4
    assert sorted(got.collect()) == sorted(xref.collect())
