"""Readers: declared schemas across formats, and conforming older extracts."""

from __future__ import annotations

import datetime as dt

from stockroom.sources.tables import conform_schema, read_table


def test_csv_and_json_round_trip(spark, small, scratch):
    products = read_table(spark, small, "products")
    folder = scratch.replace("file:", "")
    micros = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    products.write.option("header", True).option("escape", '"').option("timestampNTZFormat", micros).option("nullValue", "\\N").option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(
        f"{folder}/products.csv"
    )
    products.write.option("timestampNTZFormat", micros).json(f"{folder}/products.json")
    want = sorted(products.collect())
    assert sorted(read_table(spark, folder, "products", "csv", {"nullValue": "\\N"}).collect()) == want
    assert sorted(read_table(spark, folder, "products", "json").collect()) == want


def test_older_extracts_get_declared_defaults(spark):
    old = spark.createDataFrame(
        [(1, "ann", "x", "ann@example.com", "2024-01-01 00:00:00")],
        "id INT, username STRING, password STRING, email STRING, created_at STRING",
    )
    (row,) = conform_schema(old, "users").collect()
    assert row.asDict() == {
        "id": 1,
        "username": "ann",
        "password": "x",
        "email": "ann@example.com",
        "firstname": None,
        "lastname": None,
        "role": "user",
        "created_at": dt.datetime(2024, 1, 1),
        "profile_picture": None,
    }
    legacy = spark.createDataFrame([(5, "bolt", "B1", "Tools", "1.5", "n/a")], "id BIGINT, name STRING, code STRING, type STRING, price STRING, quantity STRING")
    (p,) = conform_schema(legacy, "products").collect()
    assert (p.brand, str(p.price), p.quantity) == (None, "1.50", None)


def test_jdbc_append_and_partitioned_read(spark, small):
    from stockroom.sources.tables import read_jdbc
    from stockroom.sources.writers import append_jdbc

    # an in-memory embedded database that lives only inside this JVM
    url = "jdbc:derby:memory:stockroom_test;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    products = read_table(spark, small, "products").select("id", "code", "quantity")
    spark._jvm.java.lang.Class.forName("org.apache.derby.iapi.jdbc.AutoloadedDriver")
    conn = spark._jvm.java.sql.DriverManager.getConnection(url)
    conn.createStatement().execute("CREATE TABLE products (id BIGINT, code VARCHAR(100), quantity INT)")
    conn.close()
    append_jdbc(products, url, "products", props, partitions=4)
    back = read_jdbc(spark, url, "products", props, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in products.collect())
