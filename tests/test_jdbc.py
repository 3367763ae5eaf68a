"""Export DDL: the fact tables' columns, money types and declared keys, without a database."""

import pytest
from pyspark.sql import types as T

from salesmart.sources.jdbc import create_table_ddl, quoting_of


@pytest.mark.parametrize("url, column", [("jdbc:mysql://host/db", "`rep_id`"), ("jdbc:postgresql://host/db", '"rep_id"')])
def test_names_are_quoted_as_the_database_does(spark, url, column):
    schema = T.StructType([T.StructField("rep_id", T.LongType())])
    ddl = create_table_ddl(schema, "rep_facts", ["rep_id"], quote=quoting_of(spark, url))
    assert ddl == f"CREATE TABLE rep_facts ({column} BIGINT NOT NULL, PRIMARY KEY ({column}))"


def test_fact_table_ddl_declares_types_and_key():
    schema = T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("country_id", T.LongType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("total_revenue", T.DecimalType(18, 2)),
    ])
    ddl = create_table_ddl(schema, "product_facts", ["product_id", "country_id", "year", "month"], 255)
    assert ddl == (
        'CREATE TABLE product_facts ("product_id" BIGINT NOT NULL, "product_name" VARCHAR(255), '
        '"country_id" BIGINT NOT NULL, "month" INTEGER NOT NULL, "year" INTEGER NOT NULL, '
        '"total_revenue" DECIMAL(18,2), PRIMARY KEY ("product_id", "country_id", "year", "month"))'
    )


def test_quoted_column_names_and_unsupported_types():
    schema = T.StructType([T.StructField('odd"name', T.DateType())])
    assert '"odd""name" DATE' in create_table_ddl(schema, "t", [])
    with pytest.raises(TypeError):
        create_table_ddl(T.StructType([T.StructField("m", T.MapType(T.StringType(), T.StringType()))]), "t", [])
