"""Avro files under V1 and V2 writer schemas, read with the V2 reader schema."""

import json

from pyspark.sql import functions as F

from payscreen.operators import evolve
from payscreen.session import new_work_dir
from payscreen.sources import avro


def test_schemas_carry_enums_and_defaults():
    v2 = json.loads(avro.avro_schema("V2"))
    fields = {f["name"]: f for f in v2["fields"]}
    assert fields["card_type"]["type"]["symbols"] == ["CREDIT", "DEBIT", "PREPAID"]
    assert fields["is_fraud"]["default"] is False and fields["fraud_reason"]["default"] == "none"
    assert fields["currency"]["default"] == "USD"
    assert "is_fraud" not in {f["name"] for f in json.loads(avro.avro_schema("V1"))["fields"]}


def test_evolution_round_trip(spark, sf001):
    work = new_work_dir(spark, "test-avro")
    history = spark.read.parquet(f"{sf001}/txn_history.parquet")
    valid = history.filter(F.size(evolve.violation_reasons()) == 0)
    avro.write_avro(valid.filter(F.col("is_fraud").isNull()), f"{work}/v1", "V1")
    avro.write_avro(valid.filter(F.col("is_fraud").isNotNull()), f"{work}/v2", "V2")
    back = avro.read_avro(spark, [f"{work}/v1", f"{work}/v2"])
    expected = valid.withColumns({"is_fraud": F.coalesce("is_fraud", F.lit(False)),
                                  "fraud_reason": F.when(F.col("is_fraud").isNull(), F.lit("none"))
                                  .otherwise(F.col("fraud_reason"))})

    def canonical(df):
        return df.withColumn("metadata", F.array_sort(F.map_entries("metadata")))

    assert canonical(back).exceptAll(canonical(expected)).count() == 0
    assert canonical(expected).exceptAll(canonical(back)).count() == 0
