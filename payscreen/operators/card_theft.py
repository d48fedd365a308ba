"""Where card data was stolen: merchants whose cards turn up in fraud elsewhere soon afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from payscreen.config import DAY_WINDOW_MS
from payscreen.functions.verdict import is_high_amount
from payscreen.session import written

CARD = ["customer_id", "card_last_4"]


def compromised_merchants(transactions: DataFrame, days: int = 14) -> DataFrame:
    """Per merchant, the cards used there and those of them with a fraud elsewhere within ``days`` days.

    A card is a customer with the card's last four digits.  ``expected_hit_cards`` is what the merchant would have at
    the overall share; one far above it is where to look.  Rows without card, merchant or time take no part.

    Whether any fraud of a span was at another merchant shows in the first and last merchant id among its frauds.
    A span is the rest of its first day, whole days, and the start of its last day, so a busy card is spread over as
    many tasks as it has days, and no payment is paired with each fraud.  ``transactions`` is read several times and
    should be a table.
    """
    fraud = F.coalesce(F.col("is_fraud"), F.lit(False)) | F.coalesce(is_high_amount(F.col("amount")), F.lit(False))
    used = transactions.select(
        *CARD, "merchant_id", "timestamp", F.floor(F.col("timestamp") / DAY_WINDOW_MS).alias("day"), fraud.alias("fraud")
    ).dropna()
    fraud_at = F.when(F.col("fraud"), F.col("merchant_id"))

    def elsewhere(window: WindowSpec) -> Column:
        first, last = F.min("fraud_at").over(window), F.max("fraud_at").over(window)
        return F.coalesce((first != F.col("merchant_id")) | (last != F.col("merchant_id")), F.lit(False))

    # Each payment stands at its own time, and once more at the end of its span, to see the frauds up to there.
    ends = F.array(F.lit(0), F.lit(days))
    placed = used.withColumn("fraud_at", fraud_at).withColumn("later", F.explode(F.when(F.col("fraud"), F.array(F.lit(0))).otherwise(ends)))
    placed = placed.withColumns({"day": F.col("day") + F.col("later"), "timestamp": F.col("timestamp") + F.col("later") * F.lit(DAY_WINDOW_MS)})
    same_day = Window.partitionBy(*CARD, "day")
    rest_of_day = same_day.orderBy(F.desc("timestamp")).rangeBetween(Window.unboundedPreceding, -1)
    start_of_day = same_day.orderBy("timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_part_days = placed.withColumn("hit", F.when(F.col("later") == 0, elsewhere(rest_of_day)).otherwise(elsewhere(start_of_day)))

    frauds = used.groupBy(*CARD, "day").agg(F.min(fraud_at).alias("first"), F.max(fraud_at).alias("last"))
    between = Window.partitionBy(*CARD).orderBy("day").rangeBetween(1, days - 1)
    frauds = frauds.select(*CARD, "day", F.min("first").over(between).alias("first"), F.max("last").over(between).alias("last"))
    visits = used.where(~F.col("fraud")).select(*CARD, "merchant_id", "day").distinct()
    in_whole_days = visits.join(frauds.where("first is not null"), [*CARD, "day"]).where("first != merchant_id or last != merchant_id")

    cards = in_part_days.where(~F.col("fraud")).select(*CARD, "merchant_id", "hit").unionByName(
        in_whole_days.select(*CARD, "merchant_id", F.lit(True).alias("hit"))
    ).groupBy(*CARD, "merchant_id").agg(F.max("hit").alias("hit"))
    merchants = cards.groupBy("merchant_id").agg(F.count("*").alias("n_cards"), F.count_if("hit").alias("n_hit_cards"))
    # One row per merchant, written because the overall share would otherwise compute everything a second time.
    merchants = written(transactions.sparkSession, merchants, "merchants")
    share = merchants.agg(F.sum("n_hit_cards") / F.sum("n_cards")).scalar()
    return merchants.withColumn("expected_hit_cards", F.col("n_cards") * share)
