"""Ways of clients through a site: which request follows which within a session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.ticks import bucket_index


def transitions(requests: DataFrame, value: str = "url", key: str = "ip", ts: str = "received_at", seq: str = "line_id",
                gap: int = 1800, block: int = 60) -> DataFrame:
    """``from_<value>, to_<value>, n``: how often a request for one value came straight after one for another.

    A client's requests, in order of ``(ts, seq)``, form one session until the next comes more than ``gap`` seconds later.
    A session also counts a step from null to its first value and one from its last value to null, so every request
    is left as often as it is entered.

    Neighbours are found inside blocks of ``block`` seconds of one client; only the first and last request of a block
    are compared with those of the client's other blocks. A client that sends a third of all requests is so
    split by time, and no task sorts all its requests.
    """
    if block > gap:
        raise ValueError("a block must not be longer than the gap, as sessions must not end inside it")
    rows = requests.select(F.col(key).alias("key"), F.unix_micros(ts).alias("us"), F.col(seq).alias("seq"), F.col(value).alias("value"), bucket_index(ts, block).alias("block"))
    inside = Window.partitionBy("key", "block").orderBy("us", "seq")
    one = F.struct("value")
    rows = rows.select("key", "us", "seq", "value", F.lead(one).over(inside).alias("next"), F.lag(F.lit(1)).over(inside).isNull().alias("opens"))
    steps = rows.where("next is not null").select(F.col("value").alias("from"), F.col("next.value").alias("to"))

    # A block's last request goes on to the first one of the client's next block, or ends the session.
    edges = rows.where("opens or next is null").withColumn("closes", F.col("next").isNull())
    across = Window.partitionBy("key").orderBy("us", "seq", "closes")
    edges = edges.select("value", "us", "opens", "closes", F.lead(F.struct("value", "us")).over(across).alias("next"), F.lag("us").over(across).alias("before"))
    goes_on = F.coalesce(F.col("next.us") - F.col("us") <= gap * 1_000_000, F.lit(False))
    begins = F.coalesce(F.col("us") - F.col("before") > gap * 1_000_000, F.lit(True))
    leaves = edges.where("closes").select(F.col("value").alias("from"), F.when(goes_on, F.col("next.value")).alias("to"))
    enters = edges.where(F.col("opens") & begins).select(F.lit(None).cast(requests.schema[value].dataType).alias("from"), F.col("value").alias("to"))
    return steps.unionAll(leaves).unionAll(enters).groupBy(F.col("from").alias(f"from_{value}"), F.col("to").alias(f"to_{value}")).agg(F.count("*").alias("n"))
