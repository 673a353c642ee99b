"""Products that share users, for recommendations next to a product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.operators.decode import accepted, decode_events
from tributary.plans.events import REJECTED_EVENTS_SQL
from tributary.session import new_work_dir, prepare_session
from tributary.sources.tables import read_topic

RELATED = 10
MIN_COMMON_USERS = 2


def related(uses: DataFrame, count: int = RELATED) -> DataFrame:
    """For each product the ``count`` products that share most of its users.

    ``uses`` holds distinct pairs of ``userID`` and ``productID``.  The share
    is that of the common users among the users of either product; a pair
    needs two common users.

    One user may have used nearly every product, and all pairs of those would
    outnumber the rest.  As a pair needs another common user too, the user
    with most products makes no pairs, and is only counted in those that the
    other users make.
    """
    busiest = uses.groupBy("userID").count().agg(F.max_by("userID", F.struct("count", "userID")).alias("busiest"))
    marked = uses.join(F.broadcast(busiest))
    products = marked.groupBy("productID").agg(F.count("*").alias("users"), F.max((F.col("userID") == F.col("busiest")).cast("int")).alias("has_busiest"))
    others = marked.where("userID != busiest").select("userID", "productID")
    pairs = (
        others.join(others.withColumnRenamed("productID", "related_id"), "userID")
        .where("productID < related_id")
        .groupBy("productID", "related_id")
        .agg(F.count("*").alias("common"))
    )
    second = products.select(F.col("productID").alias("related_id"), F.col("users").alias("related_users"), F.col("has_busiest").alias("related_has_busiest"))
    common = F.col("common") + F.col("has_busiest") * F.col("related_has_busiest")
    counted = pairs.join(products, "productID").join(second, "related_id").withColumn("common_users", common).where(F.col("common_users") >= MIN_COMMON_USERS)
    shares = counted.withColumn("share", F.col("common_users") / (F.col("users") + F.col("related_users") - F.col("common_users")))
    ways = F.array(*[F.struct(F.col(a).alias("productID"), F.col(b).alias("related_id")) for a, b in (("productID", "related_id"), ("related_id", "productID"))])
    both = shares.select(F.inline(ways), "common_users", "share")
    best = Window.partitionBy("productID").orderBy(F.desc("share"), F.desc("common_users"), "related_id")
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("productID", "rank", "related_id", "common_users", "share")


def related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related products by the accepted events of all users."""
    prepare_session(spark)
    events = accepted(decode_events(read_topic(spark, tables_dir, "event_messages")))
    work = new_work_dir(spark, "product_users")
    events.where("userID IS NOT NULL AND productID != 0").select("userID", "productID").distinct().write.parquet(work)
    return related(spark.read.schema("userID STRING, productID INT").parquet(work))


RELATED_PRODUCTS_SQL = f"""
WITH rejected AS ({REJECTED_EVENTS_SQL}), m AS (
  SELECT CASE WHEN json_valid(value) THEN value END AS j FROM event_messages WHERE seq NOT IN (SELECT seq FROM rejected)
), u AS (
  SELECT DISTINCT json_extract_string(j, '$.userID') AS userID, TRY_CAST(json_extract_string(j, '$.productID') AS INTEGER) AS productID FROM m
), uses AS (
  SELECT *, count(*) OVER (PARTITION BY productID) AS users FROM u WHERE userID IS NOT NULL AND productID <> 0
), pairs AS (
  SELECT a.productID, b.productID AS related_id, count(*) AS common_users, count(*) / (any_value(a.users) + any_value(b.users) - count(*)) AS share
  FROM uses a JOIN uses b ON a.userID = b.userID AND a.productID <> b.productID
  GROUP BY ALL HAVING count(*) >= 2
)
SELECT productID, row_number() OVER (PARTITION BY productID ORDER BY share DESC, common_users DESC, related_id) AS rank, related_id, common_users, share
FROM pairs QUALIFY rank <= 10
"""
