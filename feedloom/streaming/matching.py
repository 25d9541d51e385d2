"""Join a payment stream to an order stream, allowing arbitrarily late data on either side.

A stream-stream join without a watermark would keep both feeds in the state store indefinitely and send all
rows of a hot order to one task. This job instead stores its event history as Parquet, partitioned by time slot.
Each micro-batch lists and reads only its own and adjacent slots, and salting spreads hot orders across tasks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from feedloom.bounded import (
    collect_bounded,
    create_small_df,
    stage_and_broadcast_if_small,
)
from feedloom.files import HadoopPath
from feedloom.operators.tables import is_active
from feedloom.sinks.tables import write_table
from feedloom.workspace import Scratch

PAYMENT_TERM = timedelta(days=30)

# Approximate number of rows per salt bucket on each side of the join.
_ROWS_PER_SALT = 512
_JOIN_KEYS = ["order_id", "slot"]
_PAIR_SCHEMA = "order_seq bigint, cashin_seq bigint, order_id bigint, cashin_id bigint, amount double, wait_seconds bigint"
_EPOCH_MICROS_EXPR = (
    "bigint(CAST(received_at - TIMESTAMP_NTZ '1970-01-01' AS decimal(20, 6)) * 1000000)"
)


def match_payments(
    orders: DataFrame,
    payments: DataFrame,
    path: str,
    term: timedelta = PAYMENT_TERM,
    rows_per_salt: int = _ROWS_PER_SALT,
) -> DataStreamWriter:
    """Join active order rows to their active payments received within ``term`` and append the pairs.

    A pair is emitted by the micro-batch in which its second row arrives. Each batch overwrites its own
    partitions, so reprocessing a batch after a restart is idempotent.
    """
    term_micros = term // timedelta(microseconds=1)
    order_events = orders.filter(is_active()).selectExpr(
        "false AS is_payment", "order_id", "seq", "received_at"
    )
    payment_events = payments.filter(is_active()).selectExpr(
        "true AS is_payment", *order_events.columns[1:], "cashin_id", "amount"
    )
    events = (
        order_events.unionByName(payment_events, allowMissingColumns=True)
        .filter(isnotnull("order_id"))
        .withColumn("micros", expr(_EPOCH_MICROS_EXPR))
        .withColumn("slot", expr(f"micros DIV {term_micros}"))
        .drop("received_at")
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(batch_df.sparkSession) as scratch:
            new_events = scratch.stage(
                batch_df.withColumn("batch", lit(batch_id).cast("bigint")), "arrived"
            )
            writer = new_events.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy("slot", "batch").parquet(f"{path}/seen")
            candidates = scratch.stage(
                _find_candidate_rows(
                    new_events, HadoopPath(batch_df.sparkSession, path) / "seen"
                ),
                "related",
            )
            pairs = _join_new_pairs(
                _with_salt(candidates, rows_per_salt, scratch), batch_id, term_micros
            )
            write_table(pairs, f"{path}/pairs/batch={batch_id}")

    return events.writeStream.option(
        "checkpointLocation", f"{path}/checkpoint"
    ).foreachBatch(match_batch)


def _find_candidate_rows(new_events: DataFrame, history_path: HadoopPath) -> DataFrame:
    """Return the stored events that could match ``new_events``, with one row per slot they can join in.

    A slot is at least as long as the payment term, so a payment's orders are in the same or the previous slot.
    """
    candidate_keys = new_events.selectExpr(
        "order_id", "explode(sequence(slot - 1, slot + 1)) AS slot"
    ).distinct()
    slots = collect_bounded(candidate_keys.select("slot").distinct(), "time slots")
    slot_paths = [
        str(slot_path)
        for (slot,) in slots
        if (slot_path := history_path / f"slot={slot}").exists()
    ]
    if not slot_paths:
        return new_events
    rows = (
        new_events.sparkSession.read.schema(new_events.schema)
        .option("basePath", str(history_path))
        .parquet(*slot_paths)
    )
    rows = rows.join(candidate_keys, _JOIN_KEYS, "left_semi")
    # Deduplicate redelivered payments, keeping the earliest batch ID.
    payments = (
        rows.filter("is_payment")
        .groupBy(*rows.drop("batch").columns)
        .agg(F.min("batch").alias("batch"))
    )
    replicated_payments = payments.withColumn(
        "slot", expr("explode(array(slot, slot - 1))")
    )
    return rows.filter("NOT is_payment").unionByName(replicated_payments)


def _with_salt(rows: DataFrame, rows_per_salt: int, scratch: Scratch) -> DataFrame:
    """Add a 2D salt, ``cell``, replicating each order across a grid row and each payment across a grid column.

    Only skewed join keys get more than one cell, so all other rows are not replicated.
    """
    height_expr, width_expr = (
        f"count_if({side}) DIV {rows_per_salt} + 1"
        for side in ("NOT is_payment", "is_payment")
    )
    grid_sizes = rows.groupBy(*_JOIN_KEYS).agg(
        expr(f"{height_expr} AS n_lines"), expr(f"{width_expr} AS n_columns")
    )
    with_grid_sizes = rows.join(
        stage_and_broadcast_if_small(
            grid_sizes.filter("n_lines * n_columns > 1"), scratch
        ),
        _JOIN_KEYS,
        "left",
    )
    payment_salts = (
        "sequence(pmod(xxhash64(seq), n_columns), n_lines * n_columns - 1, n_columns)"
    )
    order_salts = "transform(sequence(0, n_columns - 1), n -> n + pmod(xxhash64(seq), n_lines) * n_columns)"
    salt = expr(f"explode(if(is_payment, {payment_salts}, {order_salts}))")
    return with_grid_sizes.fillna(1, ["n_lines", "n_columns"]).withColumn("cell", salt)


def _join_new_pairs(rows: DataFrame, batch_id: int, term_micros: int) -> DataFrame:
    """Join new orders to all payments and earlier orders to new payments only, so no pair is emitted twice."""
    is_new = f"batch = {batch_id}"
    join_keys = [*_JOIN_KEYS, "cell", "order_is_new"]
    orders = rows.filter("NOT is_payment").withColumn("order_is_new", expr(is_new))
    matching_order_flags = expr(
        f"explode(if({is_new}, array(true, false), array(true)))"
    )
    payments = rows.filter("is_payment").withColumn(
        "order_is_new", matching_order_flags
    )
    # Pin the partition count: AQE would coalesce by input size, ignoring the size of the join output.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        orders.repartition(n_partitions, *join_keys)
        .alias("placed")
        .join(payments.repartition(n_partitions, *join_keys).alias("paid"), join_keys)
        .filter(f"paid.micros - placed.micros BETWEEN 0 AND {term_micros}")
        .selectExpr(
            "placed.seq AS order_seq",
            "paid.seq AS cashin_seq",
            "order_id",
            "paid.cashin_id",
            "paid.amount",
            "(paid.micros - placed.micros) DIV 1000000 AS wait_seconds",
        )
    )


def read_stored_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read the order-payment pairs written so far by the job at ``path``."""
    if not (HadoopPath(spark, path) / "pairs").exists():
        return create_small_df(spark, [], _PAIR_SCHEMA)
    return spark.read.schema(_PAIR_SCHEMA).parquet(f"{path}/pairs").drop("batch")
