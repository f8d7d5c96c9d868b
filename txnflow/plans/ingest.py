"""Queries for payment and transfer ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.jobs import ingest as jobs
from txnflow.sources.catalog import PAYMENTS, TRANSFERS
from txnflow.sources.store import Store
from txnflow.streaming.alerts import DISTINCT_ALERTS
from txnflow.streaming.ingest import requests_to_account_spend, requests_to_alerts
from txnflow.streaming.monitoring import JOB_BATCHES, with_monitoring
from txnflow.streaming.spending import ACCOUNT_SPEND


def ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, upsert and enqueue pending payment requests, then return the payments table."""
    output = Store.scratch(spark)
    jobs.ingest_payments(Store(spark, data_dir), output)
    return output.read(PAYMENTS)


def ingest_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, upsert and enqueue pending transfer requests, then return the transfers table."""
    output = Store.scratch(spark)
    jobs.ingest_transfers(Store(spark, data_dir), output)
    return output.read(TRANSFERS)


def ingest_outbox_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox rows created for accepted requests, with the type and amount parsed from each payload."""
    output = Store.scratch(spark)
    jobs.queue_requests(Store(spark, data_dir), output)
    return (
        output.read(jobs.QUEUED_OUTBOX)
        .filter(F.isnotnull("request_id"))
        .withColumn("event", F.from_json("payload", "type string, amount double"))
        .selectExpr(
            "request_id",
            "id",
            "aggregate_type",
            "aggregate_id",
            "type",
            "payload",
            "event.type AS payload_type",
            "event.amount AS payload_amount",
            "sent",
            "created_at",
        )
    )


def ingest_rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined payment and transfer requests, one row per rejection reason."""
    output = Store.scratch(spark)
    jobs.quarantine_requests(Store(spark, data_dir), output)
    return output.read(jobs.REJECTED_REQUESTS)


def requests_to_stored_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run raw requests through the outbox, topics and detector, then return the stored alerts."""
    output = Store.scratch(spark)
    requests_to_alerts(Store(spark, data_dir), output)
    return output.read_if_any(DISTINCT_ALERTS)


def requests_to_account_spend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment and transfer totals per account after upserting pending requests."""
    output = Store.scratch(spark)
    requests_to_account_spend(Store(spark, data_dir), output)
    return output.read_if_any(ACCOUNT_SPEND)


def observed_job_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read, rejected, published and alerted row counts reported by the ingest, relay and detector jobs."""
    output = with_monitoring(Store.scratch(spark))
    requests_to_alerts(Store(spark, data_dir), output)
    counts = output.read_if_any(JOB_BATCHES).select(
        "job", F.explode("observed").alias("measure", "rows")
    )
    return (
        counts.groupBy("job", "measure")
        .agg(F.sum("rows").alias("rows"))
        .filter("rows > 0")
    )
