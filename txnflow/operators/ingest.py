"""Parse and validate raw payment and transfer requests, and convert them to table and outbox rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.ids import id_for_request
from txnflow.functions.json_text import JsonSchema, to_json_object
from txnflow.functions.numbers import decimal_number
from txnflow.functions.text import is_blank
from txnflow.operators.money_events import payment_events, transfer_events
from txnflow.operators.skew import top_n_per_key, union_all
from txnflow.sources.catalog import PAYMENTS, PAYMENTS_TOPIC, TRANSFERS, TRANSFERS_TOPIC
from txnflow.sources.table import LEDGER_SUFFIX, Table


@dataclass(frozen=True)
class EventKind:
    """Ingestion settings for one kind of money event: its route, body schema, target table and topic.

    Attributes:
        details: Maps each kind-specific table column to its source field in the request body.
        as_events: Converts table rows to spending events.
    """

    name: str
    route: str
    body: JsonSchema
    details: Mapping[str, str]
    table: Table
    topic: str
    as_events: Callable[..., DataFrame]

    @property
    def ledger(self) -> Table:
        """The table's changelog: each row version has ``weight`` 1 when written and a -1 retraction when replaced.

        It is append-only, so it can be read as a stream, and any weighted sum equals the sum over the current table.
        """
        columns = self.table.schema.replace(" payload string,", "")
        schema = f"{columns}, weight int, request_id bigint, changed_at timestamp"
        return Table(
            self.table.name,
            schema,
            key=("request_id", "weight"),
            dated_by="changed_at",
            suffix=LEDGER_SUFFIX,
        )


PAYMENT = EventKind(
    name="payment",
    route="POST /events/payments",
    body=JsonSchema(
        "id string, type string, amount string, currency string, accountId string",
        aliases={"accountId": ("account_id",)},
        numeric="amount",
    ),
    details={"currency": "currency", "account_id": "accountId"},
    table=PAYMENTS,
    topic=PAYMENTS_TOPIC,
    as_events=payment_events,
)
TRANSFER = EventKind(
    name="transfer",
    route="POST /events/transfers",
    body=JsonSchema(
        "id string, type string, amount string, `from` string, `to` string",
        aliases={
            "from": ("from_account", "fromAccount"),
            "to": ("to_account", "toAccount"),
        },
        numeric="amount",
    ),
    details={"from_account": "from", "to_account": "to"},
    table=TRANSFERS,
    topic=TRANSFERS_TOPIC,
    as_events=transfer_events,
)
EVENT_KINDS = (PAYMENT, TRANSFER)


def normalize_requests(requests: DataFrame, kind: EventKind) -> DataFrame:
    """Parse the requests of one kind into columns, adding ``payload`` and any rejection ``reasons``.

    The payload holds the known fields as submitted, under their canonical names. No default type is applied.
    """
    fields = F.col("fields")
    amount = F.col("amount")
    payload = F.struct(
        "id",
        "type",
        amount,
        *(F.col(column).alias(name) for column, name in kind.details.items()),
    )
    return (
        requests.filter(F.col("route") == kind.route)
        .withColumn("fields", kind.body.parse("body"))
        .withColumns(
            {
                "kind": F.lit(kind.name),
                "topic": F.lit(kind.topic),
                "id": fields["id"],
                "type": fields["type"],
                "amount": decimal_number(fields["amount"]),
                **{column: fields[name] for column, name in kind.details.items()},
            }
        )
        .withColumns(
            {
                "payload": to_json_object(payload, keeps_nulls=True),
                "reasons": _validation_errors(fields, amount),
            }
        )
        .drop("fields", "target_id")
    )


def validate_requests(
    requests: DataFrame, kinds: Sequence[EventKind] = EVENT_KINDS
) -> DataFrame:
    """Apply ``normalize_requests`` for each kind and union the results."""
    return union_all(normalize_requests(requests, kind) for kind in kinds)


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid requests: those with a non-blank id and a positive amount."""
    return validated.filter(F.size("reasons") == 0).drop("reasons", "body")


def explode_rejections(validated: DataFrame) -> DataFrame:
    """Return one row per rejected request and reason."""
    return validated.select(
        "request_id", F.explode("reasons").alias("reason"), "route", "body"
    )


def count_rejected() -> Column:
    """Return an aggregate, aliased ``rejected``, that counts the requests that failed validation."""
    return F.count_if(F.size("reasons") > 0).alias("rejected")


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return the latest accepted request for each event, which overwrites the entire stored row."""
    return top_n_per_key(
        requests, ["kind", "id"], [F.desc("received_at"), F.desc("request_id")]
    ).drop("position")


def drop_superseded(latest_requests: DataFrame, outbox: DataFrame) -> DataFrame:
    """Drop late-arriving requests if the outbox already has a newer request for the same event."""
    last_queued = (
        outbox.filter(F.isnotnull("request_id"))
        .groupBy(
            F.col("aggregate_type").alias("kind"), F.col("aggregate_id").alias("id")
        )
        .agg(
            F.max(
                F.struct(F.col("created_at").alias("received_at"), "request_id")
            ).alias("last_queued")
        )
    )
    is_current = F.isnull("last_queued") | (
        F.struct("received_at", "request_id") >= F.col("last_queued")
    )
    return (
        latest_requests.join(last_queued, ["kind", "id"], "left")
        .filter(is_current)
        .drop("last_queued")
    )


def to_table_rows(requests: DataFrame, kind: EventKind) -> DataFrame:
    """Convert accepted requests of one kind to its table schema, keeping ``request_id``."""
    return (
        requests.filter(F.col("kind") == kind.name)
        .withColumns(
            {"type": F.coalesce("type", "kind"), "created_at": F.col("received_at")}
        )
        .select(*kind.table.columns, "request_id")
    )


def with_previous_version(updates: DataFrame, target: DataFrame) -> DataFrame:
    """Return the new or changed rows, with their previous version from ``target``, if any, in ``replaces``."""
    existing = target.select("id", F.struct(*target.columns).alias("replaces"))
    return updates.join(existing, "id", "left").filter(
        ~F.col("replaces").eqNullSafe(F.struct(*target.columns))
    )


def to_ledger(changes: DataFrame) -> DataFrame:
    """Convert ``with_previous_version`` output to ledger entries that add the new version and retract the old."""
    change_metadata = ("request_id", "created_at AS changed_at")
    retractions = changes.filter(F.isnotnull("replaces")).selectExpr(
        "replaces.*", "-1 AS weight", *change_metadata
    )
    additions = changes.withColumns(
        {"weight": F.lit(1), "changed_at": F.col("created_at")}
    ).drop("replaces")
    return additions.unionByName(retractions)


def to_outbox(requests: DataFrame, id_floor: int) -> DataFrame:
    """Build one unsent outbox row per accepted request, including resubmitted event ids."""
    return requests.select(
        id_for_request(F.col("request_id"), id_floor).alias("id"),
        F.col("kind").alias("aggregate_type"),
        F.col("id").alias("aggregate_id"),
        F.col("topic").alias("type"),
        "payload",
        F.lit(False).alias("sent"),
        F.col("received_at").alias("created_at"),
        F.lit(None).cast("string").alias("event_type"),
        "request_id",
    )


def _validation_errors(fields: Column, amount: Column) -> Column:
    id_error = F.when(is_blank(fields["id"]), "blank_id")
    amount_error = (
        F.when(fields["amount"].isNull(), "missing_amount")
        .when(amount.isNull(), "bad_amount")
        .when(amount <= 0, "not_positive")
    )
    return F.when(fields.isNull(), F.array(F.lit("malformed"))).otherwise(
        F.array_compact(F.array(id_error, amount_error))
    )
